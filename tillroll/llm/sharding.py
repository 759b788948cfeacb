"""Uniform random shuffle of a table into shards of exact size.

How many rows of each input partition go to each shard is drawn first, from the
distribution that a uniform shuffle would give (a matrix with fixed row and
column sums, drawn one partition at a time from hypergeometric distributions).
Each partition then puts its rows in random order and deals them out by those
counts, the rows are exchanged once, and each shard puts what it received in
random order again.  Every arrangement of the rows is equally likely, and shard
sizes differ by one row at most.

Rows move as DataFrame operations.  The driver only sees one row count per
input partition.  Shards are ordered in blocks of bounded size, so neither a
large shard nor a text that a third of the rows share ends up in one task.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import tables
from tillroll.session import materialize

ROWS_PER_BLOCK = 250_000
PARTITION_BITS = 33  # monotonically_increasing_id() holds the partition above and the row below


def hypergeometric(pick: random.Random, wanted: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn from ``wanted + others``, are wanted ones.

    Inverts the distribution outwards from its most likely value, so the work
    follows the spread of the result and not the number of rows.
    """
    low, high = max(0, taken - others), min(taken, wanted)
    mode = min(high, max(low, (taken + 1) * (wanted + 1) // (wanted + others + 2)))
    up = lambda k: (wanted - k) * (taken - k) / ((k + 1) * (others - taken + k + 1))  # P(k + 1) / P(k)
    weights = {mode: 1.0}
    for step, end in ((1, high), (-1, low)):
        k, weight = mode, 1.0
        while k != end and weight > 1e-18:
            weight *= up(k) if step > 0 else 1 / up(k - 1)
            k += step
            weights[k] = weight
    left = pick.random() * math.fsum(weights.values())
    for k, weight in weights.items():
        left -= weight
        if left < 0:
            return k
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    pick = random.Random(seed)
    each, extra = divmod(sum(rows), shards)
    room = [each + (j < extra) for j in range(shards)]
    matrix = []
    for size in rows:
        sent, left, free = [], size, sum(room)
        for j in range(shards):
            free -= room[j]
            sent.append(hypergeometric(pick, room[j], free, left))
            left -= sent[j]
        room = [r - s for r, s in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    All columns are kept unless they have one of those names.  Rows are treated
    alike whatever they hold: NULLs and repeated rows are dealt out like any
    other.  An empty table stays empty.  The same stored input, partitioned the
    same way, gives the same result for the same ``seed``.
    """
    spark = rows.sparkSession
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"))
    # Stored once, so that counting and dealing see the same rows in the same order.
    mixed = materialize(held.withColumn("draw", F.rand(seed)).sortWithinPartitions("draw")
                        .select("row", F.monotonically_increasing_id().alias("id")))
    source = F.shiftright("id", PARTITION_BITS)
    sizes = sorted(mixed.groupBy(source.alias("source")).count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    sent = spark.createDataFrame([(i, m) for (i, _), m in zip(sizes, matrix)], "source long, sent array<long>")

    # A row's place in its partition's random order decides the shard.
    deal = F.aggregate("sent", F.struct(F.lit(0).alias("shard"), F.col("id").bitwiseAND((1 << PARTITION_BITS) - 1).alias("left")),
                       lambda s, n: F.when(s["left"] < 0, s).otherwise(
                           F.struct((s["shard"] + 1).alias("shard"), (s["left"] - n).alias("left"))))
    largest = -(-sum(n for _, n in sizes) // shards)
    blocks = max(1, -(-largest // rows_per_block))
    dealt = mixed.withColumn("source", source).join(F.broadcast(sent), "source").select(
        "row", "id", (deal["shard"] - 1).alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).alias("block"))
    filled = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id"))
    placed = dealt.withColumn("place", place).join(F.broadcast(filled), ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place among eight shards, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
