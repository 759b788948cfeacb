"""Near-duplicate groups from 64-bit SimHash fingerprints, found with a Gray-order index.

Documents with equal fingerprints are one entry.  Two fingerprints within two
bits agree on at least one third of their bits, so each entry is filed under
its three thirds and only entries sharing a third are searched together.

Inside a task the fingerprints are sorted by Gray rank, which puts values that
differ in few bits next to each other.  Runs of neighbours form nodes that hold
the bits all their members share, and nodes form larger nodes the same way.  A
node only keeps the shared bits its parent does not already have, so walking
down adds up differences, and a whole group is left out as soon as the sum
passes the limit.

A third shared by very many fingerprints is searched without the index: two
values within two bits are both within one bit of a common value, and at most
65 fingerprints are within one bit of any value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import tables
from tillroll.llm.components import component_roots
from tillroll.session import materialize

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
THIRDS = (0, 21, 42)  # first bit of each third; the last one has 22 bits
FANOUT = 16
GROUP_LIMIT = 20_000  # fingerprints sharing a third that one task searches
QUERIES_AT_ONCE = 4096


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*shifted))], "<u8")
    count = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a (signed) long; a NULL text is an empty one."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:  # only one text at a time becomes a string
        values = [fingerprint(t.as_py() or "", words_per_shingle) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed.asNondeterministic()(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(values: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of values, sorted by Gray rank, that differ in at most ``max_bits`` bits."""
    levels = [(values, values, np.arange(len(values)))]  # bits set in any member, in all members, last member
    while len(levels[-1][0]) > FANOUT:
        some, every, last = levels[-1]
        at = np.arange(0, len(some), FANOUT)
        levels.append((np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at),
                       last[np.minimum(at + FANOUT, len(last)) - 1]))
    shared = [~(some ^ every) for some, every, _ in levels]
    own = [mask & ~np.repeat(shared[k + 1], FANOUT)[:len(mask)] if k + 1 < len(levels) else mask
           for k, mask in enumerate(shared)]
    for start in range(0, len(values), QUERIES_AT_ONCE):
        queries = np.arange(start, min(start + QUERIES_AT_ONCE, len(values)))
        roots = len(levels[-1][0])
        query, node = np.repeat(queries, roots), np.tile(np.arange(roots), len(queries))
        differing = np.zeros(len(query), np.uint8)
        for k in range(len(levels) - 1, -1, -1):
            _, every, last = levels[k]
            differing = differing + np.bitwise_count((values[query] ^ every[node]) & own[k][node])
            near = (differing <= max_bits) & (last[node] > query)
            query, node, differing = query[near], node[near], differing[near]
            if k:
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                inside = node < len(levels[k - 1][0])
                query, node, differing = query[inside], node[inside], differing[inside]
        yield query, node


def representatives(values: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each value, a fixed member of its group of values chained by near pairs."""
    order = np.argsort(gray_rank(values), kind="stable")
    label = np.arange(len(values))
    for a, b in near_pairs(values[order], max_bits):
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label != label[label]).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    out = np.empty_like(values)
    out[order] = values[order][label]
    return out


def indexed_links(entries: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` among entries that share a third, one per entry and group.

    ``entries`` has ``third``, ``part`` (the third's bits) and ``fingerprint``;
    a task reads whole parts, a bounded number of fingerprints at a time.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            if len(held) >= GROUP_LIMIT:
                last = held.iloc[-1]
                open_part = (held["third"] == last["third"]) & (held["part"] == last["part"])
                yield links(held[~open_part])
                held = held[open_part]
        yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype=np.int64)]
        for first, values in rows.groupby("third")["fingerprint"] if len(rows) else ():
            values = values.to_numpy(np.int64).view(np.uint64)
            # The shared third leads, so entries sharing it are neighbours in Gray order.
            turn = np.uint64(64 - (first + (22 if first == THIRDS[-1] else 21)))
            turned = (values << turn) | (values >> (np.uint64(64) - turn)) if turn else values
            to = representatives(turned)
            back = (to >> turn) | (to << (np.uint64(64) - turn)) if turn else to
            linked = back != values
            found.append(pd.DataFrame({"a": values[linked].view(np.int64), "b": back[linked].view(np.int64)}))
        return pd.concat(found, ignore_index=True)

    dealt = entries.repartition("third", "part").sortWithinPartitions("third", "part")
    return dealt.select("third", "part", "fingerprint").mapInPandas(search, "a long, b long")


def crowded_links(entries: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded parts, through the values one bit away from both."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    near = entries.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    return near.select(F.col("fingerprint").alias("a"),
                       F.min("fingerprint").over(Window.partitionBy("value")).alias("b")).where("a <> b")


def group(hashed: DataFrame) -> DataFrame:
    """``fingerprint`` and ``component_id`` (smallest doc_id in reach) for each distinct fingerprint.

    ``hashed`` has ``doc_id`` and ``fingerprint``.
    """
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    bits = F.col("fingerprint")
    thirds = F.explode(F.array(*[F.struct(
        F.lit(first).alias("third"),
        F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << (22 if first == THIRDS[-1] else 21)) - 1)).alias("part"))
        for first in THIRDS]))
    entries = distinct.select("fingerprint", thirds.alias("t")).select("t.*", "fingerprint")
    crowded = entries.groupBy("third", "part").count().where(F.col("count") > GROUP_LIMIT).select("third", "part")
    key = ["third", "part"]
    links = indexed_links(entries.join(crowded, key, "left_anti"))
    links = links.unionByName(crowded_links(entries.join(crowded, key, "left_semi")))
    roots = component_roots(links)
    labelled = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    first = labelled.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return labelled.join(first, "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Texts without words share fingerprint 0.  Rows with a NULL id take part;
    a group of only such rows has a NULL component_id.
    """
    hashed = materialize(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fingerprint")))
    return hashed.join(group(hashed), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, all columns unchanged.

    The row with the group's smallest doc_id stays.  If several rows carry that
    id, one of them stays; rows without an id go if the group has one with an
    id, and one stays otherwise.
    """
    found = materialize(near_duplicates(docs))
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = kept.groupBy("doc_id").count()
    unique = docs.join(ids.where("count = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = ids.where("count > 1 or doc_id is null").select(F.col("doc_id").alias("id"))
    if repeated.isEmpty():
        return unique.select(docs.columns)
    again = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["id"]), "left_semi")
    own = again.withColumn("own_fingerprint", fingerprints(F.col("text")))
    roots = group(found.select("doc_id", "fingerprint")).select(
        F.col("fingerprint").alias("own_fingerprint"), F.col("component_id").alias("own_component"))
    chosen = own.join(roots, "own_fingerprint").where(F.col("doc_id").eqNullSafe(F.col("own_component")))
    return unique.select(docs.columns).unionByName(
        chosen.dropDuplicates(["doc_id", "own_component"]).select(docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
