"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model predicts each character, whatever its script, from the four before
it.  Its n-gram tables grow with the trusted text and stay distributed: counts
are added up per n-gram, and the interpolated modified Kneser-Ney estimates come
from joins of n-gram counts with the counts of their contexts and of their
shorter forms.

Documents are scored by another join.  They are put into blocks of bounded
size; each block asks for its distinct n-grams once, receives the estimates of
those the model knows, and scores its texts with them.  So no task ever holds
the model, and a frequent n-gram costs one row per block, not one per use.

A document is kept if its perplexity is no higher than that of nearly all
trusted documents of its language.  The limits come from every tenth trusted
document, which the model is not trained on.  A few surprising characters say
little, so a text may exceed its limit by a fixed number of bits in total.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import tables, words
from tillroll.session import materialize

ORDER = 5
START = "\n"  # a text begins like a line
CHARS_PER_SLICE = 500_000
CHARS_PER_PART = 250_000  # of a chunk, looked up at once
CHARS_PER_BLOCK = 48_000_000
ZSTD_LEVEL = 5  # a sixth smaller than level 1, for little more time
HELD_OUT = 10  # every tenth trusted document sets limits instead of training
LEAST_HELD_OUT = 20  # documents a language needs for a limit of its own
SPARE_BITS = 16  # by which a whole text may exceed its language's limit
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that keys use all 64 bits


def keys_of(ngrams: pa.Array) -> np.ndarray:
    """64-bit keys of n-grams of any size up to ``ORDER``, as ``Texts`` computes them."""
    sizes = pc.utf8_length(ngrams).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(ngrams.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts, keys = np.cumsum(sizes) - sizes, np.ones(len(sizes), np.uint64)
    for k in range(ORDER):
        longer = sizes > k
        keys[longer] = keys[longer] * FACTOR + points[starts[longer] + k]
    return keys.view(np.int64)


class Texts:
    """Distinct character n-grams of some texts, each text starting afresh.

    ``at`` holds one position of every distinct longest n-gram, and ``codes``
    says which of them ends at each character of the texts.
    """

    def __init__(self, texts: list[str]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.joined = (START * ORDER).join(["", *texts])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        row_starts = np.cumsum(self.lengths + ORDER) - self.lengths
        in_text = np.ones(len(self.points), bool)
        for k in range(1, ORDER + 1):
            in_text[row_starts - k] = False
        positions = np.flatnonzero(in_text)
        longest = np.ones(len(self.points) - ORDER + 1, np.uint64)
        for k in range(ORDER):
            longest = longest * FACTOR + self.points[k:k + len(longest)]
        self.codes, distinct = pd.factorize(longest[positions - ORDER + 1])
        self.at = np.zeros(len(distinct), np.int64)
        self.at[self.codes] = positions

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Keys of the ``size`` characters up to each position, computed when asked for: all of them would take 48 bytes a character."""
        keys = np.ones(len(at), np.uint64)
        for back in reversed(range(size)):
            keys = keys * FACTOR + self.points[at - back]
        return keys

    def wanted(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest n-grams that are not ``known`` (ascending keys), and all n-grams and contexts that scoring them looks up."""
        at = self.at[place_in(known, self.keys(self.at, ORDER)) < 0]
        own = [self.keys(at, k) for k in range(1, ORDER + 1)]
        contexts = [self.keys(at - 1, k) for k in range(ORDER)]
        return own[-1], pd.unique(np.concatenate(own + contexts))

    def bits(self, known: np.ndarray, p: np.ndarray, rest: np.ndarray, characters: int) -> np.ndarray:
        """Information of each text, given the estimates of the ``known`` keys (ascending)."""

        def found(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
            at, out = place_in(known, keys), np.full(len(keys), np.nan)
            out[at >= 0] = values[at[at >= 0]]
            return out

        chance, unsettled = np.ones(len(self.at)), np.arange(len(self.at))
        for size in range(ORDER, 0, -1):  # shorter forms are looked up only for n-grams without an estimate
            own = found(p, self.keys(self.at[unsettled], size))
            seen = ~np.isnan(own)
            chance[unsettled[seen]] *= own[seen]
            unsettled = unsettled[~seen]
            left = found(rest, self.keys(self.at[unsettled] - 1, size - 1))
            chance[unsettled] *= np.where(np.isnan(left), 1, left)
        chance[unsettled] /= characters
        return tables.sum_by_row(-np.log2(chance)[self.codes], self.lengths)


def place_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key among the ``known`` ones (ascending), -1 if it is not there."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def sliced(texts: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts in slices of bounded size; a NULL counts as empty."""
    for part in words.slices(texts, CHARS_PER_SLICE):
        yield Texts(pc.fill_null(part, "").to_pylist())


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``ngram`` (``ORDER`` characters) and ``count`` over a frame with the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch.column("text")):
                ngrams = [part.joined[i - ORDER + 1:i + 1] for i in part.at.tolist()]
                times = np.bincount(part.codes, minlength=len(ngrams))
                yield pa.RecordBatch.from_arrays([pa.array(ngrams, pa.string()), pa.array(times, pa.int64())], ["ngram", "count"])

    return texts.select("text").mapInArrow(counted, "ngram string, count long").groupBy("ngram").agg(
        F.sum("count").alias("count"))


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n = counts.agg(*[F.count(F.when(F.col("count") == k, 1)) for k in range(1, 5)]).first()
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return [min(max(d, 0.1), k - 0.1) for k, d in zip((1, 2, 3), found)]


def estimate(counts: DataFrame) -> tuple[DataFrame, int]:
    """Kneser-Ney estimates of all sizes from the counts of the longest n-grams.

    Rows are ``ngram``, its probability ``p`` (NULL if it only begins others),
    and ``rest``: what is left for the shorter form after this n-gram as a
    context (NULL if it never is one).  The number returned is that of
    different characters, with one more for all that were never seen.
    """
    by_size = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):  # shorter forms count the different characters they follow
        by_size[size] = materialize(by_size[size + 1].groupBy(F.expr("substring(ngram, 2)").alias("ngram")).agg(
            F.count("*").alias("count")))
    characters = by_size[1].count() + 1
    shorter, levels = None, []
    for size in range(1, ORDER + 1):
        d1, d2, d3 = discounts(by_size[size])
        taken = F.when(F.col("count") == 1, d1).when(F.col("count") == 2, d2).otherwise(d3)
        context = F.substring("ngram", 1, size - 1).alias("context")
        contexts = by_size[size].groupBy(context).agg(
            F.sum("count").alias("total"), (F.sum(taken) / F.sum("count")).alias("rest"))
        level = by_size[size].select("ngram", context, (F.col("count") - taken).alias("own")).join(contexts, "context")
        if shorter is None:
            level = level.withColumn("lower", F.lit(1 / characters))
        else:
            lower = shorter.select(F.col("ngram").alias("suffix"), F.col("p").alias("lower"))
            level = level.join(lower, F.expr("substring(ngram, 2)") == F.col("suffix"))
        p = F.col("own") / F.col("total") + F.col("rest") * F.col("lower")
        shorter = materialize(level.select("ngram", p.alias("p")))
        levels.append(shorter.withColumn("rest", F.lit(None).cast("double")))
        levels.append(contexts.select(F.col("context").alias("ngram"), F.lit(None).cast("double").alias("p"), "rest"))
    both = functools.reduce(DataFrame.unionByName, levels)
    return both.groupBy("ngram").agg(F.max("p").alias("p"), F.max("rest").alias("rest")), characters


@dataclass(frozen=True)
class Model:
    """Estimates by n-gram key, the number of characters, and the highest accepted perplexity per language."""

    estimates: DataFrame
    characters: int
    limits: DataFrame | None = None


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each block in compressed chunks of about ``CHARS_PER_SLICE``, which take less than half the room in a shuffle."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", ZSTD_LEVEL))
    for batch in batches:
        rows, blocks = batch.select(["row"]), batch.column("block").to_numpy()
        sizes = pc.fill_null(pc.utf8_length(pc.struct_field(rows.column("row"), "text")), 0).to_numpy()
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            for part in tables.slices(sizes[own].tolist(), CHARS_PER_SLICE):
                chunk = pa.BufferOutputStream()
                with pa.ipc.new_stream(chunk, rows.schema, options=options) as out:
                    out.write_batch(rows.take(pa.array(own[part])))
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block]), "chunk": pa.array([chunk.getvalue().to_pybytes()], pa.binary())})


def unpacked(chunks: Iterable[pa.Scalar]) -> Iterator[tuple[pa.Table, Texts]]:
    """Rows of the chunks with their texts, a part of a chunk at a time."""
    for chunk in chunks:
        rows = pa.ipc.open_stream(chunk.as_buffer()).read_all()
        texts = pc.fill_null(pc.struct_field(rows["row"], "text"), "")
        for part in tables.slices(pc.utf8_length(texts).to_pylist(), CHARS_PER_PART):
            yield rows[part], Texts(texts[part].to_pylist())


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (the input row) and ``perplexity`` per character of its ``text``; NULL for NULL and empty texts."""
    sizes = docs.select(F.length("text").alias("chars"), F.spark_partition_id().alias("partition"))
    chars, last = sizes.agg(F.sum("chars"), F.max("partition")).first()
    per_partition = ((chars or 0) // CHARS_PER_BLOCK + 1) / ((last or 0) + 1)
    # A block takes neighbouring partitions or a part of one; rows that repeat in full may share one partition at most.
    place = F.spark_partition_id() + F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20)
    blocks = docs.select(F.struct("*").alias("row")).withColumn("block", F.floor(place * per_partition))
    kind = T.StructType([blocks.schema["row"], T.StructField("perplexity", T.DoubleType())])
    blocks = blocks.mapInArrow(packed, "block long, chunk binary").repartition("block")
    characters = model.characters

    def ask(block: pa.Table) -> pa.Table:
        longest, keys = np.zeros(0, np.uint64), [np.zeros(0, np.uint64)]
        for _, texts in unpacked(block["chunk"]):
            new, wanted = texts.wanted(longest)
            longest = np.sort(np.concatenate([longest, new]), kind="stable")
            keys.append(wanted)
        keys = np.unique(np.concatenate(keys).view(np.int64))
        return pa.table({"block": np.repeat(block["block"][0].as_py(), len(keys)), "key": keys})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, answers = [], []
        for batch in batches:  # in any order
            chunks.extend(batch.column("chunk").drop_null())
            answers.append(batch.select(["key", "p", "rest"]).filter(batch.column("key").is_valid()))
        keys, p, rest = [column.to_numpy() for column in pa.Table.from_batches(answers).columns]
        order = np.argsort(keys.view(np.uint64))
        known, p, rest = keys.view(np.uint64)[order], p[order], rest[order]
        for rows, texts in unpacked(chunks):  # one at a time, so that a block's texts are never held together
            bits = texts.bits(known, p, rest, characters)
            per_character = np.where(texts.lengths > 0, 2 ** (bits / np.maximum(texts.lengths, 1)), np.nan)
            yield from rows.append_column("perplexity", pa.array(per_character, from_pandas=True)).to_batches()

    answers = blocks.groupBy("block").applyInArrow(ask, "block long, key long").join(model.estimates, "key").repartition("block")
    both = blocks.unionByName(answers, allowMissingColumns=True)  # both sides are in place for the grouping
    return both.groupBy("block").applyInArrow(score, kind)


def train(trusted: DataFrame, quantile: float = 0.995, slack: float = 1.1) -> Model:
    """Model of ``trusted`` (columns ``text`` and ``lang``) and its limits.

    A language's limit is the given quantile of its held-out documents'
    perplexity times ``slack``, which allows for text the model has not seen.
    Languages with few held-out documents get no limit of their own, unless
    all have few.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    estimates, characters = estimate(materialize(count_ngrams(trusted.where(~held_out))))

    @F.arrow_udf("long")
    def key(ngrams: pa.Array) -> pa.Array:
        return pa.array(keys_of(ngrams))

    model = Model(materialize(estimates.select(
        key("ngram").alias("key"), F.col("p").cast("float"), F.col("rest").cast("float"))), characters)
    scored = perplexities(trusted.where(held_out).select("lang", "text"), model)
    limits = scored.groupBy(F.coalesce("row.lang", F.lit("")).alias("of_lang")).agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("limit"), F.count("perplexity").alias("documents"))
    limits = materialize(limits.where("documents > 0"))
    enough = limits.where(F.col("documents") >= LEAST_HELD_OUT)
    return Model(model.estimates, characters, (limits if enough.isEmpty() else enough).drop("documents"))


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Columns ``row`` (the input row), ``perplexity``, ``limit`` and ``kept`` for every row of ``docs``.

    A language without a limit has the highest one of the others.  Documents
    without text are not kept; without any limit all others are.  Repeated rows
    are judged alike, and an empty table gives an empty one.
    """
    highest = model.limits.agg(F.max("limit")).first()[0]
    scored = perplexities(docs, model).withColumn("of_lang", F.coalesce("row.lang", F.lit("")))
    limit = F.coalesce("limit", F.lit(highest).cast("double"), F.lit(float("inf")))
    excess = F.length("row.text") * (F.log2("perplexity") - F.log2(limit))
    return scored.join(F.broadcast(model.limits), "of_lang", "left").select(  # one row per language
        "row", "perplexity", limit.alias("limit"),
        F.coalesce(excess <= SPARE_BITS, F.lit(False)).alias("kept"))


def keep_readable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` the model trained on their trusted part accepts, all columns unchanged."""
    return classify(docs, train(trusted_documents(docs, labels))).where("kept").select("row.*")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled as good quality."""
    return tables.only_ids(docs, labels.where("quality = 1").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity, its language's limit and the verdict for every document."""
    docs = tables.read(spark, folder, "documents")
    model = train(trusted_documents(docs, tables.read(spark, folder, "labels")))
    return classify(docs.select("doc_id", "lang", "text"), model).select(
        "row.doc_id", "row.lang", "perplexity", "limit", "kept")
