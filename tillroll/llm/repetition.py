"""Quality rules that measure how much of a document repeats itself.

Each document's words get a suffix array.  Neighbouring suffixes in that order
share their longest common prefix (LCP); the deepest LCP interval a suffix lies
in is the longest piece of text, starting there, that occurs again in the same
document.  The union of those pieces gives the share of the document that is
repeated text, and the longest piece its longest repeat.

Many documents are indexed in one pass: words are numbered per document, so no
repeat ever spans two documents.  Rows stay where they are (no shuffle), which
makes a source or a group of copies of any size harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]+")
CHARS_PER_SLICE = 4_000_000

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("longest_repeat", T.LongType()),
    T.StructField("repeat_char_fraction", T.DoubleType()),
])


@dataclass(frozen=True)
class Rules:
    """Limits a document has to keep.

    ``max_repeat_percent`` bounds the words inside repeated five-word windows,
    ``max_repeat_char_fraction`` the share of word characters inside repeats,
    and ``max_longest_repeat`` the words of the longest single repeat.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_repeat_char_fraction: float = 0.25
    max_longest_repeat: int = 100


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Order all suffixes of ``codes`` by prefix doubling.

    Level j of the result numbers the suffixes by their first 2**j codes:
    equal numbers mean equal prefixes.  The last level is the final order.
    Only suffixes that still tie are sorted again at each level.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(np.append(first, n))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    levels, step = [rank.astype(np.int32)], 1
    while len(tied):
        after = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        at = np.arange(len(tied))
        new_group = np.concatenate(([True], key[1:] != key[:-1]))
        new_class = np.concatenate(([True], old[1:] != old[:-1]))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        class_start = np.maximum.accumulate(np.where(new_class, at, 0))
        rank[tied] = old + group_start - class_start
        levels.append(rank.astype(np.int32))
        first = np.flatnonzero(new_group)
        sizes = np.diff(np.append(first, len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    return levels


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each position, the longest stretch from there that occurs again elsewhere in ``codes``."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    levels = suffix_ranks(codes)
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    common = np.zeros(n + 1, np.int64)  # common[r]: LCP of the suffixes ranked r - 1 and r
    ranks = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    left, right = suffixes[ranks - 1], suffixes[ranks]
    length = np.zeros(len(ranks), np.int64)
    for j in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = (a < n) & (b < n)
        same = inside & (levels[j][np.minimum(a, n - 1)] == levels[j][np.minimum(b, n - 1)])
        length += same * (1 << j)
    common[ranks] = length
    deepest = np.maximum(common[:-1], common[1:])
    return deepest[levels[-1]]


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie inside a repeat of at least ``least`` words."""
    n = len(lengths)
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + lengths[starts], 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[str], window: int = 5) -> pd.DataFrame:
    """The columns of ``MEASURES`` for each text."""
    words = [WORD.findall(t) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for doc in words for w in doc]
    row = np.repeat(np.arange(len(texts)), counts)
    chars = np.fromiter(map(len, flat), np.int64, len(flat))
    codes, seen = pd.factorize(np.array(flat, dtype=object)) if flat else (np.zeros(0, np.int64), [])
    repeats = repeat_lengths(row * (len(seen) + 1) + codes)
    inside = covered(repeats, window)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, row, np.where(repeats >= window, repeats, 0))
    word_chars = tables.sum_by_row(chars, counts)
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": word_chars,
        "n_symbols": [sum(map(len, SYMBOL.findall(t))) for t in texts],
        "n_dup_lines": [duplicate_lines(t) for t in texts],
        "n_repeat_words": tables.sum_by_row(inside, counts),
        "longest_repeat": longest,
        "repeat_char_fraction": tables.sum_by_row(chars * inside, counts) / np.maximum(word_chars, 1),
    })


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == 1 or len(set(lines)) == len(lines):
        return 0
    with_words = [line for line in lines if WORD.search(line)]
    return len(with_words) - len(set(with_words))


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` for a text column; a NULL text counts as one without words."""

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [measure(texts[s]) for s in tables.slices([len(t) for t in texts], CHARS_PER_SLICE)]
            yield pd.concat(parts, ignore_index=True) if parts else measure([])

    return measured.asNondeterministic()(text)


def base_failed(m: Column, rules: Rules = Rules()) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (m["n_words"] < rules.min_words) | (
        100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])


def accepted(m: Column, rules: Rules = Rules()) -> Column:
    """Whether a document keeps every limit."""
    return (~base_failed(m, rules) & (m["repeat_char_fraction"] <= rules.max_repeat_char_fraction)
            & (m["longest_repeat"] <= rules.max_longest_repeat))


def assess(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per input row: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    Repeated rows and NULL ids are measured like any other; other columns are
    ignored.  Empty and NULL texts have no words and are not kept.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", base_failed(F.col("m"), rules).alias("base_failed"),
                           accepted(F.col("m"), rules).alias("kept"))


def keep_accepted(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text keeps every limit."""
    m = measures(F.col("text"))
    held = docs.select(F.struct("*").alias("row"), m.alias("m"))
    return held.where(accepted(F.col("m"), rules)).select("row.*")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    found = assess(tables.read(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "longest_repeat", "repeat_char_fraction")
