"""Stretches of text that repeat one short pattern again and again.

A run is a stretch of words with a smallest period: words that far apart are
equal, the stretch holds the period several times, and no neighbouring word
continues it.  Loops of a text generator, copied menus and counted-out filler
show up as runs.

Periods are searched scale by scale.  At one scale every window of ``width``
word positions picks the position whose following words hash lowest (its
minimizer).  Inside a run the picks repeat at period distance, so neighbouring
picks with equal words, ``width`` to ``2 * width`` apart, are the only places
where a run of such a period can be; each is extended word by word in both
directions.  Periods below the first scale are found by comparing the text with
itself at every such distance.

Texts stay in their partitions (no shuffle).  Many texts are searched at once,
kept apart by separators that equal nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHARS_PER_SLICE = 4_000_000
FIRST_WIDTH = 8  # shorter periods are compared directly
LEAST_WORDS = 6
LEAST_REPEATS = 4

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("start", T.ArrayType(T.LongType())),
    T.StructField("length", T.ArrayType(T.LongType())),
    T.StructField("period", T.ArrayType(T.LongType())),
    T.StructField("collapsed", T.StringType()),
])


def least_length(period: int) -> int:
    """Words a stretch of this period needs to count as a run."""
    return max(LEAST_WORDS, LEAST_REPEATS * period)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values * np.uint64(0xD6E8FEB86659FD93)


def runs_at_distance(codes: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """``(start, stop, period)`` of every stretch that equals itself shifted by ``period``."""
    same = np.flatnonzero(codes[:-period] == codes[period:])
    if len(same) == 0:
        return []
    breaks = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
    stop = last + 1 + period
    long = stop - first >= least_length(period)
    return [(a, b, period) for a, b in zip(first[long].tolist(), stop[long].tolist())]


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hash lowest in some window of ``width`` (a power of two) positions, leftmost if tied."""
    best, step = np.arange(len(hashes)), 1
    while step < width:
        left, right = best[:-step], best[step:]
        best = np.where(hashes[left] <= hashes[right], left, right)
        step *= 2
    return best[np.append(True, best[1:] != best[:-1])] if len(best) else best


def equal_words(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree going from ``a`` and from ``b`` (after ``a``) in direction ``step``."""
    count, size = 0, 64
    while True:
        room = min(size, len(codes) - b if step > 0 else a + 1)
        if room <= 0:
            return count
        x = codes[a:a + room] if step > 0 else codes[a - room + 1:a + 1][::-1]
        y = codes[b:b + room] if step > 0 else codes[b - room + 1:b + 1][::-1]
        differ = np.flatnonzero(x != y)
        if len(differ):
            return count + int(differ[0])
        count, a, b, size = count + room, a + step * room, b + step * room, size * 4


def find_runs(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Rows ``start, stop, period`` of all runs in ``codes``, by start, then period.

    ``text_of`` numbers the text that each position belongs to; the last
    position of a text holds a code found nowhere else.
    """
    found = [r for period in range(1, min(FIRST_WIDTH, len(codes))) for r in runs_at_distance(codes, period)]
    at, hashes, width = np.arange(len(codes)), mixed(codes.astype(np.uint64)), 1
    while True:
        if width >= FIRST_WIDTH:
            sizes = np.bincount(text_of[at]) if len(at) else at
            enough = sizes[text_of[at]] > LEAST_REPEATS * width
            at, hashes = at[enough], hashes[enough[:len(hashes)]]
        if len(hashes) <= width:
            break
        hashes = mixed(hashes[:-width] ^ (hashes[width:] >> np.uint64(7)) * np.uint64(0xFF51AFD7ED558CCD))
        if width >= FIRST_WIDTH:  # hashes cover 2 * width words, at least one whole period
            picks = minimizers(hashes, width)
            picks = picks[np.argsort(hashes[picks], kind="stable")]
            apart = np.diff(picks)
            seeds = picks[:-1][(hashes[picks[1:]] == hashes[picks[:-1]]) & (apart >= width) & (apart < 2 * width)]
            apart = apart[(hashes[picks[1:]] == hashes[picks[:-1]]) & (apart >= width) & (apart < 2 * width)]
            order, reach = np.argsort(seeds), {}
            for a, period in zip(at[seeds[order]].tolist(), apart[order].tolist()):
                if a < reach.get(period, 0):
                    continue
                start = a - equal_words(codes, a - 1, a - 1 + period, -1)
                reach[period] = a + equal_words(codes, a, a + period, 1)
                if reach[period] + period - start >= least_length(period):
                    found.append((start, reach[period] + period, period))
        width *= 2
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    # A multiple of a run's period covers the same words.
    repeated = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.append(True, ~repeated)] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list[str]) -> pd.DataFrame:
    """The columns of ``FOUND`` for each text."""
    words = [WORD.findall(t) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for text in words for w in text]
    codes = np.zeros(len(flat) + len(texts), np.int64)
    text_of = np.repeat(np.arange(len(texts)), counts + 1)
    ends = np.cumsum(counts + 1) - 1
    is_word = np.ones(len(codes), bool)
    is_word[ends] = False
    numbered, seen = pd.factorize(np.array(flat, dtype=object)) if flat else (np.zeros(0, np.int64), [])
    codes[is_word] = numbered
    codes[ends] = len(seen) + np.arange(len(texts))
    runs = find_runs(codes, text_of)

    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(change, runs[:, 1], 1)
    kept = np.cumsum(change[:-1]) == 0
    begins = ends - counts
    owner = text_of[runs[:, 0]]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    of_text = [runs[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return pd.DataFrame({
        "n_words": counts,
        "start": [r[:, 0] - begin for r, begin in zip(of_text, begins)],
        "length": [r[:, 1] - r[:, 0] for r in of_text],
        "period": [r[:, 2] for r in of_text],
        "collapsed": [" ".join(np.array(w, dtype=object)[kept[a:a + len(w)]] if len(r) else w)
                      for w, a, r in zip(words, begins, of_text)],
    })


def periodic(text: Column) -> Column:
    """Struct of ``FOUND`` for a text column; a NULL text has no words."""

    @F.pandas_udf(FOUND)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [search(texts[s]) for s in tables.slices([len(t) for t in texts], CHARS_PER_SLICE)]
            yield pd.concat(parts, ignore_index=True) if parts else search([])

    return searched.asNondeterministic()(text)


def find(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period``, by
    start, then period.  ``collapsed`` is the text with only the first period of
    every run left, its words joined by single spaces.  Repeated rows and NULL
    ids are searched like any other and other columns are ignored; empty and
    NULL texts have no runs and an empty ``collapsed``.
    """
    found = docs.select("doc_id", periodic(F.col("text")).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select("doc_id", "found.n_words", runs.alias("runs"), "found.collapsed")
