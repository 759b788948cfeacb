"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut a batch into consecutive slices of about ``limit`` in total size.

    A single item above the limit gets a slice of its own, so whole texts are
    always processed while the working memory stays bounded by the limit or
    by the longest text.
    """
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def sum_by_row(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; run i has ``lengths[i]`` items (0 allowed)."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def small_side(ids: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Distinct rows of one long column, ready to be joined to texts.

    They are counted first: up to ``broadcast_rows`` of them (16 MB) go to
    every task, so texts stay in place; more are matched by a shuffled join.
    """
    ids = ids.distinct()
    return F.broadcast(ids) if ids.limit(broadcast_rows + 1).count() <= broadcast_rows else ids


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (one long column ``doc_id``)."""
    return docs.join(small_side(ids), "doc_id", "left_semi")
