"""Byte-level BPE encoding and decoding with numpy matrices.

A batch's distinct pieces (matches of the split pattern) are put into padded
matrices by length.  In each round every row merges its leftmost pair of
lowest rank: a hash table gives the token a pair forms, the merged token
replaces the pair and the rest of the row moves up.  Rows without a mergeable
pair leave the matrix.  Token ids are kept packed as little-endian unsigned
32-bit integers, the usual layout of token files.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import tables, words

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHARS_PER_SLICE = 1_000_000
LONGEST_ROW = 1024  # bytes; longer pieces are merged one by one with a heap
NONE = np.int64(1) << 40


class PairTable:
    """Open-addressing hash table from a pair of token ids to the token it forms."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(max(1, len(left)) * 4))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NONE, np.int64)
        keys = (left.astype(np.int64) << 32) | right
        at, waiting, self.probes = self.slot(keys), np.arange(len(keys)), 0
        while len(waiting):
            self.probes += 1
            free = waiting[self.keys[at[waiting]] == -1]
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[at[placed]], self.values[at[placed]] = keys[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            at[waiting] = (at[waiting] + 1) & self.mask

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.MIX) >> self.shift).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, ``NONE`` where the pair forms none (or a side is padding)."""
        keys = (left.astype(np.int64) << 32) | right
        at, out = self.slot(keys), np.full(len(keys), NONE, np.int64)
        looking = np.flatnonzero((left >= 0) & (right >= 0))
        for _ in range(self.probes):
            if not len(looking):
                break
            found = self.keys[at[looking]]
            hit = found == keys[looking]
            out[looking[hit]] = self.values[at[looking[hit]]]
            looking = looking[~hit & (found != -1)]
            at[looking] = (at[looking] + 1) & self.mask
        return out


class Codec:
    """Encoder and decoder for one rank file; a token's id is its rank."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        halves = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        left, right, merged = np.array(halves, np.int64).reshape(-1, 3).T
        self.pairs = PairTable(left, right, merged)
        self.split = regex.compile(PATTERN)

    def merge_rows(self, data: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge pieces of similar length in one padded matrix.

        ``data`` holds the bytes of all pieces, ``sizes`` their lengths.  Rows
        are given out as they finish: row numbers, ids per row, and the ids.
        """
        width = int(sizes.max())
        ids = np.full((len(sizes), width + 1), -1, np.int64)
        ids[:, :width][np.arange(width) < sizes[:, None]] = self.byte_ids[data]
        ranks = self.pairs.get(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(sizes), width)
        rows, sizes = np.arange(len(sizes)), sizes.copy()
        while len(rows):
            at = ranks.argmin(axis=1)  # the first of equal minima is the leftmost
            merged = ranks[np.arange(len(rows)), at]
            done = merged == NONE
            if done.any():
                yield rows[done], sizes[done], ids[done][np.arange(ids.shape[1]) < sizes[done, None]]
                going = ~done
                rows, sizes, at, merged = rows[going], sizes[going], at[going], merged[going]
                if not len(rows):
                    break
                width = int(sizes.max())
                ids, ranks = ids[going, :width + 1], ranks[going, :width]
            here, columns = np.arange(len(rows)), np.arange(ranks.shape[1])
            moved = columns + (columns > at[:, None])
            new = np.full_like(ids, -1)
            new[:, :-1] = np.take_along_axis(ids, moved, axis=1)
            new[here, at] = merged
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE), moved, axis=1)
            ids, sizes = new, sizes - 1
            ranks[here, at] = self.pairs.get(merged, ids[here, at + 1])
            inner = at > 0
            ranks[here[inner], at[inner] - 1] = self.pairs.get(ids[here[inner], at[inner] - 1], merged[inner])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one very long piece: the same merges in the same order, with a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pairs.get(ids[:-1], ids[1:])
        ids, n = ids.tolist(), len(ids)
        heap = [(int(first[i]), i, ids[i], ids[i + 1]) for i in np.flatnonzero(first != NONE).tolist()]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged_of = {}

        def push(i: int, j: int) -> None:
            if i >= 0 and j < n:
                pair = ids[i], ids[j]
                if pair not in merged_of:
                    merged_of[pair] = int(self.pairs.get(np.array(pair[:1]), np.array(pair[1:]))[0])
                if merged_of[pair] != NONE:
                    heapq.heappush(heap, (merged_of[pair], i, *pair))

        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            push(before[i], i)
            push(i, after[i])
        return np.array([x for x in ids if x >= 0], np.int64)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, with each piece's start among them and its number of ids.

        A piece that is a token itself is that token.
        """
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts, sizes, found, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0

        def put(rows: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
            nonlocal total
            sizes[rows], starts[rows] = counts, total + np.cumsum(counts) - counts
            found.append(ids)
            total += len(ids)

        known = np.flatnonzero(whole >= 0)
        put(known, np.ones(len(known), np.int64), whole[known])
        for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)):
            ids = self.merge_long(pieces[i])
            put(np.array([i]), np.array([len(ids)]), ids)
        bucket = np.where(lengths <= 32, (lengths + 3) // 4, 8 * np.ceil(np.log2(np.maximum(lengths, 1))))
        rest = np.flatnonzero((whole < 0) & (lengths <= LONGEST_ROW))
        rest = rest[np.argsort(bucket[rest], kind="stable")]
        for same in np.split(rest, np.flatnonzero(np.diff(bucket[rest])) + 1):
            step = max(1, 250_000 // int(lengths[same].max(initial=1)))
            for members in np.split(same, range(step, len(same), step)):
                if len(members):
                    data = np.frombuffer(b"".join([pieces[i] for i in members.tolist()]), np.uint8)
                    for rows, counts, ids in self.merge_rows(data, lengths[members]):
                        put(members[rows], counts, ids)
        return np.concatenate(found), starts, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.split.findall(t) for t in texts]
        flat = [piece for pieces in split for piece in pieces]
        if not flat:
            return [b""] * len(texts)
        codes, distinct = pd.factorize(np.array(flat, dtype=object))
        ids, starts, sizes = self.encode_pieces([p.encode() for p in distinct])
        ids = gather(ids.astype("<u4"), starts, sizes, codes)
        ends = 4 * np.cumsum(tables.sum_by_row(sizes[codes], np.array([len(p) for p in split], np.int64)))
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        data = gather(self.token_bytes, self.token_starts, self.token_sizes, ids).tobytes()
        ends = np.cumsum(tables.sum_by_row(self.token_sizes[ids], np.array([len(p) // 4 for p in packed], np.int64)))
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[p] : starts[p] + sizes[p]]`` for each p in ``picks``."""
    lengths = sizes[picks]
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts[picks] - ends + lengths, lengths)]


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec per worker process and rank file."""
    return Codec(rank_file)


def load_ranks(spark: SparkSession, path: str):
    """Broadcast the rank file (a vocabulary: under one megabyte, whatever the size of the corpus)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks) -> Column:
    """Packed token ids of a text column; a NULL text is encoded as an empty one."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks.value)
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([ids for s in tables.slices([len(t) for t in texts], CHARS_PER_SLICE)
                             for ids in own.encode(texts[s])], dtype=object)

    return encoded.asNondeterministic()(text)


def decode(ids: Column, ranks) -> Column:
    """The UTF-8 bytes that packed token ids stand for; NULL ids stand for none."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks.value)
        for batch in batches:
            packed = [x or b"" for x in batch]
            yield pd.Series([data for s in tables.slices([len(x) for x in packed], CHARS_PER_SLICE)
                             for data in own.decode(packed[s])], dtype=object)

    return decoded.asNondeterministic()(ids)


def tokenize(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and packed ``ids`` for every row of ``docs``."""
    return docs.select("doc_id", encode(F.col("text"), load_ranks(docs.sparkSession, rank_path)).alias("ids"))


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, packed ``ids`` and ``decoded`` (the bytes these stand for) for every row of ``docs``.

    The same worker encodes and decodes a bounded slice of the texts at a time,
    so that it never holds the ids and bytes of a whole batch.
    """
    ranks = load_ranks(docs.sparkSession, rank_path)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for batch in batches:
            done = 0
            for texts in words.slices(batch.column("text"), CHARS_PER_SLICE):
                ids = own.encode(pc.fill_null(texts, "").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(ids, pa.binary()),
                     pa.array(own.decode(ids), pa.binary())], ["doc_id", "ids", "decoded"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to.

    ``rank_path`` defaults to the 50k vocabulary in the folder TOKENIZER_DIR names.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(tables.read(spark, folder, "documents"), rank_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
