"""Pack tokenised documents into as few fixed-length training sequences as possible.

How many documents have each length is all the packing problem depends on, so
it is solved on that histogram (at most one count per token length) and the
solution is then dealt out to the documents with ordinary joins:

1. A configuration is a set of lengths that fits one sequence.  The linear
   program "cover every length's count with as few configurations as possible"
   is solved by multiplicative weights: lengths that are still poorly covered
   weigh more, and a knapsack dynamic program finds the configuration of
   largest weight.
2. The fractional solution is rounded down and the lengths left over are packed
   best-fit, longest first.
3. Documents of equal length are interchangeable.  They are numbered within
   their length over small hash buckets, so a length shared by a third of all
   documents is numbered by many tasks, and each number names its place.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import tables
from tillroll.llm.byte_bpe import PATTERN, Codec
from tillroll.session import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024
BUCKETS = 1024
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@functools.lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary stored as tokenizer JSON.

    The JSON writes each byte as a printable character: printable Latin-1
    bytes as themselves, the others as the code points from 256 on.
    """
    stored = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("stored", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> tuple[Codec, dict[str, int]]:
    """Slower encoder for the same vocabulary, and its special tokens."""
    known = encoding(vocabulary)
    special = {t: known.encode_single_token(t) for t in known.special_tokens_set}
    tokens = ((known.decode_single_token_bytes(i), i) for i in range(known.n_vocab) if i not in special.values())
    return Codec(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in tokens)), special


def token_ids(text: str, vocabulary: bytes) -> list[int]:
    """Ids of any text.

    The split pattern of the fast encoder gives up on white space of about a
    million characters; such texts take the slower one.
    """
    try:
        return encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        slower, special = codec(vocabulary)
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
        ids = [np.frombuffer(packed, "<u4") for packed in slower.encode(parts[::2])]
        between = [np.array([special[t]]) for t in parts[1::2]] + [np.zeros(0, np.int64)]
        return np.concatenate([x for both in zip(ids, between) for x in both]).tolist()


def cut(text: Column, vocabulary, sequence_length: int) -> Column:
    """Tokenise a text column and cut it into pieces of at most ``sequence_length`` tokens.

    Only texts above that length are cut; their first piece takes the remainder,
    so all later ones fill a sequence.  A NULL text is an empty one.
    """

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([one(token_ids(text, vocabulary.value)) for text in batch.fillna("")])

    def one(ids: list[int]) -> list[dict]:
        packed = np.array([*ids, END_OF_DOCUMENT], "<u4")
        first = len(packed) % sequence_length or sequence_length
        edges = [0, *range(min(first, len(packed)), len(packed) + 1, sequence_length)]
        return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(packed[a:b].tobytes())}
                for i, (a, b) in enumerate(zip(edges, edges[1:]))]

    return pieces.asNondeterministic()(text)


def heaviest_configuration(weights: np.ndarray) -> np.ndarray:
    """Knapsack dynamic program: lengths (with repeats) of largest total weight that fit one sequence.

    ``weights[n]`` is the weight of an item of length n; the capacity is ``len(weights) - 1``.
    """
    capacity = len(weights) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = weights[1:room + 1] + best[room - 1::-1] if room > 1 else weights[1:2] + best[:1]
        at = int(value.argmax())
        best[room], choice[room] = value[at], at + 1
    items, room = [], capacity
    while room > 0:
        if weights[choice[room]] > 0:
            items.append(choice[room])
        room -= choice[room]
    return np.bincount(items, minlength=capacity + 1)


def fractional_solution(counts: np.ndarray, rounds: int = 600, rate: float = 0.1) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, by multiplicative weights.

    A length's weight starts near its size, the price it has when sequences
    can be filled, slightly more for long ones so that short, flexible lengths
    are not spent early.  It shrinks by ``exp(-rate * coverage)`` as
    configurations cover it.  Each round uses the configuration of largest
    weight for an equal part of the sequences needed.
    """
    sizes, have = np.arange(len(counts)), counts > 0
    needed = float((counts * sizes).sum()) / (len(counts) - 1)
    rounds = int(np.clip(needed / 4, 1, rounds))
    start = sizes * (1 + 0.05 * sizes / (len(counts) - 1))
    coverage, used = np.zeros(len(counts)), {}
    for _ in range(rounds if needed else 0):
        configuration = heaviest_configuration(np.where(have, start * np.exp(-rate * coverage), 0))
        coverage += needed / rounds * configuration / np.maximum(counts, 1)
        key = configuration.tobytes()
        used[key] = used.get(key, 0) + needed / rounds
    return [(np.frombuffer(key, np.int64), times) for key, times in used.items()]


def best_fit(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Pack lengths, longest first, each into the fullest open sequence that still has room.

    Sequences with the same content are handled together, so the work follows
    the number of different lengths.
    """
    capacity = len(counts) - 1
    by_room: dict[int, list[list]] = {}
    rooms = np.zeros(capacity + 1, np.int64)

    def put(content: tuple[int, ...], times: int) -> None:
        room = capacity - sum(content)
        by_room.setdefault(room, []).append([content, times])
        rooms[room] += times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                content, times = by_room[room].pop()
                rooms[room] -= times
                take = min(times, left)
                if times > take:
                    put(content, times - take)
                put((*content, length), take)
            else:
                each = min(left, capacity // length)
                take = left // each
                put((length,) * each, take)
                take *= each
            left -= take
    return [(np.bincount(content, minlength=capacity + 1), times)
            for group in by_room.values() for content, times in group]


def solve(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Configurations with whole repetitions that hold every length exactly ``counts`` times."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    left, chosen = counts.astype(np.int64).copy(), []
    solution = [(c, x) for c, x in fractional_solution(counts) if (c * sizes).sum() == capacity]
    for configuration, times in sorted(solution, key=lambda s: -(s[0] * sizes * sizes).sum()):
        part = configuration > 0
        whole = min(int(times + 1e-6), int((left[part] // configuration[part]).min()))
        if whole:
            left -= whole * configuration
            chosen.append((configuration, whole))
    return chosen + best_fit(left)


def places(solution: list[tuple[np.ndarray, int]]) -> tuple[list[tuple[int, ...]], int]:
    """Where the documents of each length go, as runs of their numbers, and how many sequences there are.

    A run ``(length, first, last, each, sequence, offset)`` puts numbers first
    to last of that length, ``each`` per sequence, from ``sequence`` on.
    """
    runs, sequence, numbered = [], 0, {}
    for configuration, times in solution:
        offset = 0
        for length in np.flatnonzero(configuration).tolist():
            each, first = int(configuration[length]), numbered.get(length, 0)
            numbered[length] = first + each * times
            runs.append((length, first, numbered[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += times
    return runs, sequence


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each length.

    ``row_id`` deals the rows of a length into buckets; each bucket is numbered
    by itself and shifted by the sizes of the buckets before it.
    """
    rows = pieces.withColumn("bucket", F.col("row_id") % BUCKETS)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "bucket").orderBy("row_id")
    numbered = rows.withColumn("number", F.row_number().over(within) - 1)
    return numbered.join(shifts, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("shift")).drop(
        "bucket", "shift")


def pack(docs: DataFrame, vocabulary_path: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut and pack every row of ``docs``.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence.  NULL and empty texts are one end-of-document
    token; repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    cut_docs = docs.select("doc_id", cut(F.col("text"), vocabulary, sequence_length).alias("pieces"))
    pieces = materialize(cut_docs.select("doc_id", F.inline("pieces"))).withColumn(
        "row_id", F.monotonically_increasing_id())
    partial = pieces.where(F.col("length") < sequence_length)
    counts = np.zeros(sequence_length + 1, np.int64)
    for length, count in partial.groupBy("length").count().collect():  # one row per token length
        counts[length] = count
    runs, sequences = places(solve(counts))
    runs = spark.createDataFrame(runs, "length long, first long, last long, each long, sequence long, place long")
    number = F.col("number")
    placed = number_within_length(partial).join(F.broadcast(runs), "length").where(
        number.between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor((number - F.col("first")) / F.col("each"))).alias("sequence_id"),
        (F.col("place") + (number - F.col("first")) % F.col("each") * F.col("length")).alias("offset"))
    full = pieces.where(F.col("length") == sequence_length).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.lit(sequences) + F.col("row_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)


def packed_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens.

    ``vocabulary_path`` defaults to the 50k vocabulary in the folder TOKENIZER_DIR names.
    """
    return pack(tables.read(spark, folder, "documents"),
                vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
