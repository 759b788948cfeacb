"""Packed sequences hold every token once, without gaps, in few sequences."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def texts():
    pick = random.Random(5)
    words = ["the", "ánd", "of", "token", "wörld", "x1", "<|endoftext|>", "...", "\n\n", "中文"]
    made = [" ".join(pick.choice(words) for _ in range(pick.choice([3, 50, 200, 900]))) for _ in range(300)]
    return [None, "", "long " * 6000, "a b" * 512, *made, *made[:100]]


def test_pieces_and_places(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id long, text string, length int")
    found = packing.pack(docs.repartition(5), PATH).collect()
    tokenizer, expected = Tokenizer.from_file(PATH), {}
    for i, text in enumerate(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[i, piece] = (a, b - a, zlib.crc32(ids[a:b].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    assert len(found) == len(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= first_fit([r.length for r in found])


def first_fit(lengths):
    """Sequences that first-fit, longest first, needs."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(1024 - length)
        else:
            rooms[at] -= length
    return len(rooms)


def test_solution_holds_every_length_once():
    pick = np.random.default_rng(3)
    for counts in (np.zeros(65, np.int64), pick.integers(0, 40, 65), pick.integers(0, 2, 65) * 500):
        counts[0] = 0
        solution = packing.solve(counts)
        assert (sum((c * n for c, n in solution), np.zeros(65, np.int64)) == counts).all()
        assert all((c * np.arange(65)).sum() <= 64 for c, _ in solution)
        bins, tokens = sum(n for _, n in solution), (counts * np.arange(65)).sum()
        assert bins <= 1.05 * tokens / 64 + 2


def test_heaviest_configuration_equals_enumeration():
    weights = np.array([0, 1.0, 2.5, 0, 5.5, 5.6, 0, 0])

    def best(room):
        return max([weights[n] + best(room - n) for n in range(1, room + 1) if weights[n]], default=0)

    assert np.isclose((packing.heaviest_configuration(weights) * weights).sum(), best(7))


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_ids_of_very_long_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    with open(path, "rb") as file:
        vocabulary = file.read()
    own = Tokenizer.from_file(path)
    for text in [" " * 2_000_000, "a<|endoftext|>b" + " " * 1_200_000 + "c <|endoftext|>", "\n\t" * 700_000 + "end"]:
        assert packing.token_ids(text, vocabulary) == own.encode(text, add_special_tokens=False).ids
