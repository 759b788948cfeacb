"""Fingerprints follow their definition and groups equal a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tillroll.llm import simhash
from tillroll.llm.components import component_roots


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items):
    """Smallest id reachable over pairs within two bits, comparing all pairs."""
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, x in items.items():
            for b, y in items.items():
                if (x ^ y).bit_count() <= 2 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def texts():
    pick = random.Random(8)
    base = [" ".join(f"w{pick.randrange(50)}" for _ in range(pick.choice([1, 2, 5, 120]))) for _ in range(40)]
    near = [b.replace("w7 ", "W8 ", 1) for b in base for _ in range(2)]
    return [None, "", " \n", "ÄB Äb", "x " * 20_000, *base, *near, *base[:10]]


def test_documents_equal_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, fingerprint string")
    expected = {i: direct_fingerprint(t) for i, t in enumerate(rows)}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == expected
    label = groups(expected)
    assert {r.doc_id: r.component_id for r in found} == label
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def near_values(count):
    pick = np.random.default_rng(1)
    values = pick.integers(0, 1 << 63, count, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (count, 3), dtype=np.uint64)
    return np.unique(np.concatenate([values, values ^ flips[:, 0], values ^ flips[:, 0] ^ flips[:, 1],
                                     values ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))


def test_index_finds_every_near_pair():
    for values in (near_values(300), near_values(1), np.arange(200, dtype=np.uint64)):
        values = values[np.argsort(simhash.gray_rank(values))]
        found = {(int(i), int(j)) for a, b in simhash.near_pairs(values) for i, j in zip(a, b)}
        close = np.bitwise_count(values[:, None] ^ values) <= 2
        assert found == {(i, j) for i, j in np.argwhere(close).tolist() if i < j}


@pytest.mark.parametrize("limit", [3, 20_000])
def test_crowded_parts_give_the_same_groups(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    values = np.concatenate([near_values(40), np.arange(60, dtype=np.uint64)]).view(np.int64).tolist()
    hashed = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    found = hashed.join(simhash.group(hashed), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == groups({i: v % (1 << 64) for i, v in enumerate(values)})


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "p q r s"), (None, "p q r s"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one(docs).collect()), key=str) == sorted(
        [(1, "a b c d"), (None, "p q r s"), (2, None)], key=str)
    assert simhash.near_duplicates(docs).count() == 6
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_long_chains_reach_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
