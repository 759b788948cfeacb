"""Shards have exact sizes, hold every row once, and every arrangement is equally likely."""

import random
from collections import Counter
from math import comb

from tillroll.llm import sharding


def test_matrix_sums():
    rows = [0, 1, 7, 1000, 12, 0, 3_000_000_000]
    matrix = sharding.communication_matrix(rows, 7, seed=3)
    assert [sum(m) for m in matrix] == rows
    shards = [sum(m[j] for m in matrix) for j in range(7)]
    assert max(shards) - min(shards) <= 1 and all(n >= 0 for m in matrix for n in m)


def test_hypergeometric_frequencies():
    pick, draws = random.Random(1), 40_000
    seen = Counter(sharding.hypergeometric(pick, 6, 9, 5) for _ in range(draws))
    for k in range(6):
        assert abs(seen[k] / draws - comb(6, k) * comb(9, 5 - k) / comb(15, 5)) < 0.01
    assert {sharding.hypergeometric(pick, 3, 0, 2), sharding.hypergeometric(pick, 0, 3, 2)} == {2, 0}


def test_every_row_once_in_gapless_slots(spark):
    # Repeated rows, NULLs and columns named like the new ones.
    rows = spark.range(0, 1003, 1, 5).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'same text' AS text", "id AS slot", "id AS id", "'x' AS row")
    out = sharding.shuffle_into_shards(rows, 4, rows_per_block=50).collect()
    assert sorted(r.id for r in out) == list(range(1003))
    for shard, size in enumerate([251, 251, 251, 250]):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    assert out[0].__fields__ == ["doc_id", "text", "id", "row", "shard", "slot"]


def test_rows_of_a_partition_spread_evenly(spark):
    rows = spark.range(0, 60, 1, 3)
    together = Counter()
    for seed in range(40):
        out = {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, 2, seed).collect()}
        together["neighbours share a shard"] += sum(out[i][0] == out[i + 1][0] for i in range(59))
        together["first half"] += sum(out[i][1] < 15 for i in range(20))
    assert abs(together["neighbours share a shard"] / (40 * 59) - 29 / 59) < 0.05
    assert abs(together["first half"] / (40 * 20) - 0.5) < 0.08


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert sharding.shuffle_into_shards(spark.range(0), 8).count() == 0
    assert sorted(r.shard for r in sharding.shuffle_into_shards(spark.range(3), 8).collect()) == [0, 1, 2]
