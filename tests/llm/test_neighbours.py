"""Found neighbours are scored exactly, ordered, and nearly all true ones."""

import numpy as np
import pytest

from tillroll.llm import neighbours

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0] * 3),
       (9020, [float("inf")] * 16), (None, [1.0] * 16)]


def direct(vectors, query_id, k):
    scores = [(-float(np.dot(vectors[query_id], v)), i) for i, v in vectors.items() if i != query_id]
    return [i for _, i in sorted((round(s, 12), i) for s, i in scores)[:k]]


def data(count, seed=2):
    pick = np.random.default_rng(seed)
    vectors = pick.normal(size=(count, 16)) * pick.uniform(0.5, 2, (count, 1))
    vectors[count // 2:count // 2 + count // 3] = vectors[0]  # a third of all rows are one vector
    return dict(enumerate(vectors.astype(np.float32).astype(float)))


@pytest.mark.parametrize("settings", [neighbours.Settings(leaf=100), neighbours.Settings(leaf=100, block=90, sample=500)])
def test_recall_and_order(spark, settings):
    vectors = data(1500)
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    df = spark.createDataFrame(rows + [(*r, "x") for r in ODD] + rows[:3], "vec_id long, embedding array<float>, score string")
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10, settings).toPandas()
    queries = [i for i in vectors if i % 20 == 0]
    assert sorted(found["query_id"].unique()) == queries
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], [vectors[query] @ vectors[i] for i in own["vec_id"]], rtol=1e-12)
        keys = list(zip(-own["score"], own["vec_id"]))
        assert keys == sorted(keys)
        hits += len(set(own["vec_id"]) & set(direct(vectors, query, 10)))
    assert hits >= 0.9 * 10 * len(queries)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id = 0")).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r.rank)] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
