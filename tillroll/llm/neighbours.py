"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree splits space again and again at the median along the line between two
random sample vectors.  The trees are small and fitted on a bounded sample; all
vectors are then filed under their leaf of every tree.  A query walks all trees
at once through one priority queue, always continuing where it is least far on
the wrong side of a split, and stops after a number of leaves.  That number is
set on the sample: the fewest leaves that find the wanted share of the true
neighbours.  Vectors in the visited leaves are compared exactly.

Inner products favour long vectors, which distances do not.  The trees
therefore see every vector with one more component that brings all of them to
the same length; queries have 0 there, so nearness and inner product agree.

A query's 2k-th best score within the sample lies below its k-th best overall.
The leaves a query visits first report their k best, so that every query gets
k rows; the many later ones only report vectors that reach that score.

Leaves are searched in blocks of bounded size on both sides, so one very common
vector, or a leaf many queries visit, is spread over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import tables
from tillroll.session import materialize

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Settings:
    """Size and effort of the index.

    ``sample`` bounds the vectors the trees are fitted on, ``leaf`` is the
    intended number of vectors in a leaf, ``recall`` the share of true
    neighbours to find, and ``block`` the most vectors or queries of a leaf
    that one task compares.
    """

    trees: int = 4
    sample: int = 20_000
    leaf: int = 2_000
    recall: float = 0.95
    block: int = 8_000


class Forest:
    """Complete binary trees in heap order: node n splits into 2n + 1 and 2n + 2."""

    def __init__(self, vectors: np.ndarray, trees: int, depth: int, length: float):
        pick = np.random.default_rng(7)
        self.depth, self.length = depth, length
        vectors = self.lifted(vectors)
        self.lines = np.zeros((trees, (1 << depth) - 1, vectors.shape[1]))
        self.middles = np.zeros(self.lines.shape[:2])
        for tree in range(trees):
            members = {0: np.arange(len(vectors))}
            for node in range((1 << depth) - 1):
                own = members.pop(node)
                ends = vectors[pick.choice(own, 2)] if len(own) else np.zeros((2, vectors.shape[1]))
                line = ends[0] - ends[1]
                if not line.any():
                    line = pick.normal(size=len(line))
                line /= np.linalg.norm(line)
                along = vectors[own] @ line
                middle = np.median(along) if len(own) else 0.0
                self.lines[tree, node], self.middles[tree, node] = line, middle
                members[2 * node + 1], members[2 * node + 2] = own[along <= middle], own[along > middle]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, missing])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        vectors, out = self.lifted(vectors), []
        for lines, middles in zip(self.lines, self.middles):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, lines[node]) > middles[node])
            out.append(node - (1 << self.depth) + 1)
        return np.column_stack(out)

    def search(self, queries: np.ndarray, visits: int) -> np.ndarray:
        """Tree and leaf numbers (tree * leaves + leaf) each query visits, best first."""
        inner, out = (1 << self.depth) - 1, np.zeros((len(queries), visits), np.int64)
        for start in range(0, len(queries), 256):
            part = np.column_stack([queries[start:start + 256], np.zeros(len(queries[start:start + 256]))])
            sides = np.einsum("ij,tnj->itn", part, self.lines, optimize=True) - self.middles
            for i, side in enumerate(sides.tolist()):
                queue, found = [(0.0, tree, 0) for tree in range(len(side))], 0
                while found < visits:
                    wrong, tree, node = heapq.heappop(queue)
                    while node < inner:
                        at = side[tree][node]
                        near, far = (2, 1) if at > 0 else (1, 2)
                        heapq.heappush(queue, (max(wrong, abs(at)), tree, 2 * node + far))
                        node = 2 * node + near
                    out[start + i, found] = tree * (inner + 1) + node - inner
                    found += 1
        return out


def visits_needed(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int:
    """Fewest leaves per query that find ``recall`` of the true neighbours within the sample."""
    every = forest.lines.shape[0] << forest.depth
    queries = sample[:: max(1, len(sample) // 200)]
    order = forest.search(queries, every)
    own = forest.leaves(sample) + (np.arange(forest.lines.shape[0]) << forest.depth)
    k = min(k + 1, len(sample))
    found_after = []
    for query, leaves in zip(queries, order):
        position = np.empty(every, np.int64)
        position[leaves] = np.arange(every)
        nearest = np.argpartition(-(sample @ query), k - 1)[:k]
        found_after.extend(position[own[nearest]].min(axis=1) + 1)
    return int(np.quantile(found_after, recall, method="higher"))


def usable(vector: Column, dimension: int) -> Column:
    """Right dimension, no missing or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dimension) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0),
                      F.lit(False))


def least_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query within a sample of the vectors, without its own id."""
    if len(ids) <= k:
        return np.full(len(queries), -np.inf)
    out = []
    for start in range(0, len(queries), 256):
        scores = queries[start:start + 256] @ sample.T
        scores[query_ids[start:start + 256, None] == ids] = -np.inf
        out.append(-np.partition(-scores, k - 1, axis=1)[:, k - 1])
    return np.concatenate([np.zeros(0), *out])


def best(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query, by exact inner product, ties to smaller ids.

    Vectors that score below the query's ``least`` are left out.
    """
    parts = []
    for start in range(0, len(queries), 512):
        own = queries[start:start + 512]
        rough = own @ vectors.T
        rough[query_ids[start:start + 512, None] == ids] = -np.inf
        limit = np.maximum(least[start:start + 512], -np.finfo(float).max)
        if len(ids) > k:
            limit = np.maximum(limit, -np.partition(-rough, k - 1, axis=1)[:, k - 1])
        limit = np.maximum(limit - 1e-9 * np.minimum(1 + np.abs(limit), 1e290), -np.finfo(float).max)  # rounding must not decide ties
        q, v = np.nonzero(rough >= limit[:, None])
        score = np.einsum("ij,ij->i", own[q], vectors[v])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, np.arange(len(own)))
        top = np.arange(len(q)) - first[q] < k
        parts.append(pd.DataFrame({"query_id": query_ids[start + q[top]], "vec_id": ids[v[top]], "score": score[top]}))
    return pd.concat(parts, ignore_index=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, settings: Settings = Settings()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k nearest found.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own
    id.  Vectors (and queries) that are NULL, zero, of another dimension than
    most, or hold NULL or non-finite components take no part, nor do rows
    without an id; repeated ids count once.
    """
    spark = vectors.sparkSession
    as_rows = lambda df: df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and embedding is not null")
    vectors, queries = as_rows(vectors), as_rows(queries)
    dimension = vectors.agg(F.mode(F.size("embedding"))).first()[0] or 0
    vectors, queries = (df.where(usable(F.col("embedding"), dimension)) for df in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    count, square = vectors.agg(F.count("*"), F.max(squares)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, settings.sample / count)
    drawn = vectors.where(F.xxhash64("vec_id") / 2.0 ** 64 + 0.5 <= share).limit(settings.sample).toArrow().to_pandas()
    drawn = drawn.drop_duplicates("vec_id")
    sample = np.array(drawn["embedding"].tolist(), np.float64).reshape(-1, dimension)
    depth = int(np.clip(np.ceil(np.log2(max(1, count / settings.leaf))), 0, np.log2(max(1, len(sample) / 16))))
    forest = Forest(sample, settings.trees, depth, float(np.sqrt(square)))
    visits = visits_needed(forest, sample, k, settings.recall) if len(sample) else settings.trees << depth
    # Both grow with the sample, not with the vectors.
    shared = spark.sparkContext.broadcast(forest)
    sampled = spark.sparkContext.broadcast((drawn["vec_id"].to_numpy(np.int64), sample))
    leaves_per_tree = 1 << depth

    def file(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            own = np.array(batch.tolist(), np.float64).reshape(-1, dimension)
            yield pd.Series((shared.value.leaves(own) + leaves_per_tree * np.arange(settings.trees)).tolist(), dtype=object)

    def visit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            own = np.array(batch.tolist(), np.float64).reshape(-1, dimension)
            yield pd.Series(shared.value.search(own, visits).tolist(), dtype=object)

    @F.pandas_udf("double")
    def least(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ids, batch in batches:
            own = np.array(batch.tolist(), np.float64).reshape(-1, dimension)
            yield pd.Series(least_scores(ids.to_numpy(np.int64), own, *sampled.value, 2 * k))

    leaf_udf = lambda f: F.pandas_udf(f, "array<long>").asNondeterministic()("embedding")
    filed = vectors.select("vec_id", "embedding", F.explode(leaf_udf(file)).alias("leaf"))
    limits = least.asNondeterministic()("vec_id", "embedding").alias("least")
    visiting = queries.select("vec_id", "embedding", limits, leaf_udf(visit).alias("leaves")).select(
        "vec_id", "embedding", "least", F.posexplode("leaves").alias("visit", "leaf")).withColumn(
        "least", F.when(F.col("visit") < 2 * settings.trees, float("-inf")).otherwise(F.col("least"))).drop("visit")
    blocks = [materialize(df.groupBy("leaf").agg(F.ceil(F.count("*") / settings.block).alias(name)))
              for df, name in ((filed, "vector_blocks"), (visiting, "query_blocks"))]
    plan = F.broadcast(blocks[0].join(blocks[1], "leaf"))  # one row per leaf

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(plan, "leaf").select(
            "leaf", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), *[c for c in df.columns if c != "leaf"])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best(left["vec_id"].to_numpy(), np.stack(left["embedding"]), left["least"].to_numpy(),
                    right["vec_id"].to_numpy(), np.stack(right["embedding"]), k)

    key = ["leaf", "vector_blocks", "query_blocks"]
    found = dealt(visiting, "query_blocks", "vector_blocks").groupBy(key).cogroup(
        dealt(filed, "vector_blocks", "query_blocks").groupBy(key)).applyInPandas(compare, FOUND)
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th vector."""
    vectors = tables.read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
