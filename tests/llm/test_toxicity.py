"""A chain learns made-up categories and holds on unseen text.  All texts are made up for the test."""

import random

import numpy as np
import pytest

from tillroll.llm import toxicity

MILD, HARSH = ["silly", "daft"], ["awful", "vile"]


def made(count, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        words = [f"{pick.choice('abcdefgh')}{pick.choice('mnopqr')}u" for _ in range(pick.randrange(5, 60))]
        mild, harsh = pick.random() < 0.2, pick.random() < 0.2
        words += pick.sample(MILD, 1) * mild + pick.sample(HARSH, 1) * harsh
        pick.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", int(mild), int(harsh), int(mild or harsh)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    df = spark.createDataFrame(made(900, 1), "doc_id long, text string, mild int, harsh int, any_kind int")
    labels = df.drop("text").union(spark.createDataFrame([(5000, None, 1, 1), (None, 1, 1, 1)], df.drop("text").schema))
    return toxicity.train(df, labels, ["mild", "harsh", "any_kind"], sample=800)


def test_held_out_accuracy(spark, chain):
    rows = made(400, 2)
    docs = spark.createDataFrame([(r[0], r[1], "x") for r in rows], "doc_id long, text string, flagged string")
    found = {r.doc_id: r for r in toxicity.classify(docs, chain).collect()}
    assert np.mean([found[r[0]].flagged == bool(r[4]) for r in rows]) > 0.97
    assert np.mean([(found[r[0]].mild >= 0.5) == bool(r[2]) for r in rows]) > 0.97


def test_later_links_use_earlier_ones(chain):
    assert [link.category for link in chain] == ["mild", "harsh", "any_kind"]
    assert [len(link.weights) - len(link.words) for link in chain] == [1, 2, 3]
    assert chain[2].weights[len(chain[2].words)] > 0


def test_odd_rows(spark, chain):
    texts = [None, "", "...", "SILLY!!", "bmu " * 50_000 + "vile", "silly silly"]
    docs = spark.createDataFrame([(None if i == 2 else i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = toxicity.classify(docs, chain).collect()
    assert sorted(r.doc_id for r in found if r.flagged) == [3, 3, 4, 4, 5, 5] and len(found) == 12
    assert toxicity.classify(docs.limit(0), chain).count() == 0


def test_without_labels_nothing_is_flagged(spark):
    docs = spark.createDataFrame([(1, "vile")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, any_kind int")
    assert not toxicity.classify(docs, toxicity.train(docs, labels, ["any_kind"])).first().flagged
