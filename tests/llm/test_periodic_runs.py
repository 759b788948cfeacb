"""Every run is found, with its smallest period and full extent, and collapsed to one period."""

import random

import numpy as np
import pytest

from tillroll.llm import periodic_runs


def expected(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs, by trying every period at every start."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for a, n, q in expected(words) for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str]:
    """Random texts of few different words, many of them with repeated passages."""
    pick = random.Random(5)
    made = ["", "   \n ", "a", "a a a a a", "a a a a a a", "x a b a b a b a b a", "\x1c  \x1c "]
    for _ in range(400):
        words = pick.choices("abc" if pick.random() < 0.5 else [str(i) for i in range(50)], k=pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            passage = pick.choices("abcdef", k=pick.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 31, 33, 70]))
            repeats = pick.randint(3, 6) * len(passage) + pick.randint(0, len(passage))
            at = pick.randint(0, len(words))
            words[at:at] = (passage * 7)[:repeats]
        made.append(" ".join(words))
    return made


def test_runs_equal_a_plain_search(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, runs string")
    rows = periodic_runs.find(docs).collect()
    assert len(rows) == len(made)
    for row in rows:
        words = periodic_runs.WORD.findall(made[row.doc_id])
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected(words), made[row.doc_id]
        assert row.collapsed == collapsed(words)


@pytest.mark.parametrize("period", [1, 7, 8, 1000, 4095, 4096])
def test_long_texts(period):
    words = [f"w{i}" for i in range(period)] * 5
    found = periodic_runs.search([" ".join(["start", *words, "stop"]), "other text"])
    if period == 1:
        assert found.length[0].tolist() == []  # five words are too few
    else:
        assert (found.start[0][0], found.length[0][0], found.period[0][0]) == (1, 5 * period, period)
    assert found.collapsed[1] == "other text"


def test_time_follows_length():
    codes = np.append(np.zeros(300_000, np.int64), 1)
    assert periodic_runs.find_runs(codes, np.zeros(len(codes), np.int64)).tolist() == [[0, 300_000, 1]]


def test_nulls_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "a " * 9), (1, "a " * 9)], "doc_id long, text string")
    rows = periodic_runs.find(docs).collect()
    assert sorted((r.n_words, r.collapsed) for r in rows) == [(0, ""), (9, "a"), (9, "a")]
    assert periodic_runs.find(docs.limit(0)).count() == 0
