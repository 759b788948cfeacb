"""Suffix-array repetition measures against direct counting."""

import random
import re

import numpy as np

from tillroll.llm import repetition


def longest_elsewhere(codes):
    n, out = len(codes), [0] * len(codes)
    for i in range(n):
        for j in range(n):
            length = 0
            while i != j and max(i, j) + length < n and codes[i + length] == codes[j + length]:
                length += 1
            out[i] = max(out[i], length)
    return out


def test_repeat_lengths_equal_direct_comparison():
    pick = random.Random(4)
    for _ in range(150):
        codes = [pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(0, 28))]
        assert repetition.repeat_lengths(np.array(codes, np.int64)).tolist() == longest_elsewhere(codes)


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    lines = [x for x in text.split("\n")]
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def texts():
    pick = random.Random(9)
    made = [" ".join(pick.choice("abcd") for _ in range(pick.randrange(0, 60))) for _ in range(30)]
    lines = ["\n".join(pick.choice(["one # two", "", " ", "é ü x", "three|"]) for _ in range(8)) for _ in range(10)]
    unique = " ".join(f"w{i}" for i in range(300))
    return [None, "", " \n\t", unique, unique + " " + unique, "same " * 3000, "x" * 50_000, *made, *lines]


def test_assessment_equals_direct_counts(spark):
    rows = texts()
    docs = spark.createDataFrame([(i if i else None, t, "m", 1) for i, t in enumerate(rows)],
                                 "doc_id long, text string, m string, kept int")
    got = {r.doc_id or 0: r for r in repetition.assess(docs).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        r = got[i]
        if len(text or "") < 10_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == direct(text or ""), i
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert got[3].kept and not got[4].kept and not got[5].kept and got[4].longest_repeat == 300


def test_filter_keeps_rows_and_columns_unchanged(spark):
    docs = spark.createDataFrame([(i, t, "m", 1) for i, t in enumerate(texts())] * 2,
                                 "doc_id long, text string, m string, row int")
    kept = repetition.keep_accepted(docs)
    assert kept.columns == docs.columns
    accepted = {r.doc_id for r in repetition.assess(docs).where("kept").collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(2 * list(accepted))
    assert repetition.keep_accepted(docs.limit(0)).count() == 0
