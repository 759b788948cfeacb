"""The joined Kneser-Ney estimates equal a direct computation, and they tell prose from debris.

All texts are made up for the tests.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import perplexity
from tillroll.session import materialize

N = perplexity.ORDER


def padded(text):
    return perplexity.START * (N - 1) + text


def direct_model(texts):
    """Probability function of interpolated modified Kneser-Ney, with dictionaries."""
    counts = {N: Counter(s[i:i + N] for s in map(padded, texts) for i in range(len(s) - N + 1))}
    for size in range(N - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    taken, contexts = {}, {}
    for size, c in counts.items():
        n = [sum(v == k for v in c.values()) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        d = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
        d = [min(max(x, 0.1), k - 0.1) for k, x in zip((1, 2, 3), d)]
        taken[size] = lambda v, d=d: d[min(v, 3) - 1]
        contexts[size] = defaultdict(list)
        for g, v in c.items():
            contexts[size][g[:-1]].append(v)

    def p(gram):
        size = len(gram)
        if size == 0:
            return 1 / (len(counts[1]) + 1)
        inside = contexts[size].get(gram[:-1])
        if not inside:
            return p(gram[1:])
        own = counts[size][gram]
        rest = sum(map(taken[size], inside)) / sum(inside)
        return (own - taken[size](own) if own else 0) / sum(inside) + rest * p(gram[1:])

    return p


def direct_perplexity(p, text):
    own = padded(text)
    return 2 ** -np.mean([np.log2(p(own[i:i + N])) for i in range(len(text))])


def prose(pick, words=30):
    return " ".join("".join(pick.choice(["ta", "ri", "mo", "ne", "lu"]) for _ in range(pick.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def trained(spark):
    pick = random.Random(6)
    texts = [prose(pick) + ". Été 東京!" for _ in range(500)]
    trusted = spark.createDataFrame([(t, "en") for t in texts] + [(None, "en"), ("", None)], "text string, lang string")
    return texts, perplexity.train(trusted.repartition(4))


def test_perplexities_equal_direct_computation(spark, monkeypatch):
    pick = random.Random(5)
    texts = [prose(pick, 12) + pick.choice([". Été!", " 東京", " 🙂"]) for _ in range(40)]
    estimates, characters = perplexity.estimate(materialize(
        perplexity.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))))
    rows = estimates.toArrow()
    keyed = spark.createDataFrame(
        list(zip(perplexity.keys_of(rows["ngram"].combine_chunks()).tolist(), rows["p"].to_pylist(), rows["rest"].to_pylist())),
        "key long, p double, rest double")
    p = direct_model(texts)
    asked = texts[:5] + ["tari mone.", "QX #7 ñ", "東", "\n\n", "京京 🙂🙂"]
    docs = spark.createDataFrame([(t,) for t in asked], "text string").repartition(3)
    for chars in (perplexity.CHARS_PER_BLOCK, 50):
        monkeypatch.setattr(perplexity, "CHARS_PER_BLOCK", chars)
        found = perplexity.perplexities(docs, perplexity.Model(keyed, characters)).collect()
        assert len(found) == len(asked)
        for r in found:
            assert r.perplexity == pytest.approx(direct_perplexity(p, r.row.text), rel=1e-9)
    assert sum(p("tamo" + c) for c in {*"".join(texts), "#"}) == pytest.approx(1)


def test_a_block_asks_for_each_ngram_once():
    first, again = perplexity.Texts(["tari mone"]), perplexity.Texts(["", "tari mone"])
    longest, keys = first.wanted(np.zeros(0, np.uint64))
    assert len(longest) == len("tari mone") and set(longest) < set(keys)
    new, more = again.wanted(np.sort(longest))
    assert not len(new) and not len(more)


def test_a_chunk_is_looked_up_in_parts():
    row = pa.StructArray.from_arrays([pa.array(["tari " * 20_000] * 4 + [None])], ["text"])
    [chunk] = perplexity.packed([pa.record_batch({"row": row, "block": pa.array([0] * 5)})])
    parts = list(perplexity.unpacked(chunk["chunk"]))
    assert [texts.lengths.tolist() for _, texts in parts] == [[100_000] * 2, [100_000] * 2 + [0]]
    assert pa.concat_tables([rows for rows, _ in parts])["row"].to_pylist() == row.to_pylist()


def test_limit_is_the_quantile_of_held_out_documents(spark, trained):
    texts, model = trained
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    held_out = [r.text for r in df.where(f"pmod(xxhash64(text), {perplexity.HELD_OUT}) = 0").collect()]
    p = direct_model([t for t in texts if t not in set(held_out)])
    highest = sorted(direct_perplexity(p, t) for t in held_out)[-1]  # fewer than 200 documents
    assert [(r.of_lang, r.limit) for r in model.limits.collect()] == [("en", pytest.approx(1.1 * highest))]


def test_unseen_prose_stays_and_debris_goes(spark, trained):
    pick = random.Random(7)
    good = [prose(pick, n) for n in (1, 3, 40, 40, 4000)]
    bad = [" ".join(w + "###" for w in prose(pick).split()), prose(pick).upper() + "!!", None, "", "|&&| " * 4000]
    docs = spark.createDataFrame([(i, t, pick.choice(["en", "xx", None]), 0) for i, t in enumerate(good + bad)],
                                 "doc_id long, text string, lang string, kept int")
    kept = perplexity.classify(docs, trained[1]).where("kept").select("row.*")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_without_trusted_text_everything_readable_stays(spark):
    docs = spark.createDataFrame([(1, "abc", "en"), (1, "abc", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1), (7, 1), (1, None)], "doc_id long, quality int")
    assert sorted(r.doc_id for r in perplexity.keep_readable(docs, labels).collect()) == [1, 1]
    assert perplexity.keep_readable(docs.limit(0), labels).count() == 0
