"""Encoding equals the tiktoken library and decodes to the same bytes."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tillroll.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def texts():
    pick = random.Random(2)
    letters = "aaeeinst  ,.\n\t0129'sÜßñ中🙂é "
    made = ["".join(pick.choice(letters) for _ in range(pick.randrange(0, 200))) for _ in range(200)]
    return [None, "", " ", "it's we'll  go\n\n  now ", "<|endoftext|> x", "x" * 30_000, "ab" * 700, "é" * 900,
            "\0\x01", *made, *made[:5]]


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as file:
        ranks = byte_bpe.Codec(file.read()).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_and_round_trip(spark, reference, tmp_path):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = byte_bpe.document_tokens(spark, str(tmp_path), PATH).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4")
        assert r.n_tokens == len(ids), r.doc_id
        assert r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest(), r.doc_id
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest(), r.doc_id


def test_one_python_worker_per_task(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "a")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    byte_bpe.document_tokens(spark, str(tmp_path), PATH).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1


def test_columns_equal_the_round_trip(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHARS_PER_SLICE", 500)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(2)
    ranks = byte_bpe.load_ranks(spark, PATH)
    tokens = byte_bpe.tokenize(docs, PATH)
    apart = tokens.withColumn("decoded", byte_bpe.decode(tokens.ids, ranks)).collect()
    assert sorted(apart) == sorted(byte_bpe.round_trip(docs, PATH).collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.tokenize(docs, PATH).count() == 0
