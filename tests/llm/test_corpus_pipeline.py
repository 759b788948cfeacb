"""Every stage works on what its predecessor kept.  The credential is made up for the test."""

import random

import corpus_pipeline
from tillroll.llm import tables


def prose(pick, words=80):
    return " ".join("".join(pick.choice(["ta", "ri", "mo", "ne", "lu", "ka"]) for _ in range(pick.randrange(2, 5))) for _ in range(words)) + "."


def write(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return docs


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(4)
    texts = [prose(pick) for _ in range(40)]
    secret = prose(pick, 900) + ' token = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e" '
    texts = [*texts[:39], secret, texts[3], "same " * 200, " ".join(w + "###" for w in prose(pick).split()), None, ""]
    docs = write(spark, tmp_path, [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)])
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == tables.DOCUMENT_COLUMNS
        docs = docs.cache()
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert sorted(kept[0]) == [*range(41), 42] and sorted(kept[1]) == list(range(41))
    assert sorted(kept[2]) == list(range(40))
    assert "4d44c79e" in kept[2][39] and "4d44c79e" not in kept[3][39] and kept[3][0] == texts[0]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in packed}) == list(range(40))


def test_empty_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
