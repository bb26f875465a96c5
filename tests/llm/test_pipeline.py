"""The corpus pipeline's stages on small rows with nulls, repeats and extra columns."""

import os
import random
import tempfile

import pytest

import corpus_pipeline


def test_stages_on_odd_rows(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice("kamilo") + rng.choice("rentuvas") + str(rng.choice("abcdefgh")) for _ in range(40)) + "."
    copied = text()
    texts = [None, "", " ", copied, copied, text(), text() + " password=made4uptest"]  # the password is made up
    rows = [(i, t, None, "score", None) for i, t in enumerate(texts)] + [(5, texts[5], None, "score", None), (None, text(), "en", None, 1)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    schema = "doc_id long, text string, kept string, score string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "kept", "score", "n_chars"], name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left) == {3, 5, 6, None} and left[6].endswith(". [SECRET]")
    assert {r["doc_id"] for r in corpus_pipeline.packing(spark, docs, folder).collect()} == set(left)


def test_documents_with_a_toxic_verdict_are_removed(spark, monkeypatch):
    scores = [0.0, 0.29, 0.3, 0.45, 0.5, 1.0]  # made up for the test
    docs = spark.createDataFrame([(i, "text") for i in range(len(scores))], "doc_id long, text string")
    scored = spark.createDataFrame([(i, "text", s) for i, s in enumerate(scores)], "doc_id long, text string, score double")
    monkeypatch.setattr(corpus_pipeline, "_labelled", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda _: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda *_: scored)
    assert {r["doc_id"] for r in corpus_pipeline.toxicity(spark, docs, "").collect()} == {0, 1}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda kind, start=0: " ".join(f"{kind}{i}" for i in range(start, start + 90))
    rows = [
        (2, text("a"), "copy"), (1, text("a", 1), "kept"), (2, text("b"), "kept"),  # 2 is a copy and another text
        (3, text("c"), "kept"), (3, text("d"), "kept"), (3, text("d"), "kept"),
        (None, text("e"), "kept"), (None, text("e", 1), "kept"), (None, text("b", 1), "copy"), (4, "", "kept"), (4, "", "kept"), (5, "", "kept"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected string")
    got = [(r["doc_id"] or 0, r["text"][:1], r["expected"]) for r in corpus_pipeline.deduplicate(spark, docs, "").collect()]
    assert sorted(got) == [(0, "e", "kept"), (1, "a", "kept"), (2, "b", "kept"), (3, "c", "kept"), (3, "d", "kept"), (4, "", "kept"), (5, "", "kept")]
