"""Stages of the corpus pipeline on documents whose ids are missing or repeated; all texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_equal_documents_leave_one(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "b"), (9, "a"), (None, "a"), (None, "c"), (None, "c")], SCHEMA)
    assert left(corpus_pipeline.distinct_documents(spark, docs, "")) == [(5, "b"), (9, "a"), (None, "c")]


def test_near_copies_leave_one(spark):
    def near(name):
        words = [f"{name}{i}" for i in range(100)]
        return " ".join(words), " ".join([*words[:50], "x", *words[51:]])

    (a, a2), (b, b2), (c, _) = near("a"), near("b"), near("c")
    docs = spark.createDataFrame([(5, a), (5, c), (3, a2), (None, a + " end"), (None, b), (None, b2)], SCHEMA)
    got = left(corpus_pipeline.dissimilar_documents(spark, docs, ""))
    assert len(got) == 3 and (3, a2) in got and (5, c) in got and ((None, b) in got) != ((None, b2) in got)


def test_rejected_documents_go_without_an_id_too(spark, monkeypatch):
    r = random.Random(3)
    good, bad = (lambda: " ".join(f"word{r.randrange(900)}" for _ in range(60))), (lambda: "BUY!!! NOW!!! " * r.randrange(5, 30))
    rows = [(i, good() if i % 2 else bad()) for i in range(200)]
    odd = [(None, good()), (None, bad()), (500, good()), (500, bad())]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    monkeypatch.setattr(corpus_pipeline.jobs, "read", lambda *_: labels)
    got = left(corpus_pipeline.good_documents(spark, spark.createDataFrame(rows + odd, SCHEMA), ""))
    assert [x for x in got if x[0] in (None, 500)] == sorted([odd[0], odd[2]], key=repr)


def test_the_mix_reaches_its_size_without_ids(spark):
    docs = spark.createDataFrame([(None, f"one two three {i}", "a") for i in range(11)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == 66


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(5, "a", 1, 2), (9, "a", 3, 4)], "doc_id long, text string, id int, row int")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and [(r.id, r.row) for r in kept.collect()] in ([(3, 4)], [(1, 2)])
