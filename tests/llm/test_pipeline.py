"""Every stage of the corpus pipeline on small documents made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, n_chars int, attempts string, has_letter string, score string, n_entities int, "
          "document string, `odd name:` string, component_id string")


def documents_of(spark, texts):
    rows = [(i, text, "en", None if text is None else len(text), "a", "b", "c", -1, "d", "e", "f") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("benchmark"))
    items = [(1, "Which river passes the old mill near the northern gate? It is the slow river Tamsin."), (2, None), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(frame):
    return sorted((row["doc_id"], row["text"]) for row in frame.collect())


def test_language_stage(spark, folder):
    docs = documents_of(spark, [(1, "some words"), (2, None), (3, "12 %"), (4, ""), (5, "é"), (5, "é"), (6, "long " * 30_000)])
    kept = pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs.where("doc_id IN (1, 5, 6)")).isEmpty() and kept.count() == 4


def test_near_copy_stage(spark, folder):
    draw = random.Random(1)
    long = " ".join(draw.choices("abcdefghijklmnop", k=4000))
    docs = documents_of(spark, [(4, long), (2, long), (9, long + " end"), (5, "another text of its own"), (None, "without an id"),
                                (7, None), (8, "")])
    kept = pipeline.without_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {2, 5, 7, None}


def test_test_item_stage(spark, folder):
    item = "which river passes the old mill near the northern gate it is the slow river tamsin"
    docs = documents_of(spark, [(1, f"Before that: {item}, and after."), (2, "Which river passes the old mill?"), (3, None), (4, ""), (4, "")])
    kept = pipeline.without_test_items(spark, docs, folder)
    assert kept.columns == docs.columns and [row["doc_id"] for row in kept.orderBy("doc_id").collect()] == [2, 3, 4, 4]


def test_personal_data_stage(spark, folder):
    # Made-up personal data.
    docs = documents_of(spark, [(1, "Mail ann.lee@example.org now"), (2, None), (3, ""), (4, "nothing here"), (4, "nothing here")])
    changed = pipeline.with_surrogates(spark, docs, folder)
    assert changed.columns == docs.columns
    rows = {row["doc_id"]: row for row in changed.collect()}
    assert "ann.lee" not in rows[1]["text"] and rows[1]["text"].startswith("Mail ") and rows[1]["n_chars"] == len(rows[1]["text"])
    assert changed.where("doc_id > 1").exceptAll(docs).isEmpty() and changed.count() == 5
    assert (rows[1]["attempts"], rows[1]["n_entities"], rows[1]["document"]) == ("a", -1, "d")


def test_stages_take_empty_tables(spark, folder):
    empty = documents_of(spark, [(1, "x")]).limit(0)
    for _, stage in pipeline.STAGES[:4]:
        result = stage(spark, empty, folder)
        assert result.columns == empty.columns and result.count() == 0
