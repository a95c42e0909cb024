"""The corpus pipeline, stage by stage and as a whole.  The planted texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

STAGE = dict(STAGES)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def made_up(spark, documents, texts):
    rng = random.Random(4)
    own = " ".join(f"word{rng.randrange(5000)}" for _ in range(80))
    rows = [(i, text.format(own=own) if text else text, "en", "made-up", 7) for i, text in enumerate(texts)]
    # Odd rows that every stage must take: no id, no text, an empty text.
    return spark.createDataFrame([*rows, (None, None, None, None, None), (50, None, None, None, None), (51, "", None, None, 0)], documents.schema)


def ids(docs):
    found = [r["doc_id"] for r in docs.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_one_of_each_group_of_near_copies_stays(spark, folder, documents):
    docs = made_up(spark, documents, ["{own}", "{own}", "{own} and more", "something else entirely is said here"])
    kept = STAGE["near_duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == {None, 0, 3, 50, 51}


def test_documents_with_a_benchmark_item_go(spark, folder, documents):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first()["text"].replace("{", "(").replace("}", ")")
    docs = made_up(spark, documents, ["{own}", "{own} " + item + " {own}"])
    kept = STAGE["decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == {None, 0, 50, 51}


def test_personal_data_is_replaced_and_lengths_follow(spark, folder, documents):
    docs = made_up(spark, documents, ["Write to jane.roe@mail.test now", "{own}"])
    found = STAGE["personal_data"](spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == 5 and "jane" not in rows[0]["text"]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.values())


def test_rejected_documents_go_and_good_ones_stay(spark, folder, documents):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    kept = STAGE["quality"](spark, documents, folder)
    assert kept.columns == documents.columns
    judged = documents.select("doc_id").join(labels, "doc_id").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").collect()
    right = sum((r["kept"] or 0) == r["quality"] for r in judged if r["quality"] is not None)
    assert right >= 0.9 * len(judged) > 0


def test_whole_run(spark, folder, documents):
    tokens = run(spark, folder).collect()
    ids = [r["doc_id"] for r in tokens]
    assert 0 < len(ids) == len(set(ids)) < documents.count()
    assert all(r["round_trip"] for r in tokens)
