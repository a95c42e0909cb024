"""The rule ensemble for text quality, on made-up and on held-out texts."""

import random

import pytest

from sensorlake.llm.quality import document_quality, keep_good, score, train

LABELLED = "text string, quality int"


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(60)).capitalize() + "."


def junk(seed):
    return "".join(random.Random(seed).choices("$#@!%^&* X", k=300))


def test_junk_and_prose_are_told_apart(spark):
    rows = [row for i in range(60) for row in ((prose(i), 1), (junk(i), 0))] + [("unlabelled", None), ("odd label", 7)]
    model = train(spark.createDataFrame(rows, LABELLED))
    texts = [(prose(900), 1), (junk(900), 0), (prose(901) * 500, 1)]
    docs = spark.createDataFrame([(t, want, "kept", 3) for t, want in texts], "text string, want int, letters string, score int")
    found = score(docs, model)
    assert found.columns == ["text", "want", "letters", "score", "predicted"]
    assert all(r["predicted"] == r["want"] and r["letters"] == "kept" for r in found.collect())
    odd = score(spark.createDataFrame([(None,), ("",), ("",)], "text string"), model).collect()
    assert len({r["score"] for r in odd}) == 1 and 0 <= odd[0]["score"] <= 1
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_labels_that_teach_no_rule(spark, labels, expected):
    model = train(spark.createDataFrame([("some text", label) for label in labels], LABELLED))
    assert score(spark.createDataFrame([("other",)], "text string"), model).first()["score"] == pytest.approx(expected, abs=1e-6)


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{path}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    scored = document_quality(spark, path)
    judged = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["quality"] == r["predicted"] for r in judged) >= 0.9 * len(judged) > 0
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = keep_good(spark, docs, path)
    assert kept.columns == docs.columns
    assert kept.count() == scored.where("predicted = 1").count()
