"""Documents beside the next one, over the borders of ranges.  Texts are made up."""

import random

import pytest

from sensorlake.llm import neighbours


@pytest.mark.parametrize("range_docs", [1, 7, 2000])
def test_every_document_gets_the_next_lower_id(spark, monkeypatch, range_docs):
    monkeypatch.setattr(neighbours, "RANGE_DOCS", range_docs)
    draw = random.Random(range_docs)
    for ids in ([5], [3, -4], draw.sample(range(-10**12, 10**12), 90) + [None]):
        docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
        found = {r["doc_id"]: r["next"]["text"] for r in neighbours.with_next(docs, "text").collect()}
        order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
        assert found == {i: f"text {j}" for i, j in zip(order, order[1:] + order[:1])}


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (0, "c")], "doc_id long, text string")
    assert sorted(r["next"]["text"] for r in neighbours.with_next(docs, "text").collect()) == ["a", "a", "b", "c"]
    assert neighbours.with_next(docs.limit(0), "text").count() == 0
