"""Document fingerprints: order, updates and likeness.  Texts are made up."""

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.fingerprints import delete, fingerprint, insert, likeness


def prints(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in rows.orderBy("i").select(fingerprint(F.col("text"))).collect()]


def test_order_does_not_matter_but_repeats_do(spark):
    one, other, repeated, fewer = prints(spark, "a b\nc d\ne", "e\na b\nc d", "a b\na b\nc d\ne", "a b\nc d")
    assert one == other
    assert one != repeated and one != fewer


def test_punctuation_and_the_order_within_a_paragraph_matter(spark):
    first, other, turned, spaced = prints(spark, "pay 1.5, now", "pay 1,5, now", "now, pay 1.5", "  pay 1.5, now\n\n")
    assert len({tuple(p) for p in (first, other, turned)}) == 3 and first == spaced


def test_null_empty_and_blank_texts_are_all_zeros(spark):
    null, empty, blank = prints(spark, None, "", " \n  \n")
    assert null == empty == blank and not any(null)


def test_insert_and_delete_paragraphs(spark):
    whole, start, added = (F.lit(t) for t in ("first one\nsecond\nthird", "first one\nsecond", "third"))
    row = spark.range(1).select(
        (insert(fingerprint(start), fingerprint(added)) == fingerprint(whole)).alias("inserted"),
        (delete(fingerprint(whole), fingerprint(added)) == fingerprint(start)).alias("deleted"),
    ).first()
    assert row["inserted"] and row["deleted"]


@pytest.mark.parametrize("shared", [0, 50, 90, 100])
def test_likeness_estimates_the_shared_pieces(spark, shared):
    first = "\n".join(f"piece {i}" for i in range(100))
    second = "\n".join(f"piece {i}" if i < shared else f"other {i}" for i in range(100))
    found = spark.range(1).select(likeness(fingerprint(F.lit(first)), fingerprint(F.lit(second)))).first()[0]
    assert found == pytest.approx(shared / (200 - shared), abs=0.3 if shared < 100 else 0)
