"""Dense positions and chunked series windows agree with plain windows."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators import dense_positions
from sensorlake.operators.series import previous_in_series, trailing_stats


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 50)), min_size=0, max_size=60), st.integers(1, 5))
def test_dense_positions_equal_global_row_number(spark, rows, parts):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v int, seq int")
    order = [F.col("k").asc(), F.col("v").desc(), F.col("seq").asc()]
    got = sorted((r.seq, r.pos) for r in dense_positions(df, order, num_partitions=parts).collect())
    expected = sorted(
        (r.seq, r.pos) for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1).collect()
    )
    assert got == expected


def _series(seed, n):
    rnd = random.Random(seed)
    rows = []
    for s in ["hot", "cold"]:
        t = dt.datetime(2026, 1, 1)
        for _ in range(n if s == "hot" else n // 10):
            t += dt.timedelta(seconds=rnd.choice([1, 30, 600, 4000, 90000, 300000]))
            rows.append((s, t, rnd.random() * 10))
    return rows


def test_chunked_windows_equal_series_windows(spark):
    df = spark.createDataFrame(_series(3, 600), "s string, t timestamp_ntz, v double")
    prev = previous_in_series(df, ["s"], "t").select("s", "t", "previous")
    expected = df.select("s", "t", F.lag("t").over(Window.partitionBy("s").orderBy("t")).alias("previous"))
    assert prev.exceptAll(expected).count() == 0 and expected.exceptAll(prev).count() == 0

    w = Window.partitionBy("s").orderBy("t").rowsBetween(-8, -1)
    got = {(r.s, r.t): r for r in trailing_stats(df, ["s"], "t", "v", 8).collect()}
    for r in df.select("s", "t", F.count("v").over(w).alias("n"), F.avg("v").over(w).alias("m"),
                       F.stddev_pop("v").over(w).alias("sd")).collect():
        g = got[(r.s, r.t)]
        assert g.prior_n == r.n
        assert (g.prior_mean is None and r.m is None) or abs(g.prior_mean - r.m) < 1e-9
        assert (g.prior_sd is None and r.sd is None) or abs(g.prior_sd - r.sd) < 1e-9


def test_sparse_series_get_few_context_rows(spark):
    from sensorlake.operators.series import with_preceding_context

    # One reading a day for a year.
    rows = [("a", dt.datetime(2026, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(365)]
    both = with_preceding_context(spark.createDataFrame(rows, "s string, t timestamp_ntz, v double"), ["s"], "t", 8)
    assert both.where("not _is_context").count() == 365
    assert both.where("_is_context").count() == 11 * 8


def test_previous_value_with_tied_times_equals_lag(spark):
    from sensorlake.operators.series import previous_value

    rnd = random.Random(11)
    rows, t = [], dt.datetime(2026, 1, 1)
    for i in range(300):
        # Repeated times (ties broken by the id) and multi-day jumps.
        t += dt.timedelta(seconds=rnd.choice([0, 0, 60, 7200, 200000]))
        rows.append((rnd.choice(["a", "b", "b"]), t, i, f"v{i}"))
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, id int, v string")
    got = previous_value(df, ["s"], ["t", "id"], "v", "prev").select("s", "id", "prev")
    expected = df.select("s", "id", F.lag("v").over(Window.partitionBy("s").orderBy("t", "id")).alias("prev"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
