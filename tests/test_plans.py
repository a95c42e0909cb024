"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import dense_positions, distinct_arrivals, stored_order
from sensorlake.plans import catalog, readings, reports
from sensorlake.sources import read_landed_readings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_flagship_pushes_filters_and_limits_before_shuffles(spark, sf):
    plan = plan_of(readings.latest_clean_readings(spark, sf))
    assert "PushedFilters: [IsNotNull(parameter), In(parameter, [CONDUCTIVITY,DISSOLVED OXYGEN])]" in plan
    # Both the dedup and the per-series cut drop rows map-side.
    assert plan.count("Partial") >= 2 and plan.count("WindowGroupLimit") >= 4
    # Only the columns the job uses are read.
    assert "ReadSchema: struct<ingest_seq:bigint,station_id:string,parameter:string,date_time:string,value:string>" in plan


@pytest.mark.parametrize("name", ["dedup_last_arrival", "redelivered_rows"])
def test_rows_are_dealt_out_before_they_are_sorted_or_counted(spark, sf, name):
    # Else a task holds a whole input split in memory, however large.
    plan = plan_of(getattr(reports, name)(spark, sf))
    below = plan[plan.rindex("Exchange"):]
    assert "FileScan" in below and "Sort" not in below and "Aggregate" not in below


def test_re_deliveries_are_dropped_after_the_shuffle(spark, sf):
    plan = plan_of(distinct_arrivals(read_landed_readings(spark, sf)))
    below = plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 1 and "Sort" not in below and "Aggregate" not in below


def test_no_python_evaluation_in_cleaning_or_reports(spark, sf):
    for df in [
        readings.latest_clean_readings(spark, sf),
        reports.daily_series_stats(spark, sf),
        catalog.catalog_from_responses(spark, sf),
    ]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dense_positions_never_use_a_global_window(spark):
    df = spark.range(1000).select(F.col("id").alias("ingest_seq"), (F.col("id") % 7).cast("string").alias("station_id"),
                                  F.lit("ph").alias("parameter"), F.current_timestamp().alias("date_time"))
    plan = plan_of(dense_positions(df, stored_order(), name="id_pos"))
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_quantiles_and_distinct_counts_aggregate_partially(spark, sf):
    for df in [reports.approx_value_quantiles(spark, sf), reports.approx_distinct_series_per_day(spark, sf)]:
        plan = plan_of(df)
        assert "partial_" in plan
