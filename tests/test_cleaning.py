"""Cleaning chain edge cases.  All readings here are made up for the tests."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import clean_readings, keep_first_arrival, keep_last_arrival, latest_per_group
from sensorlake.operators.cleaning import TARGET_PARAMETERS, select_parameters
from sensorlake.operators.validation import normalize_column_names, schema_problem, validate_schema


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_READINGS)


def test_last_arrival_wins_on_raw_key(spark):
    df = raw(spark, [(1, "S1", "CONDUCTIVITY", "2026-05-03T04:45:30", "1"), (2, "S1", "CONDUCTIVITY", "2026-05-03T04:45:30", "2")])
    out = clean_readings(df, per_series_limit=None).collect()
    assert [(r.ingest_seq, r.value) for r in out] == [(2, 2.0)]


def test_later_missing_value_erases_earlier_reading(spark):
    df = raw(spark, [(1, "S1", "CONDUCTIVITY", "2026-05-03T04:45:30", "1"), (2, "S1", "CONDUCTIVITY", "2026-05-03T04:45:30", None)])
    assert clean_readings(df, per_series_limit=None).count() == 0


def test_keys_differing_in_case_are_both_kept(spark):
    df = raw(spark, [(1, "S1", "CONDUCTIVITY", "2026-05-03T04:45:30", "1"), (2, "S1", "Conductivity", "2026-05-03T04:45:30", "2")])
    out = clean_readings(df, per_series_limit=None).orderBy("ingest_seq").collect()
    assert [(r.parameter, r.value) for r in out] == [("conductivity", 1.0), ("conductivity", 2.0)]


def test_null_key_parts_compare_equal(spark):
    df = raw(spark, [(1, "S1", None, None, "1"), (2, "S1", None, None, "2"), (3, "S1", "PH", None, "3")])
    out = keep_last_arrival(df).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in out] == [2, 3]
    assert [r.ingest_seq for r in keep_first_arrival(df).orderBy("ingest_seq").collect()] == [1, 3]


def test_exact_redeliveries_collapse(spark):
    row = (5, "S1", "PH", "2026-05-03T04:45:30", "7")
    assert keep_last_arrival(raw(spark, [row, row, row])).count() == 1


def test_missing_values_dropped_but_zero_negative_infinite_kept(spark):
    values = [None, "NaN", "0", "-1", "Infinity", "n/a", ""]
    rows = [(i, "S1", "PH", f"2026-05-03T20:0{i}:00", v) for i, v in enumerate(values)]
    out = clean_readings(raw(spark, rows), per_series_limit=None).orderBy("ingest_seq").collect()
    assert [r.value for r in out] == [0.0, -1.0, math.inf]


def test_rows_without_time_or_parameter_dropped(spark):
    rows = [
        (1, "S1", "PH", "not a date", "1"),
        (2, "S1", None, "2026-05-03T04:45:30", "1"),
        (3, "S1", "PH", "2026-05-03 04:45:30", "1"),
    ]
    assert [r.ingest_seq for r in clean_readings(raw(spark, rows), per_series_limit=None).collect()] == [3]


def test_strict_cast_fails_on_text_with_a_time_only(spark):
    ok = raw(spark, [(1, "S1", "PH", "not a date", "abc"), (2, "S1", "PH", "2026-05-03T04:45:30", None)])
    assert clean_readings(ok, strict=True, per_series_limit=None).count() == 0
    bad = raw(spark, [(1, "S1", "PH", "2026-05-03T04:45:30", "abc")])
    with pytest.raises(PySparkException):
        clean_readings(bad, strict=True, per_series_limit=None).collect()
    good = raw(spark, [(1, "S1", "PH", "2026-05-03T04:45:30", "1.5")])
    assert clean_readings(good, strict=True).first().value == 1.5


def test_top_n_per_series_and_per_parameter(spark):
    rows = []
    for s, station in enumerate(["S1", "S2"]):
        for i in range(12):
            rows.append((s * 100 + i, station, "CONDUCTIVITY", f"2026-05-03T{i:02d}:00:00", str(i)))
    df = raw(spark, rows)
    assert clean_readings(df, per_series_limit=10).count() == 20
    by_param = latest_per_group(clean_readings(df, per_series_limit=None), ["parameter"], 10)
    assert by_param.count() == 10
    newest = clean_readings(df, per_series_limit=10).where("station_id = 's1'").agg(F.min("value")).first()[0]
    assert newest == 2.0


def test_tie_at_the_cut_keeps_earlier_arrival(spark):
    rows = [(i, "S1", "PH", f"2026-05-03T{i:02d}:00:00", "1") for i in range(1, 10)]
    rows += [(50, "S1", "PH", "2026-05-03T00:00:00", "1"), (40, "S1", "PH", "2026-05-03 00:00:00", "2")]
    out = {r.ingest_seq for r in clean_readings(raw(spark, rows), per_series_limit=10).collect()}
    assert 40 in out and 50 not in out


def test_parameter_selection_is_exact(spark):
    rows = [(i, "S1", p, "2026-05-03T04:45:30", "1") for i, p in enumerate(
        ["DISSOLVED OXYGEN", "CONDUCTIVITY", "conductivity", " CONDUCTIVITY", None, "PH"])]
    kept = select_parameters(raw(spark, rows), TARGET_PARAMETERS).collect()
    assert [r.ingest_seq for r in kept] == [0, 1]


def test_column_names_normalised_and_collisions_refused(spark):
    df = spark.createDataFrame([(1, "a")], "`Station ID` int, `Date Time` string")
    assert normalize_column_names(df).columns == ["station_id", "date_time"]
    clash = spark.createDataFrame([(1, 2)], "`Station ID` int, `station_id` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_schema_checks(spark):
    clean = spark.createDataFrame([], schemas.CLEAN_READINGS)
    assert schema_problem(clean.schema) is None
    assert validate_schema(clean) is clean
    with pytest.raises(ValueError):
        validate_schema(clean.drop("value"))
    with pytest.raises(TypeError):
        validate_schema(clean.withColumn("value", F.col("value").cast("string")))
    with pytest.raises(TypeError):
        validate_schema(clean.withColumn("value", F.col("value") > 0))
    with pytest.raises(TypeError):
        validate_schema(clean.withColumn("date_time", F.col("date_time").cast("string")))
    assert schema_problem(clean.withColumn("date_time", F.col("date_time").cast("timestamp")).schema) is None
    assert schema_problem(clean.withColumn("value", F.col("value").cast("int")).schema) is None
