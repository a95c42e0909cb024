"""Raw rows with odd headers, times and values.  All rows are made up."""

import pytest

from sensorlake.operators import all_clean_readings
from sensorlake.warehouse.load import upsert_stations

COLUMNS = "ingest_seq long, `Station ID` string, Parameter string, `Date Time` string, value string"


def test_headers_are_normalised(spark):
    raw = spark.createDataFrame([(1, "A 1", "PH", "2026-01-01T00:00:00", "7")], COLUMNS)
    assert [(r.station_id, r.value) for r in all_clean_readings(raw).collect()] == [("a_1", 7.0)]


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="value"):
        all_clean_readings(spark.createDataFrame([(1, "A")], "ingest_seq long, station_id string"))


def test_time_ending_in_a_line_break_is_no_time(spark):
    raw = spark.createDataFrame([(1, "A", "PH", "2026-01-01T00:00:00\n", "7")], COLUMNS)
    assert all_clean_readings(raw).count() == 0


def test_strict_run_checks_values_of_rows_without_parameter(spark):
    raw = spark.createDataFrame([(1, "A", None, "2026-01-01T00:00:00", "abc")], COLUMNS)
    with pytest.raises(Exception, match="not a number"):
        all_clean_readings(raw, strict=True).collect()
    assert all_clean_readings(raw).count() == 0


def test_a_station_without_id_is_replaced_not_added(spark):
    stations = spark.createDataFrame([(None, "Nowhere")], "station_id string, station_name string")
    assert upsert_stations(stations, stations).count() == 1
