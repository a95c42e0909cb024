"""The whole run: strict mode and units.  Responses are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from sensorlake import schemas
from sensorlake.plans.catalog import fetch_raw_counted
from sensorlake.plans.pipeline import run_station_pipeline
from sensorlake.warehouse import Warehouse

ASKED = dt.datetime(2026, 3, 1)


def responses(spark, failed=False):
    measures = [("m/percent", "DISSOLVED OXYGEN", "%"), ("m/mg", "DISSOLVED OXYGEN", "MG/L"), ("m/cond", "CONDUCTIVITY", None), ("m/ph", "PH", "pH")]
    listed = json.dumps({"items": [{"@id": m, "parameter": p, "unitName": u, "station": {"label": "Weir"}} for m, p, u in measures]})
    catalog = [(1, "A1", "u", ASKED, 200, listed, None, 5)]
    value = lambda i: json.dumps({"items": [{"dateTime": "2026-02-28T10:00:00", "value": float(i), "quality": "Good"}]})
    readings = [(i, m, "u", ASKED, 200, value(i), None) for i, (m, _, _) in enumerate(measures)]
    if failed:
        readings.append((9, "m/mg", "u", ASKED, 503, "{}", None))
    return spark.createDataFrame(catalog, schemas.MEASURE_RESPONSES), spark.createDataFrame(readings, schemas.READING_RESPONSES)


def test_strict_run_writes_nothing_after_a_failed_response(spark, tmp_path):
    updates = spark.createDataFrame([], schemas.STATION_UPDATES)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(ValueError, match="readings request 9 failed: http_error"):
        run_station_pipeline(*responses(spark, failed=True), updates, warehouse, str(tmp_path / "files"), strict=True)
    assert os.listdir(tmp_path) == []
    report = run_station_pipeline(*responses(spark), updates, warehouse, str(tmp_path / "files"), strict=True)
    assert report.counts["raw_rows"] == 3 and warehouse.read_facts().count() == report.counts["facts_inserted"] > 0


def test_rules_keep_one_unit_per_series(spark):
    rules = spark.createDataFrame([("DISSOLVED OXYGEN", "mg/l"), ("CONDUCTIVITY", None)], "parameter string, unit_name string")
    rows, n = fetch_raw_counted(*responses(spark), rules=rules)
    assert n == 2 and {(r["parameter"], r["value"]) for r in rows.collect()} == {("DISSOLVED OXYGEN", 1.0), ("CONDUCTIVITY", 2.0)}
    assert fetch_raw_counted(*responses(spark))[1] == 3
