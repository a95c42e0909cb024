"""Strict runs per station.  Stations and responses are made up for the tests."""

import datetime as dt
import json

from sensorlake import schemas
from sensorlake.plans.pipeline import run_stations_strictly
from sensorlake.warehouse import Warehouse

FAILED = (503, "down")


def asked(minute):
    return dt.datetime(2026, 5, 3, 12, minute)


def listed(*measures):
    return 200, json.dumps({"items": [{"@id": m, "parameter": p, "unitName": u} for m, p, u in measures]})


def returned(value):
    return 200, json.dumps({"items": [{"dateTime": "2026-05-03T04:45:30", "value": value}]})


def test_a_failed_request_keeps_out_its_own_station_only(spark, tmp_path):
    catalogs = [
        ("good", asked(0), *FAILED), ("Good", asked(1), *listed(("g/level", "LEVEL", "M"), ("g/feet", "LEVEL", "ft"), ("g/flow", "FLOW", None))),
        ("catalog", asked(0), *listed(("c/level", "LEVEL", "m"))), ("catalog", asked(1), *FAILED),
        ("reading", asked(0), *listed(("r/level", "LEVEL", "m"), ("r/flow", "FLOW", "l/s"))),
        ("silent", asked(0), *listed(("s/level", "LEVEL", "m"))),
    ]
    readings = [
        ("g/level", asked(0), *FAILED), ("g/level", asked(1), *returned(1.0)), ("g/feet", asked(1), *FAILED), ("g/flow", asked(1), *returned(2.0)),
        ("c/level", asked(1), *returned(3.0)),
        ("r/level", asked(1), *returned(4.0)), ("r/flow", asked(1), *returned(5.0)), ("r/flow", asked(1), None, None),
    ]
    rules = spark.createDataFrame([("LEVEL", "m", 0.0, 9.0), ("FLOW", None, 0.0, 9.0)], schemas.PARAMETER_RULES)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report = run_stations_strictly(
        spark.createDataFrame([(i, st, "u", at, status, body, None, None) for i, (st, at, status, body) in enumerate(catalogs)], schemas.MEASURE_RESPONSES),
        spark.createDataFrame([(i, m, "u", at, status, body, None) for i, (m, at, status, body) in enumerate(readings)], schemas.READING_RESPONSES),
        spark.createDataFrame([], schemas.STATION_UPDATES), warehouse, str(tmp_path / "files"), rules,
    )
    assert {tuple(r) for r in report.aborted.collect()} == {("CATALOG", "catalog", 3, "http_error"), ("READING", "readings", 7, "timeout")}
    assert [tuple(r)[1:] for r in warehouse.read_facts().orderBy("id").collect()] == [
        ("good", "flow", "2026-05-03 04:45:30", 2.0), ("good", "level", "2026-05-03 04:45:30", 1.0),
    ]
    assert [r["station_id"] for r in warehouse.read_stations().collect()] == ["good"]
