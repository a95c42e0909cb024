"""Response classification and unnesting.  Bodies are made up for the tests."""

import datetime as dt
import json

from sensorlake import schemas
from sensorlake.plans.catalog import fetch_raw, latest_catalog
from sensorlake.sources import catalog_items, classify_responses, reading_items

CATALOG = json.dumps(
    {
        "meta": {"v": 1},
        "items": [
            {"@id": "m/do", "parameter": "DISSOLVED OXYGEN", "unitName": "mg/l", "station": {"label": "Bridge"}},
            {"@id": "m/cond", "parameter": "CONDUCTIVITY", "period": 900},
            {"@id": "m/ph", "parameter": "PH", "unitName": "pH", "station": {"label": "Bridge"}},
        ],
    }
)


def measure_rows(spark, rows):
    return spark.createDataFrame(
        [(i, st, f"u{i}", None, status, body, None, None) for i, (st, status, body) in enumerate(rows)],
        schemas.MEASURE_RESPONSES,
    )


def test_failure_reasons(spark):
    bodies = [
        (200, CATALOG, None),
        (500, '{"error": "x"}', "http_error"),
        (None, None, "timeout"),
        (200, "{}", "no_items"),
        (200, '{"items": [', "malformed"),
        (200, None, "malformed"),
        (200, "", "malformed"),
        (200, '{"items": []}', None),
        (200, "[1, 2]", "no_items"),
        (200, '{"items": 5}', "no_items"),
        (200, '{"items": {"a": 1}}', "no_items"),
        (200, '"text"', "no_items"),
        (200, '{"items": []} trailing', "malformed"),
        (200, '{"items": "[1]"}', "no_items"),
    ]
    df = measure_rows(spark, [("S1", s, b) for s, b, _ in bodies])
    got = [r.reason for r in classify_responses(df, schemas.CATALOG_ITEM).orderBy("request_id").collect()]
    assert got == [r for _, _, r in bodies]


def test_catalog_items_keep_positions_and_missing_units(spark):
    df = measure_rows(spark, [("s1", 200, CATALOG), ("S1", 500, None)])
    rows = catalog_items(df).orderBy("item_pos").collect()
    assert [(r.item_pos, r.measure_id, r.unit_name, r.station_name) for r in rows] == [
        (0, "m/do", "mg/l", "Bridge"),
        (1, "m/cond", None, None),
        (2, "m/ph", "pH", "Bridge"),
    ]


def test_latest_catalog_groups_station_case_and_skips_failures(spark):
    old = json.dumps({"items": [{"@id": "m/old", "parameter": "PH"}]})
    df = spark.createDataFrame(
        [
            (1, "e1", "u", None, 200, old, None, None),
            (2, "E1", "u", None, 200, CATALOG, None, None),
            (3, "E1", "u", None, 503, "down", None, None),
        ],
        schemas.MEASURE_RESPONSES,
    )
    from pyspark.sql import functions as F
    import datetime as dt

    df = df.withColumn("requested_at", F.lit(dt.datetime(2026, 1, 1)) + F.make_interval(secs=F.col("request_id").cast("int")))
    rows = latest_catalog(df).orderBy("item_pos").collect()
    assert {r.station_id for r in rows} == {"E1"}
    assert [r.measure_id for r in rows] == ["m/do", "m/cond", "m/ph"]


def test_reading_items_keep_first_ten_and_null_values(spark):
    items = [{"dateTime": f"2026-05-03T{23 - i:02d}:00:00", "value": (None if i == 0 else float(i))} for i in range(12)]
    items[3].pop("value")
    body = json.dumps({"items": items})
    df = spark.createDataFrame([(1, "m/do", "u", None, 200, body, None)], schemas.READING_RESPONSES)
    rows = reading_items(df).orderBy("item_pos").collect()
    assert len(rows) == 10
    assert rows[0].value is None and rows[3].value is None and rows[1].value == 1.0


def test_fetch_raw_numbers_rows_by_station_and_position(spark):
    """Measures return different numbers of readings; one was asked twice, one never."""
    asked = lambda minute: dt.datetime(2026, 5, 3, 12, minute)
    listed = lambda *measures: json.dumps({"items": [{"@id": m, "parameter": p} for m, p in measures]})
    returned = lambda *readings: json.dumps({"items": [{"dateTime": t, "value": v} for t, v in readings]})
    m = spark.createDataFrame([
        (1, "b", "u", asked(0), 200, listed(("b/cond", "CONDUCTIVITY")), None, None),
        (2, "a", "u", asked(0), 200, listed(("a/never", "CONDUCTIVITY"), ("a/ph", "PH"), ("a/do", "DISSOLVED OXYGEN")), None, None),
    ], schemas.MEASURE_RESPONSES)
    r = spark.createDataFrame([
        (10, "b/cond", "u", asked(1), 200, returned(("t3", 300.0)), None),
        (11, "a/do", "u", asked(2), 200, returned(("t9", 9.5), ("t8", None), ("t2", 8.25)), None),
        (12, "a/do", "u", asked(1), 200, returned(("old", 1.0)), None),
        (13, "a/ph", "u", asked(1), 200, returned(("t1", 7.0)), None),
    ], schemas.READING_RESPONSES)
    assert [tuple(x) for x in fetch_raw(m, r).orderBy("ingest_seq").collect()] == [
        (1, "A", "DISSOLVED OXYGEN", "t9", 9.5),
        (2, "A", "DISSOLVED OXYGEN", "t8", None),
        (3, "A", "DISSOLVED OXYGEN", "t2", 8.25),
        (4, "B", "CONDUCTIVITY", "t3", 300.0),
    ]


def test_odd_items_keep_their_places(spark):
    body = '{"items": [5, {"dateTime": "t1", "value": 2, "more": {}}, null, "x", [], {"quality": "Good", "value": 1e3}]}'
    df = spark.createDataFrame([(1, "m", "u", None, 200, body, None)], schemas.READING_RESPONSES)
    found = [tuple(r)[1:] for r in reading_items(df).orderBy("item_pos").collect()]
    none = (None, None, None)
    assert found == [(i, "m", *fields) for i, fields in enumerate([none, ("t1", 2.0, None), none, none, none, (None, 1000.0, "Good")])]


def test_only_complete_json_is_usable(spark):
    bodies = ["{'items': []}", '{"items": []} {}', '{"items": []}, 1', '{"items": []}] x', "{items: []}", '{"items": [NaN]}', " "]
    df = measure_rows(spark, [("S1", 200, b) for b in bodies])
    assert {r.reason for r in classify_responses(df, schemas.CATALOG_ITEM).collect()} == {"malformed"}


def test_a_body_is_parsed_once(spark):
    df = spark.createDataFrame([(1, "m", "u", None, 200, "{}", None)], schemas.READING_RESPONSES)
    assert reading_items(df)._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
