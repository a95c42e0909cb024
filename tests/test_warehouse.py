"""Star-schema loads.  Stations and readings are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from sensorlake import schemas
from sensorlake.operators import clean_readings
from sensorlake.warehouse import Warehouse, insert_new_facts, load_star_schema, upsert_stations
from sensorlake.warehouse.load import LoadInterrupted


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def clean(spark, rows):
    return spark.createDataFrame(rows, schemas.CLEAN_READINGS)


def updates(spark, rows):
    return spark.createDataFrame(
        [(seq, sid, name, None, None, None, None, dt.datetime(2026, 1, 1)) for seq, sid, name in rows],
        schemas.STATION_UPDATES,
    )


def facts(wh):
    return [tuple(r) for r in wh.read_facts().orderBy("id").collect()]


T = dt.datetime(2026, 5, 3, 4, 45, 30)


def test_first_load_numbers_facts_and_a_rerun_adds_none(spark):
    """Three series of uneven length; one station is not in the register, one time is sent twice."""
    start = dt.datetime(2026, 5, 30, 23, 50)
    rows = [
        (1, "mill", "turbidity", start, 3.25),
        (2, "mill", "turbidity", start + dt.timedelta(minutes=17), -0.5),
        (3, "mill", "turbidity", start + dt.timedelta(days=3), float("inf")),
        (4, "mill", "ph", start, 8.0),
        (5, "weir_2", "ph", start, 0.0),
        (6, "weir_2", "ph", start, 9.0),  # the earlier arrival keeps the key
    ]
    wh = warehouse(spark)
    offered, ups = clean(spark, rows), updates(spark, [(4, "MILL", "Old mill"), (9, "Mill", None)])
    first = load_star_schema(wh, offered, ups)
    assert (first.offered, first.inserted) == (6, 5)
    expected = [
        (1, "mill", "ph", "2026-05-30 23:50:00", 8.0),
        (2, "mill", "turbidity", "2026-06-02 23:50:00", float("inf")),
        (3, "mill", "turbidity", "2026-05-31 00:07:00", -0.5),
        (4, "mill", "turbidity", "2026-05-30 23:50:00", 3.25),
        (5, "weir_2", "ph", "2026-05-30 23:50:00", 0.0),
    ]
    assert facts(wh) == expected
    stations = {("mill", None), ("weir_2", None)}
    assert {tuple(r) for r in wh.read_stations().collect()} == stations
    second = load_star_schema(wh, offered, ups)
    assert (second.offered, second.inserted) == (6, 0)
    assert facts(wh) == expected and {tuple(r) for r in wh.read_stations().collect()} == stations


def test_stored_key_keeps_old_value_and_id(spark):
    wh = warehouse(spark)
    wh.init()
    wh.write_batch(spark.createDataFrame([(7, "s1", "ph", "2026-05-03 04:45:30", 7.0)], schemas.MEASUREMENTS))
    rows, n = insert_new_facts(clean(spark, [(1, "s1", "ph", T, 8.0), (2, "s1", "ph", T + dt.timedelta(hours=1), 9.0)]), wh.read_facts())
    assert n == 1
    assert [(r.id, r.value) for r in rows.collect()] == [(8, 9.0)]


def test_same_second_keeps_newest_full_precision_reading(spark):
    rows = [(1, "s1", "ph", T.replace(microsecond=100000), 1.0), (2, "s1", "ph", T.replace(microsecond=900000), 2.0)]
    out, n = insert_new_facts(clean(spark, rows), spark.createDataFrame([], schemas.MEASUREMENTS))
    assert n == 1 and out.first().value == 2.0 and out.first().date_time == "2026-05-03 04:45:30"


def test_null_key_part_loaded_twice_gives_one_fact(spark):
    wh = warehouse(spark)
    offered = clean(spark, [(1, None, "ph", T, 1.0)])
    load_star_schema(wh, offered, updates(spark, []))
    load_star_schema(wh, offered, updates(spark, []))
    assert len(facts(wh)) == 1


def test_dimension_upsert_last_name_wins(spark):
    dim = spark.createDataFrame([("s1", "Old"), ("S1", "Upper"), ("s2", "Other")], schemas.STATIONS)
    new = spark.createDataFrame([("s1", "New")], schemas.STATIONS)
    got = sorted(tuple(r) for r in upsert_stations(dim, new).collect())
    assert got == [("S1", "Upper"), ("s1", "New"), ("s2", "Other")]
    wh = warehouse(spark)
    load_star_schema(wh, clean(spark, [(1, "s1", "ph", T, 1.0)]), updates(spark, [(1, "S1", "First"), (2, "s1", "Second")]))
    assert [tuple(r) for r in wh.read_stations().collect()] == [("s1", "Second")]


def test_interrupted_load_is_invisible_and_rerun_completes(spark):
    rows = [(i, "s1", "ph", T - dt.timedelta(minutes=i), float(i)) for i in range(5)]
    ups = updates(spark, [(1, "s1", "Name")])
    straight = warehouse(spark)
    load_star_schema(straight, clean(spark, rows), ups)

    wh = warehouse(spark)
    with pytest.raises(LoadInterrupted):
        load_star_schema(wh, clean(spark, rows), ups, stop_before_fact_commit=True)
    assert wh.read_facts().count() == 0
    assert wh.read_stations().count() == 1
    load_star_schema(wh, clean(spark, rows), ups)
    assert facts(wh) == facts(straight)


def test_ids_are_dense_and_follow_stored_order(spark):
    rows = [
        (i, f"s{i % 3}", ["ph", "conductivity"][i % 2], T - dt.timedelta(minutes=i), float(i)) for i in range(40)
    ]
    out, n = insert_new_facts(clean(spark, rows), spark.createDataFrame([], schemas.MEASUREMENTS))
    got = [tuple(r)[:4] for r in out.orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, 41))
    keys = [(g[1], g[2], g[3]) for g in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], [-ord(c) for c in k[2]]))


def test_init_leaves_existing_tables_alone(spark):
    wh = warehouse(spark)
    assert wh.init() is True
    wh.replace_stations(spark.createDataFrame([("s1", "A")], schemas.STATIONS))
    wh.write_batch(spark.createDataFrame([(1, "s1", "ph", "2026-01-01 00:00:00", 1.0)], schemas.MEASUREMENTS))
    assert wh.init() is False
    assert wh.read_stations().count() == 1 and wh.read_facts().count() == 1


def test_only_usable_landed_rows_become_facts(spark):
    raw = spark.createDataFrame([
        (1, "WEIR 2", "Water Level", "2026-05-03T04:45:30.75+01:00", " 1.5"),
        (2, "WEIR 2", "Water Level", "2026-05-03T05:10:00", None),
        (3, "WEIR 2", "Water Level", "03/05/2026 06:00", "1.7"),
        (4, "MILL", "PH", "2026-05-03T04:45:30", "n/a"),
        (5, "MILL", "PH", "2026-05-01 00:00:00", "7"),
        (6, "MILL", "PH", "2026-05-01 00:00:00", None),  # the correction erases the reading
    ], schemas.RAW_READINGS)
    wh = warehouse(spark)
    load_star_schema(wh, clean_readings(raw), updates(spark, []))
    assert facts(wh) == [(1, "weir_2", "water_level", "2026-05-03 04:45:30", 1.5)]
