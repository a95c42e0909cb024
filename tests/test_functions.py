import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import (
    format_snapshot_time,
    format_stored_time,
    is_lenient_number,
    is_strict_number,
    normalize_text,
    ntz_to_epoch_micros,
    parse_lenient_value,
    parse_number_text,
    parse_reading_time,
    utc_date,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_}")


TIME_CASES = {
    "2026-05-03T04:45:30": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03t04:45:30": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03 04:45:30": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30Z": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30z": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30+01:00": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30-05:30": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30+25:00": dt.datetime(2026, 5, 3, 4, 45, 30),
    "2026-05-03T04:45:30.5": dt.datetime(2026, 5, 3, 4, 45, 30, 500000),
    "2026-05-03T04:45:30.123456Z": dt.datetime(2026, 5, 3, 4, 45, 30, 123456),
    "2026-05-03T04:45:30.1234567": None,
    "2026-02-30T00:00:00": None,
    "2026-05-03T24:00:00": None,
    "11/02/2026 20:01": None,
    "not a date": None,
    "": None,
    " 2026-05-03T04:45:30": None,
    "2026-05-03T04:45:30 ": None,
    "2026-05-03": None,
    "2026-05-03T20:01": None,
    "2026-05-03_04:45:30": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/Los_Angeles", "Asia/Kolkata"])
def test_parse_reading_time_is_zone_independent(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_col(spark, list(TIME_CASES))
        got = {r.c: r.t for r in df.select("c", parse_reading_time("c").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == TIME_CASES


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_format_stored_time_cuts_fraction_across_dst(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_col(spark, ["2026-03-29 01:30:00.5", "2026-10-25 01:30:00.999999", "2026-01-01 00:00:00"])
        t = parse_reading_time("c")
        rows = df.select(format_stored_time(t).alias("s"), format_snapshot_time(t).alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in rows] == ["2026-03-29 01:30:00", "2026-10-25 01:30:00", "2026-01-01 00:00:00"]
    assert [r.f for r in rows] == ["2026-03-29 01:30:00.500000", "2026-10-25 01:30:00.999999", "2026-01-01 00:00:00"]


def test_epoch_micros_and_utc_date(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2026-03-08 02:30:00.25"])
        row = df.select(
            ntz_to_epoch_micros(parse_reading_time("c")).alias("m"),
            utc_date(F.lit(dt.datetime(2026, 1, 1, 3, 0, tzinfo=dt.timezone.utc))).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = (dt.datetime(2026, 3, 8, 2, 30, 0, 250000, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.m == int(expected)
    assert row.d == dt.date(2026, 1, 1)


VALUE_CASES = [
    ("1.5", 1.5, True, True),
    (" 6", 6.0, True, True),
    ("\t2e3\n", 2000.0, True, True),
    ("-.5", -0.5, True, True),
    ("1.", 1.0, True, True),
    ("+7E-2", 0.07, True, True),
    ("0", 0.0, True, True),
    ("-1", -1.0, True, True),
    ("Infinity", math.inf, True, True),
    ("-INFINITY", -math.inf, True, True),
    ("NaN", "nan", True, False),
    ("nan", "nan", True, False),
    ("", None, False, False),
    ("n/a", None, False, False),
    ("<0.5", None, False, False),
    ("---", None, False, False),
    ("1d", None, False, False),
    ("0x10", None, False, False),
    ("inf", None, False, False),
    ("1e", None, False, False),
    (".", None, False, False),
    ("abc", None, False, False),
]


def test_value_parsing(spark):
    df = one_col(spark, [v for v, *_ in VALUE_CASES])
    rows = df.select(
        "c", parse_number_text("c").alias("n"), is_strict_number("c").alias("s"), is_lenient_number("c").alias("l"),
        parse_lenient_value("c").alias("lv"),
    ).collect()
    got = {r.c: r for r in rows}
    for text, number, strict, lenient in VALUE_CASES:
        r = got[text]
        if number == "nan":
            assert math.isnan(r.n)
        else:
            assert r.n == number, text
        assert r.s is strict, text
        assert r.l is lenient, text
        assert (r.lv is not None) is lenient, text


def test_null_value_text_is_neither(spark):
    row = one_col(spark, [None]).select(is_strict_number("c").alias("s"), is_lenient_number("c").alias("l")).first()
    assert row.s is False and row.l is False


def test_normalize_text(spark):
    df = one_col(spark, [" A  B", "DISSOLVED\tOXYGEN", "Ä Ö", None, "already_lower"])
    got = [r.n for r in df.select(normalize_text("c").alias("n")).collect()]
    assert got == ["_a__b", "dissolved\toxygen", "ä_ö", None, "already_lower"]
    twice = df.select(normalize_text(normalize_text("c")).alias("n")).collect()
    assert [r.n for r in twice] == got
