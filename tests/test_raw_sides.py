"""Accepting, refusing and quarantining raw readings.  All readings are made up for the tests."""

import datetime as dt

from sensorlake import schemas
from sensorlake.operators import all_clean_readings
from sensorlake.operators.deliveries import accept_deliveries
from sensorlake.operators.quarantine import split_readings


def test_every_reading_is_on_exactly_one_side(spark, tmp_path):
    now = "2026-05-03T04:45:30"
    cases = [
        ("Water Level", "M", now, " 2.5", None), ("water_level", "ft", now, "20", None), ("WATER LEVEL", "m", now, "20", None),
        ("water level", "cm", now, "2", "wrong_unit"), ("water level", None, now, "2", "wrong_unit"), ("water level", "m", now, "11", "out_of_range"),
        ("water level", "cm", now, "x", "no_value"), ("water level", "cm", "then", "x", "no_time"), (None, None, "then", None, "no_parameter"),
        ("ph", None, now, "-Infinity", None), ("ph", None, now, "NaN", "no_value"), ("ph", None, now, None, "no_value"), ("flow", None, now, "0", None),
    ]
    rows = [(i, "f", "S", "m", p, u, t, v, "Good", dt.datetime(2026, 5, 4)) for i, (p, u, t, v, _) in enumerate(cases)]
    landed = spark.createDataFrame(rows + rows[:3], schemas.LANDED_READINGS)
    rules = [("WATER LEVEL", "m", 0.0, 10.0), ("WATER LEVEL", "FT", 15.0, 30.0), ("FLOW", None, 0.0, 5.0)]
    accepted, quarantined = split_readings(landed, spark.createDataFrame(rules, schemas.PARAMETER_RULES), str(tmp_path / "out"))
    reasons = {r["ingest_seq"]: r["reason"] for r in quarantined.collect()}
    good = {r["ingest_seq"]: (r["date_time"], r["value"]) for r in accepted.collect()}
    assert reasons == {i: c[4] for i, c in enumerate(cases) if c[4]}
    assert set(good) == {i for i, c in enumerate(cases) if not c[4]} and good[0] == (dt.datetime(2026, 5, 3, 4, 45, 30), 2.5)
    assert accepted.count() + quarantined.count() == len(cases)
    assert quarantined.where("ingest_seq = 7").select(*landed.columns).first() == landed.where("ingest_seq = 7").first()


def test_deliveries_are_matched_by_name_or_refused_whole(spark):
    row = (1, "S", "PH", "2026-05-03T04:45:30", "7.5")
    plain = spark.createDataFrame([row], schemas.RAW_READINGS)
    turned = spark.createDataFrame([("8", 2, "2026-05-03 05:00:00", "PH", "S")], "VALUE string, `Ingest Seq` long, `date time` string, Parameter string, `STATION ID` string")
    # Would replace the first reading if it were not refused.
    lacking = plain.withColumn("ingest_seq", plain["ingest_seq"] + 9).drop("value")
    twice = plain.withColumn("Station ID", plain["station_id"])
    rows, refused = accept_deliveries({"plain": plain, "turned": turned, "lacking": lacking, "twice": twice})
    assert refused == {"lacking": "missing value", "twice": "columns 'station_id' and 'Station ID' both become 'station_id'"}
    assert {(r["ingest_seq"], r["value"]) for r in all_clean_readings(rows).collect()} == {(1, 7.5), (2, 8.0)}
    assert accept_deliveries({"lacking": lacking})[0] is None
