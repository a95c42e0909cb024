"""Streaming jobs give the same result for any batch split and after a restart.

Landed rows are made up for the tests.
"""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import all_clean_readings, keep_first_arrival
from sensorlake.operators.cleaning import clean_readings_to_load
from sensorlake.operators.dedup import RAW_KEY
from sensorlake.streaming import first_arrivals, landed_to_facts, latest_per_series
from sensorlake.streaming.tables import BatchTable, SeenKeys
from sensorlake.warehouse import Warehouse
from sensorlake.warehouse.load import first_per_key


def landed(spark):
    rows = []
    for i in range(1, 61):
        station = "S1" if i % 3 else " s2"
        param = "PH" if i % 4 else None
        minute = i % 17
        value = None if i % 11 == 0 else ("n/a" if i % 13 == 0 else str(i / 2))
        rows.append((i, f"f{i // 20}", station, "m", param, None, f"2026-05-03T20:{minute:02d}:00", value, "Good", None))
    return spark.createDataFrame(rows, schemas.LANDED_READINGS)


def run_split(spark, job, parts, restart_after=None):
    base = tempfile.mkdtemp(dir="/tmp")
    df = landed(spark)
    landing = os.path.join(base, "landing")
    chunks = list(range(parts))
    lo, step = 1, 60 // parts
    for p in chunks:
        df.where((F.col("ingest_seq") >= lo + p * step) & (F.col("ingest_seq") < lo + (p + 1) * step)) \
            .coalesce(1).write.parquet(os.path.join(landing, f"part{p:03d}"))
        if restart_after is not None and p == restart_after:
            job(f"{landing}/*", base)
    return job(f"{landing}/*", base)


def test_first_arrivals_independent_of_split_and_restart(spark):
    expected = sorted(r.ingest_seq for r in keep_first_arrival(landed(spark)).collect())

    def job(landing, base):
        return first_arrivals(spark, landing, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)

    for parts, restart in [(1, None), (3, None), (4, 1)]:
        got = sorted(r.ingest_seq for r in run_split(spark, job, parts, restart).collect())
        assert got == expected


def test_seen_keys_are_not_looked_up_in_the_sink(spark, monkeypatch):
    reads = []
    read = BatchTable.read
    monkeypatch.setattr(BatchTable, "read", lambda sink: reads.append(sink) or read(sink))

    def job(landing, base):
        return first_arrivals(spark, landing, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)

    run_split(spark, job, 3)
    assert len(reads) == 1  # the result, after the last micro-batch


def test_seen_keys_of_other_months_are_not_read(spark, tmp_path):
    seen = SeenKeys(spark, str(tmp_path / "seen"), schemas.LANDED_READINGS, RAW_KEY, "date_time")
    rows = landed(spark)
    june = rows.withColumn("date_time", F.regexp_replace("date_time", "-05-", "-06-"))
    seen.add(rows, 0)
    seen.add(june, 1)
    seen.add(june.limit(0), 2)
    new = june.withColumn("station_id", F.lit("new"))
    found = seen.first_unseen(june.unionByName(new), "ingest_seq")
    assert sorted(r.ingest_seq for r in found.collect()) == sorted(r.ingest_seq for r in keep_first_arrival(new).collect())
    assert re.search(r"PartitionFilters: \[[^]]*months", found._jdf.queryExecution().toString())


def test_first_arrivals_after_a_stop_between_rows_and_keys(spark, monkeypatch):
    def job(landing, base):
        with monkeypatch.context() as m:
            m.setattr(SeenKeys, "add", lambda *_: 1 / 0)
            with pytest.raises(Exception):
                first_arrivals(spark, landing, f"{base}/out", f"{base}/ck")
        return first_arrivals(spark, landing, f"{base}/out", f"{base}/ck")

    got = sorted(r.ingest_seq for r in run_split(spark, job, 2, 0).collect())
    assert got == sorted(r.ingest_seq for r in keep_first_arrival(landed(spark)).collect())


def test_latest_per_series_prefers_newest_then_later_arrival(spark):
    def job(landing, base):
        return latest_per_series(spark, landing, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)

    one = {(r.station_id, r.parameter): (r.date_time, r.ingest_seq) for r in run_split(spark, job, 1).collect()}
    split = {(r.station_id, r.parameter): (r.date_time, r.ingest_seq) for r in run_split(spark, job, 4, 2).collect()}
    assert one == split
    assert one[("s1", "ph")][1] == 50


def test_landed_to_facts_restart_does_not_duplicate(spark):
    def job(landing, base):
        wh = Warehouse(spark, f"{base}/wh")
        return landed_to_facts(spark, landing, wh, f"{base}/ck", max_files_per_trigger=1)

    out = run_split(spark, job, 3, 0)
    keys = [(r.station_id, r.parameter, r.date_time) for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(r.id for r in out.collect()) == list(range(1, len(keys) + 1))


def test_readings_to_load_are_shuffled_once(spark):
    rows = landed(spark)
    # Another spelling of the same facts, and times that differ in the fraction only.
    other = rows.select(*[F.col(c) + 60 if c == "ingest_seq" else F.lower(c).alias(c) if c == "parameter" else F.concat(c, F.lit(".5Z")).alias(c) if c == "date_time" else F.col(c) for c in rows.columns])
    rows = rows.unionByName(other.toDF(*rows.columns))
    found = first_per_key(clean_readings_to_load(rows))
    expected = first_per_key(all_clean_readings(rows))
    assert sorted(r.ingest_seq for r in found.collect()) == sorted(r.ingest_seq for r in expected.collect())
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window [") == 2
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
