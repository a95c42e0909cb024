"""Changing stored facts and looking up station history.  Stations and readings are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.asof import join_in_force, validity_periods
from sensorlake.plans.upkeep import repaired_stations
from sensorlake.warehouse import Warehouse, insert_new_facts
from sensorlake.warehouse.merge import compact_facts, merge_corrections
from sensorlake.warehouse.store import month_of

MONTHS = ["2026-01", "2026-02", "2026-03"]


def stored(spark, path, per_month=3, batches=2):
    """A fact table of several batches with facts in every month."""
    wh = Warehouse(spark, str(path))
    wh.init()
    n = 0
    for b in range(batches):
        rows = []
        for month in MONTHS:
            for i in range(per_month):
                n += 1
                rows.append((n, f"s{b}", "ph", f"{month}-{i + 1:02d} 06:00:00", float(n)))
        wh.write_batch(spark.createDataFrame(rows, schemas.MEASUREMENTS))
    return wh


def clean(spark, rows):
    return spark.createDataFrame([(seq, st, "ph", dt.datetime.fromisoformat(t), v) for seq, st, t, v in rows], schemas.CLEAN_READINGS)


def facts(wh):
    return {r["id"]: tuple(r)[1:] for r in wh.read_facts().collect()}


def months_read(df):
    return {f.split("month=")[1][:7] for f in df.inputFiles()}


def test_loads_read_only_the_months_they_touch(spark, tmp_path):
    wh = stored(spark, tmp_path / "wh")
    assert months_read(wh.read_facts()) == set(MONTHS)
    asked = []
    read = wh.read_facts
    wh.read_facts = lambda months=None: asked.append(read(months)) or asked[-1]
    rows, n = insert_new_facts(clean(spark, [(1, "s0", "2026-02-01 06:00:00", 9.0), (2, "s0", "2026-02-20 06:00:00", 9.5)]), wh)
    assert (n, rows.first()["id"]) == (1, 19)
    assert [months_read(df) for df in asked] == [{"2026-02"}]


def test_attached_table_is_read_by_its_time_range(spark, tmp_path):
    rows = [(i, "s", "ph", f"{m}-05 00:00:00", 1.0) for i, m in enumerate(MONTHS, 4)]
    spark.createDataFrame(rows, schemas.MEASUREMENTS).write.parquet(str(tmp_path / "old"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.attach_facts(str(tmp_path / "old"))
    assert wh.max_fact_id() == 6
    february = wh.read_facts(["2026-02"])
    assert [r["id"] for r in february.collect()] == [5]
    assert "GreaterThanOrEqual(date_time,2026-02)" in february._jdf.queryExecution().executedPlan().toString()
    # Compaction moves the rows into the months; the attached files stay.
    before = facts(wh)
    assert compact_facts(wh) == MONTHS
    assert facts(wh) == before and months_read(wh.read_facts(["2026-03"])) == {"2026-03"}
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3


def test_corrections_replace_values_and_stay_on_record(spark, tmp_path):
    wh = stored(spark, tmp_path / "wh")
    before, january = facts(wh), set(wh.read_facts(["2026-01"]).inputFiles())
    landing = clean(spark, [
        (1, "s0", "2026-02-01 06:00:00", 50.0), (3, "s0", "2026-02-01 06:00:00.5", 51.0), (2, "s0", "2026-02-01 06:00:00", 52.0),
        (4, "s0", "2026-01-01 06:00:00", 1.0),  # the stored value again
        (5, "s9", "2026-03-01 00:00:00", 7.0), (6, "s9", "2026-03-02 00:00:00", 8.0), (7, "s1", "2026-04-01 00:00:00", 9.0),
    ])
    result = merge_corrections(wh, landing)
    assert result.inserted == 3
    assert [tuple(r) for r in result.replaced.collect()] == [(4, "s0", "ph", "2026-02-01 06:00:00", 4.0, 51.0)]
    added = {19: ("s1", "ph", "2026-04-01 00:00:00", 9.0), 20: ("s9", "ph", "2026-03-02 00:00:00", 8.0), 21: ("s9", "ph", "2026-03-01 00:00:00", 7.0)}
    expected = {**before, 4: ("s0", "ph", "2026-02-01 06:00:00", 51.0), **added}
    assert facts(wh) == expected
    # A month without a changed value keeps its files.
    assert set(wh.read_facts(["2026-01"]).inputFiles()) == january
    version = wh.version()
    again = merge_corrections(wh, landing)
    assert (again.inserted, again.replaced.count(), facts(wh), wh.version()) == (0, 0, expected, version)
    assert [tuple(r)[:1] for r in wh.read_replaced().collect()] == [(4,)]


def test_interrupted_merge_changes_nothing(spark, tmp_path, monkeypatch):
    wh = stored(spark, tmp_path / "wh")
    before = facts(wh)
    landing = clean(spark, [(1, "s0", "2026-02-01 06:00:00", 50.0), (2, "s0", "2026-02-09 06:00:00", 51.0)])

    def stop(version):
        raise RuntimeError("stopped")

    for change in (lambda: merge_corrections(wh, landing), lambda: compact_facts(wh)):
        with monkeypatch.context() as m:
            m.setattr(wh, "publish", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                change()
        assert facts(wh) == before
    assert merge_corrections(wh, landing).inserted == 1
    assert compact_facts(wh)
    assert facts(wh) == {**before, 4: (*before[4][:3], 50.0), 19: ("s0", "ph", "2026-02-09 06:00:00", 51.0)}


def test_compaction_leaves_one_file_a_month_and_every_row(spark, tmp_path):
    wh = stored(spark, tmp_path / "wh", batches=4)
    wh.write_batch(spark.createDataFrame([(99, "never", "ph", "2026-01-01 00:00:00", 0.0)], schemas.MEASUREMENTS), commit=False)
    before, reader = facts(wh), wh.read_facts()
    assert compact_facts(wh) == MONTHS
    assert facts(wh) == before
    assert len(wh.read_facts().inputFiles()) == len(MONTHS)
    assert reader.count() == len(before)  # an earlier version can still be read
    assert compact_facts(wh) == [] and wh.max_fact_id() == 36
    rows, n = insert_new_facts(clean(spark, [(1, "s0", "2026-02-01 06:00:00", 9.0), (2, "new", "2026-02-01 06:00:00", 9.0)]), wh)
    assert [r["id"] for r in rows.collect()] == [37]


def test_large_months_are_split(spark, tmp_path):
    wh = stored(spark, tmp_path / "wh", per_month=28, batches=20)
    before = facts(wh)
    compact_facts(wh, small=4000)
    assert facts(wh) == before
    files = wh.read_facts().inputFiles()
    assert len(MONTHS) < len(files) < 60


def test_no_file_of_a_large_month_is_much_above_the_small_size(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init()
    for month, n in (("2026-01", 30000), ("2026-02", 18000), ("2026-03", 200)):
        rows = spark.range(n).select(
            F.col("id"), F.format_string("s%d", F.col("id") % 7).alias("station_id"), F.lit("ph").alias("parameter"),
            F.format_string(month + "-%02d 06:%02d:00", F.col("id") % 28 + 1, F.col("id") % 60).alias("date_time"), F.rand(1).alias("value"),
        )
        for part in rows.randomSplit([1.0] * 3, 1):
            wh.write_batch(part)
    small = 100_000
    compact_facts(wh, small)
    assert wh.read_facts().count() == 48200
    sizes = wh.read_facts().groupBy(month_of("date_time").alias("month"), "_metadata.file_path", "_metadata.file_size").count().collect()
    assert max(r["file_size"] for r in sizes) < 1.5 * small
    for month in MONTHS:
        assert sum(r["file_size"] < small for r in sizes if r["month"] == month) <= 1


def test_second_writer_fails_instead_of_losing_rows(spark, tmp_path):
    wh = stored(spark, tmp_path / "wh", batches=1)
    stale = wh.version()
    wh.write_batch(spark.createDataFrame([(50, "s", "ph", "2026-01-01 00:00:00", 0.0)], schemas.MEASUREMENTS))
    with pytest.raises(FileExistsError):
        wh.publish(stale)
    assert 50 in facts(wh)


def test_state_in_force_equals_a_search_through_all_changes(spark):
    draw = random.Random(4)
    day = 86_400_000_000
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda micros: start + dt.timedelta(microseconds=micros)
    changes = [(seq, f"s{draw.randint(0, 3)}", at(draw.randrange(0, 20 * day, day // 4)), f"n{seq}" if seq % 5 else None) for seq in range(60)]
    # Half of all rows belong to one key, some to none that has changes.
    rows = [(i, draw.choice(["s0", "s0", "s0", "s1", "s2", "none", None]), None if i % 50 == 7 else draw.randrange(-day, 25 * day, day // 8)) for i in range(600)]
    offset = int(start.timestamp()) * 1_000_000
    left = spark.createDataFrame([(i, k, m if m is None else m + offset) for i, k, m in rows], "id long, key string, at long")
    feed = spark.createDataFrame(changes, "seq long, key string, since timestamp, name string")
    joined = join_in_force(left, validity_periods(feed, "key", "since", "seq"), "key", "at", "since", ["seq", "name"])
    found = {r["id"]: (r["seq"], r["name"]) for r in joined.collect()}
    assert joined.count() == len(rows) == len(found)
    for i, key, micros in rows:
        past = [(since, seq, name) for seq, k, since, name in changes if k == key and micros is not None and since <= at(micros)]
        assert found[i] == (max(past)[1:] if past else (None, None))


def test_station_history_join_spreads_a_hot_station_over_its_days(spark):
    left = spark.range(10).select("id", F.lit("s").alias("key"), (F.col("id") * 86_400_000_000).alias("at"))
    feed = spark.createDataFrame([(1, "s", dt.datetime(1970, 1, 1))], "seq long, key string, since timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = join_in_force(left, validity_periods(feed, "key", "since", "seq"), "key", "at", "since", ["seq"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftOuter" in line]
    assert len(joins) == 1 and "_day" in joins[0]


def test_repairing_a_repaired_dimension_changes_nothing(spark):
    dim = spark.createDataFrame([("a 1", "Z"), ("A_1", "B"), ("a_2", None), ("A_2", "Upper"), ("a_3", "Own"), ("A_3", "Other")], schemas.STATIONS)
    rows = spark.createDataFrame([(1, "a_1", "ph", "t", 1.0), (2, "a_4", "ph", "t", 1.0)], schemas.MEASUREMENTS)
    feed = spark.createDataFrame(
        [(1, "A 4", "Old", None, None, None, None, None), (3, "a_4", None, None, None, None, None, None), (2, "A_4", "New", None, None, None, None, None)],
        schemas.STATION_UPDATES,
    )
    once = repaired_stations(dim, rows, feed)
    assert {tuple(r) for r in once.collect()} == {("a_1", "B", 2, 1), ("a_2", "Upper", 2, 0), ("a_3", "Own", 2, 0), ("a_4", "New", 0, 1)}
    twice = repaired_stations(once.select("station_id", "station_name"), rows, feed)
    assert {tuple(r)[:2] for r in twice.collect()} == {tuple(r)[:2] for r in once.collect()}


def test_a_merge_computes_the_readings_once(spark, tmp_path):
    from sensorlake.warehouse.merge import merge_corrections

    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    columns = "ingest_seq long, station_id string, parameter string, value double"
    rows = [(i, "s", "ph", float(i)) for i in range(20)]
    clean = spark.createDataFrame(rows, columns).mapInPandas(counted, columns)
    clean = clean.withColumn("date_time", F.lit("2026-05-03 10:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("ingest_seq").cast("int")))
    assert merge_corrections(Warehouse(spark, str(tmp_path / "wh")), clean).inserted == 20
    assert seen.value == 20
