"""Warehouse jobs: creating, loading and inspecting the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.config import new_run_dir
from sensorlake.functions import format_stored_time, normalize_text, utc_date
from sensorlake.operators import TARGET_PARAMETERS, clean_readings, type_readings
from sensorlake.operators.dedup import keep_last_arrival
from sensorlake.plans.common import lenient_clean, seeded_warehouse
from sensorlake.plans.sql_common import clean_rows_cte, lenient_value_sql, normalized_sql, parsed_time_sql
from sensorlake.sources import read_landed_readings
from sensorlake.sources.landed import read_measurement_facts, read_station_dim, read_station_updates
from sensorlake.warehouse import Warehouse, append_new_facts, insert_new_facts, load_star_schema
from sensorlake.warehouse.load import LoadInterrupted

FACT_COLUMNS = ["id", "station_id", "parameter", "date_time", "value"]


def _offered_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered rows of the flagship: newest 10 oxygen/conductivity readings per station."""
    raw = read_landed_readings(spark, data_dir)
    return clean_readings(raw, parameters=TARGET_PARAMETERS, per_series_limit=10)


# --- creating the schema ------------------------------------------------------


def init_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both tables when absent, fill them, create again, and count rows.

    The second create must leave the filled tables untouched.
    """
    wh = Warehouse(spark, new_run_dir(spark, "init"))
    wh.init()
    wh.replace_stations(read_station_dim(spark, data_dir))
    wh.write_batch(read_measurement_facts(spark, data_dir))
    wh.init()
    counts = [("stations", wh.read_stations().count()), ("measurements", wh.read_facts().count())]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- dimension ----------------------------------------------------------------


def register_latest(station_updates: DataFrame) -> DataFrame:
    """Per normalised station code, the name of the change with the highest change_seq."""
    return (
        station_updates.select(normalize_text("station_id").alias("station_id"), "station_name", "change_seq")
        .groupBy("station_id")
        .agg(F.max_by("station_name", "change_seq").alias("station_name"))
    )


def upsert_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the register feed to the dimension; last write wins per normalised code."""
    from sensorlake.warehouse import upsert_stations

    wh = Warehouse(spark, new_run_dir(spark, "dimension"))
    wh.init()
    wh.replace_stations(read_station_dim(spark, data_dir))
    updates = register_latest(read_station_updates(spark, data_dir))
    wh.replace_stations(upsert_stations(wh.read_stations(), updates))
    return wh.read_stations()


# --- facts ----------------------------------------------------------------------


def insert_new_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flagship's rows whose key is new; returns the inserted facts."""
    wh = seeded_warehouse(spark, data_dir, "insert")
    return append_new_facts(wh, _offered_latest(spark, data_dir))


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flagship's rows into an empty fact table; ids start at 1."""
    wh = seeded_warehouse(spark, data_dir, "ids", empty=True)
    return append_new_facts(wh, _offered_latest(spark, data_dir))


def _load(spark: SparkSession, data_dir: str, job: str):
    wh = seeded_warehouse(spark, data_dir, job)
    offered = lenient_clean(spark, data_dir)
    result = load_star_schema(wh, offered, read_station_updates(spark, data_dir))
    return wh, offered, result


def load_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing (newest 10 per series) and load it; returns the fact table."""
    wh, _, _ = _load(spark, data_dir, "load")
    return wh.read_facts()


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows offered to the fact load, rows inserted, rows ignored."""
    _, _, result = _load(spark, data_dir, "counts")
    inserted = result.inserted_rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        result.offered_per_station.join(inserted, "station_id", "left")
        .select(
            "station_id",
            "offered",
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        )
        .withColumn("ignored", F.col("offered") - F.col("inserted"))
    )


def rerun_load_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice with the same input; the second run must insert nothing."""
    wh, offered, first = _load(spark, data_dir, "rerun")
    dim_first = wh.read_stations().checkpoint(eager=True)
    second = load_star_schema(wh, offered, read_station_updates(spark, data_dir))
    if second.inserted != 0 or second.offered != first.offered:
        raise AssertionError(f"rerun inserted {second.inserted} rows")
    if dim_first.exceptAll(wh.read_stations()).count() or wh.read_stations().exceptAll(dim_first).count():
        raise AssertionError("rerun changed the station dimension")
    return wh.read_facts()


def resume_after_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after the dimension write and before the fact commit, then rerun it."""
    wh = seeded_warehouse(spark, data_dir, "resume")
    offered = lenient_clean(spark, data_dir)
    updates = read_station_updates(spark, data_dir)
    facts_before = wh.read_facts().count()
    try:
        load_star_schema(wh, offered, updates, stop_before_fact_commit=True)
    except LoadInterrupted:
        pass
    if wh.read_facts().count() != facts_before:
        raise AssertionError("an uncommitted fact batch is visible")
    load_star_schema(wh, offered, updates)
    return wh.read_facts()


def backfill_all_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every clean landed reading (no per-series cut) into an empty fact table."""
    wh = seeded_warehouse(spark, data_dir, "backfill", empty=True)
    append_new_facts(wh, lenient_clean(spark, data_dir, None))
    return wh.read_facts()


def series_watermarks(facts: DataFrame) -> DataFrame:
    """Greatest stored time text per (station_id, parameter)."""
    return facts.groupBy("station_id", "parameter").agg(F.max("date_time").alias("watermark"))


def incremental_load_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append clean readings newer than their series' latest stored time; returns inserted facts."""
    wh = seeded_warehouse(spark, data_dir, "incremental")
    marks = series_watermarks(wh.read_facts())
    clean = lenient_clean(spark, data_dir, None)
    offered = (
        clean.join(marks, ["station_id", "parameter"], "left")
        .where(F.col("watermark").isNull() | (format_stored_time("date_time") > F.col("watermark")))
        .drop("watermark")
    )
    return append_new_facts(wh, offered)


def load_by_day(wh: Warehouse, raw: DataFrame) -> int:
    """Clean and load the raw rows of each ``_day`` in turn; earlier days win stored keys.

    The days are independent except for first-write-wins, so all days are
    cleaned in one pass (dedup per day), the winner of each stored key is the
    earliest day's first row, and ids follow (day, stored order).  The new
    facts are then appended day by day.  Returns their number.
    """
    deduped = keep_last_arrival(raw, key=("_day", "station_id", "parameter", "date_time"))
    typed = type_readings(deduped, carry=("_day",))
    rows, n = insert_new_facts(typed, wh, leading=[F.col("_day").asc()], carry=("_day",))
    if n:
        wh.write_batch(rows.withColumn("landing_day", F.date_format("_day", "yyyy-MM-dd")), partition_by="landing_day")
    return n


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load each UTC landing day in turn; earlier days win stored keys."""
    wh = seeded_warehouse(spark, data_dir, "replay")
    load_by_day(wh, read_landed_readings(spark, data_dir).withColumn("_day", utc_date("landed_at")))
    return wh.read_facts()


# --- reading the fact table ------------------------------------------------------


def scan_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table, read with its declared schema."""
    return read_measurement_facts(spark, data_dir)


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five facts with the smallest ids (a top-k, planned as TakeOrderedAndProject)."""
    return read_measurement_facts(spark, data_dir).orderBy("id").limit(5)


def fact_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its station's name from the dimension, and an orphan flag."""
    facts = read_measurement_facts(spark, data_dir)
    dim = read_station_dim(spark, data_dir).select("station_id", "station_name", F.lit(True).alias("_found"))
    return facts.join(dim, "station_id", "left").select(
        "id", "station_id", "station_name", F.col("_found").isNull().alias("orphan")
    )


def facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts per station, parameter and month, with their value range."""
    facts = read_measurement_facts(spark, data_dir)
    return facts.groupBy("station_id", "parameter", F.substring("date_time", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose key lands again with another value (first write wins ignores it)."""
    facts = read_measurement_facts(spark, data_dir)
    clean = lenient_clean(spark, data_dir, None).withColumn("date_time", format_stored_time("date_time"))
    lo_hi = facts.agg(F.min("date_time"), F.max("date_time")).first()
    clean = clean.where(F.col("date_time").between(lo_hi[0], lo_hi[1])) if lo_hi[0] is not None else clean
    pairs = facts.alias("f").join(clean.alias("c"), ["station_id", "parameter", "date_time"])
    return pairs.where(~F.col("f.value").eqNullSafe(F.col("c.value"))).select(
        "id",
        F.col("c.ingest_seq").alias("ingest_seq"),
        "station_id",
        "parameter",
        "date_time",
        F.col("f.value").alias("stored_value"),
        F.col("c.value").alias("landed_value"),
    )


def dimension_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes spelled in more than one letter case across dimension and facts."""
    dim = read_station_dim(spark, data_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("dim_rows"), F.lit(0).cast("long").alias("fact_rows")
    )
    # Pre-aggregated per exact spelling before the union: the facts shrink map-side.
    facts = read_measurement_facts(spark, data_dir).groupBy("station_id").agg(
        F.lit(0).cast("long").alias("dim_rows"), F.count(F.lit(1)).alias("fact_rows")
    )
    both = dim.unionByName(facts)
    return (
        both.groupBy(F.lower("station_id").alias("station_key"))
        .agg(
            F.array_sort(F.collect_set("station_id")).alias("spellings"),
            F.sum("dim_rows").cast("long").alias("dim_rows"),
            F.sum("fact_rows").cast("long").alias("fact_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


# --- reference SQL ------------------------------------------------------------------

_TARGETS = "parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')"
_TOP10 = "QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) <= 10"


def inserted_rows_sql(existing: str | None, leading: str = "") -> str:
    """CTEs turning ``offered`` into ``inserted`` (first write wins, dense ids)."""
    lead = f"{leading}, " if leading else ""
    not_stored = (
        f"""WHERE NOT EXISTS (SELECT 1 FROM {existing} m WHERE m.station_id IS NOT DISTINCT FROM f.station_id
             AND m.parameter IS NOT DISTINCT FROM f.parameter AND m.date_time IS NOT DISTINCT FROM f.stored)"""
        if existing
        else ""
    )
    start = f"(SELECT coalesce(max(id), 0) FROM {existing})" if existing else "0"
    return f"""
keyed AS (SELECT *, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS stored FROM offered),
firsts AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, stored ORDER BY {lead}date_time DESC, ingest_seq) = 1
),
new_rows AS (SELECT * FROM firsts f {not_stored}),
inserted AS (
  SELECT {start} + row_number() OVER (ORDER BY {lead}station_id, parameter, date_time DESC, ingest_seq) AS id,
         station_id, parameter, stored AS date_time, value
  FROM new_rows
)"""


def _flagship_offered() -> str:
    return f"{clean_rows_cte(_TARGETS)}, offered AS (SELECT * FROM clean {_TOP10})"


def _lenient_offered(cut: bool = True) -> str:
    return f"{clean_rows_cte()}, offered AS (SELECT * FROM clean {_TOP10 if cut else ''})"


INSERT_NEW_FACTS_SQL = f"WITH {_flagship_offered()}, {inserted_rows_sql('measurement_facts')} SELECT * FROM inserted"
ASSIGN_FACT_IDS_SQL = f"WITH {_flagship_offered()}, {inserted_rows_sql(None)} SELECT * FROM inserted"
LOAD_STAR_SCHEMA_SQL = (
    f"WITH {_lenient_offered()}, {inserted_rows_sql('measurement_facts')} "
    "SELECT * FROM measurement_facts UNION ALL SELECT * FROM inserted"
)
BACKFILL_ALL_CLEAN_READINGS_SQL = f"WITH {_lenient_offered(cut=False)}, {inserted_rows_sql(None)} SELECT * FROM inserted"
INCREMENTAL_LOAD_NEW_READINGS_SQL = f"""
WITH {clean_rows_cte()},
marks AS (SELECT station_id, parameter, max(date_time) AS watermark FROM measurement_facts GROUP BY ALL),
offered AS (
  SELECT c.* FROM clean c LEFT JOIN marks m USING (station_id, parameter)
  WHERE m.watermark IS NULL OR strftime(c.date_time, '%Y-%m-%d %H:%M:%S') > m.watermark
),
{inserted_rows_sql('measurement_facts')}
SELECT * FROM inserted
"""
LOAD_ROW_COUNTS_SQL = f"""
WITH {_lenient_offered()}, {inserted_rows_sql('measurement_facts')},
o AS (SELECT station_id, count(*) AS offered FROM offered GROUP BY 1),
i AS (SELECT station_id, count(*) AS inserted FROM inserted GROUP BY 1)
SELECT o.station_id, o.offered, coalesce(i.inserted, 0) AS inserted, o.offered - coalesce(i.inserted, 0) AS ignored
FROM o LEFT JOIN i USING (station_id)
"""
REPLAY_DAILY_LOADS_SQL = f"""
WITH landed AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM readings_landed),
dedup AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY day, station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
),
typed AS (
  SELECT ingest_seq, day, {normalized_sql('station_id')} AS station_id, {normalized_sql('parameter')} AS parameter,
         {parsed_time_sql('date_time')} AS date_time, {lenient_value_sql('value')} AS value
  FROM dedup
),
offered AS (
  SELECT * FROM typed
  WHERE date_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND parameter IS NOT NULL
),
{inserted_rows_sql('measurement_facts', leading='day')}
SELECT * FROM measurement_facts UNION ALL SELECT * FROM inserted
"""
UPSERT_STATION_DIMENSION_SQL = f"""
WITH latest AS (
  SELECT {normalized_sql('station_id')} AS station_id, arg_max_null(station_name, change_seq) AS station_name
  FROM station_updates GROUP BY 1
)
SELECT * FROM station_dim WHERE station_id NOT IN (SELECT station_id FROM latest)
UNION ALL SELECT * FROM latest
"""
INIT_STAR_SCHEMA_SQL = """
SELECT 'stations' AS table_name, count(*) AS rows FROM station_dim
UNION ALL SELECT 'measurements', count(*) FROM measurement_facts
"""
SCAN_FACT_TABLE_SQL = "SELECT * FROM measurement_facts"
PREVIEW_FACTS_SQL = "SELECT * FROM measurement_facts ORDER BY id LIMIT 5"
FACT_STATION_LOOKUP_SQL = """
SELECT f.id, f.station_id, d.station_name, d.station_id IS NULL AS orphan
FROM measurement_facts f LEFT JOIN station_dim d ON d.station_id = f.station_id
"""
FACTS_BY_MONTH_SQL = """
SELECT station_id, parameter, substr(date_time, 1, 7) AS month, count(*) AS facts,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM measurement_facts GROUP BY 1, 2, 3
"""
IGNORED_CORRECTIONS_SQL = f"""
WITH {clean_rows_cte()}
SELECT f.id, c.ingest_seq, f.station_id, f.parameter, f.date_time, f.value AS stored_value, c.value AS landed_value
FROM measurement_facts f JOIN clean c
  ON c.station_id = f.station_id AND c.parameter = f.parameter
 AND strftime(c.date_time, '%Y-%m-%d %H:%M:%S') = f.date_time
WHERE f.value IS DISTINCT FROM c.value
"""
DIMENSION_CASE_CONFLICTS_SQL = """
WITH ids AS (
  SELECT station_id, 1 AS d, 0 AS f FROM station_dim
  UNION ALL SELECT station_id, 0, 1 FROM measurement_facts
)
SELECT lower(station_id) AS station_key, list_sort(list(DISTINCT station_id)) AS spellings,
       sum(d) AS dim_rows, sum(f) AS fact_rows
FROM ids GROUP BY 1 HAVING count(DISTINCT station_id) >= 2
"""


def station_register_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each register station: the change with the highest change_seq wins."""
    updates = read_station_updates(spark, data_dir)
    latest = F.max_by(
        F.struct("station_name", "river_name", "latitude", "longitude", "status", "updated_at"), "change_seq"
    )
    return (
        updates.groupBy(F.upper(F.trim("station_id")).alias("station_id"))
        .agg(latest.alias("s"), F.count(F.lit(1)).alias("changes"))
        .select("station_id", "s.*", "changes")
    )


STATION_REGISTER_CURRENT_SQL = """
SELECT upper(trim(station_id)) AS station_id,
       arg_max_null(station_name, change_seq) AS station_name, arg_max_null(river_name, change_seq) AS river_name,
       arg_max_null(latitude, change_seq) AS latitude, arg_max_null(longitude, change_seq) AS longitude,
       arg_max_null(status, change_seq) AS status, arg_max_null(updated_at, change_seq) AS updated_at,
       count(*) AS changes
FROM station_updates GROUP BY 1
"""
