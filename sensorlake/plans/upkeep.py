"""Jobs that keep the star schema right over time: history, corrections, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import new_run_dir
from sensorlake.functions import normalize_text, ntz_to_epoch_micros, parse_reading_time
from sensorlake.operators.asof import join_in_force, validity_periods
from sensorlake.plans.common import lenient_clean, stage
from sensorlake.plans.loads import inserted_rows_sql
from sensorlake.plans.sql_common import clean_rows_cte, normalized_sql, parsed_time_sql
from sensorlake.sources.landed import read_measurement_facts, read_station_dim, read_station_updates
from sensorlake.warehouse import Warehouse, append_new_facts
from sensorlake.warehouse.merge import merge_corrections
from sensorlake.warehouse.store import month_of


def monthly_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A fresh warehouse holding the stored facts by month."""
    wh = Warehouse(spark, new_run_dir(spark, job))
    wh.init()
    wh.write_batch(read_measurement_facts(spark, data_dir))
    return wh


# --- station history ------------------------------------------------------------


def station_history(station_updates: DataFrame) -> DataFrame:
    """Every state of every station with the period it was in force."""
    keyed = station_updates.select(
        normalize_text("station_id").alias("station_key"),
        "station_name", "river_name", "status", "change_seq", F.col("updated_at").alias("valid_from"),
    )
    return validity_periods(keyed, "station_key", "valid_from", "change_seq")


def facts_with_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact with its station's name, river and status at the time of the reading."""
    history = stage(station_history(read_station_updates(spark, data_dir)), f"{new_run_dir(spark, 'history')}/station_history")
    facts = read_measurement_facts(spark, data_dir).select(
        "id", "station_id", "date_time",
        normalize_text("station_id").alias("station_key"),
        ntz_to_epoch_micros(parse_reading_time("date_time")).alias("read_at"),
    )
    states = ["station_name", "river_name", "status", "valid_from"]
    return join_in_force(facts, history, "station_key", "read_at", "valid_from", states).drop("station_key", "read_at")


FACTS_WITH_STATION_HISTORY_SQL = f"""
WITH changes AS (
  SELECT {normalized_sql('station_id')} AS station_key, * FROM station_updates
  QUALIFY row_number() OVER (PARTITION BY station_key, updated_at ORDER BY change_seq DESC) = 1
),
timed AS (
  SELECT id, station_id, date_time, {normalized_sql('station_id')} AS station_key,
         {parsed_time_sql('date_time')} AT TIME ZONE 'UTC' AS read_at
  FROM measurement_facts
)
SELECT f.id, f.station_id, f.date_time, c.station_name, c.river_name, c.status, c.updated_at AS valid_from
FROM timed f ASOF LEFT JOIN changes c ON f.station_key = c.station_key AND f.read_at >= c.updated_at
"""


# --- corrections ------------------------------------------------------------------


def merge_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing into the stored facts; each fact with the value it replaced, if any."""
    wh = monthly_warehouse(spark, data_dir, "merge")
    result = merge_corrections(wh, lenient_clean(spark, data_dir, None))
    previous = result.replaced.select("id", F.col("value").alias("previous_value"))
    return wh.read_facts().join(previous, "id", "left")


MERGE_CORRECTED_READINGS_SQL = f"""
WITH {clean_rows_cte()},
latest AS (
  SELECT station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, arg_max(value, ingest_seq) AS value
  FROM clean GROUP BY ALL
)
SELECT m.id, m.station_id, m.parameter, m.date_time, coalesce(l.value, m.value) AS value,
       CASE WHEN l.value <> m.value THEN m.value END AS previous_value
FROM measurement_facts m LEFT JOIN latest l
  ON l.station_id = m.station_id AND l.parameter = m.parameter AND l.date_time = m.date_time
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM measurement_facts)
         + row_number() OVER (ORDER BY station_id, parameter, date_time DESC),
       station_id, parameter, date_time, value, NULL
FROM latest l WHERE NOT EXISTS (
  SELECT 1 FROM measurement_facts m
  WHERE m.station_id IS NOT DISTINCT FROM l.station_id AND m.parameter = l.parameter AND m.date_time = l.date_time)
"""


def catch_up_missed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every clean reading that the stored facts lack, however old; only its months are read and added to."""
    wh = monthly_warehouse(spark, data_dir, "catch_up")
    before = wh.max_fact_id()
    append_new_facts(wh, lenient_clean(spark, data_dir, None))
    return wh.read_facts().select("*", month_of("date_time").alias("month"), (F.col("id") > before).alias("loaded"))


CATCH_UP_MISSED_FACTS_SQL = f"""
WITH {clean_rows_cte()}, offered AS (SELECT * FROM clean), {inserted_rows_sql('measurement_facts')}
SELECT *, substr(date_time, 1, 7) AS month, false AS loaded FROM measurement_facts
UNION ALL SELECT *, substr(date_time, 1, 7), true FROM inserted
"""


# --- dimension repair -----------------------------------------------------------------


def repaired_stations(stations: DataFrame, facts: DataFrame, station_updates: DataFrame) -> DataFrame:
    """One row per station, whatever its spellings, with the best name and the rows found.

    The name comes from the station's latest named register change, else from the
    stored row that is spelled like the facts, else it is the least of the other
    stored names.
    """
    key = normalize_text("station_id").alias("station_key")
    named = F.col("station_name").isNotNull()
    # Each table shrinks to a row per spelling before the three are put together.
    register = station_updates.groupBy("station_id").agg(
        F.max(F.when(named, F.struct("change_seq", "station_name"))).alias("registered")
    ).select(key, "registered")
    exact = F.col("station_id") == normalize_text("station_id")
    stored = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("dim_rows"), F.min("station_name").alias("least")).select(
        key, "dim_rows", F.when(exact, F.col("least")).alias("exact_name"), F.when(~exact, F.col("least")).alias("other_name")
    )
    counted = facts.groupBy("station_id").agg(F.count(F.lit(1)).alias("facts")).select(key, "facts")
    every = register.unionByName(stored, allowMissingColumns=True).unionByName(counted, allowMissingColumns=True)
    return every.groupBy(F.col("station_key").alias("station_id")).agg(
        F.coalesce(F.max("registered")["station_name"], F.min("exact_name"), F.min("other_name")).alias("station_name"),
        F.coalesce(F.sum("dim_rows"), F.lit(0)).alias("dim_rows"),
        F.coalesce(F.sum("facts"), F.lit(0)).alias("facts"),
    )


def rebuild_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dimension so that every fact finds exactly one station; written as its next version."""
    wh = Warehouse(spark, new_run_dir(spark, "repair"))
    wh.init()
    wh.replace_stations(read_station_dim(spark, data_dir))
    repaired = repaired_stations(wh.read_stations(), read_measurement_facts(spark, data_dir), read_station_updates(spark, data_dir))
    repaired = wh.stage(repaired, "stations")
    wh.replace_stations(repaired)
    return wh.read_stations().join(repaired.drop("station_name"), "station_id")


REBUILD_STATION_DIMENSION_SQL = f"""
WITH keys AS (
  SELECT {normalized_sql('station_id')} AS k FROM station_dim UNION SELECT {normalized_sql('station_id')} FROM measurement_facts
  UNION SELECT {normalized_sql('station_id')} FROM station_updates
)
SELECT k AS station_id,
       coalesce(
         (SELECT arg_max(station_name, change_seq) FROM station_updates u
          WHERE {normalized_sql('u.station_id')} = k AND station_name IS NOT NULL),
         (SELECT min(station_name) FROM station_dim d WHERE d.station_id = k),
         (SELECT min(station_name) FROM station_dim d WHERE {normalized_sql('d.station_id')} = k)) AS station_name,
       (SELECT count(*) FROM station_dim d WHERE {normalized_sql('d.station_id')} = k) AS dim_rows,
       (SELECT count(*) FROM measurement_facts m WHERE {normalized_sql('m.station_id')} = k) AS facts
FROM keys
"""
