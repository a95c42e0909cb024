"""The whole run for all stations: responses -> raw rows -> clean rows -> star schema.

Steps: each station's newest usable catalog; the oxygen and conductivity
measures in it; the first 10 items of each measure's newest usable readings
response (failed responses are skipped, or end a strict run); raw snapshot; lenient
cleaning (newest 10 per series); clean snapshot; dimension upsert for every
station with raw rows; fact append.  Stations without raw rows get no
writes, and a run without raw rows writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import new_run_dir
from sensorlake.functions import normalize_text
from sensorlake.plans.catalog import fetch_raw_counted, fetch_raw_cte, latest_catalog, tracked_measures
from sensorlake.plans.loads import inserted_rows_sql
from sensorlake.plans.sql_common import normalized_sql, parsed_time_sql
from sensorlake.plans.common import seeded_warehouse, stage
from sensorlake.plans.station_runs import station_runs, strict_raw_cte
from sensorlake.plans.transform import run_transform
from sensorlake.sources import read_measure_responses, read_reading_responses
from sensorlake.sources.landed import read_parameter_rules, read_station_updates
from sensorlake.warehouse import Warehouse, load_star_schema

STAGES = (
    "measures_found",
    "measures_selected",
    "raw_rows",
    "clean_rows",
    "facts_offered",
    "facts_inserted",
    "stations_written",
)


@dataclass
class RunReport:
    counts: dict[str, int] = field(default_factory=dict)
    raw_snapshot: str | None = None
    clean_snapshot: str | None = None
    aborted: DataFrame | None = None

    def as_rows(self) -> list[tuple[str, int]]:
        return [(s, int(self.counts.get(s, 0))) for s in STAGES]


def run_station_pipeline(
    measure_responses: DataFrame,
    reading_responses: DataFrame,
    station_updates: DataFrame,
    warehouse: Warehouse,
    out_dir: str,
    readings_limit: int = 10,
    per_series_limit: int = 10,
    strict: bool = False,
    rules: DataFrame | None = None,
) -> RunReport:
    """Run the whole pipeline and return per-stage row counts.

    With ``strict``, a failed response among the run's own requests (see
    :mod:`~sensorlake.plans.station_runs`) ends it with an error before anything
    is loaded; :func:`run_stations_strictly` stops only the stations concerned.  ``rules`` (parameter, unit_name) leave out measures
    in other units, so that one series does not mix two.
    """
    if strict:
        if failed := station_runs(measure_responses, reading_responses, rules).aborted.first():
            raise ValueError(f"{failed['endpoint']} request {failed['request_id']} failed: {failed['reason']}")
    report = RunReport()
    catalog = latest_catalog(measure_responses).persist(StorageLevel.MEMORY_AND_DISK)
    report.counts["measures_found"] = catalog.count()
    report.counts["measures_selected"] = tracked_measures(catalog, rules).count()

    raw, n_raw = fetch_raw_counted(measure_responses, reading_responses, readings_limit, catalog=catalog, rules=rules)
    catalog.unpersist()
    # The double, as the shortest text that reads back to the same value.
    raw = raw.withColumn("value", F.col("value").cast("string"))
    report.counts["raw_rows"] = n_raw
    return load_raw_rows(report, raw, station_updates, warehouse, out_dir, per_series_limit)


def load_raw_rows(
    report: RunReport, raw: DataFrame, station_updates: DataFrame, warehouse: Warehouse, out_dir: str, per_series_limit: int = 10
) -> RunReport:
    """Clean raw rows and load them, unless there are none."""
    if report.counts["raw_rows"] == 0:
        return report
    out = run_transform(raw, out_dir, strict=False, per_series_limit=per_series_limit)
    report.raw_snapshot, report.clean_snapshot = out.raw_snapshot, out.clean_snapshot
    stations = raw.select(normalize_text("station_id").alias("station_id")).distinct()
    result = load_star_schema(warehouse, out.clean, station_updates, dimension_stations=stations)
    report.counts["clean_rows"] = result.offered
    report.counts["facts_offered"] = result.offered
    report.counts["facts_inserted"] = result.inserted
    report.counts["stations_written"] = stations.count()
    return report


def run_stations_strictly(
    measure_responses: DataFrame,
    reading_responses: DataFrame,
    station_updates: DataFrame,
    warehouse: Warehouse,
    out_dir: str,
    rules: DataFrame,
) -> RunReport:
    """One all-or-nothing run per station, with the measures and units that ``rules`` name.

    A failed request keeps its whole station out; ``report.aborted`` names the
    requests and reasons.  The other stations are cleaned and loaded.
    """
    runs = station_runs(measure_responses, reading_responses, rules)
    report = RunReport(aborted=stage(runs.aborted, f"{out_dir}/aborted_runs"))
    raw, report.counts["raw_rows"] = runs.numbered_rows()
    return load_raw_rows(report, raw.withColumn("value", F.col("value").cast("string")), station_updates, warehouse, out_dir)


def _run(spark: SparkSession, data_dir: str) -> tuple[Warehouse, RunReport]:
    wh = seeded_warehouse(spark, data_dir, "run")
    report = run_station_pipeline(
        read_measure_responses(spark, data_dir),
        read_reading_responses(spark, data_dir),
        read_station_updates(spark, data_dir),
        wh,
        new_run_dir(spark, "run_files"),
    )
    return wh, report


def run_station_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run over the logged responses; returns the fact table afterwards."""
    wh, _ = _run(spark, data_dir)
    return wh.read_facts()


def strict_station_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict runs of all stations over the logged responses; returns the fact table afterwards."""
    wh = seeded_warehouse(spark, data_dir, "strict")
    run_stations_strictly(
        read_measure_responses(spark, data_dir),
        read_reading_responses(spark, data_dir),
        read_station_updates(spark, data_dir),
        wh,
        new_run_dir(spark, "strict_files"),
        read_parameter_rules(spark, data_dir),
    )
    return wh.read_facts()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each stage of the whole run."""
    _, report = _run(spark, data_dir)
    return spark.createDataFrame(report.as_rows(), "stage string, rows bigint")




def _run_sql_ctes(raw: str) -> str:
    return f"""{raw},
raw_last AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
),
typed AS (
  SELECT ingest_seq, {normalized_sql('station_id')} AS station_id, {normalized_sql('parameter')} AS parameter,
         {parsed_time_sql('date_time')} AS date_time, value
  FROM raw_last
),
offered AS (
  SELECT * FROM typed
  WHERE date_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND parameter IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) <= 10
),
{inserted_rows_sql('measurement_facts')}"""


RUN_STATION_ETL_SQL = f"WITH {_run_sql_ctes(fetch_raw_cte())} SELECT * FROM measurement_facts UNION ALL SELECT * FROM inserted"

STRICT_STATION_RUNS_SQL = f"WITH {_run_sql_ctes(strict_raw_cte())} SELECT * FROM measurement_facts UNION ALL SELECT * FROM inserted"

STAGE_ROW_COUNTS_SQL = f"""
WITH {_run_sql_ctes(fetch_raw_cte())}
SELECT 'measures_found' AS stage, (SELECT count(*) FROM latest_catalog) AS rows
UNION ALL SELECT 'measures_selected',
  (SELECT count(*) FROM latest_catalog WHERE parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY'))
UNION ALL SELECT 'raw_rows', (SELECT count(*) FROM raw)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM offered)
UNION ALL SELECT 'facts_offered', (SELECT count(*) FROM offered)
UNION ALL SELECT 'facts_inserted', (SELECT count(*) FROM inserted)
UNION ALL SELECT 'stations_written', (SELECT count(DISTINCT {normalized_sql('station_id')}) FROM raw)
"""
