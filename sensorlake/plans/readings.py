"""Cleaning jobs over the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import format_stored_time
from sensorlake.operators import TARGET_PARAMETERS, clean_readings, latest_per_group
from sensorlake.plans.sql_common import clean_rows_cte
from sensorlake.sources import read_landed_readings


def latest_clean(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest valid oxygen and conductivity readings of each station, stored-time text."""
    rows = clean_readings(raw, parameters=TARGET_PARAMETERS, per_series_limit=n)
    return rows.select(
        "ingest_seq", "station_id", "parameter", format_stored_time("date_time").alias("date_time"), "value"
    )


def latest_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the 10 newest valid dissolved-oxygen and conductivity readings per station."""
    return latest_clean(read_landed_readings(spark, data_dir))


LATEST_CLEAN_READINGS_SQL = f"""
WITH {clean_rows_cte("parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')")}
SELECT ingest_seq, station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, value
FROM clean
QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) <= 10
"""


def latest_ten_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouping by parameter alone: the 10 newest clean readings per parameter across all stations."""
    raw = read_landed_readings(spark, data_dir)
    rows = clean_readings(raw, parameters=TARGET_PARAMETERS, per_series_limit=None)
    top = latest_per_group(rows, ["parameter"], 10)
    return top.select(
        "ingest_seq", "station_id", "parameter", format_stored_time("date_time").alias("date_time"), "value"
    )


LATEST_TEN_PER_PARAMETER_SQL = f"""
WITH {clean_rows_cte("parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')")}
SELECT ingest_seq, station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, value
FROM clean
QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY date_time DESC, ingest_seq) <= 10
"""
