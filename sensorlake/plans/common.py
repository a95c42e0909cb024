"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import new_run_dir, table_path
from sensorlake.operators import all_clean_readings, clean_readings
from sensorlake.sources import read_landed_readings
from sensorlake.sources.landed import read_station_dim
from sensorlake.warehouse import Warehouse


def lenient_clean(spark: SparkSession, data_dir: str, per_series_limit: int | None = 10) -> DataFrame:
    """Clean rows of all landed readings with the lenient value rule."""
    raw = read_landed_readings(spark, data_dir)
    if per_series_limit is None:
        return all_clean_readings(raw)
    return clean_readings(raw, per_series_limit=per_series_limit)


def finite(df: DataFrame, col: str = "value") -> DataFrame:
    return df.where(~F.abs(F.col(col)).eqNullSafe(F.lit(float("inf"))))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: one computation, cut lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seeded_warehouse(spark: SparkSession, data_dir: str, job: str, empty: bool = False) -> Warehouse:
    """A fresh warehouse in the shared work folder, filled with the stored tables."""
    wh = Warehouse(spark, new_run_dir(spark, job))
    if empty:
        wh.init()
    else:
        # The stored facts are attached in place (never copied or written to).
        wh.seed(read_station_dim(spark, data_dir), table_path(data_dir, "measurement_facts"))
    return wh
