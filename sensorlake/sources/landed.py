"""Landed files and warehouse tables, always read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.config import table_path


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet with an explicit schema: columns are never inferred or widened."""
    return spark.read.schema(schema).parquet(path)


def read_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed readings; ``date_time`` and ``value`` stay text."""
    return read_table(spark, table_path(data_dir, "readings_landed"), schemas.LANDED_READINGS)


def read_station_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "station_updates"), schemas.STATION_UPDATES)


def read_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "station_dim"), schemas.STATIONS)


def read_measurement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table; ``date_time`` stays ``YYYY-MM-DD HH:MM:SS`` text."""
    return read_table(spark, table_path(data_dir, "measurement_facts"), schemas.MEASUREMENTS)


def read_parameter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "parameter_rules"), schemas.PARAMETER_RULES)
