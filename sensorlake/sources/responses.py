"""Logged API responses: usability, failure reasons and item unnesting.

A response is *usable* when its status is 200 and its body is one complete
JSON object whose ``items`` is a list (an empty list is usable).  Failures
have one reason, checked in order: ``timeout`` (no status), ``http_error``
(status other than 200), ``malformed`` (no body, or not complete JSON) and
``no_items`` (valid JSON that is not an object, lacks ``items``, or whose
``items`` is not a list).

A body is parsed once, by Spark's strict JSON reader, and its items are then
taken by an explicit type that names only the fields the jobs use.  An item of
another shape keeps its place, without fields.  JSON that repeats a key in one
object counts as malformed, unless the session allows such keys
(``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.config import table_path


def read_measure_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MEASURE_RESPONSES).parquet(table_path(data_dir, "measure_responses"))


def read_reading_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.READING_RESPONSES).parquet(table_path(data_dir, "reading_responses"))


#: Follows the body when it is read as the first element of a list.
END = "end of the body"


def classify_responses(responses: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Add ``items`` (list, NULL unless usable), ``reason`` (NULL when usable) and ``usable``."""
    # In a list before a last element, cut-off text and text after the value
    # cannot go unnoticed.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f', "{END}"]')))
    json = F.col("_json")
    complete = F.try_variant_get(json, "$[1]", "string").eqNullSafe(F.lit(END))
    items = F.try_variant_get(json, "$[0].items", f"array<struct<{item_schema.toDDL()}>>")
    reason = (
        F.when(F.col("status").isNull(), "timeout")
        .when(F.col("status") != 200, "http_error")
        .when(~complete, "malformed")
        .when(F.col("items").isNull(), "no_items")
    )
    return (
        responses.withColumn("_json", F.when(F.col("status") == 200, listed))
        .withColumn("items", F.when(complete, items))
        .withColumn("reason", reason)
        .withColumn("usable", F.col("reason").isNull())
        .drop("_json")
    )


def catalog_items(measure_responses: DataFrame) -> DataFrame:
    """One row per listed measure of each usable catalog response."""
    # Other responses have no items to unnest.
    return classify_responses(measure_responses, schemas.CATALOG_ITEM).select(
        "request_id",
        "requested_at",
        "station_id",
        F.posexplode("items").alias("item_pos", "item"),
    ).select(
        "request_id",
        "requested_at",
        "station_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item")["@id"].alias("measure_id"),
        F.col("item")["parameter"].alias("parameter"),
        F.col("item")["unitName"].alias("unit_name"),
        F.col("item")["station"]["label"].alias("station_name"),
    )


def reading_items(reading_responses: DataFrame, limit: int = 10) -> DataFrame:
    """One row per returned reading of each usable response, first ``limit`` items only."""
    return (
        classify_responses(reading_responses, schemas.READING_ITEM).select(
            "request_id",
            "measure_id",
            F.posexplode(F.slice("items", 1, limit)).alias("item_pos", "item"),
        )
        .select(
            "request_id",
            F.col("item_pos").cast("int").alias("item_pos"),
            "measure_id",
            F.col("item")["dateTime"].alias("date_time"),
            F.col("item")["value"].alias("value"),
            F.col("item")["quality"].alias("quality"),
        )
    )
