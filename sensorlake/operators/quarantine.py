"""Splitting landed readings into accepted ones and a quarantine with reasons.

Checks run in a fixed order and the first that fails gives the reason:
``no_parameter``, ``no_time`` (not a time), ``no_value`` (not a number), and for
parameters with rules ``wrong_unit`` and ``out_of_range``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import normalize_text, parse_lenient_value, parse_reading_time
from sensorlake.operators.dedup import distinct_arrivals


def judge_readings(landed: DataFrame, rules: DataFrame) -> DataFrame:
    """Every landed reading once, with ``reason`` (null when accepted), ``reading_time`` and ``reading_value``.

    Re-delivered copies count once.  ``rules`` have parameter, unit_name (null:
    any unit), valid_min and valid_max; parameters match whatever their case and
    spaces.  Where several rules apply, a check is passed when one of them passes it.
    """
    by_parameter = rules.groupBy(normalize_text("parameter").alias("_parameter")).agg(
        F.collect_list(F.struct(F.lower("unit_name").alias("unit"), "valid_min", "valid_max")).alias("_rules")
    )
    unit = F.lower(F.coalesce("unit_name", F.lit("")))
    right_unit = F.exists("_rules", lambda r: r["unit"].isNull() | (r["unit"] == unit))
    in_range = F.exists("_rules", lambda r: F.col("reading_value").between(r["valid_min"], r["valid_max"]))
    reason = (
        F.when(F.col("parameter").isNull(), "no_parameter")
        .when(F.col("reading_time").isNull(), "no_time")
        .when(F.col("reading_value").isNull(), "no_value")
        .when(~right_unit, "wrong_unit")
        .when(~in_range, "out_of_range")
    )
    return (
        distinct_arrivals(landed)
        .withColumn("reading_time", parse_reading_time("date_time"))
        .withColumn("reading_value", parse_lenient_value("value"))
        .join(by_parameter, normalize_text("parameter") == F.col("_parameter"), "left")
        .withColumn("reason", reason)
        .drop("_parameter", "_rules")
    )


def split_readings(landed: DataFrame, rules: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both sides in one pass over the landing and return (accepted, quarantined).

    Accepted readings have their time and value typed; quarantined ones are as
    landed, with the reason.
    """
    judged = judge_readings(landed, rules).withColumn("accepted", F.col("reason").isNull())
    judged.write.mode("errorifexists").partitionBy("accepted").parquet(out_dir)
    both = landed.sparkSession.read.schema(judged.schema).parquet(out_dir)
    typed = [F.col("reading_time").alias("date_time"), F.col("reading_value").alias("value")]
    accepted = both.where("accepted").select(*[c for c in landed.columns if c not in ("date_time", "value")], *typed)
    return accepted, both.where("not accepted").select(*landed.columns, "reason")
