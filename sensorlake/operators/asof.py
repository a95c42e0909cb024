"""Joining rows with the state that was in force at their time.

A feed of changes becomes periods of validity, and each row meets the period
that holds its time.  Rows are matched per key *and day*: a key that holds a
large share of all rows is spread over its days.  A day's periods are looked up
once for all rows of the key on that day, so long periods are not repeated for
days without rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def validity_periods(changes: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """Add ``valid_to``, when the next change of the same ``key`` takes over; null for the last one.

    Changes count from ``time``, whenever they arrived.  Of several at the same
    time only the one with the highest ``tie`` is ever in force.
    """
    order = Window.partitionBy(key).orderBy(time, tie)
    ended = changes.withColumn("valid_to", F.lead(time).over(order))
    return ended.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time)))


def join_in_force(rows: DataFrame, periods: DataFrame, key: str, at: str, since: str, carry: Sequence[str]) -> DataFrame:
    """Each row once, with the ``carry`` columns of the period in force at ``at`` (microseconds, UTC).

    ``periods`` come from :func:`validity_periods`, with ``since`` their start.
    The columns are null for rows without a time or before the first period.
    """
    day = F.floor(F.col(at) / F.lit(DAY_MICROS)).alias("_day")
    spans = periods.select(
        F.col(key).alias("_key"),
        F.unix_micros(since).alias("_from"),
        F.unix_micros("valid_to").alias("_to"),
        F.struct(*carry).alias("_state"),
    )
    days = rows.where(F.col(at).isNotNull()).select(F.col(key).alias("_key"), day).distinct()
    starts_in_time = F.col("_from") < (F.col("_day") + 1) * DAY_MICROS
    ends_later = F.col("_to").isNull() | (F.col("_to") > F.col("_day") * DAY_MICROS)
    states = days.join(spans, "_key").where(starts_in_time & ends_later).withColumnRenamed("_day", "_state_day")
    within = (
        (F.col(key) == F.col("_key"))
        & (F.col("_day") == F.col("_state_day"))
        & (F.col(at) >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    )
    joined = rows.select("*", day).join(states, within, "left")
    return joined.select(*rows.columns, *[F.col("_state")[c].alias(c) for c in carry])
