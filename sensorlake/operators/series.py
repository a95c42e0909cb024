"""Order-dependent operators over long series, safe against hot series.

A window partitioned by series alone sends a whole series to one task, and
one station may hold a large share of all readings.  These operators split
each series into chunks (calendar months of the reading time) and give every
chunk the ``k`` rows that precede it in its series as read-only context.  A
window partitioned by ``(series, chunk)`` over chunk rows plus context then
sees the same ``k`` preceding rows as a window over the whole series.

The context rows are found without moving the series: each chunk's last
``k`` rows (a map-side limited window) and a per-chunk summary (one row per
series and month) are enough to route every tail row to the few later chunks
that need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.config import written

CHUNK = "_chunk"
CONTEXT = "_is_context"


def with_preceding_context(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    k: int,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` plus, per (series, chunk), the ``k`` rows preceding the chunk.

    Adds ``_chunk`` (the month of ``time_col``) and ``_is_context``.  Context
    rows carry the chunk they serve as ``_chunk``.  ``time_col`` followed by
    ``tie_cols`` must order the rows of a series totally.
    """
    # Read three times below (tails, chunk summary, the rows themselves): written
    # once, so the input is computed once and no executor has to keep it.
    # A month holds many more rows than the ``k`` that each chunk gets as context.
    rows = written(df.withColumn(CHUNK, F.trunc(F.to_date(time_col), "month")), "series")
    # Last k rows of every chunk (planned with a partial WindowGroupLimit).
    from_end = Window.partitionBy(*series, CHUNK).orderBy(*[F.col(c).desc() for c in (time_col, *tie_cols)])
    tails = rows.withColumn("_r_end", F.row_number().over(from_end)).where(F.col("_r_end") <= k)

    # One row per series and chunk; small next to the rows themselves.
    chunks = rows.groupBy(*series, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    by_chunk = Window.partitionBy(*series).orderBy(CHUNK)
    newest_first = Window.partitionBy(*series).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, 0)
    chunks = (
        chunks.withColumn("_ci", F.row_number().over(by_chunk))
        .withColumn("_tail_n", F.least(F.col("_n"), F.lit(k)))
        .withColumn("_tails_from", F.sum("_tail_n").over(newest_first))
    )
    # Tail rows newer than a tail row t: those later in its chunk plus all
    # tail rows of later chunks.
    tails = tails.join(chunks.select(*series, CHUNK, "_ci", "_tail_n", "_tails_from"), [*series, CHUNK])
    tails = tails.withColumn("_newer", F.col("_r_end") - 1 + F.col("_tails_from") - F.col("_tail_n"))
    # t serves chunk c (later) while fewer than k tail rows lie between them;
    # every chunk adds at least one tail row, so only the next k chunks qualify.
    targets = tails.withColumn("_target_ci", F.explode(F.sequence(F.col("_ci") + 1, F.col("_ci") + k))).drop(
        CHUNK, "_ci", "_tail_n", "_tails_from"
    )
    targets = targets.join(
        chunks.select(*series, F.col("_ci").alias("_target_ci"), CHUNK, F.col("_tails_from").alias("_target_from")),
        [*series, "_target_ci"],
    )
    context = targets.where(F.col("_newer") - F.col("_target_from") < k).select(
        *df.columns, CHUNK, F.lit(True).alias(CONTEXT)
    )
    return rows.withColumn(CONTEXT, F.lit(False)).unionByName(context)


def previous_in_series(df: DataFrame, series: Sequence[str], time_col: str, prev_col: str = "previous") -> DataFrame:
    """Add the previous ``time_col`` of the row's series (NULL for the first)."""
    rows = df.select(*series, time_col).distinct().withColumn(CHUNK, F.to_date(time_col)).withColumn("_key", F.struct(*series, CHUNK))
    # Only the first row of a chunk looks outside it, at the last time of the
    # chunk before; structs also match where a series column is null.
    chunks = rows.groupBy("_key").agg(F.max(time_col).alias("_last"))
    by_chunk = Window.partitionBy(*[f"_key.{c}" for c in series]).orderBy(f"_key.{CHUNK}")
    before = chunks.select("_key", F.lag("_last").over(by_chunk).alias("_before"))
    within = F.lag(time_col).over(Window.partitionBy("_key").orderBy(time_col))
    found = rows.withColumn(prev_col, within).join(before, "_key", "left")
    return found.select(*series, time_col, F.coalesce(prev_col, "_before").alias(prev_col))


def previous_value(
    df: DataFrame,
    series: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    prev_col: str,
) -> DataFrame:
    """Add the ``value_col`` of the previous row of the series in ``order_cols`` order.

    ``order_cols`` (a time column first) must order a series totally; the
    first row of a series gets NULL.
    """
    both = with_preceding_context(df, series, order_cols[0], 1, tie_cols=order_cols[1:])
    w = Window.partitionBy(*series, CHUNK).orderBy(*order_cols)
    return both.withColumn(prev_col, F.lag(value_col).over(w)).where(~F.col(CONTEXT)).drop(CHUNK, CONTEXT)


def trailing_stats(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    value_col: str,
    k: int,
) -> DataFrame:
    """Add count, mean and population SD of the ``k`` values just before each row."""
    both = with_preceding_context(df, series, time_col, k)
    w = Window.partitionBy(*series, CHUNK).orderBy(time_col).rowsBetween(-k, -1)
    return (
        both.withColumn("prior_n", F.count(value_col).over(w))
        .withColumn("prior_mean", F.avg(value_col).over(w))
        .withColumn("prior_sd", F.stddev_pop(value_col).over(w))
        .where(~F.col(CONTEXT))
        .drop(CHUNK, CONTEXT)
    )
