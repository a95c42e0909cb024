"""Per-group top-N and global dense positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of stored rows: station, parameter (code point order), newest first,
# then earlier arrival.
def stored_order(time_col: str = "date_time") -> list[Column]:
    return [
        F.col("station_id").asc(),
        F.col("parameter").asc(),
        F.col(time_col).desc(),
        F.col("ingest_seq").asc(),
    ]


def latest_per_group(df: DataFrame, group_cols: Sequence[str], n: int, time_col: str = "date_time") -> DataFrame:
    """The ``n`` newest rows per group, ties to the earlier arrival.

    ``row_number() <= n`` is planned as a partial ``WindowGroupLimit`` on the
    map side, so at most ``n`` rows per group and input partition cross the
    shuffle: a very long series does not move whole into one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(time_col).desc(), F.col("ingest_seq").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def dense_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "pos",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's position ``start, start+1, ...`` in ``order``."""
    return dense_positions_counted(df, order, name, start, num_partitions)[0]


def dense_positions_counted(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "pos",
    start: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`dense_positions`, also returning the number of rows.

    ``order`` must be a total order.  Instead of a window without partitions
    (which sends every row through one task), the rows are range-partitioned
    and sorted on ``order``; each row's position is its partition's offset
    (a running total of the per-partition counts, one small number per
    partition collected to the driver) plus its index within the partition.
    The sorted, tagged rows are checkpointed first, so a lost executor
    cannot renumber them.
    """
    from sensorlake.config import work_root

    spark = df.sparkSession
    work_root(spark)
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data; coalesced partitions stay contiguous ranges.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", 33))
    )
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    # One row per partition: bounded by the partition count, safe to broadcast.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_mid", "_part", "_offset")
    )
    return numbered, running
