"""Keep one row per key by arrival order.

Both operators shuffle on the full key, which is fine-grained (a reading's
station, parameter and time), so even a station holding a large share of the
rows spreads over many tasks.  Spark plans ``row_number() == 1`` with a
partial ``WindowGroupLimit`` before the exchange, so duplicates are dropped
map-side.  NULL key parts compare equal, as in a grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import normalize_text

RAW_KEY = ("station_id", "parameter", "date_time")
#: Column that :func:`dealt_by_fact` adds.
FACT_HASH = "fact_hash"
#: Neighbouring arrivals that are shuffled together, as a power of two.
BLOCK_BITS = 12


def keep_last_arrival(df: DataFrame, key: Sequence[str] = RAW_KEY, order_col: str = "ingest_seq") -> DataFrame:
    """Per key, the row with the highest ``order_col``; exact copies collapse to one."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def fact_hash(station_id: Column | str, parameter: Column | str, time_text: Column | str) -> Column:
    """A number shared by all readings of one stored fact, from normalised ids and raw or stored time text.

    Only the date and the clock to the second count, which stand at the same
    places in every accepted time text.
    """
    return F.xxhash64(station_id, parameter, F.substring(time_text, 1, 10), F.substring(time_text, 12, 8))


def dealt_by_fact(raw: DataFrame) -> DataFrame:
    """Raw readings shuffled so that all that may become one stored fact lie together.

    A raw key's rows lie together too, so the dedup of raw keys and that of
    facts need no further shuffle when they partition by ``FACT_HASH`` first.
    Sorting by that number first is also much faster than by texts.
    """
    hashed = fact_hash(normalize_text("station_id"), normalize_text("parameter"), "date_time")
    return raw.withColumn(FACT_HASH, hashed).repartition(FACT_HASH)


def keep_first_arrival(df: DataFrame, key: Sequence[str] = RAW_KEY, order_col: str = "ingest_seq") -> DataFrame:
    """Per key, the row with the lowest ``order_col``."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_arrivals(df: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """One row per ``order_col`` value: exact re-deliveries counted once.

    Rows are dealt out before they are sorted, so no task sorts a whole input
    split.  Copies share a block of neighbouring arrivals, whose rows resemble
    each other and so compress well.
    """
    blocks = df.withColumn("_block", F.shiftright(order_col, BLOCK_BITS)).repartition("_block")
    return blocks.dropDuplicates(["_block", order_col]).drop("_block")
