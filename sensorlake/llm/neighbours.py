"""Each document beside the one that follows it, with one shuffle of the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import other_columns

#: Documents are dealt into ranges of ids of about so many, up to a number that the driver can list.
RANGE_DOCS = 2000
MOST_RANGES = 10_000
LOWEST = -(1 << 63)


def _range_of(key: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` below the key, found block by block."""
    step = max(1, int(len(bounds) ** 0.5))
    below = lambda some: F.array_size(F.filter(some, lambda b: b < key))
    block = below(F.lit(bounds[step - 1 :: step]).cast("array<long>"))
    return (block * step + below(F.slice(F.lit(bounds).cast("array<long>"), block * step + 1, F.lit(step)))).cast("int")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next``: the ``columns`` of the document with the next lower doc_id.

    The last document is followed by the first; a single one follows itself.
    Repeated ids are ordered by the columns' hash, and null ids come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    keys = docs.select(key.alias("key"))
    count = keys.count()
    ranges = min(MOST_RANGES, count // RANGE_DOCS + 1)
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = sorted(set(keys.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0] or [])) if count else []
    place = _range_of(F.col("key"), bounds) if bounds else F.lit(0)

    # Where a range ends, the following document is the highest of the next lower
    # range: its rows are copied there, marked as borrowed.
    highest = sorted(tuple(r) for r in keys.groupBy(place.alias("place")).agg(F.max("key")).collect())
    borrowers = [(top, highest[(i + 1) % len(highest)][0]) for i, (_, top) in enumerate(highest)]
    borrowers = docs.sparkSession.createDataFrame(borrowers, "key long, borrower int")
    rows = docs.select(key.alias("key"), F.struct(*other_columns(docs, "next")).alias("row"))
    # At most one row per range, so no text is shuffled for this join.
    dealt = rows.join(F.broadcast(borrowers), "key", "left").withColumn("place", place)
    copies = F.array_compact(F.array(
        F.struct("place", F.lit(False).alias("borrowed")),
        F.when(F.col("borrower").isNotNull(), F.struct(F.col("borrower").alias("place"), F.lit(True).alias("borrowed"))),
    ))
    carried = [F.col(f"row.{c}") for c in columns]
    order = Window.partitionBy("place").orderBy("borrowed", F.col("key").desc(), F.xxhash64(*carried))
    dealt = dealt.select("key", "row", F.inline(copies)).withColumn("next", F.lead(F.struct(*carried)).over(order))
    return dealt.where("not borrowed").select("row.*", "next")
