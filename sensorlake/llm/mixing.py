"""Mixing sources into one training order at target weights.

Weighted fair queueing: the documents of a source are shuffled, and each gets
a virtual finish time, the words its source has sent so far divided by the
source's target.  Sorting all documents by that time interleaves the sources in
proportion to their targets at every point, and cutting the order at the total
budget leaves each source near its own target.  A source whose target exceeds
its size starts again from its first document.

Null and empty texts have size 0 and are never taken.  A null source is a
source of its own, the last one.  Repeated rows are separate documents.  An
empty table gives no rows.  Columns other than doc_id, text and source are
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read, written
from sensorlake.operators import dense_positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2

#: Documents of a source are dealt into slices of about so many, each summed by itself.
SLICE_DOCS = 4000
HASH_BITS = 53
ORDER = ("finish", "key", "doc_id", "size")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, key): size in words, and the key that shuffles a source."""
    return docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - HASH_BITS).alias("key"),
    )


def weighted_sources(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source_no, source, source_size, source_docs, weight): sources by code point take the weights in turn."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    numbered = dense_positions(totals, [F.col("source").asc_nulls_last()], name="source_no")
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    return numbered.withColumn("weight", weight)


def with_targets(sources: DataFrame, budget: float, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the budget shared by weight, at most ``most`` times a source's size.

    What a full source can't take is shared among the others by weight, again
    and again until none exceeds its limit.  Only sums reach the driver.
    """
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        open_ = limit > level * F.col("weight")
        found = sources.agg(
            F.sum(F.when(~open_, limit)).alias("taken"), F.sum(F.when(open_, F.col("weight"))).alias("weight"), F.count_if(~open_).alias("full")
        ).first()
        if not found["weight"] or found["full"] == full:
            return sources.withColumn("target", F.when(open_, level * F.col("weight")).otherwise(limit).cast("double"))
        level, full = (budget - (found["taken"] or 0)) / found["weight"], found["full"]


def with_finish_times(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``finish``, the virtual time at which a document has been sent once, and ``round``, that of its whole source.

    A source may hold most of all documents, so its running total is taken in
    slices of the shuffled order, which start from the totals before them.
    """
    slices = F.ceil(F.col("source_docs") / SLICE_DOCS)
    # Null-safe: sources are matched by a struct, which is never null.
    named = sources.select(F.struct("source").alias("name"), "source_no", "source_size", "source_docs", "target")
    placed = (
        sizes.withColumn("name", F.struct("source")).join(named, "name").drop("name")
        .withColumn("slice", F.floor(F.col("key") / F.lit(float(1 << HASH_BITS)) * slices))
    )
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size")).select(
        "source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source_no", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = placed.withColumn("sent", F.sum("size").over(within)).join(starts, ["source_no", "slice"])
    never = F.lit(float("inf"))
    return sent.select(
        *sizes.columns, "source_size", "target",
        F.when(F.col("target") > 0, (F.col("start") + F.col("sent")) / F.col("target")).otherwise(never).alias("finish"),
        F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).otherwise(never).alias("round"),
    )


def in_order(timed: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Every document up to ``repeats`` times, sorted by virtual finish time across all partitions."""
    copies = timed.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    copies = copies.withColumn("finish", F.col("finish") + F.col("repeat") * F.col("round"))
    return copies.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)


def _cut(timed: DataFrame, budget: float, repeats: int):
    """The last place in the order that is within the budget; None if nothing is.

    One sum per partition reaches the driver; then only the partition where the
    budget runs out is summed row by row.
    """
    ordered = in_order(timed.where("size > 0"), repeats).select(*ORDER, F.spark_partition_id().alias("part"))
    ordered = written(ordered, "mix-order")
    before, full = 0, None
    for part, size in sorted(ordered.groupBy("part").agg(F.sum("size")).collect()):
        if before + size > budget:
            full = part
            break
        before += size
    total = F.sum("size").over(Window.partitionBy("part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0))
    fits = ordered.where(F.coalesce(F.col("part") < F.lit(full), F.lit(True))).select(*ORDER)
    some = ordered.where(F.col("part") == F.lit(full)).withColumn("total", total + before).where(F.col("total") <= budget)
    return fits.unionByName(some.select(*ORDER)).agg(F.max(F.struct(*ORDER))).first()[0]


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Each document with its source's target and ``copies``, how often the mix takes it.

    The budget is ``share`` times all words.  ``in_order(mix(docs)).where("repeat <
    copies")`` is the training order itself.
    """
    sizes = written(document_sizes(docs), "mix-sizes")
    sources = weighted_sources(sizes, weights)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    timed = written(with_finish_times(sizes, with_targets(sources, budget, repeats)), "mix-times")
    cut = _cut(timed, budget, repeats)
    if cut is None:
        return timed.withColumn("copies", F.lit(0))
    last = F.struct(*[F.lit(cut[c]).cast(timed.schema[c].dataType).alias(c) for c in ORDER])
    taken = [
        F.when(F.struct((F.col("finish") + r * F.col("round")).alias("finish"), *ORDER[1:]) <= last, 1).otherwise(0)
        for r in range(repeats)
    ]
    return timed.withColumn("copies", F.when(F.col("size") > 0, sum(taken)).otherwise(0))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed: words of each, of its source, the source's target, and the words taken."""
    mixed = mix(read(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")
