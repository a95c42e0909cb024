"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Attach every neighbour of a node, and the node, to the lowest of them."""
    lowest = pairs.groupBy("node").agg(F.min("low").alias("best")).withColumn("best", F.least("best", "node"))
    return pairs.join(lowest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns node, low).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the lowest neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest chain.  Only a count and a
    checksum of the links reach the driver.
    """
    ordered = [F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")]
    links = written(links.where("node <> low").select(*ordered).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select("node", F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component"))
            ).distinct()
        state = found
        large = _to_lowest(_both_ways(links)).where("low > node").select(F.col("low").alias("node"), F.col("best").alias("low"))
        small = _to_lowest(large.where("node <> low").distinct())
        links = written(
            small.select(F.col("low").alias("node"), F.col("best").alias("low"))
            .unionByName(small.select("node", F.col("best").alias("low")))
            .where("node <> low")
            .distinct(),
            "links",
        )
