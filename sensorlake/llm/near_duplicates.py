"""Near-duplicate documents from bottom-k sketches.

Every document is reduced to the smallest hashes of its five-word shingles.
Inverted lists of these retained values show which documents overlap, the
overlap of two sketches estimates their similarity, and only pairs that may
reach it are compared on their full shingle sets.  Documents made of widely
shared passages meet no common leader often enough there, so those that are
still apart are looked for again by keys of several MinHash values each.

Two documents are linked when they share at least ``similarity`` of the
union of their shingles; a component holds everything reachable over links.
Documents with the same shingle set are one node throughout, so a group of
exact copies costs one comparison however large it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.common import read, written
from sensorlake.llm.components import connected_components
from sensorlake.llm.shingles import mix, shingle_set

SIMILARITY_PERCENT = 75
#: Values a document keeps for the inverted lists.
LISTED = 32
#: Values compared per pair when similarity is estimated.
ESTIMATED = 128
#: A pair goes on to the exact comparison when its estimate is at least this
#: share of the similarity; over five standard deviations below it.
ESTIMATE_SLACK = 0.73
#: MinHash keys of a document, and the values in each: two documents at exactly
#: the required similarity share no key in about one of 57,000 cases.
BANDS = 20
BAND_VALUES = 3
#: Shingles compared in one task; larger groups are compared block by block.
BLOCK_SHINGLES = 4_000_000


SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()),
    T.StructField("set_b", T.LongType()),
    T.StructField("sketch", T.ArrayType(T.LongType())),
    T.StructField("bands", T.ArrayType(T.LongType())),
])

_FACTORS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_HASHED_AT_ONCE = 2048


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of the set's smallest values in ``BAND_VALUES`` orders."""
    if not len(values):
        return values
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(values), _HASHED_AT_ONCE):
        np.minimum(lowest, (values[i : i + _HASHED_AT_ONCE, None] * _FACTORS).min(axis=0), out=lowest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, BAND_VALUES).T:
        keys = mix(keys * _FACTORS[0] + column)
    return keys


@F.pandas_udf(SKETCH)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        values = shingle_set(text)
        again = mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        rows.append((
            len(values),
            int(values.sum(dtype=np.uint64).astype(np.int64)),
            int(again.sum(dtype=np.uint64).astype(np.int64)),
            values[:LISTED].astype(np.int64),
            band_keys(values).astype(np.int64),
        ))
    return pd.DataFrame(rows, columns=SKETCH.names)


def _groups(distinct: DataFrame) -> DataFrame:
    """(leader, node, n_shingles): which documents must be compared.

    In every inverted list the document with the most widely shared sketch
    leads.  Documents that meet one leader in a quarter of their values form
    its group, so a node is in four groups at most.  Similar documents whose
    common lists have many leaders are left to ``_groups_apart``.
    """
    listed = distinct.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared = listed.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    nodes = written(
        listed.join(shared, "value").groupBy("node").agg(
            F.collect_set("value").alias("values"),
            F.sum(F.log2("size")).alias("weight"),
            F.max("n_shingles").alias("n_shingles"),
        ),
        "overlaps",
    )
    members = nodes.select("node", "n_shingles", "weight", F.explode("values").alias("value"))
    leaders = members.groupBy("value").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    met = members.join(leaders, "value").groupBy("leader", "node").agg(
        F.count(F.lit(1)).alias("common"), F.max("n_shingles").alias("n_shingles")
    )
    return met.where((F.col("leader") == F.col("node")) | (F.col("common") * 4 >= F.least("n_shingles", F.lit(LISTED))))


def _groups_apart(distinct: DataFrame, components: DataFrame) -> DataFrame:
    """(leader, node, n_shingles): documents that share a MinHash key, for each
    key that more than one component holds."""
    keyed = distinct.join(components, "node", "left").select(
        "node", "n_shingles", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("leader")
    )
    held = keyed.groupBy("leader").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"),
    )
    # Keys with the same documents would only repeat the comparison.
    apart = held.where("low <> high").groupBy("members", "nodes").agg(F.min("leader").alias("leader")).select("leader")
    return keyed.join(apart, "leader").select("leader", "node", "n_shingles")


def _blocks(groups: DataFrame) -> DataFrame:
    """Deal each group into blocks of bounded size, and the blocks into pairs."""
    sizes = groups.groupBy("leader").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
    dealt = (
        groups.join(sizes.where("members > 1"), "leader")
        .withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: j != F.col("block"))
    ))
    return (
        dealt.withColumn("other", other)
        .select("node", "leader", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )


class _Postings:
    """Which sets hold each value, for counting overlaps of one with all."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owners = owners[order]
        self.values = values[order]

    def overlaps(self, i: int) -> np.ndarray:
        low = np.searchsorted(self.values, self.sets[i], "left")
        length = np.searchsorted(self.values, self.sets[i], "right") - low
        at = np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length)
        return np.bincount(self.owners[at], minlength=len(self.sets))


def link_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each of several shingle sets, the first set of its component.

    The set overlapping most others is compared with all; after that only
    those outside its component are, because a link inside changes nothing.
    """
    sizes = np.array([len(s) for s in sets])
    full, sketches = _Postings(sets), _Postings([s[:ESTIMATED] for s in sets])
    kept = np.minimum(sizes, ESTIMATED)
    component = np.arange(len(sets))
    shared = np.searchsorted(sketches.values, sketches.values, "right") - np.searchsorted(sketches.values, sketches.values, "left")
    weight = np.bincount(sketches.owners, weights=np.log(shared), minlength=len(sets))
    order = np.argsort(-weight, kind="stable")
    for i in order:
        if i != order[0] and component[i] == component[order[0]]:
            continue
        near = sketches.overlaps(i) * 100 >= ESTIMATE_SLACK * percent * np.minimum(kept, kept[i])
        if np.count_nonzero(near & (component != component[i])) == 0:
            continue
        common = full.overlaps(i)
        linked = near & (common * 100 >= percent * (sizes + sizes[i] - common))
        joined = np.unique(component[linked])
        component[np.isin(component, joined)] = joined[0]
    return component


def _links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    component = link_sets([shingle_set(t) for t in group["text"]])
    nodes = group["node"].to_numpy()
    links = pd.DataFrame({"node": nodes, "low": nodes[component]})
    return links[links["node"] != links["low"]]


def _compared(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, low): the links found inside each group."""
    placed = docs.join(_blocks(groups), "node")
    return placed.groupBy("leader", "first", "second").applyInPandas(_links, "node long, low long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every row of ``docs``.

    Returns the id with n_shingles, component_id (the smallest id reachable,
    its own included) and kept (whether it is that smallest id).  A text
    without words is linked with nothing.  A row without an id is linked with
    nothing either and is kept, with a null component.  Rows sharing an id
    are one document.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    sketched = written(docs.select("node", _sketch("text").alias("s")).select("node", "s.*"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketched.where("n_shingles > 0 and node is not null")
    # Equal sets have equal sketches, so any of the copies' will do.
    copies = written(filled.groupBy(*same).agg(F.min("node").alias("first_copy"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "copies")
    distinct = copies.select(F.col("first_copy").alias("node"), "n_shingles", "sketch", "bands")
    copies = copies.drop("sketch", "bands")
    repeated_ids = filled.join(copies, same).select("node", F.col("first_copy").alias("low")).where("node <> low")
    multiple = filled.groupBy("node").agg(F.min("set_a").alias("a"), F.max("set_a").alias("b")).where("a <> b").select("node")
    links = _compared(docs, _groups(distinct)).unionByName(repeated_ids.join(multiple, "node", "left_semi"))
    components = connected_components(links)
    more = written(_compared(docs, _groups_apart(distinct, components)), "more_links")
    if not more.isEmpty():
        components = connected_components(components.withColumnRenamed("component", "low").unionByName(more))
    found = (
        sketched.join(copies, same, "left")
        .join(components.withColumnRenamed("node", "first_copy"), "first_copy", "left")
        .withColumn("component_id", F.coalesce("component", "first_copy", "node"))
    )
    return found.select(
        F.col("node").alias(id_col), "n_shingles", "component_id",
        F.coalesce(F.col("node") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged.

    Repeated rows of a kept document are dropped as well; rows without an id
    all stay.
    """
    kept = near_duplicates(docs, id_col, text_col).where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull())
    return named.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns).unionByName(
        docs.where(F.col(id_col).isNull())
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on whole texts."""
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))
