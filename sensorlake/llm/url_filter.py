"""Allow and block lists for web addresses.

A list may hold millions of canonical hosts and path prefixes.  Every address
is looked up under its parent domains and path prefixes.  A blocked Bloom
filter of the list, a few megabytes however long the list is, discards
nearly all of these keys; the rest go to an exact hash join with the list,
which removes the false positives.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import other_columns, read

#: A block is eight 64-bit words; a key sets one bit in each.
BLOCK_BITS = 16
WORDS = 8
DEFAULT_VERDICT = "allow"

#: The list in use: host, path prefix, verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def build_filter(keys: DataFrame) -> np.ndarray:
    """The Bloom filter of column ``key``: blocks by words.

    Spark merges the bits of each block, so the driver gets one row per block
    at most.  A longer list only lets more keys through to the join.
    """
    bits = F.xxhash64("key", F.lit(1))
    one = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 as int))") for i in range(WORDS)]
    blocks = keys.select(_block(F.col("key")).alias("block"), bits.alias("bits")).groupBy("block").agg(
        *[F.bit_or(w).alias(f"w{i}") for i, w in enumerate(one)]
    ).toPandas()
    table = np.zeros((1 << BLOCK_BITS, WORDS), dtype=np.int64)
    table[blocks["block"].to_numpy(dtype=np.int64)] = blocks[[f"w{i}" for i in range(WORDS)]].to_numpy(dtype=np.int64)
    return table


def judge(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``urls`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule covers its host and all
    subdomains where the path starts with the rule's; the longest rule wins,
    and among repeats of one rule ``block`` does.  Addresses without a rule
    get ``default``; a null address has an empty host and path.  Columns of
    ``urls`` with the names of the new ones are replaced.
    """
    rules = rules.select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    ).withColumn("key", F.concat("rule_host", "rule_path")).groupBy("key", "rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    shape = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.char_length("rule_path")).alias("lengths")
    ).first()
    table = urls.sparkSession.sparkContext.broadcast(build_filter(rules))

    @F.pandas_udf("boolean")
    def listed(block: pd.Series, bits: pd.Series) -> pd.Series:
        words, hashed = table.value[block.to_numpy()], bits.to_numpy().astype(np.uint64)
        at = (hashed[:, None] >> np.arange(0, 6 * WORDS, 6, dtype=np.uint64)) & np.uint64(63)
        return pd.Series(((words.astype(np.uint64) >> at) & np.uint64(1)).all(axis=1))

    parsed = urls.select(F.col(url_col).alias("url")).where("url is not null").distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    labels = F.split("host", r"\.")
    # No rule has more labels than this, so longer parents cannot match.
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(shape["lengths"] or [0])]), lambda n: n <= F.char_length("path"))
    looked_up = parsed.select("url", "path", F.explode(parents).alias("parent"), lengths.alias("lengths")).select(
        "url", F.col("parent").alias("rule_host"), F.explode(F.transform("lengths", lambda n: F.substr("path", F.lit(1), n))).alias("rule_path")
    ).withColumn("key", F.concat("rule_host", "rule_path"))
    possible = looked_up.where(listed(_block(F.col("key")), F.xxhash64("key", F.lit(1))))
    strongest = possible.join(rules, ["key", "rule_host", "rule_path"]).groupBy("url").agg(
        F.max(F.struct(F.char_length("key"), F.char_length("rule_host"), F.col("key").alias("rule"), "verdict")).alias("best")
    )
    verdicts = strongest.select("url", "best.rule", "best.verdict")
    rows = urls.select(F.struct(*other_columns(urls, "host", "path", "rule", "verdict")).alias("row"), F.col(url_col).alias("url"))
    return rows.join(verdicts, "url", "left").select(
        "row.*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every crawled page's address."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read(spark, data_dir, "pages", "page_id", "url"), rules).drop("url")
