"""Find benchmark items inside training documents.

Documents are read through windows as long as an item, in five-word
shingles.  A window and an item are candidates when their 64-bit SimHash
fingerprints differ in at most ``RADIUS`` bits.  They are found by an index of
blocks: fingerprints that close differ in at most ``BLOCK_RADIUS`` bits in one
of their blocks, so items are listed under all values that near to each of
their blocks, and windows are looked up by each of theirs.  Candidates are then
compared exactly, on how often each shingle occurs.

Only windows that start at a shingle of an item of their length are built.
None is lost: a window starting elsewhere can be moved on to its first such
shingle, which drops only shingles that do not match.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import SHINGLE_WORDS, join_null_safe, read, words, written

SIMILARITY = 0.75
#: The blocks of a fingerprint, as (first bit, bits).
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
BLOCK_RADIUS = 3
#: More changed bits would be needed to change over ``BLOCK_RADIUS`` in every block.
#: A passage at exactly the similarity lies beyond it in about one of 10,000 cases.
RADIUS = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1
#: Each running bit count takes 20 bits of a long, three to a long: room for
#: items of half a million shingles in texts of eight million.
LANE_BITS = 20
LANES = (0, LANE_BITS, 2 * LANE_BITS)
LONGS = -(-64 // len(LANES))
LANE_ONES = sum(1 << lane for lane in LANES)

#: A document row: its id and a hash of its text, so that repeated and
#: missing ids are told apart.
KEY = ("doc", "text_hash")


def shingles(text: Column) -> Column:
    """Hashes of a text's shingles, in order; a shorter text is one shingle."""
    def hashed(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(tokens) - SHINGLE_WORDS + 1))
        return F.when(F.size(tokens) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, SHINGLE_WORDS))))

    # The outer transform splits the text once rather than for every shingle.
    return F.coalesce(F.transform(F.array(words(text)), hashed)[0], F.array().cast("array<long>"))


def _bit_counts(shingle: str) -> list[Column]:
    """The 64 bits of a hash as counters of 0 or 1, three to a long."""
    return [
        reduce(
            lambda a, b: a.bitwiseOR(b),
            [
                F.shiftleft(F.shiftrightunsigned(shingle, 3 * i + k).bitwiseAND(F.lit(1)), lane)
                for k, lane in enumerate(LANES) if 3 * i + k < 64
            ],
        ).alias(f"c{i}")
        for i in range(LONGS)
    ]


def _fingerprint(counts: list[Column], length: Column) -> Column:
    """SimHash: each bit is set when over half of ``length`` shingles set it.

    Adding ``2^19 - 1 - length / 2`` to a counter carries into its top bit
    exactly when the count exceeds half the length.
    """
    lift = (F.lit((1 << (LANE_BITS - 1)) - 1) - F.floor(length / 2).cast("long")) * F.lit(LANE_ONES)
    bits = []
    for i, count in enumerate(counts):
        lifted = count + lift
        for k, lane in enumerate(LANES):
            if 3 * i + k < 64:
                bit = F.shiftrightunsigned(lifted, lane + LANE_BITS - 1).bitwiseAND(F.lit(1))
                bits.append(F.shiftleft(bit, 3 * i + k))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, length, shingles, fingerprint) of every item with words."""
    items = (
        benchmark.select(F.col(id_col).alias("item"), shingles(F.col(text_col)).alias("shingles"))
        .where(F.size("shingles") > 0)
        .withColumn("length", F.size("shingles"))
    )
    sums = items.select("item", "shingles", "length", F.explode("shingles").alias("shingle"))
    counted = sums.select("item", "shingles", "length", *_bit_counts("shingle")).groupBy("item", "shingles", "length").agg(
        # A repeated item only raises counts and length together.
        F.count(F.lit(1)).alias("total"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(LONGS)]
    )
    return written(
        counted.select("item", "length", "shingles", _fingerprint([F.col(f"c{i}") for i in range(LONGS)], F.col("total")).alias("item_print")),
        "benchmark",
    )


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, text_hash, start, length, window, fingerprint) of item-sized windows."""
    starts = items.select("length", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.collect_set("length").alias("lengths"))
    found = (
        docs.select(*KEY, F.posexplode(shingles(F.col("text"))).alias("start", "shingle"))
        .join(starts, "shingle")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "lengths")).alias("starts"))
    )
    # One row per text from here on: repeated rows have the same windows.
    hit = join_null_safe(docs, found, KEY).dropDuplicates([*KEY])
    hit = written(hit.select(*KEY, "starts", shingles(F.col("text")).alias("shingles")), "hits")
    running = Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        hit.select(*KEY, F.posexplode("shingles").alias("at", "shingle"))
        .select(*KEY, "at", *_bit_counts("shingle"))
        .select(*KEY, "at", *[F.sum(f"c{i}").over(running).alias(f"c{i}") for i in range(LONGS)])
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list(F.struct("at", *[f"c{i}" for i in range(LONGS)]))).alias("sums"))
    )
    windows = (
        join_null_safe(hit, sums, KEY)
        .select(*KEY, "shingles", "sums", F.explode("starts").alias("s"))
        .select(*KEY, "shingles", "sums", F.col("s.start").alias("start"), F.explode("s.lengths").alias("length"))
        .withColumn("window", F.slice("shingles", F.col("start") + 1, F.col("length")))
        .withColumn("last", F.element_at("sums", F.col("start") + F.size("window")))
        .withColumn("before", F.get("sums", F.col("start") - 1))
    )
    counts = [F.col(f"last.c{i}") - F.coalesce(F.col(f"before.c{i}"), F.lit(0)) for i in range(LONGS)]
    return windows.select(*KEY, "start", "length", "window", _fingerprint(counts, F.size("window")).alias("window_print"))


def _block_values(fingerprint: str, near: int) -> Column:
    """(block, value) of every block, with all values up to ``near`` bits away."""
    def values(block: int, first: int, bits: int) -> Column:
        own = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
        changes = [m for m in range(1 << bits) if m.bit_count() <= near]
        return F.transform(F.lit(changes), lambda m: F.struct(F.lit(block).alias("block"), own.bitwiseXOR(m).alias("value")))

    return F.concat(*[values(i, first, bits) for i, (first, bits) in enumerate(BLOCKS)])


def _candidates(windows: DataFrame, items: DataFrame) -> DataFrame:
    """(length, window_print, item, item_print) within ``RADIUS`` bits, for windows and items of one length.

    Each different fingerprint is looked up once, however many windows have it.
    """
    prints = windows.select("length", "window_print").distinct()
    looked_up = prints.select("*", F.inline(_block_values("window_print", 0)))
    index = items.select("item", "length", "item_print", F.inline(_block_values("item_print", BLOCK_RADIUS)))
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    # The index outgrows a broadcast long before the benchmark does.
    found = looked_up.join(index.hint("merge"), ["length", "block", "value"]).where(near)
    return found.select("length", "window_print", "item", "item_print").distinct()


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY,
) -> DataFrame:
    """(doc, text_hash, item, similarity, start): items found in documents.

    One row per document and item, with the best window's similarity (shared
    over all shingles, counting repeats) and the word it starts at.  Texts
    without words hold nothing; a document or item of under five words is one
    shingle, so it matches only another of the same words.
    """
    # The hash of a null text would equal that of an empty one: neither has words.
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    items = _items(benchmark, item_id_col, item_text_col)
    windows = written(_windows(docs, items), "windows")
    pairs = windows.join(_candidates(windows, items), ["length", "window_print"])
    at = [*KEY, "start", "length"]
    # Rows repeating an item's id are separate items while their texts differ.
    both = join_null_safe(pairs, items.select("item", "item_print", "shingles"), ["item", "item_print"])
    tally = lambda name, ours, theirs: F.transform(name, lambda h: F.struct(h.alias("h"), F.lit(ours).alias("a"), F.lit(theirs).alias("b")))
    counted = (
        both.select(*at, "item", "item_print", F.explode(F.concat(tally("window", 1, 0), tally("shingles", 0, 1))).alias("s"))
        .groupBy(*at, "item", "item_print", "s.h").agg(F.sum("s.a").alias("a"), F.sum("s.b").alias("b"))
        .groupBy(*at, "item", "item_print").agg((F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = counted.groupBy(*KEY, "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
    return best.select(*KEY, "item", "best.similarity", (-F.col("best.before")).alias("start"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns unchanged."""
    found = contaminated(docs, benchmark, id_col, text_col).select(*KEY).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"))
    same = rows["doc"].eqNullSafe(found["doc"]) & (rows["text_hash"] == found["text_hash"])
    return rows.join(found, same, "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, similarity, start_word): benchmark items in documents."""
    found = contaminated(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "similarity", F.col("start").alias("start_word"))
