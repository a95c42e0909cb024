"""Language identification with a bit-sliced Bloom filter of n-grams.

One table of slots serves up to 62 languages, each with its own bit in every
slot; more languages get further tables.  Looking an n-gram up in a few slots and intersecting them
gives every language that contains it at once.  A text's n-grams are counted
per language, the counts are corrected for the filter's false positives, and
the largest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import id_remainder, other_columns, read, written
from sensorlake.llm.sentencepiece import portions
from sensorlake.llm.shingles import mix

#: About as many texts per language build the filter; the rest are not needed.
TRAINING_TEXTS = 2_000
SLOT_BITS = 20
LOOKUPS = 3
GRAM_LENGTHS = (2, 3, 4)
#: An n-gram belongs to a language when it is at least this frequent there,
#: relative to the language that uses it most.
RELATIVE_FREQUENCY = 0.2
#: Languages of one table.
MASK_BITS = 62
UNDETERMINED = "und"

_NOT_LETTERS = regex.compile(r"\P{L}+")


def grams(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's letter n-grams, words padded by a space."""
    letters = _NOT_LETTERS.sub(" ", text or "").strip()
    if not letters:
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(f" {letters.lower()} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    found = []
    for n in GRAM_LENGTHS:
        if len(codes) >= n:
            key = np.full(len(codes) - n + 1, n, dtype=np.uint64)
            for i in range(n):
                key = key * np.uint64(0x100000001B3) + codes[i : i + len(key)]
            found.append(key)
    return mix(np.concatenate(found))


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1) for i in range(LOOKUPS)]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for portion in portions(texts):
                values, counts = np.unique(np.concatenate([grams(t) for t in portion]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values.astype(np.int64), "n": counts})


def train(labelled: DataFrame, id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """(languages, slot tables) learned from rows with text, lang and an id.

    Rows without a text or language teach nothing.  About ``TRAINING_TEXTS``
    texts per language are used, chosen by a hash, or all where there are fewer.
    """
    usable = labelled.where("text is not null and lang is not null").select(id_col, "lang", "text")
    # One row per language, so the broadcast is small.
    wanted = usable.groupBy("lang").agg((F.lit(float(TRAINING_TEXTS)) / F.count(F.lit(1))).alias("wanted"))
    place = F.shiftrightunsigned(F.xxhash64(id_col, "text"), 11) / float(1 << 53)
    sample = usable.join(F.broadcast(wanted), "lang").where(place < F.col("wanted")).select("lang", "text")
    counts = sample.mapInPandas(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts, "grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    tables = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOT_BITS), dtype=np.int64)
    if not languages:
        return languages, tables
    known = labelled.sparkSession.createDataFrame(
        [(lang, float(totals[lang]), i // MASK_BITS, 1 << i % MASK_BITS) for i, lang in enumerate(languages)],
        "lang string, total double, part int, bit long",
    )
    shares = counts.where("n > 1").join(F.broadcast(known), "lang").select("gram", "part", "bit", (F.col("n") / F.col("total")).alias("share"))
    used = shares.groupBy("gram").agg(F.collect_list(F.struct("share", "part", "bit")).alias("uses"), F.max("share").alias("most"))
    used = used.select("gram", "most", F.inline("uses")).where(F.col("share") >= F.col("most") * RELATIVE_FREQUENCY)
    slot = F.explode(F.array(*[F.shiftrightunsigned("gram", i * SLOT_BITS).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for i in range(LOOKUPS)]))
    # One row per slot and table at most, so the driver's share is bounded by the tables.
    filled = used.select("part", "bit", slot.alias("slot")).groupBy("part", "slot").agg(F.bit_or("bit").alias("mask")).toPandas()
    tables[filled["part"].to_numpy(), filled["slot"].to_numpy(dtype=np.int64)] = filled["mask"].to_numpy(dtype=np.int64)
    return languages, tables


def identify(docs: DataFrame, languages: list[str], tables: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of matches.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to
    the language that is first by name.  Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    bits = [(i // MASK_BITS, np.int64(1 << i % MASK_BITS)) for i in range(len(languages))]
    wrong = np.array([np.mean(tables[part] & bit != 0) ** LOOKUPS for part, bit in bits])

    @F.pandas_udf("lang_pred string, score double")
    def decide(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                hashes = grams(text)
                if not len(hashes) or not languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                at = slots(hashes)
                masks = [np.bitwise_and.reduce([table[s] for s in at]) for table in shared.value]
                matched = np.array([np.count_nonzero(masks[part] & bit) for part, bit in bits])
                likely = np.maximum(0.0, (matched - len(hashes) * wrong) / (1 - np.minimum(wrong, 0.99)))
                best = int(np.argmax(likely))
                total = likely.sum()
                rows.append((languages[best], float(likely[best] / total) if total else 0.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    judged = docs.select(F.struct(*other_columns(docs, "lang_pred", "score")).alias("row"), decide(text_col).alias("found"))
    return judged.select("row.*", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    A fifth of the documents, chosen by a checksum of their ids, is held out
    of the training.
    """
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    languages, tables = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, tables).drop("text")
