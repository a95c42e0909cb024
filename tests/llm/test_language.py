"""Language identification on made-up and on held-out texts."""

import random

from sensorlake.llm.language import document_languages, identify, train

WORDS = {"aa": "the water level of river and lake was high".split(), "bb": "der wasserstand des flusses und sees ist hoch".split()}
LABELLED = "doc_id long, lang string, text string"


def made_up(lang, seed, n=30):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_learned_languages_are_told_apart(spark):
    rows = [(i, lang, made_up(lang, i)) for i in range(20) for lang in WORDS] + [(90, None, "x"), (91, "cc", None), (None, "aa", made_up("aa", 5))]
    languages, table = train(spark.createDataFrame(rows, LABELLED))
    assert languages == ["aa", "bb"]
    texts = [("aa", made_up("aa", 99)), ("bb", made_up("bb", 99)), ("aa", made_up("aa", 7, 50_000)), ("und", None), ("und", ""), ("und", "12 __ 3!\n"), ("und", "½ ² Ⅷ")]
    docs = spark.createDataFrame([(i, want, text, 5) for i, (want, text) in enumerate(texts)] * 2, "i int, want string, text string, score int")
    found = identify(docs, languages, table)
    assert found.columns == ["i", "want", "text", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == 2 * len(texts)
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in rows)


def test_a_hundred_languages(spark):
    # Languages made up for the test, each with words of its own.
    words = {f"l{i:03d}": [f"{chr(0x4E00 + 40 * i + j)}{chr(0x4E00 + 40 * i + j + 1)}" for j in range(30)] for i in range(100)}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=40))
    languages, tables = train(spark.createDataFrame([(i, lang, text(lang, i)) for lang in words for i in range(4)], LABELLED))
    assert languages == sorted(words)
    judged = identify(spark.createDataFrame([(0, lang, text(lang, 9)) for lang in words], LABELLED), languages, tables).collect()
    assert all(r["lang"] == r["lang_pred"] for r in judged)


def brute_force(text, samples):
    """The language whose sample texts hold most of the text's letter groups."""
    groups = lambda t: {f" {t} "[i : i + n] for n in (2, 3, 4) for i in range(len(t) + 3 - n)}
    return max(samples, key=lambda lang: len(groups(text) & groups(" ".join(samples[lang]))))


def test_agrees_with_sets_of_groups(spark):
    samples = {lang: [made_up(lang, i) for i in range(9)] for lang in WORDS}
    languages, tables = train(spark.createDataFrame([(i, lang, t) for lang in samples for i, t in enumerate(samples[lang])], LABELLED))
    docs = spark.createDataFrame([(i, None, made_up(lang, 50 + i, 1 + i)) for i in range(20) for lang in WORDS], LABELLED)
    assert all(r["lang_pred"] == brute_force(r["text"], samples) for r in identify(docs, languages, tables).collect())


def test_nothing_learned_and_nothing_to_judge(spark):
    languages, table = train(spark.createDataFrame([], LABELLED))
    docs = spark.createDataFrame([(1, None, "words")], LABELLED)
    assert [tuple(r) for r in identify(docs, languages, table).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert identify(docs.limit(0), languages, table).count() == 0


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.001"
    known = spark.read.parquet(f"{path}/documents.parquet").where("lang is not null and text rlike '[a-zA-Z]'").select("doc_id", "lang")
    judged = document_languages(spark, path).where("held_out").join(known, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.95 * len(judged) > 0
