"""Near duplicates against all pairs.  Texts are made up for the tests."""

import random
import re

import pytest

from sensorlake.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = ["", None, "  \n ", "one two", "One  TWO", "É a", "é a", "long " * 3000]
    for family in range(12):
        base = [f"w{family}x{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 300]))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 20)) for _ in range(12)] + [" ".join(base)] * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_copies_made_of_widely_shared_passages(spark):
    rng = random.Random(7)
    passages = [[f"p{p}x{i}" for i in range(30)] for p in range(60)]
    texts = []
    for _ in range(150):
        words = sum(rng.sample(passages, 8), [])
        texts += [" ".join(words), edited(rng, words, 4)]
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows)


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(1, text, 5), (1, text, 5), (2, text, 6), (None, text, 7), (None, None, 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, text, 5), (3, None, 9), (None, text, 7), (None, None, 8)], key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    assert near_duplicates(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
