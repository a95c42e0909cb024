"""Benchmark items inside documents.  Texts are made up for the tests."""

import random
import re
from collections import Counter

from sensorlake.llm.decontamination import BLOCK_RADIUS, BLOCKS, RADIUS, contaminated, decontaminate


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def likest(document, item):
    """Highest similarity of any window of the item's length."""
    best = 0
    for start in range(len(document)):
        a, b = Counter(document[start : start + len(item)]), Counter(item)
        best = max(best, sum((a & b).values()) / sum((a | b).values()))
    return best


def test_finds_what_all_windows_find(spark):
    rng = random.Random(5)
    sentence = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(sentence(n))) for i, n in enumerate([15, 30, 30, 59, 3])] + [(9, None), (None, " ".join(sentence(20)))]
    docs = [(0, None), (1, ""), (2, items[4][1].upper()), (3, " ".join(sentence(5000)))]
    for i in range(60):
        passage = (items[i % 4][1]).split()
        for _ in range(i % 3):
            passage[rng.randrange(len(passage))] = "changed"
        docs.append((10 + i, " ".join(sentence(rng.randrange(80)) + passage + sentence(rng.randrange(80)))))
    docs.append((None, items[-1][1]))
    want = {(d, i) for d, t in docs for i, b in items if b and likest(shingles(t), shingles(b)) >= 0.75}
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc"], r["item"]) for r in found.collect()}
    assert got <= want and len(got) >= 0.97 * len(want)
    assert {(2, 4), (None, None)} <= got


def test_finds_every_item_with_one_word_changed(spark):
    rng = random.Random(11)
    items = [(i, [f"w{rng.randrange(3000)}" for _ in range(40)]) for i in range(20)]
    docs = [(30 * i + at, " ".join([*item[:at], "changed", *item[at + 1 :]])) for i, item in items for at in range(5, 35)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).select("doc").distinct().count()
    assert found == len(docs)


def test_blocks_find_every_fingerprint_within_the_radius():
    rng = random.Random(2)
    assert sum(bits for _, bits in BLOCKS) == 64
    for _ in range(5000):
        changed = sum(1 << bit for bit in rng.sample(range(64), RADIUS))
        assert any((changed >> first & (1 << bits) - 1).bit_count() <= BLOCK_RADIUS for first, bits in BLOCKS)


def test_drops_only_the_rows_that_hold_an_item(spark):
    item = "one two three four five six seven eight"
    rows = [(1, f"so {item} then", 1), (1, "another text of the same document", 2), (2, None, 3), (2, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc long")
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    assert sorted(r["_doc"] for r in decontaminate(docs, benchmark).collect()) == [2, 3, 3]
    assert decontaminate(docs, benchmark.limit(0)).count() == 4
