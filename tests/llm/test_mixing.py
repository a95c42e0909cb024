"""Mixing sources: targets, the order by virtual finish time, and the cut at the budget."""

import random
from collections import defaultdict

import pytest

from sensorlake.llm import mixing

DOCS = "doc_id long, text string, source string, size string"


def made_up_docs(seed, n=400):
    """One source holds a third of the documents, another a single one."""
    draw = random.Random(seed)
    sources = ["a", "b", "c", "d", None]
    docs = [(i, "w " * draw.randint(0, 40), "a" if i % 3 == 0 else draw.choice(sources), "extra") for i in range(n)]
    return docs + [(n, "one word", "z", None), (n + 1, None, "b", None), (n + 1, None, "b", None)]


def shared_by_weight(size, weight, budget):
    """The targets, found by handing on the excess of one full source after the other."""
    target, left = {}, dict(weight)
    while left:
        level = (budget - sum(target.values())) / sum(left.values())
        over = [s for s in left if level * left[s] > 2 * size[s]]
        if not over:
            return target | {s: level * w for s, w in left.items()}
        target[over[0]] = 2 * size[over[0]]
        del left[over[0]]
    return target


@pytest.mark.parametrize("slice_docs", [7, 4000])
def test_mix_equals_a_plain_queue(spark, monkeypatch, slice_docs):
    monkeypatch.setattr(mixing, "SLICE_DOCS", slice_docs)
    docs = made_up_docs(slice_docs)
    found = [r.asDict() for r in mixing.mix(spark.createDataFrame(docs, DOCS)).collect()]
    assert len(found) == len(docs)
    size = defaultdict(int)
    for r in found:
        size[r["source"]] += r["size"]
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    budget = 1.5 * sum(size.values())
    target = shared_by_weight(size, weight, budget)
    queue = []
    for s in names:
        sent = 0
        for repeat in (0, 1):
            for r in sorted((r for r in found if r["source"] == s), key=lambda r: (r["key"], r["doc_id"])):
                sent += r["size"]
                queue.append((sent / target[s], r["key"], r["doc_id"], r["size"]))
                assert r["target"] == pytest.approx(target[s]) and r["source_size"] == size[s]
    taken, total = defaultdict(int), 0
    for _, _, doc_id, words in sorted(q for q in queue if q[3]):
        if total + words > budget:
            break
        total += words
        taken[doc_id] += 1
    assert {r["doc_id"]: r["copies"] for r in found if r["copies"]} == taken
    for s in names:
        words = sum(r["size"] * r["copies"] for r in found if r["source"] == s)
        assert abs(words - target[s]) <= max(r["size"] for r in found if r["source"] == s)


def test_training_order_interleaves_the_sources(spark):
    mixed = mixing.mix(spark.createDataFrame([(i, "w", "ab"[i % 2], None) for i in range(200)], DOCS), weights=(3, 1))
    order = [r["source"] for r in mixing.in_order(mixed).where("repeat < copies").collect()]
    # 300 words are shared 3 : 1, but source a has only 100 to give twice.
    assert (order.count("a"), order.count("b")) == (200, 100)
    assert all(abs(order[:n].count("a") - 2 * n / 3) <= 2 for n in range(300))


def test_tables_without_words(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0
    odd = mixing.mix(spark.createDataFrame([(None, None, None, None), (1, " \t", "a", None)], DOCS)).collect()
    assert [r["copies"] for r in odd] == [0, 0]
