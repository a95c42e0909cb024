"""The prefix tree against one built node by node.  All turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from sensorlake.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string"


def plain_tree(conversations):
    """Nodes as {prefix: members that start with it}, then their columns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        subtree = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in subtree if len(p) == len(prefix) + 1]
        leaves = [p for p in subtree if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in subtree)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def as_rows(conversations):
    return [(c, t, role, text, "extra") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def found(spark, conversations):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(as_rows(conversations), TURNS), ids).collect()
    assert len(nodes) == len(set(nodes))
    return {tuple(r) for r in nodes}


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, shard_turns):
    draw = random.Random(shard_turns)
    words = [("user", "hello"), ("assistant", "é漢"), ("user", ""), ("", "hello")]
    conversations = {c: [draw.choice(words[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 5))] for c in draw.sample(range(10_000), 300)}
    # A third of all rows are copies of one conversation, and one conversation is long.
    conversations |= {20_000 + c: words[:2] * 2 for c in range(150)} | {30_000: words * 30, -7: words * 30}
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    # Shards end only between batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert found(spark, conversations) == plain_tree(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    assert found(spark, {}) == set()
    assert found(spark, {5: []}) == plain_tree({5: []})
    rows = [(1, None, None, "a", None), (1, 2, "user", None, None), (1, 2, "user", None, None)]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in nodes} == plain_tree({1: [("", "a"), ("user", ""), ("user", "")]})


def test_parentheses_match():
    draw = random.Random(3)
    for n in (1, 5, 16, 17, 500, 3000):
        steps, depth = [], 0
        while steps.count(1) < n or depth:
            up = steps.count(1) < n and (depth == 0 or draw.random() < 0.6)
            steps.append(1 if up else -1)
            depth += steps[-1]
        stack, closing = [], {}
        for i, step in enumerate(steps):
            stack.append(i) if step > 0 else closing.update({stack.pop(): i})
        opens = np.flatnonzero(np.array(steps) > 0)
        assert prefix_trie.matching_parentheses(np.cumsum(steps), opens).tolist() == [closing[i] for i in opens]
