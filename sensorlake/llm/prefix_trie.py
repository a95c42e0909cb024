"""The prefix tree of a set of conversations, and what sharing prefixes saves.

Conversations that start with the same turns share those turns' nodes.  Sorted
by their turns they list the tree in preorder, so any run of them is a tree of
its own, a shard.  A shard is written as balanced parentheses: a node opens
before its subtree and closes after it.  The matching parenthesis delimits the
subtree; the "()" pairs up to there are its leaves, and running totals over the
nodes give its members and savings.

Only the nodes of a shard's first and last conversation, its spines, can occur in
other shards as well.  All spines together make a second, small tree: built in
the same way, it adds up what each shard found beside its spines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import written

#: Bytes that stand for one turn in a path.
KEY = 16
#: Parentheses in a block; the lowest excess of each block is kept.
BLOCK = 32
#: Turns of a shard, which bound the memory of a task.
SHARD_TURNS = 200_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]
SPINE = (
    "shard long, side int, path binary, sizes array<long>, members array<long>, children array<long>, "
    "leaves array<long>, saved array<long>, lowest array<long>, ends array<string>"
)
SUMS = ("members", "children", "leaves", "saved")
NO_ID = np.iinfo(np.int64).max


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the turns of each conversation as keys, and the bytes of their texts.

    ``turns`` has conv_id, turn, role and text; turns are ordered by number, null
    first, then role and key.  ``conversations`` (conv_id) adds those without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    sorted_turns = F.array_sort(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(sorted_turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.col("turns")["key"], "")).alias("path"), F.col("turns")["size"].alias("sizes")
    )


def matching_parentheses(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each node that opens at ``opens`` closes: the next place with a lower excess.

    The lowest excess of every block, and of every pair of blocks and so on,
    leads to the block that holds it; only that block is read.
    """
    goal = excess[opens] - 1
    width = 1 << int(np.ceil(np.log2(max(1, -(-len(excess) // BLOCK)))))
    padded = np.full(width * BLOCK, NO_ID)
    padded[: len(excess)] = excess
    lowest = np.full(2 * width, NO_ID)
    lowest[width:] = padded.reshape(width, BLOCK).min(axis=1)
    for level in range(width.bit_length() - 2, -1, -1):
        at = np.arange(1 << level, 2 << level)
        lowest[at] = np.minimum(lowest[2 * at], lowest[2 * at + 1])

    def scan(places: np.ndarray, wanted: np.ndarray) -> None:
        """Move each place on until it fits or the next block starts."""
        going = np.flatnonzero((places % BLOCK != 0) & (padded[places % len(padded)] > wanted))
        while len(going):
            places[going] += 1
            going = going[(places[going] % BLOCK != 0) & (padded[places[going] % len(padded)] > wanted[going])]

    places = opens + 1
    scan(places, goal)
    far = np.flatnonzero((places % BLOCK == 0) & (padded[places % len(padded)] > goal))
    block, wanted = places[far] // BLOCK + width, goal[far]
    going = np.arange(len(far))
    while len(going := going[lowest[block[going]] > wanted[going]]):
        block[going] += 1
        block[going] >>= (block[going] % 2 == 0).astype(np.int64)
    while len(going := np.flatnonzero(block < width)):
        left = 2 * block[going]
        block[going] = left + (lowest[left] > wanted[going])
    places[far] = (block - width) * BLOCK
    first = far[padded[places[far]] > goal[far]]
    places[first] += 1
    rest, wanted = places[first], goal[first]
    scan(rest, wanted)
    places[first] = rest
    return places


class Tree:
    """The nodes of sorted paths, in preorder."""

    def __init__(self, paths: list[bytes], sizes: np.ndarray):
        """``sizes`` has the bytes of every turn of every path, one after the other."""
        self.length = np.array([len(p) // KEY for p in paths])
        self.shared = np.array([-1] + [_shared_turns(a, b) for a, b in zip(paths, paths[1:])])
        new = self.length - self.shared
        starts = np.cumsum(new) - new
        #: The node at which each path ends.
        self.end = starts + new - 1
        path_of = np.repeat(np.arange(len(paths)), new)
        self.depth = np.arange(new.sum()) - starts[path_of] + self.shared[path_of] + 1
        turn = (np.cumsum(self.length) - self.length)[path_of] + self.depth - 1
        self.size = np.where(self.depth > 0, np.append(sizes, 0)[np.maximum(turn, 0)], 0)

        closes = np.append(self.length[:-1] - self.shared[1:], self.length[-1] + 1)
        steps = np.repeat(np.tile([1, -1], len(paths)), np.stack([new, closes], axis=1).ravel())
        self.opens = np.flatnonzero(steps > 0)
        #: Nodes before the end of each node's subtree.
        self.until = np.cumsum(steps > 0)[matching_parentheses(np.cumsum(steps), self.opens)]
        self.leaf = steps[self.opens + 1] < 0
        # The parent is the last node before that is one turn shorter.
        n = len(self.depth)
        ranked = np.sort(self.depth * n + np.arange(n))
        self.parent = ranked[np.maximum(np.searchsorted(ranked, (self.depth - 1) * n + np.arange(n)) - 1, 0)] % n

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum over each node's subtree."""
        total = np.append(0, np.cumsum(values))
        return total[self.until] - total[np.arange(len(values))]

    def lowest_below(self, values: np.ndarray) -> np.ndarray:
        lowest = values.copy()
        by_depth = np.argsort(self.depth, kind="stable")
        bounds = np.searchsorted(self.depth[by_depth], np.arange(self.depth.max() + 2))
        for level in range(self.depth.max(), 0, -1):
            nodes = by_depth[bounds[level] : bounds[level + 1]]
            np.minimum.at(lowest, self.parent[nodes], lowest[nodes])
        return lowest

    def totals(self, members, children, leaves, saved, lowest) -> pd.DataFrame:
        """The columns of every node, from what each node adds by itself."""
        n_convs = self.below(members)
        own_children = np.bincount(self.parent[1:], minlength=len(self.depth))
        low = self.lowest_below(lowest)
        return pd.DataFrame({
            "conv_id": low,
            "depth": self.depth,
            "parent_conv_id": pd.Series(low[self.parent], dtype="Int64").mask(self.depth == 0),
            "n_convs": n_convs,
            "n_children": own_children + children,
            "n_leaves": self.below(leaves + (self.leaf & (children == 0))),
            "saved_tokens": self.below(saved + (n_convs - 1) * self.size),
        })


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // KEY
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // KEY


def _with_all(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Both kinds of rows share one schema; what a kind lacks is null."""
    return rows.assign(**{c: None for c in columns if c not in rows})[columns]


def _summarise(rows: pd.DataFrame, shard: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The nodes of one shard, and its two spines."""
    paths = list(rows["path"])
    tree = Tree(paths, np.concatenate([*rows["sizes"], np.zeros(0, np.int64)]).astype(np.int64))
    n, ids = len(tree.depth), rows["conv_id"].to_numpy(np.int64)
    lowest = np.full(n, NO_ID)
    np.minimum.at(lowest, tree.end, ids)
    none = np.zeros(n, np.int64)
    nodes = tree.totals(np.bincount(tree.end, minlength=n), none, none, none, lowest)

    ends = np.full(n, "", dtype=object)
    runs = np.flatnonzero(np.diff(tree.end, prepend=-1))
    for a, b in zip(runs, [*runs[1:], len(ids)]):
        ends[tree.end[a]] = ",".join(map(str, ids[a:b].tolist()))

    first = list(range(tree.length[0] + 1))
    last = [int(tree.end[-1])]
    while last[-1]:
        last.append(int(tree.parent[last[-1]]))
    last.reverse()
    side = np.full(n, -1)
    side[last], side[first] = 1, 0

    # What the spines' nodes have beside their children on a spine.
    own = pd.DataFrame({
        "members": nodes["n_convs"], "children": nodes["n_children"], "leaves": nodes["n_leaves"] - tree.leaf,
        "saved": nodes["saved_tokens"] - (nodes["n_convs"] - 1) * tree.size,
    }).to_numpy(copy=True)
    whole = nodes[["n_convs", "n_leaves", "saved_tokens"]].assign(one=1)[["n_convs", "one", "n_leaves", "saved_tokens"]].to_numpy()
    on_spine = np.flatnonzero(side >= 0)[1:]
    np.subtract.at(own, tree.parent[on_spine], whole[on_spine])
    spines = []
    for s, nodes_of, path in ((0, first, paths[0]), (1, last, paths[-1])):
        mine = side[nodes_of] == s
        spines.append({
            "side": s, "path": path, "sizes": tree.size[nodes_of].tolist(), "lowest": nodes["conv_id"].to_numpy()[nodes_of].tolist(),
            "ends": np.where(mine, ends[nodes_of], "").tolist(), **{c: (own[nodes_of, i] * mine).tolist() for i, c in enumerate(SUMS)},
        })
    inner = nodes[side < 0].copy()
    inner["ends_sha256"] = pd.Series([hashlib.sha256(e.encode()).hexdigest() for e in ends[side < 0]], index=inner.index, dtype=object)
    above = side[tree.parent[side < 0]]
    inner["parent_side"] = pd.Series(above, index=inner.index, dtype="Int32").mask(above < 0)
    return inner.assign(shard=shard), pd.DataFrame(spines).assign(shard=shard)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted paths, cut into shards."""
    columns = [*NODE_COLUMNS, "parent_side", *[c.split()[0] for c in SPINE.split(", ")]]
    numbers = count(TaskContext.get().partitionId() << 32)
    waiting, turns = [], 0
    for rows in batches:
        for start in range(0, len(rows), 10_000):
            waiting.append(rows[start : start + 10_000])
            turns += waiting[-1]["path"].str.len().sum() // KEY
            if turns >= SHARD_TURNS:
                yield from (_with_all(part, columns) for part in _summarise(pd.concat(waiting), next(numbers)))
                waiting, turns = [], 0
    if sum(map(len, waiting)):
        yield from (_with_all(part, columns) for part in _summarise(pd.concat(waiting), next(numbers)))


def _merge_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tree of all spines, and per spine the conv_id of its nodes."""
    paths, sizes, places, sums, lowest, digests, node_of, keys = [], [], [], [], [], {}, [], []
    at, nodes = [], 0
    for rows in batches:
        for r in rows.itertuples():
            same = _shared_turns(paths[-1], r.path) if paths else -1
            at = at[: same + 1] + list(range(nodes, nodes + len(r.sizes) - same - 1))
            nodes += len(r.sizes) - same - 1
            paths.append(r.path)
            sizes.append(np.asarray(r.sizes[1:], np.int64))
            places.append(np.array(at))
            sums.append(np.stack([np.asarray(getattr(r, c), np.int64) for c in SUMS]))
            lowest.append(np.asarray(r.lowest, np.int64))
            keys.append((r.shard, r.side))
            for node, ids in zip(at, r.ends):
                if ids:
                    text = ids if node not in digests else "," + ids
                    digests.setdefault(node, hashlib.sha256()).update(text.encode())
    if not paths:
        return
    tree = Tree(paths, np.concatenate(sizes))
    place = np.concatenate(places)
    own = np.zeros((len(SUMS), nodes), np.int64)
    np.add.at(own.T, place, np.concatenate(sums, axis=1).T)
    low = np.full(nodes, NO_ID)
    np.minimum.at(low, place, np.concatenate(lowest))
    merged = tree.totals(*own, low)
    merged["ends_sha256"] = [digests.get(i, hashlib.sha256()).hexdigest() for i in range(nodes)]
    ids = merged["conv_id"].to_numpy()
    spines = pd.DataFrame({"shard": [k[0] for k in keys], "side": [k[1] for k in keys], "ids": [ids[p].tolist() for p in places]})
    columns = [*NODE_COLUMNS, "shard", "side", "ids"]
    yield _with_all(merged, columns)
    yield _with_all(spines, columns)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of a conversation, the empty one (the root) included.

    conv_id is the smallest member, a conversation that starts that way.  n_leaves
    counts the childless nodes of the subtree and saved_tokens sums, over the
    subtree, the bytes of a node's last text for every member but one.
    ends_sha256 is the digest of the members that end at the node, as a
    comma-separated list in ascending order; the list itself can be as long as the
    table.

    Null roles and texts count as empty, repeated rows as turns of their own, and
    other columns are ignored.  conv_id must not be null.  Without conversations
    there are no nodes.
    """
    order = ["path", "conv_id"]
    paths = conversation_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(paths.mapInPandas(_shards, f"{NODE}, parent_side int, {SPINE}"), "prefix-shards")
    # Two rows per shard, whatever the number of conversations.
    spines = found.where("side is not null").select(*[c.split()[0] for c in SPINE.split(", ")])
    spines = spines.coalesce(1).sortWithinPartitions("shard", "side")
    merged = written(spines.mapInPandas(_merge_spines, f"{NODE}, shard long, side int, ids array<long>"), "prefix-spines")
    above = merged.where("side is not null").select("shard", F.col("side").alias("parent_side"), "ids")
    inner = found.where("side is null").drop("side", "ids").join(above, ["shard", "parent_side"], "left")
    # A parent on a spine may have a smaller member in another shard.
    merged_parent = F.get("ids", (F.col("depth") - 1).cast("int"))
    inner = inner.withColumn("parent_conv_id", F.when(F.col("parent_side").isNull(), F.col("parent_conv_id")).otherwise(merged_parent))
    return inner.select(*NODE_COLUMNS).unionByName(merged.where("side is null").select(*NODE_COLUMNS))
