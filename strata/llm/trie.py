"""The prefix tree of logged conversations: which openings they share, and what sharing saves.

Conversations that begin alike are neighbours once they are sorted by their turns. Spark
sorts them into ranges, and every range grows its own ternary search tree: a node holds one
turn, its smaller and larger siblings, and the turns that follow. Turns are small numbers from
a dictionary of the range. Inserting the middle conversation first keeps siblings balanced.

Only nodes on the first or the last path of a range can exist in other ranges too. A range
counts such a node for itself if no earlier range has it, so all figures of its parts can be
added up. There are as many of these parts as ranges times turns, however large a family is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ranges import split_in_ranges

PATHS_PER_RANGE = 50_000
KEY = 16
NODE = "range int, shared boolean, node string, parent string, depth int, least long, parent_least long, members long, children long, leaves long, saved long"


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def conversation_paths(turns: DataFrame, conversation: str, turn: str, role: str, text: str, everyone: DataFrame | None = None) -> DataFrame:
    """``id``, ``path`` (16 bytes for each turn, the same for equal turns) and ``words`` of each turn, one row per conversation."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    key = F.substring(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), 1, 2 * KEY)
    rows = turns.select(F.col(conversation).cast("long").alias("id"), F.struct(F.col(turn).alias("turn"), key.alias("key"), _words(text).alias("words")).alias("said"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    said = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.words").alias("words"))


def node_key(path: Column) -> Column:
    """The name of the node at the end of ``path``."""
    return F.substring(F.sha2(path, 256), 1, 2 * KEY)


@F.arrow_udf(T.IntegerType())
def _common_turns(one: pa.Array, two: pa.Array) -> pa.Array:
    """How many turns two paths share from the start; -1 if there is no second path."""
    return pa.array([-1 if b is None else len(os.path.commonprefix([a, b])) // KEY for a, b in zip(one.to_pylist(), two.to_pylist())], pa.int32())


class TernaryTree:
    """Sequences of numbers in a ternary search tree. Node 0 is the root; parents come before their children."""

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.up, self.words = [0], [0], [0], [0], [-1], [0]

    def _add(self, turn: int, up: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.up, up), (self.words, words)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes of a sequence from the root on, with those added that were missing."""
        nodes = [0]
        for turn, size in zip(turns, words, strict=True):
            parent = nodes[-1]
            node, side = self.down[parent], self.down
            at = parent
            while node and self.turn[node] != turn:
                at, side = node, self.low if turn < self.turn[node] else self.high
                node = side[at]
            if not node:
                node = self._add(turn, parent, size)
                side[at] = node
            nodes.append(node)
        return nodes


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    todo = [(0, n)]
    while todo:
        start, end = todo.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            todo += [(middle + 1, end), (start, middle)]


def grow(ranged: pa.Table) -> pa.Table:
    """The nodes of one range of distinct paths, with what each part adds to its figures."""
    number, before, after = (ranged[c][0].as_py() for c in ("__range", "before", "after"))
    rows = sorted(zip(*[ranged[c].to_pylist() for c in ("path", "words", "copies", "least")]))
    keys = [[path[i : i + KEY] for i in range(0, len(path), KEY)] for path, _, _, _ in rows]
    names = sorted({k for own in keys for k in own})
    code = {k: i for i, k in enumerate(names)}
    tree = TernaryTree()
    members, least, edge = [], [], {}
    for i in middle_first(len(rows)):
        _, words, copies, first = rows[i]
        nodes = tree.insert([code[k] for k in keys[i]], words)
        new = len(tree.turn) - len(members)
        members += [0] * new
        least += [None] * new
        members[nodes[-1]] += copies
        least[nodes[-1]] = first
        if i in (0, len(rows) - 1):
            edge[i] = nodes
    elsewhere, shared = set(edge[0][: before + 1]), {*edge[0][: before + 1], *edge[len(rows) - 1][: after + 1]}
    open_end = edge[len(rows) - 1][-1] if after == len(keys[-1]) else None
    size = len(members)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        own, parent = node not in elsewhere, tree.up[node]
        leaves[node] += own and not tree.down[node] and node != open_end
        saved[node] += (members[node] - own) * tree.words[node]
        if parent >= 0:
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            children[parent] += own
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
    digests, depth = [hashlib.sha256()], [0]
    for node in range(1, size):
        digest = digests[tree.up[node]].copy()
        digest.update(names[tree.turn[node]])
        digests.append(digest)
        depth.append(depth[tree.up[node]] + 1)
    named = [d.hexdigest()[: 2 * KEY] for d in digests]
    up = tree.up
    return pa.table(
        {
            "range": pa.array([number] * size, pa.int32()), "shared": [n in shared for n in range(size)], "node": named,
            "parent": pa.array([named[p] if p >= 0 else None for p in up], pa.string()), "depth": pa.array(depth, pa.int32()),
            "least": least, "parent_least": pa.array([least[p] if p >= 0 and p not in shared else None for p in up], pa.int64()),
            "members": members, "children": children, "leaves": pa.array(leaves, pa.int64()), "saved": saved,
        }
    )


def prefix_tree(paths: DataFrame, paths_per_range: int = PATHS_PER_RANGE) -> DataFrame:
    """Every opening that conversations have, from the empty one on, as a tree.

    Takes the result of :func:`conversation_paths`. One row per distinct sequence of first turns:
    ``node`` and ``depth``; ``least``, the smallest id of the conversations that begin with it, and
    their number ``members``; ``parent_least``, that id of the opening one turn shorter (NULL for
    the root); ``children``; ``leaves``, the openings below or at it that nothing continues; and
    ``saved``, the words that need not be stored or computed again if every opening below or at it
    is kept once. Without conversations there are no rows. Equal conversations are one path with
    a count. A conversation takes 16 bytes a turn in one row.
    """
    distinct = paths.groupBy("path", "words").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    ranged, _ = split_in_ranges(distinct, ["path"], paths_per_range)
    ends = ranged.groupBy("__range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("__range")  # one row per range
    ends = ends.select("__range", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    edges = ends.select("__range", _common_turns("first", "previous").alias("before"), _common_turns("last", "next").alias("after"))
    grown = ranged.join(F.broadcast(edges), "__range").groupBy("__range").applyInArrow(grow, NODE).checkpoint()

    parts = grown.where("shared")
    whole = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("least").alias("least"),
        *[F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")],
    ).checkpoint()
    known = whole.select(F.col("node").alias("top"), F.col("least").alias("top_least"))
    figures = ["node", "depth", "least", "parent_least", "members", "children", "leaves", "saved"]
    # Nodes below a shared one get its smallest id back by range, so that a common opening isn't one hot key.
    tops = parts.select("range", "node").join(known, F.col("node") == F.col("top")).select("range", "top", "top_least")
    inner = grown.where("NOT shared").join(tops, (grown["range"] == tops["range"]) & (F.col("parent") == F.col("top")), "left")
    inner = inner.withColumn("parent_least", F.coalesce("parent_least", "top_least"))
    outer = whole.join(known, F.col("parent") == F.col("top"), "left").withColumn("parent_least", F.col("top_least"))
    return inner.select(*figures).unionByName(outer.select(*figures))


def list_digests(pairs: DataFrame, key: str, number: str) -> DataFrame:
    """``key`` and ``sha256`` of its numbers, ascending and joined by commas.

    Numbers are sorted and joined in ranges first; one task then reads the few joined pieces of a
    key one after another, so a key with very many numbers takes no more memory than others.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = batch["key"].to_pylist(), batch["number"].to_pylist()
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            ends = [*starts[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in starts], pa.string()), pa.array([numbers[i] for i in starts], pa.int64()), pa.array([",".join(map(str, numbers[i:j])) for i, j in zip(starts, ends)], pa.string())],
                ["key", "number", "joined"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for name, joined in zip(batch["key"].to_pylist(), batch["joined"].to_pylist()):
                if name == now:
                    running.update(b",")
                else:
                    if running:
                        done.append((now, running.hexdigest()))
                    now, running = name, hashlib.sha256()
                running.update(joined.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], [key, "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([running.hexdigest()])], [key, "sha256"])

    rows = pairs.select(F.col(key).alias("key"), F.col(number).alias("number"))
    pieces = rows.repartitionByRange("key", "number").sortWithinPartitions("key", "number").mapInArrow(join, "key string, number long, joined string")
    return pieces.repartition("key").sortWithinPartitions("key", "number").mapInArrow(digest, f"`{key}` string, sha256 string")
