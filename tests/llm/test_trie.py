import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm.trie import TernaryTree, conversation_paths, list_digests, middle_first, prefix_tree


def plain(talks):
    """Every opening of ``talks`` (id to turns) with its figures, from a dictionary of prefixes."""
    members = {}
    for name, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    below = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n]) for n, m in members.items())


def test_sequences_share_nodes():
    tree, rows = TernaryTree(), [[1, 2], [1, 2, 3], [1, 4], [5], []]
    nodes = {i: tree.insert(rows[i], [0] * len(rows[i])) for i in middle_first(len(rows))}
    assert sorted(nodes) == [0, 1, 2, 3, 4] and len(tree.turn) == 6
    assert nodes[1][:3] == nodes[0] and nodes[2][:2] == nodes[0][:2] and nodes[4] == [0]
    assert all(tree.up[n] < n for n in range(6))


@pytest.mark.parametrize("per_range", [1, 2, 5, 1000])
def test_figures_equal_those_of_a_dictionary(spark, per_range):
    """Made-up chats: copies, openings of one another, one opening for a third of all, one very long chat, one without turns."""
    draw = random.Random(per_range)
    said = [(r, t) for r in ("user", "bot") for t in ("", "hi", "how are you", "a b\tc\n", "ünï")]
    talks = {i: draw.choices(said, k=draw.randint(1, 5)) for i in range(40)}
    talks |= {i: [said[1]] * (i % 4) + [said[3]] for i in range(40, 60)} | {60: [said[1]] * 300, 61: [], 62: talks[3], 63: talks[3]}
    rows = [(c, n or None, r, t, "x") for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "talk long, n int, role string, text string, path string").repartition(4)
    everyone = spark.createDataFrame([(c,) for c in talks], "talk long")
    paths = conversation_paths(turns, "talk", "n", "role", "text", everyone)
    found = prefix_tree(paths, per_range).select("depth", "least", F.coalesce("parent_least", F.lit(-1)), "members", "children", "leaves", "saved")
    assert sorted(tuple(r) for r in found.collect()) == plain(talks)


def test_null_content_is_empty_and_no_conversations_give_no_tree(spark):
    turns = spark.createDataFrame([(1, None, None, None), (2, 0, "", ""), (None, 1, "user", "lost")], "c long, n int, role string, text string")
    found = prefix_tree(conversation_paths(turns, "c", "n", "role", "text")).collect()
    assert sorted((r.depth, r.members) for r in found) == [(0, 2), (1, 2)]
    assert prefix_tree(conversation_paths(turns.limit(0), "c", "n", "role", "text")).count() == 0


def test_digests_of_long_lists(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"), "id")
    lists = {}
    for r in rows.collect():
        lists.setdefault(r.k, []).append(r.id)
    found = {r.k: r.sha256 for r in list_digests(rows.repartition(6), "k", "id").collect()}
    assert found == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in lists.items()}
    assert list_digests(rows.limit(0), "k", "id").count() == 0
