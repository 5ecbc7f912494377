import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import jaccard


def sets_of(text, words=5):
    own = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set())


def brute(rows, percent=75):
    sets = {i: sets_of(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(i, len(s), label[i]) for i, s in sets.items()}


def corpus(seed, n=260):
    """Documents in families: edited, cut, extended and copied, with a passage that many share."""
    draw = random.Random(seed)
    say = lambda k: [f"w{draw.randrange(400)}" for _ in range(k)]
    passage, out = say(30), []
    while len(out) < n:
        base = say(draw.choice([3, 6, 12, 40, 90, 200]))
        if draw.random() < 0.4:
            base[len(base) // 2 : len(base) // 2] = passage
        for _ in range(draw.choice([1, 1, 2, 6, 14])):
            own = list(base)
            for _ in range(draw.randrange(0, 1 + len(own) // 25)):
                own[draw.randrange(len(own))] = f"e{draw.randrange(9)}"
            out.append(" ".join(own[: len(own) - draw.randrange(0, 1 + len(own) // 5)]))
    return out


@pytest.mark.parametrize("seed,tile", [(1, 1000), (2, 7)])
def test_equals_brute_force(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(jaccard, "TILE", tile)
    texts = corpus(seed) + [None, "", "  \n", "one Two", "ONE two", "one two x", "a a a a a a a a"] + [f"{' '.join(map(str, range(100)))} {i}" for i in range(30)]
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-3:] + [(None, "one two")], "doc_id long, text string").repartition(7).withColumn("size", F.lit("extra"))
    found = jaccard.near_duplicates(df, "doc_id", "text").collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == brute(rows)


def test_a_common_passage_does_not_tie_families_together(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{passage} {' '.join(f'w{family}x{i}' for i in range(60))} {copy}" for family in range(60) for copy in range(3)]
    tile_pairs, groups = jaccard._tile_pairs, []

    def kept(sizes, percent):
        groups.extend(r["count"] for r in sizes.groupBy("component").count().collect())
        return tile_pairs(sizes, percent)

    monkeypatch.setattr(jaccard, "_tile_pairs", kept)
    found = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()
    assert {(r.id, r.component_id) for r in found} == {(i, i - i % 3) for i in range(180)}
    assert groups == [3] * 60


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(df, "doc_id", "text").collect() == []


def test_bitmaps_never_hide_an_overlap():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, 30).astype(np.uint64)) for _ in range(80)]
    sizes = np.array([len(s) for s in sets])
    links = jaccard.similar_links(np.arange(80), sizes, sets, 60)
    all_pairs = [(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))]
    assert len(links) <= 79 and {frozenset(x) for x in links} <= {frozenset(x) for x in all_pairs}

    def parts(pairs):
        root = list(range(80))
        for a, b in pairs:
            root = [root[b] if r == root[a] else r for r in root]
        return {frozenset(i for i in range(80) if root[i] == r) for r in root}

    assert parts(links) == parts(all_pairs)


def test_shingles_meet_by_few_bytes_each():
    texts = [" ".join(f"w{i}x{j}" for j in range(2_000)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(20)), "text": texts})
    entries = pa.Table.from_batches(jaccard._entries(5, 7)(iter([batch])))
    assert entries.num_rows <= 21 and entries.nbytes < 6 * 20 * 1_996
