import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    words, hit, names = split(text), set(), set()
    for name, item in items:
        own = split(item)
        size = min(window, len(own))
        parts = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in parts:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK_BYTES", block)
    draw = random.Random(2)
    say = lambda n: " ".join(draw.choices(["a", "B", "c-d", "é", "f.", "0", "日本"], k=n))
    items = [(i, say(draw.choice([2, 4, 9]))) for i in range(8)] + [(8, None), (9, "?!"), (10, "zz"), (10, "zz"), (11, "É a")]
    texts = [None, "", "...", "zz", "É A", "x" * 5000] + [say(draw.randrange(60)) for _ in range(60)]
    texts += [texts[-1], "q " * 3000 + items[2][1].upper() + " q"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("kept"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = rows.withColumn("m", overlap.benchmark_passages(F.col("text"), benchmark, window=4)).collect()
    assert len(found) == len(texts) and found[0]["items"] == "kept"
    for row in found:
        hit = {w for p in row.m.passages for w in range(p.start, p.end)}
        assert (row.m.n_words, hit, row.m["items"]) == brute(row.text, items, 4), row.text
    assert rows.limit(0).select(overlap.benchmark_passages(F.col("text"), benchmark)).collect() == []
    none = rows.select(overlap.benchmark_passages(F.col("text"), benchmark.limit(0)).alias("m")).collect()
    assert all(r.m.passages == [] for r in none)
