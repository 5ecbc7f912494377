import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm.repeats import LENGTH, remove_repeats


def brute(rows):
    seen, out = set(), set()
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for start in range(len(data) - LENGTH + 1):
            string = data[start : start + LENGTH]
            if string in seen:
                gone[start : start + LENGTH] = [True] * LENGTH
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.add((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed):
    draw = random.Random(seed)
    say = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    passages = [say(n) for n in (99, 100, 101, 130, 400)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "ab" * 200 + "c", "é" * 60]
    for _ in range(150):
        text = say(draw.randrange(300))
        for _ in range(draw.randrange(4)):
            piece = draw.choice(passages)
            cut = draw.randrange(len(piece)) if draw.random() < 0.3 else 0
            text += piece[cut:] + say(draw.choice([0, 1, 80]))
        texts += [text] * draw.choice([1, 1, 1, 3])
    order = list(range(-20, len(texts) - 20))
    draw.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("batches", [1, 4])
def test_equals_brute_force(spark, batches):
    rows = corpus(batches)
    df = spark.createDataFrame(rows + [(None, "x" * 300)], "doc_id long, text string").repartition(5).withColumn("docs", F.lit("extra"))
    found = {tuple(r) for r in remove_repeats(df, "doc_id", "text", batches).collect()}
    assert found == brute(rows)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").collect() == []


def test_one_text_that_repeats_itself(spark):
    rows = [(1, "abcdefghij" * 15)]
    assert {tuple(r) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()} == brute(rows)


def test_a_row_given_twice_counts_once(spark):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choices("abcdef", k=400))) for i in range(6)]
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in remove_repeats(df, "doc_id", "text").collect()) == sorted(brute(rows))
