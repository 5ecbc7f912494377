import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import katz


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        own = [tokens(t) for t in texts]
        self.words = Counter(w for t in own for w in t)
        self.pairs = Counter(p for t in own for p in zip(["<s>", *t], t))
        self.total = sum(self.words.values())
        self.single, self.double = self.factors(self.words), self.factors(self.pairs)
        self.unknown = 1 - sum(self.word(w) for w in self.words)
        self.after = {}
        for (h, w), c in self.pairs.items():
            self.after.setdefault(h, {})[w] = c

    def factors(self, counts):
        """Counts of counts on their best power law, then Good, Turing and Katz: what is left of r = 1 to 5 occurrences."""
        n = [sum(c == r for c in counts.values()) + 1 / (r * (r + 1)) for r in range(1, 7)]
        slope = min(-1.05, np.polynomial.polynomial.polyfit(np.log(range(1, 7)), np.log(n), 1, w=np.sqrt(n))[1])
        smooth = [r**slope for r in range(1, 7)]
        beyond = 6 * smooth[5] / smooth[0]
        return [1, *[((r + 1) * smooth[r] / (r * smooth[r - 1]) - beyond) / (1 - beyond) for r in range(1, 6)]]

    def word(self, w):
        c = self.words[w]
        return c * (self.single[c] if c <= katz.LARGEST else 1) / self.total if c else self.unknown

    def pair(self, h, w):
        own = self.after.get(h)
        if not own:
            return self.word(w)
        kept = {x: c * (self.double[c] if c <= katz.LARGEST else 1) for x, c in own.items()}
        total = sum(own.values())
        free = total - sum(kept.values())
        if free < 1e-9:
            total, free = total + 1, 1
        return kept[w] / total if w in own else free / total * self.word(w) / (1 - sum(self.word(x) for x in own))


def corpus():
    draw = random.Random(6)
    vocabulary = [f"W{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randrange(60))) for _ in range(300)]
    return texts + [None, "", "  \n", "new words only", "w0 w0 w0", "É é"]


@pytest.mark.parametrize("hot,chunk", [(katz.HOT, 6_000_000), (100, 3_000)])
def test_equals_plain_model(spark, hot, chunk):
    rows = list(enumerate(corpus()))
    df = spark.createDataFrame([*rows, (None, "w0")], "doc_id long, text string").withColumn("chunk", F.lit("extra"))
    scored, model = katz.score_texts(df, "doc_id", "text", F.col("doc_id") % 5 != 0, hot=hot, chunk_bytes=chunk)
    plain = Plain([t for i, t in rows if i % 5])
    assert (model.n_tokens, model.n_words) == (plain.total, len(plain.words))
    found = {r.id: r for r in scored.collect()}
    assert sorted(found) == [i for i, _ in rows]
    for i, text in rows:
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in plain.words for w in own))
        base = sum(math.log10((plain.words[w] + 0.1) / (plain.total + 0.1 * (len(plain.words) + 1))) for w in own)
        assert found[i].unigram_score == pytest.approx(base)
        assert found[i].score == pytest.approx(sum(math.log10(plain.pair(h, w)) for h, w in zip(["<s>", *own], own)))


def test_discounts_are_those_of_the_whole_corpus(spark):
    draw = random.Random(7)
    vocabulary, weights = [f"w{i}" for i in range(3000)], [1 / (i + 1) for i in range(3000)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=500)) for _ in range(120)]
    plain = Plain(texts)
    scored, _ = katz.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", F.lit(True))
    found = {r.id: r.score for r in scored.collect()}
    own = tokens(texts[0])
    assert found[0] == pytest.approx(sum(math.log10(plain.pair(h, w)) for h, w in zip(["<s>", *own], own)))


def test_probabilities_sum_to_one():
    plain = Plain([t for t in corpus() if t])
    for history in ["<s>", "w0", "w7", "w390", "never seen"]:
        assert sum(plain.pair(history, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_discounts_free_what_good_and_turing_give():
    r = np.arange(1, katz.LARGEST + 1)
    n = np.append(0, 1e6 / np.arange(1, katz.LARGEST + 3) ** 1.9)
    assert ((1 - katz.discounts(n)[1:]) * r * n[r]).sum() == pytest.approx(n[1], rel=1e-3)
    for odd in ([0, 0, 0, 0, 0, 0, 0, 0], [0, 5, 900, 0, 7, 0, 0, 9], [0, 1, 1, 1, 1, 1, 1, 1]):
        assert all(0 < d < 1 for d in katz.discounts(np.array(odd))[1:])


def test_words_with_equal_codes_stay_apart(spark):
    """These two words share half of their key and, here, their count."""
    keys = katz.find_words(*katz.text_bytes(pa.array(["w84408 w143639"])), katz.SPACED).key
    assert len(set(keys)) == 2 and len(set(katz._code(keys))) == 1
    texts = ["a w84408"] * 3 + ["b w143639"] * 3 + ["a other"] * 3 + ["b another"] * 3
    df = spark.createDataFrame(list(enumerate([*texts, "a w143639", "a another"])), "doc_id long, text string")
    found = {r.id: r.score for r in katz.score_texts(df, "doc_id", "text", F.col("doc_id") < len(texts))[0].collect()}
    assert found[len(texts)] == pytest.approx(found[len(texts) + 1])


def test_repeated_rows_are_scored_each_time(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "b")], "doc_id long, text string").repartition(1)
    scored = katz.score_texts(df.union(df), "doc_id", "text", F.lit(True))[0].collect()
    assert sorted(r.id for r in scored) == [1, 1, 2, 2] and len({r.score for r in scored}) == 2


def test_a_failed_run_leaves_no_table(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(katz, "WordModel", fail)
    with pytest.raises(RuntimeError, match="made up"):
        katz.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "doc_id", "text", F.lit(True))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("chunks_")]


def test_no_rows(spark):
    scored, model = katz.score_texts(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text", F.lit(True))
    assert scored.collect() == [] and model.n_tokens == 0
