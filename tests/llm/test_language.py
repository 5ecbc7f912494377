import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import language
from strata.llm.queries import document_languages

DATA_DIR = os.environ["TEST_DATA_DIR"]
EN = "the house that we saw with this other thing was there when they thought about it"
DE = "das haus ist nicht mehr schön und wir gehen heute nach der arbeit durch die straßen"
RU = "дом который мы видели был там когда они думали об этом"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(EN, "en")] * 3 + [(DE, "de")] * 2 + [(RU, "ru"), (None, "xx"), ("x", None)]
    return language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), penalty=6.0)


def test_sequence_is_the_best_of_all():
    draw = np.random.default_rng(1)
    for _ in range(40):
        scores, penalty = draw.normal(size=(6, 3)) * 2, draw.uniform(0.5, 4)
        worth = lambda p: sum(scores[i, l] for i, l in enumerate(p)) - penalty * sum(a != b for a, b in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=6), key=worth)
        assert worth(language.best_sequence(scores, penalty)) == pytest.approx(worth(best))
        first = np.array([0, 0, 2, 6, 6])
        whole = language.word_languages(scores, first, penalty)
        parts = [language.best_sequence(scores[a:b], penalty) for a, b in zip(first, first[1:]) if b > a]
        worths = [sum(s[np.arange(len(p)), p]) - penalty * np.count_nonzero(np.diff(p)) for s, p in ((scores[0:2], whole[0:2]), (scores[0:2], parts[0]), (scores[2:6], whole[2:6]), (scores[2:6], parts[1]))]
        assert worths[0] == pytest.approx(worths[1]) and worths[2] == pytest.approx(worths[3])


def test_mixed_and_odd_texts(spark, model):
    assert model.languages == ["en", "de", "ru"]
    texts = [EN, DE, f"{EN}. {DE}!", None, "", "12 + 3 = 15 😀", RU, "漢字", f"{EN} {RU[:3]} {EN}", EN * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("kept"))
    found = [r for r in rows.withColumn("l", language.identify_language(F.col("text"), model)).orderBy("doc_id").collect()]
    assert [r.l.lang for r in found] == ["en", "de", "de", "und", "und", "und", "ru", "en", "en", "en"]
    assert [(s.lang, s.start, s.end) for s in found[2].l.spans] == [("en", 0, len(EN) + 2), ("de", len(EN) + 2, len(EN) + len(DE) + 3)]
    assert found[7].l.score == 0 and 0.5 < found[2].l.score < 0.6 and found[0].l.score == 1 and found[0].lang == "kept"
    assert rows.limit(0).select(language.identify_language(F.col("text"), model)).collect() == []
    nothing = language.fit_languages(rows.limit(0))
    assert rows.select(language.identify_language(F.col("text"), nothing).alias("l")).where("l.lang != 'und'").count() == 0


def test_very_long_texts_need_bounded_memory(model):
    """20 MB of text stay below 500 MB with ten languages, also where the whole text is one word."""
    ten = language.LanguageModel([*model.languages, *"abcdefg"], np.hstack([model.weights, *[model.weights[:, :1] - 1] * 7]), np.vstack([model.scripts, *[model.scripts[:1]] * 7]), model.penalty)
    size = 20_000_000
    for text, lang in ((f"{EN} " * (size // len(EN)), "en"), (RU.replace(" ", "") * (size // len(RU.encode())), "ru")):
        texts = pa.array([text])
        tracemalloc.start()
        found = language.identify(texts, ten)[0].as_py()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found["lang"] == lang and found["spans"][-1]["end"] == len(text) and peak < 500_000_000


def test_slices_do_not_change_results(model, monkeypatch):
    texts = pa.array([f"{EN} — {DE}. {RU}!", "漢字 " + RU, None, "é" * 50, f"{EN}👍{DE}"])
    whole = language.identify(texts, model)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 7)
    monkeypatch.setattr(language, "WORDS_AT_ONCE", 3)
    assert language.identify(texts, model) == whole


def test_copies_of_a_text_count_once(spark):
    few = spark.range(2000).selectExpr(f"'{RU}' AS text", "'ru' AS lang").unionByName(spark.range(2000).selectExpr(f"'{DE}' AS text", "'de' AS lang"))
    model = language.fit_languages(few.unionByName(spark.createDataFrame([(EN, "en")], "text string, lang string")), sample=1)
    once = language.fit_languages(few.distinct().unionByName(spark.createDataFrame([(EN, "en")], "text string, lang string")))
    assert model.languages == ["de", "ru", "en"]
    assert (model.weights[:, [0, 2, 1]] == once.weights).all()


def test_held_out_accuracy(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count() > 0
