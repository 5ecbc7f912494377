import os

import corpus_pipeline
from pyspark.sql import functions as F

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    benchmark = spark.read.parquet(f"{FOLDER}/benchmark.parquet").orderBy("item_id").first().text
    word = "the quick water of that house was there and with this other thing they thought about it "
    # Made-up rows: a copy, a leaked passage, a credential, no text, and no letters.
    odd = [(900001, word * 2 + "one"), (900002, word * 2 + "ONE"), (900003, f"{word} {benchmark}"), (900004, f"{word} password = q8Zr4TnPw2Lk"), (900005, None), (900006, "12 34")]
    extra = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("doc_id", "text", "'en' AS lang", "NULL AS source", "length(text) AS n_chars")
    docs = docs.unionByName(extra.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])).withColumn("found", F.lit(1))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, FOLDER).checkpoint()
        assert docs.schema.names == before.schema.names
        kept[name] = {r.doc_id: r for r in docs.where("doc_id > 900000").collect()}
    steps = list(kept.values())
    assert [sorted(i - 900000 for i in s) for s in steps] == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    assert steps[3][900004].text.endswith("[REDACTED]") and steps[3][900004].n_chars == len(steps[3][900004].text)
    final = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER)
    assert final.count() == docs.count() > 100 and final.where("n_tokens != size(ids)").count() == 0


def test_documents_without_an_id_of_their_own_are_deduplicated_too(spark):
    say = lambda letter: " ".join(letter * n for n in range(1, 30))
    rows = [(1, say("a")), (1, say("b")), (1, say("b")), (2, say("c")), (3, say("c") + " end"), (None, say("c")), (None, say("d")), (None, say("d") + " end"), (None, say("e")), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("kept"))
    kept = corpus_pipeline.keep_one_of_each_family(spark, docs, FOLDER)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text and r.text.removesuffix(" end")) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, say("a")), (1, say("b")), (2, say("c")), (None, say("d")), (None, say("e")), (4, None), (5, "")], key=str)


def test_mixed_languages_and_symbols_stay(spark):
    known = {
        "en": "the house that we saw with this other thing was there when they thought about it ",
        "ru": "дом который мы видели был там когда они думали об этом и потом мы пошли домой ",
        "el": "το σπίτι που είδαμε ήταν εκεί όταν το σκέφτηκαν και μετά πήγαμε στο σπίτι μας ",
    }
    others = [known["en"] + known["ru"] + known["el"], known["en"] + "─" * 300 + "👍🏽❤️" * 50, "the house 漢字漢字漢字漢字漢字漢字漢字漢字", "the👍 house👍 that👍 we👍 saw👍"]
    rows = [(i, text, lang) for i, (lang, text) in enumerate(known.items())] + [(10 + i, text, None) for i, text in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, FOLDER).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 10, 11, 13]


def test_short_benchmark_items_drop_only_their_own_copies(spark, tmp_path):
    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("a", "Yes"), ("b", "New York"), ("c", long), ("d", "no")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["yes", "Yes, yes: yes!", "New York it is", "in New York", "yes or no", "yes, they moved to New York", f"well yes, {long}", "yes no " * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [2, 4, 5, 7, 8]


def test_run_and_empty_tables(spark):
    assert corpus_pipeline.run(spark, FOLDER).count() > 100
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, FOLDER).count() == 0
