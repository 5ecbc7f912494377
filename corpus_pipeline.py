"""From raw documents to token ids for training, in five stages.

Every stage is a function of ``(spark, docs, source_dir)``. ``docs`` has the columns of the
``documents`` table, and so has the result of every stage but the last. ``run`` writes each
result to the session's shared checkpoint folder and gives the next stage what it reads there,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard, language, overlap, pieces, secrets
from strata.llm.queries import MODEL
from strata.operators.joins import broadcast_if_small
from strata.sources.store import scratch_root

KNOWN_SHARE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those where fewer than half of the letters are in known languages.

    The languages are learned from the documents' own labels; missing labels are filled in.
    """
    model = language.fit_languages(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify_language(F.col("text"), model).alias("found"))
    kept = found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.known") >= KNOWN_SHARE))
    return kept.select(*[F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def _named_rows(docs: DataFrame) -> DataFrame:
    """``id``, ``text`` and ``doc``, the whole row. Ids are the documents' own where they name one row.

    Rows without an id, and those that share one, get an id made from it and the text, beyond all ordinary ids.
    """
    reused = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("reused_id")).count().where("count > 1").select("reused_id").checkpoint()
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.join(broadcast_if_small(reused), F.col("doc.doc_id") == F.col("reused_id"), "left")
    made = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text"), 2) + F.lit(1 << 62)
    own = F.when(F.col("reused_id").isNull(), F.col("doc.doc_id").cast("long"))
    return rows.select(F.coalesce(own, made).alias("id"), F.col("doc.text").alias("text"), "doc")


def keep_one_of_each_family(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate family, that with the smallest id.

    Documents without an id, or with one that other texts have too, are compared like all others.
    """
    rows = _named_rows(docs)
    families = jaccard.near_duplicates(rows, "id", "text")
    first = families.where("id = component_id").select(F.col("id").alias("first_id"))
    return rows.join(first, F.col("id") == F.col("first_id"), "left_semi").dropDuplicates(["id"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark word for word.

    A benchmark item too short for a passage, such as a single word, only counts where it makes up most of the document.
    """
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return docs.where(F.size(overlap.benchmark_passages(F.col("text"), benchmark, short_share=0.5)["passages"]) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets inside texts by a mask. Every document stays."""
    masked = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as token ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = docs.select("doc_id", "lang", "source", pieces.encode_pieces(F.col("text"), model).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", F.size("encoded.ids").alias("n_tokens"), F.col("encoded.ids").alias("ids"))


STAGES = [
    ("identify languages", keep_identified_languages),
    ("collapse near duplicates", keep_one_of_each_family),
    ("remove benchmark passages", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("encode", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token ids of all documents of ``source_dir`` that pass every stage."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
