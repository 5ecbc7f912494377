"""Corpus jobs over whole tables: one function of ``(spark, source_dir)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, chat, jaccard, katz, language, overlap, pieces, repeats, secrets, sharding, vectors, warc
from strata.sources.store import scratch_root

MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 8 shards that hold the sources in proportion, with sizes to plan reads by."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, source_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.interleave_shards(rows, 8, F.col("source"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 rows with the highest inner product for every twentieth vector id, over vectors in 64ths."""
    rows = _table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), vectors.scaled(F.col("embedding"), 64).alias("vector"))
    found = vectors.top_inner_products(rows.where("id % 20 = 0"), rows, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the certain ones, and all spans with linked weak parts."""
    found = _table(spark, source_dir, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    strong = (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*strong))
    return found.select("doc_id", *[count(kind) for kind in strong], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", F.size("l.spans").alias("n_spans"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands word for word in a benchmark item, and in which items."""
    passages = overlap.benchmark_passages(F.col("text"), _table(spark, source_dir, "benchmark"))
    found = _table(spark, source_dir, "documents").select("doc_id", passages.alias("m"))
    hit = F.aggregate("m.passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id", "m.n_words", hit.alias("n_hit"), F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def document_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's near-duplicate family: texts that share three quarters of their five-word shingles."""
    return jaccard.near_duplicates(_table(spark, source_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    return repeats.remove_repeats(_table(spark, source_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    encoded = _table(spark, source_dir, "documents").select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("e"))
    return encoded.select(
        "doc_id", F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("e.ids", ","), 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is, by a word-pair model with backoff and by single words, learned from nine tenths of them."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    scored, model = katz.score_texts(documents, "doc_id", "text", ~held_out)
    scored = scored.withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), F.col("unigram_score").alias("base_score"), "score")


def training_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation in its longest form, rendered for training."""
    return chat.format_conversations(_table(spark, source_dir, "conversations"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as its record in a WARC archive: archives are written, then read back and checked."""
    folder = scratch_root(spark, "archives")
    warc.write_pages(_table(spark, source_dir, "pages"), "page_id", "url", "html", folder)
    found = warc.read_records(spark, folder).where("type IS NOT NULL")
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def document_alignments(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How every document's byte-level tokens and SentencePiece tokens line up, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned, _ = alignment.align_tokens(_table(spark, source_dir, "documents"), "doc_id", "text", os.path.join(folder, BYTE_MODEL), os.path.join(folder, MODEL), keep=digest)
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
