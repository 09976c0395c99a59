"""Corpus preparation over stored tables, one function of (spark, warehouse) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    exact_dedup,
    host_rules,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    sentencepiece_codec,
    source_divergence,
    url_filter,
    warc,
    whitening,
)
from larder.llm.license_catalogue import known_texts
from larder.sources.shipping import ship_library
from larder.sources.tables import read_table
from larder.sources.workspace import run_dir

KEEP_SCORE = 0.3
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    ship_library(spark)
    return read_table(spark, warehouse, table)


def _held_out() -> Column:
    """Every fifth document by a checksum of its id is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, warehouse: str) -> quality.AdditiveModel:
    """The quality model, trained on the labelled ones of ``docs`` that are not held out."""
    labels = _read(docs.sparkSession, warehouse, "labels").filter(~_held_out())
    return quality.train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    docs = _read(spark, warehouse, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, warehouse))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which documents repeat another's text: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.find_copies(_read(spark, warehouse, "documents"))


def documents_without_repeated_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines dropped from every document: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    kept = line_dedup.drop_repeated_lines(_read(spark, warehouse, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whether each page's URL is allowed: ``page_id, host, path, rule, verdict``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_read(spark, warehouse, "pages").select("page_id", "url"), rules).drop("url")


def document_licenses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Known licences and licence notices in every document: ``doc_id, licenses, whole_text``."""
    return licenses.scan_licenses(_read(spark, warehouse, "documents"), known_texts())


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Benchmark passages in every document:
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontamination.find_contamination(
        _read(spark, warehouse, "documents"), _read(spark, warehouse, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of similar documents: ``doc_id, n_shingles, component_id, kept``."""
    return near_dedup.find_near_copies(_read(spark, warehouse, "documents"))


def packed_token_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids; see :func:`packing.pack_documents`."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_read(spark, warehouse, "documents"), ranks)


def piece_model() -> str:
    """The SentencePiece model in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentencepiece_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, token_ids, decoded``."""
    docs = _read(spark, warehouse, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(docs, piece_model()).drop("text")
    decoded = sentencepiece_codec.decode_documents(encoded, piece_model(), text="decoded")
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def archived_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every page written to WARC archives and read back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    return warc.archive_pages(_read(spark, warehouse, "pages"), run_dir(spark, "archives"))


def whitened_embeddings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every embedding along the four strongest components; see :func:`whitening.whiten_embeddings`."""
    return whitening.whiten_embeddings(_read(spark, warehouse, "embeddings"), "vec_id", "embedding")


def documents_judged_by_host(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality rules for every document and its source: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``."""
    judged = host_rules.judge_by_host(_read(spark, warehouse, "documents"), F.col("source"))
    return judged.drop("n_lines")


def source_differences(spark: SparkSession, warehouse: str) -> DataFrame:
    """How the words of each source differ: ``lang, source, part, item, value, rank``."""
    return source_divergence.audit_sources(_read(spark, warehouse, "documents"))
