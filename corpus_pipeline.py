"""Prepares a text corpus for language-model training, stage by stage.

Documents of poor quality go, then exact copies, near copies and documents
that hold benchmark passages; what is left is encoded. Each stage works on all
documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import quality
from larder.llm.decontamination import drop_contaminated
from larder.llm.exact_dedup import drop_copies
from larder.llm.near_dedup import drop_near_copies
from larder.llm.queries import KEEP_SCORE, piece_model, quality_model
from larder.llm.sentencepiece_codec import encode_documents
from larder.sources.shipping import ship_library
from larder.sources.tables import read_table
from larder.sources.workspace import RunTables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    ship_library(spark)
    scored = quality.score_quality(docs, quality_model(docs, sf_dir), column="__quality")
    return scored.filter(F.col("__quality") >= KEEP_SCORE).drop("__quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each different text."""
    ship_library(spark)
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_library(spark)
    return drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    ship_library(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids as ``token_ids``."""
    ship_library(spark)
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality", keep_good_text),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_similar),
    ("benchmark_passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the stored documents; each stage's result is stored for the next."""
    tables = RunTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
