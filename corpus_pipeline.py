"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a Spark session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input schema and only modify ``text`` and ``n_chars``.
Empty input produces empty output. See ``spinmart.llm`` for handling of nulls, duplicates and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.llm import cleaning
from spinmart.llm.documents import checkpoint_to_storage
from spinmart.llm.near_duplicates import drop_near_duplicates
from spinmart.llm.queries import read_table
from spinmart.llm.tokenization import Tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on these documents, and drop those it rejects. Without labels all stay."""
    return cleaning.filter_by_quality_score(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity) and all empty texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return cleaning.keep_uncontaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and update ``n_chars`` where the text changed."""
    return cleaning.mask_live_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the tokens decode to the original text)."""
    return Tokenizer(spark).encode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
