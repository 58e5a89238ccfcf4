"""Text operator queries over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each query processes its whole table. Rewritten text is reported as a digest so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from spinmart.llm import quality_rules
from spinmart.llm.decontamination import find_contamination
from spinmart.llm.documents import checkpoint_to_storage
from spinmart.llm.html_text import extract_main_text
from spinmart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from spinmart.llm.quality_classifier import train_quality_model
from spinmart.llm.secrets import DETECTORS, scan_secrets
from spinmart.llm.substring_dedup import remove_copied_passages
from spinmart.llm.suffix_dedup import remove_repeated_bytes
from spinmart.llm.tokenization import Tokenizer
from spinmart.llm.toxicity import train_toxicity_model


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out from training to evaluate model accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metrics = checkpoint_to_storage(
        quality_rules.with_quality_metrics(read_table(spark, folder, "documents")).drop(
            "text"
        )
    )
    evaluated = quality_rules.judge(
        metrics,
        quality_rules.compute_thresholds(quality_rules.build_signal_sketches(metrics)),
    )
    return evaluated.select(
        "doc_id", *quality_rules.METRIC_COLUMNS[:5], "base_failed", "kept", "outliers"
    )


def cotrained_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality from the text view, the page view and their blend."""
    docs = read_table(spark, folder, "documents")
    scored = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    ).score(docs)
    return scored.select(
        "doc_id",
        "kept",
        "score",
        "text_score",
        "page_score",
        _is_held_out().alias("held_out"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts of live secrets and widely copied examples."""

    def filter_findings(field: str, *values: str, column: str = "secrets") -> Column:
        return F.filter(column, lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [kind for kind, detector in DETECTORS.items() if detector.base]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            format_spans(filter_findings("kind", *base_kinds, column="secret_spans")),
            256,
        ).alias("base_sha256"),
        format_spans(col("secret_spans")).alias("spans"),
        *[
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = Tokenizer(spark).encode(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    scored = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    ).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles."""
    grouped = find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(width=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that occur in an earlier document."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[^\S ]", " "))
    deduplicated = remove_copied_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
