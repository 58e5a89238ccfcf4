"""Cleaning steps that wrap the operators and can be chained in any order.

Operators add annotation columns. Cleaning steps use them to filter documents or rewrite ``text``, and always
preserve the input schema, regardless of column names. If present, ``n_chars`` is updated when the text changes.
Null text stays null, and documents whose text is entirely removed are kept with an empty string.
See ``spinmart.llm`` for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, struct, when

from spinmart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from spinmart.llm.documents import with_text_columns
from spinmart.llm.quality_classifier import train_quality_model
from spinmart.llm.quality_rules import apply_quality_rules
from spinmart.llm.secrets import redact_secrets, scan_secrets
from spinmart.llm.substring_dedup import remove_copied_passages
from spinmart.llm.suffix_dedup import remove_repeated_bytes
from spinmart.llm.toxicity import train_toxicity_model


def _pack_rows(docs: DataFrame, **input_columns: str) -> DataFrame:
    """Select an operator's inputs and pack the original columns into a ``row`` struct to avoid name collisions."""
    aliased_columns = [
        col(column).alias(name) for name, column in input_columns.items()
    ]
    return docs.select("doc_id", "text", *aliased_columns, struct("*").alias("row"))


def _unpack_with_text(packed: DataFrame, text_column: str = "text") -> DataFrame:
    """Unpack the ``row`` struct, updating ``text`` and any ``n_chars`` from ``text_column`` where the text differs."""
    row = col("row")
    row_schema = packed.schema["row"].dataType
    updated_row = row.withField("text", col(text_column))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(text_column).cast(row_schema["n_chars"].dataType)
        )
    return packed.select(
        when(col(text_column) != row["text"], updated_row).otherwise(row).alias("row")
    ).select("row.*")


def filter_by_quality_rules(docs: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """The documents that pass the quality rules of their ``lang`` and ``source``."""
    return (
        apply_quality_rules(
            _pack_rows(docs, lang="lang", source="source"), max_deviations
        )
        .filter("kept")
        .select("row.*")
    )


def filter_by_quality_score(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """The documents that a quality classifier accepts, which is co-trained on them. Without labels all score 0.5."""
    metadata = {name: name for name in ("lang", "source") if name in docs.columns}
    model = train_quality_model(docs, labels, metadata=list(metadata))
    return (
        model.score(_pack_rows(docs, **metadata), threshold)
        .filter("kept")
        .select("row.*")
    )


def drop_toxic_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Keep documents with a toxicity probability below ``threshold``. Without labels, all probabilities are near 0."""
    return (
        train_toxicity_model(docs, labels)
        .score(_pack_rows(docs), threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def keep_uncontaminated_documents(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop documents that share a ``width``-word n-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        find_contamination(_pack_rows(docs), benchmark, width)
    ).select("row.*")


def cut_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove the spans that ``keep_uncontaminated_documents`` treats as contaminated, keeping all rows."""
    return _unpack_with_text(
        remove_contaminated_spans(
            find_contamination(_pack_rows(docs), benchmark, width)
        )
    )


def deduplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that appear in an earlier document, keeping all rows."""
    return _unpack_with_text(
        remove_copied_passages(_pack_rows(docs), min_words), "kept_text"
    )


def deduplicate_byte_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove previously seen spans of at least ``min_bytes`` bytes and any characters they split, keeping all rows."""
    deduplicated = remove_repeated_bytes(_pack_rows(docs), min_bytes)
    decoded = with_text_columns(
        deduplicated,
        lambda texts: [texts.to_strings("ignore")],
        "text string",
        text="kept_bytes",
    )
    return _unpack_with_text(decoded)


def mask_live_secrets(
    docs: DataFrame, repository_column: str = "doc_id", owner_column: str = "source"
) -> DataFrame:
    """Redact secrets, except widely copied examples and placeholders, keeping all rows."""
    packed = _pack_rows(docs, repository=repository_column, owner=owner_column)
    return _unpack_with_text(
        redact_secrets(scan_secrets(packed, "repository", "owner"))
    )
