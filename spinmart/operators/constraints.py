"""Data quality constraints that Parquet tables do not enforce.

Invalid rows are not dropped immediately. The reason is recorded in a ``rejection`` column, which is
null for valid rows, so that a single write can store the valid rows and quarantine the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when
from pyspark.sql.types import StructType

REJECTION = "rejection"
REJECTION_TYPE = (
    StructType()
    .add("reason", "string")
    .add("column_name", "string")
    .add("file_path", "string")
    .add("line_no", "long")
    .add("body", "string")
)

_VIOLATION_TYPE = "struct<reason: string, column_name: string>"

MALFORMED = "malformed"
TOO_WIDE = "too_wide"
BAD_NUMBER = "bad_number"
MISSING_VALUE = "missing_value"


class Check(NamedTuple):
    """A validation rule: an SQL failure condition, a rejection reason and, optionally, the offending column."""

    fails_if: str
    reason: str
    column_name: str | None = None


def first_violation(checks: Iterable[Check]) -> Column:
    """Return the ``reason`` and ``column_name`` of the first check that a row fails, or null if all pass."""
    cases = [
        f"WHEN {fails_if} THEN struct({reason!r}, {repr(column_name) if column_name else 'NULL'})"
        for fails_if, reason, column_name in checks
    ]
    return expr(f"CASE {' '.join(cases)} END" if cases else "NULL").cast(
        _VIOLATION_TYPE
    )


def apply_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Set ``rejection`` on failing rows that are not already rejected, including the raw record if available."""
    columns = df.columns
    source_cols = [
        col(name) if name in columns else lit(None)
        for name in ("file_path", "line_no", "body")
    ]
    details = struct("_fault.reason", "_fault.column_name", *source_cols).cast(
        REJECTION_TYPE
    )
    rejection = when(col("_fault").isNotNull(), details)
    if REJECTION in columns:
        rejection = coalesce(REJECTION, rejection)
    return (
        df.withColumn("_fault", first_violation(checks))
        .withColumn(REJECTION, rejection)
        .drop("_fault")
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark rows as rejected if any of ``columns`` is null."""
    return apply_checks(
        df, [Check(f"{name} IS NULL", MISSING_VALUE, name) for name in columns]
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows whose ``rejection`` is null, with that column dropped."""
    return df.filter(col(REJECTION).isNull()).drop(REJECTION)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows whose ``rejection`` is not null."""
    return df.filter(col(REJECTION).isNotNull())


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key``, with their row counts in ``n_rows``."""
    return df.groupBy(key).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
