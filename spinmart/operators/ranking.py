"""Top-N rows per group.

Spark applies a limit on ``row_number`` within each task before the shuffle, so each task shuffles
only its top rows for a group, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in the column named by ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_rows(rows, keys, order, 1, "_place").drop("_place")


def most_frequent_per_key(
    rows: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return each key's most frequent combination of ``value_columns``, breaking ties in ascending order, nulls last."""
    value_counts = rows.groupBy(key, *value_columns).agg(count("*").alias("_votes"))
    return first_row_per_group(
        value_counts, [key], [desc("_votes"), *map(asc_nulls_last, value_columns)]
    ).drop("_votes")
