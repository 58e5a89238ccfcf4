"""Mergeable quantile sketches stored as DataFrames of counts in logarithmic bins (DDSketch, Masson et al. 2019).

A sketch has one row per non-empty ``bin``, at most a few hundred for every three orders of magnitude it spans.
Merging sums the counts, so it is lossless and results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this threshold share one bin and are reported as 0.
_TINY = 1e-6


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_column`` for each group, ignoring null values."""
    bin_index = when(col(value_column) <= _TINY, 0).otherwise(
        ceil(log(_GROWTH, col(value_column) / _TINY))
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, e.g. across batches or groups."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and one column per named quantile, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bin")) / F.sum(
        "count"
    ).over(window)
    bin_value = when(col("bin") == 0, 0.0).otherwise(
        2 * _TINY * F.pow(lit(_GROWTH), "bin") / (_GROWTH + 1)
    )
    quantile_columns = [
        F.min(when(col("share") >= probability, bin_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches.withColumn("share", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_columns)
    )
