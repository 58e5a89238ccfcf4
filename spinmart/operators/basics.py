"""General-purpose DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from spinmart.session import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a numeric array of the SQL type ``element_type`` from a single literal, regardless of its length."""
    return from_json(lit(str(list(values))), f"array<{element_type}>")


def distinct_except(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    SQL's ``EXCEPT`` joins first, which sends all duplicates of a row to one task. Grouping deduplicates them first.
    """
    combined = union_by_name(
        [
            df.withColumn("_is_other", lit(False)),
            other.withColumn("_is_other", lit(True)),
        ]
    )
    distinct = combined.groupBy(*df.columns).agg(F.max("_is_other").alias("_is_other"))
    return distinct.filter(~col("_is_other")).drop("_is_other")


def symmetrize_pairs(
    pairs: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """Emit each pair in both directions. Unlike a union, this computes ``pairs`` only once."""
    pair_cols = [*left_cols, *right_cols]
    swapped = [
        col(source).alias(name)
        for source, name in zip([*right_cols, *left_cols], pair_cols)
    ]
    return pairs.select(
        *pairs.drop(*pair_cols).columns,
        inline(array(struct(*pair_cols), struct(*swapped))),
    )


def merge_counts(
    dfs: Iterable[DataFrame], keys: Sequence[str], count_cols: Iterable[str]
) -> DataFrame:
    """Sum counts from several DataFrames into one row per key, defaulting missing counts to 0."""
    return (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols])
    )


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often later steps use it.

    Spark pushes a filter below a projection by inlining the projected expression wherever
    the filter references it. It does not push a filter on a generator's output below the generator.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions before a step with high fan-out.

    Adaptive query execution sizes tasks by their input and would coalesce a small input into a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def explode_range(
    df: DataFrame, name: str, start: Column, end: Column, run_length: int = 10_000
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, in the column ``name``.

    Long ranges are split into chunks of ``run_length`` and repartitioned before they are exploded.
    """
    ranges = df.withColumns({"_first": start.cast("long"), "_last": end.cast("long")})
    span = col("_last") - col("_first")
    chunk_starts = explode(sequence("_first", "_last", lit(run_length)))
    chunks = repartition_by_keys(
        ranges.filter(span >= run_length).withColumn("_first", chunk_starts), "_first"
    )
    values = explode(sequence("_first", least("_last", col("_first") + run_length - 1)))
    short_ranges = ranges.filter(span.between(0, run_length - 1))
    return (
        union_by_name([short_ranges, chunks])
        .withColumn(name, values)
        .drop("_first", "_last")
    )


def build_date_filter(df: DataFrame, column: str, max_days: int = 1000) -> Column:
    """Build a predicate that matches the dates in ``column`` of ``df``, including null.

    Date literals enable partition and row group pruning. Above ``max_days`` dates, only the range is collected,
    so other dates may match too. Use it only as an optimization; correctness must not depend on it.
    """
    date = col(column)
    days = {
        day
        for (day,) in df.select(column)
        .distinct()
        .select(date.cast("string"))
        .take(max_days + 1)
    }
    if len(days) > max_days:
        min_date, max_date = df.agg(
            F.min(date).cast("string"), F.max(date).cast("string")
        ).first()
        return (
            F.expr(f"`{column}` BETWEEN DATE '{min_date}' AND DATE '{max_date}'")
            | date.isNull()
        )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days - {None}))
    predicate = (
        F.expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | date.isNull() if None in days else predicate
