"""Global sorting and surrogate id generation without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    raise_error,
    spark_partition_id,
    when,
)

from spinmart.operators.basics import array_literal
from spinmart.scratch import checkpoint
from spinmart.session import get_shuffle_partitions

# ``monotonically_increasing_id`` stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# Target rows per range. Ranges may shrink to the minimum to keep all cores busy.
_ROWS_PER_RANGE = 4_000_000
_MIN_ROWS_PER_RANGE = 25_000


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort into evenly sized partitions whose ``order`` ranges overlap only at their boundaries.

    The input partition id breaks ties, so even a heavily skewed value is split across partitions.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


@dataclass(frozen=True)
class KeyRanges:
    """Integer key ranges with roughly equal row counts, computed once from a DataFrame that is cheap to scan.

    Spark's built-in range partitioning samples the same DataFrame it partitions, which would run an upstream join twice.
    """

    bounds: Sequence[int]
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyRanges:
        max_ranges = get_shuffle_partitions(df.sparkSession)
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_quantiles = 8 * max_ranges
        quantiles = percentile_approx(
            key,
            array_literal([i / n_quantiles for i in range(n_quantiles)], "double"),
            2 * n_quantiles,
        )
        n_rows, values = df.agg(count("*"), quantiles).first()
        n_ranges = min(
            max_ranges,
            max(
                n_rows // _ROWS_PER_RANGE,
                min(n_cores, n_rows // _MIN_ROWS_PER_RANGE),
                1,
            ),
        )
        return cls(
            [
                values[n_quantiles * i // n_ranges] if values else 0
                for i in range(1, n_ranges)
            ],
            n_rows,
        )

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def deal(self, df: DataFrame, key: Column) -> DataFrame:
        """Repartition into one partition per range. Keys spanning several ranges are spread across them, nulls across all."""
        bounds = array_literal(self.bounds, "bigint")
        search_columns = {"_first": lit(0), "_last": lit(0)}
        df = df.withColumns({"_key": key, **search_columns})
        # Run two binary searches to find the first and last range that may contain the key.
        for step in (
            1 << bit for bit in reversed(range(len(self.bounds).bit_length()))
        ):
            first_pivot, last_pivot = (
                get(bounds, col(name) + step - 1) for name in search_columns
            )
            advance_conditions = [
                first_pivot < col("_key"),
                last_pivot <= coalesce("_key", last_pivot),
            ]
            increments = [
                when(condition, step).otherwise(0) for condition in advance_conditions
            ]
            df = df.withColumns(
                {
                    name: col(name) + increment
                    for name, increment in zip(search_columns, increments)
                }
            )
        range_id = col("_first") + pmod(
            spark_partition_id(), col("_last") - col("_first") + 1
        )
        return (
            df.withColumn("_range", range_id)
            .repartitionById(len(self), "_range")
            .drop("_key", "_range", *search_columns)
        )


def with_unique_ids(
    df: DataFrame, n_partitions: int, id_column: str, first: int = 0
) -> DataFrame:
    """Add unique, non-consecutive ids of at least ``first``. ``df`` must have at most ``n_partitions`` partitions.

    Ids are interleaved across partitions, so no partition sizes are needed and a single pass is enough.
    """
    partition_id = spark_partition_id()
    offset = when(partition_id < n_partitions, partition_id).otherwise(
        raise_error("More partitions than planned")
    )
    return df.withColumn(
        id_column, _row_index_in_partition() * n_partitions + offset + first
    )


def sort_with_consecutive_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_column: str,
    first: int = 0,
    step: int = 1,
) -> DataFrame:
    """Sort by ``order`` and assign sequential ids ``first``, ``first + step`` and so on.

    The sorted partitions are checkpointed because their boundaries come from a sample and must not
    change between counting and numbering. Only one count per partition is collected to the driver.
    """
    position_columns = {
        "_partition": spark_partition_id(),
        "_place": _row_index_in_partition(),
    }
    sorted_df = checkpoint(
        range_partition_and_sort(df, order).withColumns(position_columns)
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = array_literal(list(offsets), "bigint")[col("_partition")]
    return sorted_df.withColumn(
        id_column, (offset + col("_place")) * step + first
    ).drop(*position_columns)
