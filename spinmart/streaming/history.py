"""Streaming state stored in partitioned tables, so each micro-batch scans only the partitions it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, pmod

from spinmart.schemas import BATCH_COLUMN
from spinmart.scratch import checkpoint
from spinmart.sources.warehouse import Warehouse


def write_batch_history(
    warehouse: Warehouse, table_name: str, batch_df: DataFrame, batch_id: str
) -> DataFrame:
    """Write a batch partitioned by ``day`` and batch ID, and return its rows. A retry overwrites the same partitions."""
    batch_df = checkpoint(batch_df.withColumn(BATCH_COLUMN, lit(batch_id)))
    warehouse.write_partitions(
        table_name, batch_df, ["day", BATCH_COLUMN], overwrite=True
    )
    return batch_df


def get_offset_days(df: DataFrame, day_offsets: Sequence[int]) -> DataFrame:
    """Return the distinct dates obtained by adding each of ``day_offsets`` to each ``day`` in ``df``."""
    return df.select(
        explode(array(*[date_add("day", offset) for offset in day_offsets])).alias(
            "day"
        )
    ).distinct()


def user_bucket(warehouse: Warehouse, table_name: str, n_buckets: int) -> Column:
    """Return the hash bucket for ``user_id``. A table's bucket count is fixed on first use."""
    if not warehouse.marks(table_name, "buckets."):
        warehouse.mark(table_name, f"buckets.{n_buckets}")
    (n_buckets,) = map(int, warehouse.marks(table_name, "buckets."))
    return pmod(F.hash(col("user_id").cast("long")), lit(n_buckets))
