"""Copy-on-write row deletion. Only affected files are rewritten, preserving their batch and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from spinmart.functions.calendar import day_of
from spinmart.operators.basics import build_date_filter, merge_counts
from spinmart.operators.joins import skew_join
from spinmart.schemas import BATCH_COLUMN, SONGPLAY, STAGING_EVENTS, TIME
from spinmart.scratch import materialize
from spinmart.sources.warehouse import Warehouse


def delete_where(
    warehouse: Warehouse, table_name: str, condition: Column, label: str | None = None
) -> None:
    """Delete the rows where ``condition`` is true. The condition may reference hidden columns."""
    affected = warehouse.read_placed(table_name).filter(condition)
    warehouse.rewrite(
        table_name,
        affected,
        lambda df: df.filter(~condition | condition.isNull()),
        label,
    )


def delete_matching_rows(
    warehouse: Warehouse,
    table_name: str,
    delete_counts: DataFrame,
    label: str | None = None,
) -> None:
    """For each row of ``delete_counts``, delete up to ``count`` table rows that match its other columns.

    Each count is first split into per-file quotas, so a heavily duplicated row does not skew a single task.
    Unlike other deletions, this is idempotent only when given a ``label``.
    """
    partition_cols = warehouse.partition_columns(table_name)
    match_key = struct(*delete_counts.drop("count").columns).alias("_value")
    delete_counts = materialize(
        delete_counts.select(match_key, col("count").alias("_surplus"))
    )
    matched = skew_join(
        warehouse.read_placed(table_name).select(match_key, *partition_cols),
        delete_counts,
        ["_value"],
    )
    preceding_files = (
        Window.partitionBy("_value")
        .orderBy(*partition_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quota = col("_surplus") - coalesce(F.sum("count").over(preceding_files), lit(0))
    quotas = materialize(
        matched.groupBy(*matched.columns)
        .count()
        .withColumn("_quota", quota)
        .filter("_quota > 0")
    )

    def apply_deletes(df: DataFrame) -> DataFrame:
        quota_key = struct("_value", *partition_cols).alias("_place")
        with_quota = (
            df.select("*", match_key)
            .select("*", quota_key)
            .join(quotas.select(quota_key, "_quota"), "_place", "left")
        )
        row_number = F.row_number().over(
            Window.partitionBy("_place").orderBy(*map(desc, df.columns))
        )
        return (
            with_quota.withColumn("_copy_no", row_number)
            .filter("_copy_no > coalesce(_quota, 0)")
            .select(*df.columns)
        )

    warehouse.rewrite(table_name, quotas, apply_deletes, label)


def delete_orphaned_time_rows(warehouse: Warehouse) -> None:
    """Delete time dimension rows whose facts no longer exist. Only days with mismatched row counts are compared."""
    if not (warehouse.exists(SONGPLAY.name) and warehouse.exists(TIME.name)):
        return
    # Exclude batches interrupted between the fact and time writes; their time rows are added when the run resumes.
    staged_batches, fact_batches, time_batches = (
        set(warehouse.batches(table.name)) for table in (STAGING_EVENTS, SONGPLAY, TIME)
    )
    facts = warehouse.read_placed(SONGPLAY.name).filter(
        ~col(BATCH_COLUMN).isin(sorted(staged_batches & fact_batches - time_batches))
    )
    times = warehouse.read(TIME.name).withColumn("play_day", day_of("start_time"))

    def diff_row_counts(key: str, condition: Column) -> DataFrame:
        signed_counts = [
            df.filter(condition).select(key, lit(sign).alias("count"))
            for df, sign in ((times, 1), (facts, -1))
        ]
        return merge_counts(signed_counts, [key], ["count"])

    mismatched_days = materialize(
        diff_row_counts("play_day", lit(True)).filter("count != 0")
    )
    if not mismatched_days.isEmpty():
        differences = diff_row_counts(
            "start_time", build_date_filter(mismatched_days, "play_day")
        )
        delete_matching_rows(warehouse, TIME.name, differences.filter("count > 0"))
