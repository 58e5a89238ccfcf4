"""User-level sampling and erasure jobs, applied across every table that holds a user's rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from spinmart.concurrency import run_concurrently
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import CLOSE_ACCOUNT, on_page
from spinmart.maintenance.deletion import delete_orphaned_time_rows
from spinmart.operators.basics import union_by_name, merge_counts
from spinmart.operators.joins import skew_join
from spinmart.schemas import STAGING_EVENTS
from spinmart.scratch import materialize
from spinmart.sources.warehouse import Warehouse

CLOSED_ACCOUNTS = "closed_accounts"


def _record_closures(warehouse: Warehouse) -> DataFrame:
    closed_accounts = (
        warehouse.read(STAGING_EVENTS.name)
        .filter(on_page(CLOSE_ACCOUNT) & all_not_null("user_id"))
        .select("user_id")
        .distinct()
    )
    if warehouse.exists(CLOSED_ACCOUNTS):
        closed_accounts = closed_accounts.join(
            warehouse.read(CLOSED_ACCOUNTS), "user_id", "left_anti"
        )
    warehouse.append(CLOSED_ACCOUNTS, closed_accounts)
    return warehouse.read(CLOSED_ACCOUNTS)


def _erase_from_table(
    warehouse: Warehouse, table_name: str, closed_accounts: DataFrame
) -> DataFrame:
    partition_columns = warehouse.partition_columns(table_name)
    user_rows = warehouse.read_placed(table_name).select("user_id", *partition_columns)
    to_delete = materialize(
        user_rows.groupBy(*user_rows.columns)
        .count()
        .join(closed_accounts, "user_id", "left_semi")
    )
    n_before = lit(user_rows.count()).cast("long").alias("n_before")
    deletion_stats = to_delete.agg(
        n_before,
        F.sum("count").alias("n_deleted"),
        count_distinct("user_id").alias("n_users"),
    )
    warehouse.rewrite(
        table_name,
        to_delete,
        lambda df: skew_join(df, closed_accounts, ["user_id"], "left_anti"),
    )
    after_stats = warehouse.read(table_name).agg(count("*").alias("n_after"))
    return union_by_name([deletion_stats, after_stats]).withColumn(
        "table_name", lit(table_name)
    )


def erase_closed_accounts(
    warehouse: Warehouse, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Delete the rows of closed accounts by rewriting the affected files, and return per-table row counts.

    Defaults to every table with a ``user_id`` column, including quarantine tables. The closure events are also
    erased, so the ids are saved to ``closed_accounts`` first, for use by retries and by later runs that see
    late-arriving rows for the same users. Time dimension rows orphaned by the erasure are deleted too.
    """
    closed_accounts = _record_closures(warehouse)
    if table_names is None:
        candidate_tables = [
            name for name in warehouse.tables() if name != CLOSED_ACCOUNTS
        ]
        table_names = [
            name
            for name in candidate_tables
            if "user_id" in warehouse.read(name).columns
        ]
    reports = run_concurrently(
        warehouse.spark,
        lambda name: _erase_from_table(warehouse, name, closed_accounts),
        table_names,
    )
    delete_orphaned_time_rows(warehouse)
    return merge_counts(
        reports, ["table_name"], ["n_before", "n_deleted", "n_after", "n_users"]
    )


def is_sampled(one_in: int) -> Column:
    """Return whether a user is sampled. Only the id is hashed, so the sample is consistent across tables and runs."""
    return all_not_null("user_id") & (
        pmod(xxhash64(col("user_id").cast("long")), lit(one_in)) == 0
    )


def sample_users(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], one_in: int = 10
) -> dict[str, DataFrame]:
    """Write all rows for ``1 / one_in`` of users to ``sample_<name>`` for each table, and return the stored samples."""

    def write_sample(name: str) -> DataFrame:
        warehouse.replace(f"sample_{name}", tables[name].filter(is_sampled(one_in)))
        return warehouse.read(f"sample_{name}")

    return dict(zip(tables, run_concurrently(warehouse.spark, write_sample, tables)))


def count_rows_per_user(**tables: DataFrame) -> DataFrame:
    """Count each user's rows in every table, naming each count column after its keyword argument."""
    row_indicators = [
        df.select("user_id", lit(1).alias(name)) for name, df in tables.items()
    ]
    return merge_counts(row_indicators, ["user_id"], list(tables))
