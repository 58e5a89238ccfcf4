"""Data retention: move expired facts from the live table to an archive, and delete their time dimension rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spinmart.functions.calendar import timestamp_ntz_literal, month_start
from spinmart.maintenance.deletion import delete_where
from spinmart.operators.basics import build_date_filter, union_by_name
from spinmart.plans.inserts import next_id
from spinmart.plans.time_layout import store_facts
from spinmart.schemas import SONGPLAY, TIME
from spinmart.scratch import materialize
from spinmart.sources.warehouse import Warehouse

ARCHIVED_FACTS = "archived_songplay"


def archive_facts(warehouse: Warehouse, archive: Warehouse, cutoff: datetime) -> None:
    """Move facts older than ``cutoff`` to ``archived_songplay`` in ``archive``, which may be the same database.

    Safe to retry without data loss or duplicates: facts are deleted only after they are archived, and ids already
    in the archive are skipped. Partitions for later months are pruned, and archived ids are never reused.
    """
    schema = warehouse.read(SONGPLAY.name).schema
    archive.ensure(ARCHIVED_FACTS, schema)
    # Called for its side effect: record the ids in use before their rows are deleted.
    next_id(warehouse, SONGPLAY)

    is_expired = col("start_time") < timestamp_ntz_literal(cutoff)
    is_expired_fact = is_expired & (col("play_month") <= cutoff.date())
    to_archive = warehouse.read_placed(SONGPLAY.name).filter(is_expired_fact)
    if archive.batches(ARCHIVED_FACTS):
        already_archived = archive.read_placed(ARCHIVED_FACTS).filter(
            build_date_filter(to_archive, "play_month")
        )
        to_archive = materialize(
            to_archive.join(already_archived, SONGPLAY.identity, "left_anti")
        )
    if not to_archive.isEmpty():
        store_facts(archive, to_archive.select(schema.names), ARCHIVED_FACTS)
    delete_where(warehouse, SONGPLAY.name, is_expired_fact)
    delete_where(warehouse, TIME.name, is_expired & (col("year") <= cutoff.year))


def retention_report(warehouse: Warehouse, archive: Warehouse) -> DataFrame:
    """Report monthly archive, live fact and time dimension row counts, plus the last archived and first live times."""
    tables = {
        "archived": archive.read(ARCHIVED_FACTS),
        "kept": warehouse.read(SONGPLAY.name),
        "time": warehouse.read(TIME.name),
    }
    month = month_start("start_time").alias("play_month")
    start_times = union_by_name(
        df.select(month, col("start_time").alias(name)) for name, df in tables.items()
    )
    return start_times.groupBy("play_month").agg(
        *[count(name).alias(f"n_{name}") for name in tables],
        F.max("archived").alias("last_archived"),
        F.min("kept").alias("first_kept"),
    )
