"""Rollback of one day's delivery from staging and the star schema, without a full reload.

Staged rows record their delivery day. Star schema rows do not, and identical rows can come from many days, so the
rollback deletes only as many copies of each row as that day's records contributed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinmart.concurrency import run_concurrently
from spinmart.functions.nulls import all_not_null
from spinmart.maintenance.deletion import delete_matching_rows, delete_where
from spinmart.operators.basics import distinct_except
from spinmart.plans import star
from spinmart.plans.etl import count_table_rows
from spinmart.plans.inserts import quarantine_table_name
from spinmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from spinmart.scratch import checkpoint, materialize
from spinmart.sources.warehouse import Warehouse


def _find_star_rows_to_delete(warehouse: Warehouse, day: date) -> dict[str, DataFrame]:
    """Map each star schema table to the rows that exist only because of records delivered on ``day``."""
    staged = [warehouse.read_placed(table.name) for table in STAGING_TABLES]
    events, songs = (
        materialize(df.filter(col("delivery_day") == day)) for df in staged
    )
    other_events, other_songs = (
        df.filter(~col("delivery_day").eqNullSafe(day)) for df in staged
    )
    matched_plays = star.build_songplay_rows(events, staged[1]).unionByName(
        star.build_songplay_rows(other_events, songs)
    )
    facts = materialize(matched_plays.filter(all_not_null(*SONGPLAY.required_columns)))
    return {
        SONGPLAY.name: facts,
        USERS.name: star.build_user_rows(events),
        SONGS.name: star.build_song_rows(songs),
        ARTISTS.name: distinct_except(
            star.select_artist_attributes(songs),
            star.select_artist_attributes(other_songs),
        ),
        TIME.name: facts.select("start_time"),
    }


def roll_back_delivery(warehouse: Warehouse, day: date) -> DataFrame:
    """Delete the data delivered on ``day`` from all seven tables; return this call's deleted and remaining row counts.

    Remaining rows and fact ids are unchanged, and the day's quarantined records are deleted too. Staging rows are
    deleted last and each star table records its progress, so a retry completes without deleting anything twice.
    """
    counts_before = checkpoint(
        count_table_rows(warehouse).select(
            "table_name", col("n_rows").alias("n_before")
        )
    )
    # Rollbacks are numbered because the same day may have been redelivered since an earlier rollback.
    prefix = f"withdrawn.{day}."
    label = f"{prefix}{len(warehouse.marks(STAGING_SONGS.name, prefix))}"
    rows_to_delete = _find_star_rows_to_delete(warehouse, day)

    def roll_back_table(name: str) -> None:
        delete_matching_rows(
            warehouse,
            name,
            rows_to_delete[name].groupBy(rows_to_delete[name].columns).count(),
            label,
        )

    run_concurrently(warehouse.spark, roll_back_table, rows_to_delete)
    for table in STAGING_TABLES:
        for name in filter(
            warehouse.exists, (quarantine_table_name(table.name), table.name)
        ):
            delete_where(warehouse, name, col("delivery_day") == day, label)

    counts = counts_before.join(count_table_rows(warehouse), "table_name")
    return counts.selectExpr(
        "table_name", "n_before", "n_before - n_rows AS n_removed", "n_rows", "n_keys"
    )
