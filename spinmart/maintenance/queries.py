"""Maintenance jobs that run on copies of a dataset's tables in a scratch database."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spinmart.maintenance import (
    accounts,
    archive,
    catalogue,
    compaction,
    events,
    facts,
    recovery,
    users,
    withdrawal,
)
from spinmart.plans import etl
from spinmart.plans.inserts import insert
from spinmart.plans.star import FACT_COLUMNS, build_song_rows, build_time_rows
from spinmart.plans.time_layout import store_facts
from spinmart.schemas import SONGPLAY, TIME
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse

RETENTION_CUTOFF = datetime(2020, 5, 15)
FAULTY_DELIVERY_DATE = date(2021, 2, 1)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the staged plays, leaving one current row per user."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, current_users=data.users)
    users.upsert_users(warehouse, data.events)
    return warehouse.read("current_users")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's subscription plan history as an SCD Type 2 table."""
    data = Dataset(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        "user_level_history", users.build_level_history(data.facts, data.events)
    )


def songplay_plan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the user's plan period in effect at the time of the play."""
    fact_keys = Dataset(spark, data_dir).facts.select(
        "songplay_id", "user_id", "start_time"
    )
    return users.with_plan_period(fact_keys, user_level_history(spark, data_dir))


def merge_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered catalogue files into the staged songs, leaving one row per song id."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, current_songs=build_song_rows(data.catalogue))
    catalogue.merge_catalogue(warehouse, data.raw_catalogue())
    return warehouse.read("current_songs")


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one consolidated row per artist id."""
    artists = catalogue.consolidate_artists(Dataset(spark, data_dir).catalogue)
    return Warehouse.scratch(spark).replace("current_artists", artists)


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the catalogue's small files into bundles and read them back."""
    warehouse = Warehouse.scratch(spark)
    compaction.compact_files(warehouse, Dataset(spark, data_dir).song_files)
    return warehouse.read(compaction.SONG_BUNDLES)


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered log into the staged events, partitioned by day, and return daily row counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events.append_events(warehouse, data.events)
    return events.merge_late_events(warehouse, data.raw_log())


def backfill_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill facts for songs that were played before their catalogue record arrived."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batch_id = facts.backfill(
        warehouse, data.events, data.catalogue, data.raw_catalogue()
    )
    return warehouse.read_batch(SONGPLAY.name, batch_id).select(*FACT_COLUMNS)


def songplay_one_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with exactly one row per play."""
    data = Dataset(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        "plays", facts.build_play_facts(data.events, data.catalogue)
    )


def dedupe_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts that differ only by id."""
    warehouse = Warehouse.scratch(spark, songplay=Dataset(spark, data_dir).facts)
    facts.deduplicate_fact_table(warehouse)
    return warehouse.read(SONGPLAY.name)


def recover_lost_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts for plays that were dropped because of a missing user id or a differently spelled song name."""
    data = Dataset(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        "recovered_facts", recovery.recovered_facts(data.events, data.catalogue)
    )


def time_one_per_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a time dimension with one row per timestamp."""
    return Warehouse.scratch(spark).replace(
        "distinct_times", facts.distinct_times(Dataset(spark, data_dir).facts)
    )


def songplay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts denormalized with user, song and artist attributes, partitioned by month."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.publish_wide_facts(warehouse, data.facts, data.users, data.catalogue)
    return facts.read_wide_facts(warehouse)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows for users who closed their account, and return the deleted row counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark,
        staging_events=data.events,
        past_songplay=data.facts,
        past_users=data.users,
    )
    return accounts.erase_closed_accounts(warehouse)


def archive_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive facts older than the retention cutoff and return a monthly retention report."""
    warehouse = Warehouse.scratch(spark)
    cold_store = Warehouse.scratch(spark)
    historical_facts = Dataset(spark, data_dir).facts
    store_facts(warehouse, historical_facts)
    insert(warehouse, TIME, build_time_rows(historical_facts))
    archive.archive_facts(warehouse, cold_store, RETENTION_CUTOFF)
    return archive.retention_report(warehouse, cold_store)


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL, roll back one day's delivery from all seven tables, and return the deleted row counts."""
    warehouse = Warehouse.scratch(spark)
    etl.run_etl(warehouse, Dataset(spark, data_dir).delivery())
    return withdrawal.roll_back_delivery(warehouse, FAULTY_DELIVERY_DATE)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of users with all their rows, and return row counts per user."""
    data = Dataset(spark, data_dir)
    tables = {"events": data.events, "songplay": data.facts, "users": data.users}
    sample = accounts.sample_users(Warehouse.scratch(spark), tables)
    return accounts.count_rows_per_user(
        n_events=sample["events"],
        n_facts=sample["songplay"],
        n_user_rows=sample["users"],
    )
