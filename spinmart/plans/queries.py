"""Load and build jobs that run on a dataset folder. Each writes to its own scratch database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spinmart.operators.basics import union_by_name
from spinmart.plans import etl, incremental, star, strict, time_layout
from spinmart.plans.inserts import insert
from spinmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from spinmart.scratch import checkpoint
from spinmart.sources.dataset import Dataset
from spinmart.sources.files import list_source_files
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse

SOURCE_LOCATIONS = ("activity/", "activity/2021/01/2", "catalogue")
REPORTING_MONTH = (datetime(2020, 9, 1), datetime(2020, 10, 1))


def _load_and_read(spark: SparkSession, source: JsonSource) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    etl.load_source(warehouse, source)
    return warehouse.read(source.table.name)


def _insert_and_read(
    spark: SparkSession, table: Table, df: DataFrame, rows_like: DataFrame | None = None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    insert(warehouse, table, df, rows_like=rows_like)
    return warehouse.read(table.name)


def reset_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a database that holds a staged catalogue, and describe its seven empty tables."""
    warehouse = Warehouse.scratch(spark, staging_songs=Dataset(spark, folder).catalogue)
    etl.reset_schema(warehouse)
    return etl.describe_tables(
        warehouse, [table.name for table in STAGING_TABLES + STAR_TABLES]
    )


def scan_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """List the delivered files and records under each source path prefix."""
    dataset = Dataset(spark, folder)
    return list_source_files(
        dataset.log_lines.unionByName(dataset.song_files), SOURCE_LOCATIONS
    )


def load_staging_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw event log into its staging table using the JSON path mapping."""
    return _load_and_read(spark, Dataset(spark, folder).raw_log())


def load_staging_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw catalogue into its staging table, matching JSON keys to columns by name."""
    return _load_and_read(spark, Dataset(spark, folder).raw_catalogue())


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load both raw sources and count the stored and quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    etl.load_staging(warehouse, Dataset(spark, folder).delivery())
    return etl.count_table_rows(warehouse, STAGING_TABLES).drop("n_keys")


def load_staging_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load each day's delivery atomically and report the status of each load."""
    return strict.load_daily(
        Warehouse.scratch(spark), Dataset(spark, folder).delivery()
    )


def build_songplay(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table by joining the staged plays to the catalogue."""
    dataset = Dataset(spark, folder)
    return _insert_and_read(
        spark,
        SONGPLAY,
        star.build_songplay_rows(dataset.events, dataset.catalogue),
        star.select_play_times(dataset.events),
    )


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension, with one row per play."""
    return _insert_and_read(
        spark, USERS, star.build_user_rows(Dataset(spark, folder).events)
    )


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the song dimension, with one row per catalogue record."""
    return _insert_and_read(
        spark, SONGS, star.build_song_rows(Dataset(spark, folder).catalogue)
    )


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the artist dimension from the catalogue's deduplicated artist attributes."""
    return _insert_and_read(
        spark, ARTISTS, star.build_artist_rows(Dataset(spark, folder).catalogue)
    )


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension from the stored facts."""
    return _insert_and_read(
        spark, TIME, star.build_time_rows(Dataset(spark, folder).facts)
    )


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the five star schema tables from staging and return their row counts."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    etl.build_star(warehouse, dataset.events, dataset.catalogue)
    return etl.count_table_rows(warehouse, STAR_TABLES)


def build_star_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the star schema, stopping at the first NOT NULL violation, and report the status of each step."""
    dataset = Dataset(spark, folder)
    return strict.build_star_strictly(
        Warehouse.scratch(spark), dataset.events, dataset.catalogue
    )


def reset_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh a populated warehouse from the raw delivery alone and return its time dimension."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(
        spark,
        staging_events=dataset.events,
        staging_songs=dataset.catalogue,
        songplay=dataset.facts,
        users=dataset.users,
    )
    etl.reset_schema(warehouse)
    etl.run_etl(warehouse, dataset.delivery())
    return warehouse.read(TIME.name)


def rerun_etl_without_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL job twice on the same tables and return per-run row counts, showing how duplicates accumulate."""
    delivery = Dataset(spark, folder).delivery()
    warehouse = Warehouse.scratch(spark)
    fact_id_count = when(col("table_name") == SONGPLAY.name, col("n_keys")).alias(
        "n_ids"
    )
    reports = []
    for run_no in (1, 2):
        etl.run_etl(warehouse, delivery)
        counts = etl.count_table_rows(warehouse).select(
            lit(run_no).alias("run_no"), "table_name", "n_rows", fact_id_count
        )
        reports.append(checkpoint(counts))
    return union_by_name(reports)


def resume_etl_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ETL job once the facts are committed, resume it, and return the facts."""
    delivery = Dataset(spark, folder).delivery()
    warehouse = Warehouse.scratch(spark)
    run_id = etl.run_etl(warehouse, delivery, stop_after=SONGPLAY.name)
    reopened_warehouse = Warehouse(spark, warehouse.database)
    etl.run_etl(reopened_warehouse, delivery, run_id=run_id)
    return reopened_warehouse.read(SONGPLAY.name)


def extend_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from staging, load the raw delivery incrementally, and return the row counts."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(
        spark, staging_events=dataset.events, staging_songs=dataset.catalogue
    )
    etl.build_star(warehouse)
    incremental.extend_star(warehouse, dataset.delivery())
    return etl.count_table_rows(warehouse, STAR_TABLES)


def append_songplay(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged plays to the existing facts, continuing their ids without gaps."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark, songplay=dataset.facts)
    insert(
        warehouse,
        SONGPLAY,
        star.build_songplay_rows(dataset.events, dataset.catalogue),
        consecutive_ids=True,
    )
    return warehouse.read(SONGPLAY.name)


def sorted_fact_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts in time order, and read one month back without scanning the others."""
    warehouse = Warehouse.scratch(spark)
    time_layout.store_facts(warehouse, Dataset(spark, folder).facts)
    return time_layout.read_time_range(warehouse, *REPORTING_MONTH)
