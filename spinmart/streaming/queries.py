"""Queries that replay a dataset's tables through the streaming jobs in micro-batches, with a restart midway."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spinmart.functions.requests import LIKE, SESSION, SONG_NAME, is_play, on_page
from spinmart.maintenance.events import EVENTS_BY_DAY
from spinmart.schemas import SONGPLAY, STAGING_EVENTS, USERS
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming import likes, loads, totals, visits
from spinmart.streaming.runner import replay


def _replay_and_read_table(
    df: DataFrame,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    table_name: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    replay(df, lambda stream: job(stream, warehouse))
    return warehouse.read(table_name)


def stream_load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw log as a stream, loading each record exactly once."""
    log = Dataset(spark, folder).raw_log()

    def job(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        return loads.load_events(JsonSource(records, log.mapping), warehouse)

    return _replay_and_read_table(log.records, job, loads.LANDED_EVENTS.name)


def stream_songplay(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the fact and time tables from the event stream."""
    dataset = Dataset(spark, folder)

    def job(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        return loads.build_songplay(events, dataset.catalogue, warehouse)

    events = dataset.events.select(
        "page", "ts", *SESSION, *SONG_NAME, "level", "location", "user_agent"
    )
    return _replay_and_read_table(events, job, SONGPLAY.name)


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream, keeping one row per request."""
    return _replay_and_read_table(
        Dataset(spark, folder).events, loads.dedupe_events, EVENTS_BY_DAY
    ).select(*STAGING_EVENTS.columns)


def stream_upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest row for each user. Late events never overwrite newer data."""
    events = Dataset(spark, folder).events.select("ts", *USERS.columns)
    return _replay_and_read_table(events, totals.upsert_users, totals.LIVE_USERS).drop(
        "bucket"
    )


def stream_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly totals of plays, listeners and listening time for each subscription plan."""
    events = Dataset(spark, folder).events.select(
        "page", "ts", "user_id", "level", "length"
    )
    return _replay_and_read_table(
        events, totals.hourly_plays, totals.HOURLY_PLAYS
    ).drop("day")


def stream_trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Track the ten most played songs in each 24-hour window."""
    events = Dataset(spark, folder).events.select("page", "ts", *SONG_NAME)
    return _replay_and_read_table(
        events, totals.trending_songs, totals.TRENDING_SONGS
    ).drop("day")


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's requests into visits that end after 30 minutes of inactivity."""
    events = Dataset(spark, folder).events.select("page", "ts", "user_id")
    return _replay_and_read_table(events, visits.track_visits, visits.VISITS).select(
        *visits.VISIT_COLUMNS
    )


def stream_likes_after_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stream of likes to the plays that began up to five minutes before them."""

    def job(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
        return likes.join_likes_to_plays(
            events.filter(is_play()), events.filter(on_page(LIKE)), warehouse
        )

    events = Dataset(spark, folder).events.select("page", "ts", *SESSION, *SONG_NAME)
    return _replay_and_read_table(events, job, likes.LIKED_PLAYS)
