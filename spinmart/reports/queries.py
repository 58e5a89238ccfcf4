"""Entry points for running the listening reports on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinmart.plans import etl
from spinmart.reports import (
    audience,
    charts,
    daily,
    estimates,
    sessions,
    subscriptions,
    traffic,
)
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse

REPORT_DAY = date(2021, 1, 14)


def star_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and report one day's listening per artist, reading only the days needed."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    etl.build_star(warehouse, data.events, data.catalogue)
    return daily.build_daily_report(warehouse, REPORT_DAY)


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each week's 100 most played songs."""
    data = Dataset(spark, folder)
    return charts.weekly_song_chart(data.facts, data.catalogue)


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the five artists with the most listeners in each location."""
    data = Dataset(spark, folder)
    return charts.top_artists_by_location(data.facts, data.catalogue)


def plays_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each plan's plays by release decade."""
    data = Dataset(spark, folder)
    return charts.plays_by_release_decade(data.facts, data.catalogue)


def artist_listening_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly pro-rata and user-centric shares of listening time."""
    data = Dataset(spark, folder)
    return charts.artist_listening_share(data.facts, data.catalogue)


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by weekday and hour."""
    return audience.plays_by_weekday_hour(Dataset(spark, folder).facts)


def plays_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by every combination of month, plan and gender."""
    data = Dataset(spark, folder)
    return audience.plays_cube(data.facts, data.users)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts."""
    return audience.rolling_active_users(Dataset(spark, folder).facts)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time listeners."""
    return audience.cohort_retention(Dataset(spark, folder).facts)


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each user's listening history."""
    return audience.listening_profiles(Dataset(spark, folder).facts)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each logged session, including requests missing from the log."""
    return sessions.session_summary(Dataset(spark, folder).events)


def attribute_anonymous_events(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute anonymous requests to the nearest identified user in the same session."""
    return sessions.attribute_anonymous_requests(
        Dataset(spark, folder).events, ["session_id", "item_in_session", "ts", "page"]
    )


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each song is skipped before its midpoint."""
    return sessions.skip_rates(Dataset(spark, folder).events)


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly conversion funnel from viewing plans through checkout to upgrade."""
    return subscriptions.upgrade_funnel(Dataset(spark, folder).events)


def last_play_before_plan_change(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each plan change with the user's last play and recent listening activity."""
    return subscriptions.listening_before_plan_changes(Dataset(spark, folder).events)


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak number of concurrent plays in each hour."""
    return traffic.peak_concurrent_plays(Dataset(spark, folder).events)


def overlapping_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts with concurrent plays from different locations."""
    return traffic.overlapping_plays(Dataset(spark, folder).events)


def error_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours whose error rate is far above the previous week's baseline."""
    return traffic.error_spike_hours(Dataset(spark, folder).events)


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily listener sketches, and estimate monthly and all-time listeners from the sketches alone."""
    summaries = estimates.daily_artist_summaries(Dataset(spark, folder).facts)
    return estimates.estimate_artist_listeners(
        Warehouse.scratch(spark).replace("daily_artist_summaries", summaries)
    )


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each week's p50, p90 and p99 session lengths."""
    return estimates.estimate_session_length_quantiles(Dataset(spark, folder).events)


def approx_heavy_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter songs that would skew the catalogue join."""
    return estimates.find_heavy_hitter_songs(Dataset(spark, folder).events)
