"""Entry points for running the data quality reports on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.plans import star
from spinmart.quality import audits, deliveries, matching
from spinmart.schemas import ARTISTS, SONGPLAY, SONGS, TIME, USERS
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store each rejected raw record with its source location and first violation."""
    return Warehouse.scratch(spark).replace(
        "load_errors", deliveries.load_errors(Dataset(spark, folder).delivery())
    )


def audit_string_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delivered string lengths with the declared column widths."""
    return deliveries.profile_text_widths(Dataset(spark, folder).delivery())


def log_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and value types in each day's log, and flag unmapped keys."""
    return deliveries.detect_schema_drift(Dataset(spark, folder).raw_log())


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late requests arrive, and when each day's log is complete."""
    return deliveries.measure_delivery_lag(Dataset(spark, folder).raw_log())


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate primary keys in the five star schema tables."""
    data = Dataset(spark, folder)
    return audits.find_duplicate_primary_keys(
        {
            SONGPLAY: data.facts,
            USERS: data.users,
            SONGS: star.build_song_rows(data.catalogue),
            ARTISTS: star.build_artist_rows(data.catalogue),
            TIME: star.build_time_rows(data.facts),
        }
    )


def audit_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that would violate each NOT NULL constraint in the star schema, before any write."""
    data = Dataset(spark, folder)
    return audits.count_missing_required_values(data.events, data.catalogue)


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find user, song and artist ids in the facts that are missing from their dimensions."""
    data = Dataset(spark, folder)
    return audits.find_orphan_keys(
        data.facts,
        {"user_id": data.users, "song_id": data.catalogue, "artist_id": data.catalogue},
    )


def profile_staging_events(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the staged log."""
    return audits.profile_columns(Dataset(spark, folder).events)


def daily_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's plays with the catalogue."""
    data = Dataset(spark, folder)
    return matching.daily_match_rate(data.events, data.catalogue)


def unmatched_songs(spark: SparkSession, folder: str) -> DataFrame:
    """List played songs that are missing from the catalogue."""
    data = Dataset(spark, folder)
    return matching.unmatched_songs(data.events, data.catalogue)


def ambiguous_catalogue_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the (artist, title) join keys that fan one play out into multiple facts."""
    data = Dataset(spark, folder)
    return matching.find_ambiguous_songs(data.events, data.catalogue)


def rematch_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Rematch plays that differ from the catalogue only in case, whitespace or Unicode form."""
    data = Dataset(spark, folder)
    return matching.rematch_normalised(data.events, data.catalogue).drop("artist_id")


def rematch_misspelt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the same artist's nearest title for each unmatched song, within an edit distance of two."""
    data = Dataset(spark, folder)
    return matching.rematch_misspelt(data.events, data.catalogue)
