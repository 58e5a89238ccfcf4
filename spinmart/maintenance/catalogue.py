"""Song and artist dimensions with one row per id, so joining them to the facts causes no fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    struct,
    when,
)

from spinmart.functions.nulls import all_not_null
from spinmart.operators.constraints import (
    REJECTION,
    filter_accepted,
    filter_rejected,
    require_not_null,
)
from spinmart.operators.ranking import first_row_per_group, most_frequent_per_key
from spinmart.plans.inserts import quarantine_table_name
from spinmart.plans.star import select_artist_attributes
from spinmart.schemas import ARTISTS, SONGS
from spinmart.scratch import materialize
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse


def merge_songs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per song id: the latest incoming record, or else the existing row with the greatest values.

    ``outcome`` is 'inserted', 'updated' or 'unchanged' for songs in ``incoming``, and 'kept' for all others.
    """
    attributes = struct("title", "artist_id", "year", "duration")
    tie_breakers = [desc(name) for name in ("year", "duration", "title", "artist_id")]
    old = first_row_per_group(
        existing.filter(all_not_null(*SONGS.required_columns)),
        ["song_id"],
        tie_breakers,
    )
    new = first_row_per_group(
        incoming, ["song_id"], [desc("delivered_at"), desc("file_path"), *tie_breakers]
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.select("song_id", attributes.alias("old"))
        .join(new.select("song_id", attributes.alias("new")), "song_id", "full")
        .select(
            "song_id", coalesce("new", "old").alias("song"), outcome.alias("outcome")
        )
        .select("song_id", "song.*", "outcome")
    )


def merge_catalogue(
    warehouse: Warehouse, delivery: JsonSource, table_name: str = "current_songs"
) -> None:
    """Upsert a catalogue delivery into a song table, seeding it from the ``songs`` dimension if it does not exist.

    Records that are invalid or lack an id are quarantined, once per delivery.
    """
    validated = require_not_null(delivery.rows(), SONGS.required_columns)
    records = materialize(
        validated.select(*SONGS.columns, "delivered_at", "file_path", REJECTION)
    )
    rejected = filter_rejected(records).select(*SONGS.columns, REJECTION)
    warehouse.append(
        quarantine_table_name(table_name), rejected, delivery.fingerprint()
    )
    existing = warehouse.read(
        table_name if warehouse.exists(table_name) else SONGS.name
    )
    rows_without_id = filter_rejected(
        require_not_null(existing.select(*SONGS.columns), SONGS.required_columns)
    )
    warehouse.append(quarantine_table_name(table_name), rows_without_id, "first-merge")
    warehouse.replace(table_name, merge_songs(existing, filter_accepted(records)))


def get_artist_coordinates(catalogue: DataFrame) -> DataFrame:
    """Return the most frequent latitude/longitude pair per artist id, ignoring out-of-range coordinates."""
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    geolocated = select_artist_attributes(catalogue).filter(
        all_not_null("artist_id") & has_valid_coordinates
    )
    return most_frequent_per_key(geolocated, "artist_id", ["latitude", "longitude"])


def consolidate_artists(catalogue: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates."""
    blank_as_null = {name: nullif(name, lit("")) for name in ("name", "location")}
    artists = (
        select_artist_attributes(catalogue)
        .filter(all_not_null("artist_id"))
        .withColumns(blank_as_null)
    )
    return (
        artists.groupBy("artist_id")
        .agg(count("*").alias("n_records"), count_distinct("name").alias("n_names"))
        .join(
            most_frequent_per_key(
                artists.filter(all_not_null("name")), "artist_id", ["name"]
            ),
            "artist_id",
            "left",
        )
        .join(
            most_frequent_per_key(
                artists.filter(all_not_null("location")), "artist_id", ["location"]
            ),
            "artist_id",
            "left",
        )
        .join(get_artist_coordinates(catalogue), "artist_id", "left")
        .select(*ARTISTS.columns, "n_records", "n_names")
    )
