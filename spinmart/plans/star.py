"""Pure transformations that build each star schema table's input rows from its upstream tables.

The star schema mirrors staging without cleansing it: duplicates are kept, so only the fact table's key is unique.
The ``maintenance`` package builds dimensions with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinmart.functions.calendar import calendar_parts
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME, is_play
from spinmart.operators.joins import popular_join
from spinmart.schemas import SONGPLAY, SONGS, USERS

FACT_COLUMNS = [field.name for field in SONGPLAY.supplied_fields]


def filter_matchable_plays(events: DataFrame) -> DataFrame:
    """Return the plays whose catalogue join keys, artist and song, are both non-null."""
    return events.filter(is_play() & all_not_null(*SONG_NAME))


def select_matchable_recordings(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue rows with non-null join keys, renaming ``title`` to ``song`` to match the event log."""
    return catalogue.withColumnRenamed("title", "song").filter(all_not_null(*SONG_NAME))


def select_play_details(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the song join keys and the play columns used by the fact table."""
    detail_columns = [
        col("ts").alias("start_time"),
        "user_id",
        "level",
        "session_id",
        "location",
        "user_agent",
    ]
    return plays.select(*SONG_NAME, *detail_columns, *extra_columns)


def join_plays_to_catalogue(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join plays to the catalogue on exact artist name and title.

    Unmatched plays are dropped, and a play of a song with two recordings produces two rows.
    """
    recordings = select_matchable_recordings(catalogue).select(
        *SONG_NAME, "song_id", "artist_id"
    )
    return popular_join(
        select_play_details(filter_matchable_plays(events)), recordings, SONG_NAME
    )


def build_songplay_rows(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact rows, without their surrogate keys."""
    return join_plays_to_catalogue(events, catalogue).select(*FACT_COLUMNS)


def select_play_times(events: DataFrame) -> DataFrame:
    """Select each play's ``start_time``, to estimate the time distribution of the facts without building them."""
    return events.filter(is_play()).select(col("ts").alias("start_time"))


def build_user_rows(events: DataFrame) -> DataFrame:
    """Build one user row per play with a non-null ``user_id``, whether or not its song is in the catalogue."""
    return events.filter(is_play() & all_not_null("user_id")).select(*USERS.columns)


def build_song_rows(catalogue: DataFrame) -> DataFrame:
    """Build one song row per catalogue record."""
    return catalogue.select(*SONGS.columns)


def select_artist_attributes(catalogue: DataFrame) -> DataFrame:
    """Select each catalogue record's artist attributes, renamed to the dimension's column names."""
    attribute_columns = [
        col(f"artist_{name}").alias(name)
        for name in ("name", "location", "latitude", "longitude")
    ]
    return catalogue.select("artist_id", *attribute_columns)


def build_artist_rows(catalogue: DataFrame) -> DataFrame:
    """Build the distinct artist rows. An artist id repeats whenever its name or location varies."""
    return select_artist_attributes(catalogue).distinct()


def build_time_rows(facts: DataFrame) -> DataFrame:
    """Build one time row per fact, with its timestamp and the derived calendar fields."""
    return facts.select("start_time").withColumns(calendar_parts("start_time"))
