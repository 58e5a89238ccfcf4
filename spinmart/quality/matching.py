"""Diagnostics for the play-to-catalogue join: unmatched plays, fan-out and recoverable matches.

Plays are aggregated per song before any join, so popular songs do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from spinmart.functions.calendar import day_of
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME, is_play
from spinmart.functions.text import normalise_text
from spinmart.operators.basics import with_computed_once
from spinmart.operators.edit_distance import find_nearest_text
from spinmart.operators.joins import skew_join
from spinmart.plans.star import filter_matchable_plays, select_matchable_recordings
from spinmart.scratch import materialize


def _count_plays_per_song(events: DataFrame, *measures: Column) -> DataFrame:
    return (
        filter_matchable_plays(events)
        .groupBy(*SONG_NAME)
        .agg(count("*").alias("n_plays"), *measures)
    )


def _filter_unmatched_songs(songs: DataFrame, catalogue: DataFrame) -> DataFrame:
    return songs.join(
        select_matchable_recordings(catalogue).select(*SONG_NAME).distinct(),
        SONG_NAME,
        "left_anti",
    )


def daily_match_rate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count each day's plays with zero, one or multiple catalogue matches, and the resulting fact rows."""
    plays = (
        events.filter(is_play())
        .groupBy(day_of("ts").alias("play_day"), *SONG_NAME)
        .agg(count("*").alias("plays"))
    )
    catalogue_counts = (
        select_matchable_recordings(catalogue)
        .groupBy(*SONG_NAME)
        .agg(count("*").alias("matches"))
    )
    n_matches = coalesce("matches", lit(0))

    def count_plays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("plays")).otherwise(0))

    return (
        plays.join(catalogue_counts, SONG_NAME, "left")
        .groupBy("play_day")
        .agg(
            F.sum("plays").alias("n_plays"),
            count_plays_if(n_matches == 0).alias("n_unmatched"),
            count_plays_if(n_matches == 1).alias("n_single"),
            count_plays_if(n_matches > 1).alias("n_multiple"),
            F.sum(col("plays") * n_matches).alias("n_pairs"),
            (count_plays_if(n_matches > 0) / F.sum("plays")).alias("match_rate"),
        )
    )


def unmatched_songs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played songs missing from the catalogue, with play statistics and whether the artist is known."""
    play_stats = _count_plays_per_song(
        events,
        count_distinct("user_id").alias("n_users"),
        F.max("ts").alias("last_played"),
    )
    unmatched = materialize(_filter_unmatched_songs(play_stats, catalogue))
    artists = (
        catalogue.select("artist_name")
        .distinct()
        .withColumn("reason", lit("unknown_title"))
    )
    classified = skew_join(unmatched, artists, ["artist_name"], "left").fillna(
        {"reason": "unknown_artist"}
    )
    return classified.select(*SONG_NAME, "reason", "n_plays", "n_users", "last_played")


def find_ambiguous_songs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find (artist, title) pairs with multiple catalogue rows, and count the extra facts from join fan-out."""
    catalogue_counts = (
        select_matchable_recordings(catalogue)
        .groupBy(*SONG_NAME)
        .agg(
            count("*").alias("n_records"),
            count_distinct("song_id").alias("n_song_ids"),
            count_distinct("artist_id").alias("n_artist_ids"),
        )
    )
    return (
        catalogue_counts.filter(col("n_records") > 1)
        .join(_count_plays_per_song(events), SONG_NAME, "left")
        .fillna({"n_plays": 0})
        .withColumn("surplus_rows", col("n_plays") * (col("n_records") - 1))
        .withColumnRenamed("song", "title")
    )


def rematch_normalised(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rematch unmatched songs after normalising case, whitespace and Unicode form.

    ``song_id`` and ``artist_id`` are each the minimum over the matching catalogue rows.
    """

    def with_normalised_key(songs: DataFrame) -> DataFrame:
        return with_computed_once(
            songs,
            "plain_name",
            struct(*[normalise_text(name).alias(name) for name in SONG_NAME]),
        )

    id_cols = ["song_id", "artist_id"]
    unmatched = materialize(
        with_normalised_key(
            _filter_unmatched_songs(_count_plays_per_song(events), catalogue)
        )
    )
    candidates = (
        with_normalised_key(
            select_matchable_recordings(catalogue).filter(all_not_null("song_id"))
        )
        .groupBy("plain_name")
        .agg(
            *[F.min(name).alias(name) for name in id_cols],
            count_distinct("song_id").alias("n_candidates"),
        )
    )
    return skew_join(unmatched, candidates, ["plain_name"]).select(
        *SONG_NAME, *id_cols, "n_candidates", "n_plays"
    )


def rematch_misspelt(
    events: DataFrame, catalogue: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match unmatched songs to the same artist's nearest title within an edit distance of ``max_edits``."""
    unmatched = materialize(
        _filter_unmatched_songs(_count_plays_per_song(events), catalogue)
    )
    titles = (
        select_matchable_recordings(catalogue)
        .filter(all_not_null("song_id"))
        .groupBy("artist_name", col("song").alias("entry"))
        .agg(F.min("song_id").alias("entry_id"))
    )
    probes = unmatched.select("artist_name", col("song").alias("probe"))
    nearest = find_nearest_text(probes, materialize(titles), "artist_name", max_edits)
    suggestions = nearest.withColumnsRenamed(
        {"probe": "song", "entry_id": "song_id", "entry": "title"}
    )
    return suggestions.join(unmatched, SONG_NAME)
