"""Daily listening report built from the stored star schema."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from spinmart.operators.joins import skew_join
from spinmart.plans.time_layout import read_day
from spinmart.schemas import ARTISTS, SONGS
from spinmart.sources.warehouse import Warehouse


def build_daily_report(warehouse: Warehouse, day: date) -> DataFrame:
    """Report plays, listeners, songs and listening time per artist played on ``day``, plus plays a week earlier.

    Only the facts for those two days are read. The dimensions contain duplicate ids, so each is deduplicated
    first, keeping the maximum positive duration per song and the minimum name per artist.
    """
    facts, prev_week_facts = (
        read_day(warehouse, play_day) for play_day in (day, day - timedelta(weeks=1))
    )
    songs_with_duration = warehouse.read(SONGS.name).filter("duration > 0")
    durations = songs_with_duration.groupBy("song_id").agg(
        F.max("duration").alias("seconds")
    )
    per_song = skew_join(
        facts.groupBy("artist_id", "song_id").count(), durations, ["song_id"], "left"
    )
    report = per_song.groupBy("artist_id").agg(
        F.sum("count").alias("n_plays"),
        count("*").alias("n_songs"),
        F.sum(col("count") * col("seconds")).cast("long").alias("total_seconds"),
    )
    artist_lookups = [
        warehouse.read(ARTISTS.name)
        .groupBy("artist_id")
        .agg(F.min("name").alias("artist_name")),
        facts.groupBy("artist_id").agg(count_distinct("user_id").alias("n_users")),
        prev_week_facts.groupBy("artist_id").agg(count("*").alias("plays_week_before")),
    ]
    for lookup in artist_lookups:
        report = report.join(lookup, "artist_id", "left")
    return report.fillna(0).select(
        "artist_id",
        "artist_name",
        "n_plays",
        "n_users",
        "n_songs",
        "total_seconds",
        "plays_week_before",
    )
