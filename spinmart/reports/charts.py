"""Rankings and listening shares by song, artist and release decade.

The catalogue contains duplicate ids, so it is deduplicated by id before being joined to the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc, unix_date

from spinmart.functions.calendar import month_start, week_start
from spinmart.functions.nulls import all_not_null
from spinmart.operators.joins import skew_join
from spinmart.operators.ranking import most_frequent_per_key, top_rows
from spinmart.scratch import materialize


def weekly_song_chart(
    facts: DataFrame, catalogue: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each week's most played songs, with their rank in the previous week's chart."""
    counts = facts.groupBy(week_start("start_time").alias("week_start"), "song_id").agg(
        count("*").alias("n_plays"), count_distinct("user_id").alias("n_users")
    )
    chart = top_rows(
        counts, ["week_start"], [desc("n_plays"), "song_id"], top_n, "chart_rank"
    )
    prev_week_window = (
        Window.partitionBy("song_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    titles = catalogue.groupBy("song_id").agg(F.min("title").alias("title"))
    return (
        chart.withColumn("previous_rank", F.max("chart_rank").over(prev_week_window))
        .join(titles, "song_id", "left")
        .select(
            "week_start",
            "chart_rank",
            "song_id",
            "title",
            "n_plays",
            "n_users",
            "previous_rank",
        )
    )


def top_artists_by_location(
    facts: DataFrame, catalogue: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the artists with the most listeners in each location; null locations form their own group."""
    counts = facts.groupBy("location", "artist_id").agg(
        count_distinct("user_id").alias("n_users"), count("*").alias("n_plays")
    )
    order_by = [desc("n_users"), desc("n_plays"), "artist_id"]
    top_artists = materialize(
        top_rows(counts, ["location"], order_by, top_n, "artist_rank")
    )
    names = most_frequent_per_key(
        catalogue.filter(all_not_null("artist_name")), "artist_id", ["artist_name"]
    )
    enriched = skew_join(top_artists, names, ["artist_id"], "left")
    return enriched.select(
        "location", "artist_rank", "artist_id", "artist_name", "n_users", "n_plays"
    )


def _max_positive_per_song(catalogue: DataFrame, column: str) -> DataFrame:
    """Return the maximum positive value of ``column`` per song id; the catalogue uses 0 for unknown."""
    return (
        catalogue.filter(col(column) > 0)
        .groupBy("song_id")
        .agg(F.max(col(column).cast("long")).alias(column))
    )


def plays_by_release_decade(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Break down each plan's plays by release decade; the decade is null when the year is unknown."""
    decade = (col("year") - col("year") % 10).cast("int").alias("decade")
    per_song = (
        facts.groupBy("level", "song_id")
        .count()
        .join(_max_positive_per_song(catalogue, "year"), "song_id", "left")
    )
    per_decade = per_song.groupBy("level", decade).agg(
        F.sum("count").alias("n_plays"), count("*").alias("n_songs")
    )
    return per_decade.withColumn(
        "play_share",
        col("n_plays") / F.sum("n_plays").over(Window.partitionBy("level")),
    )


def artist_listening_share(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of listening time under two payout models.

    ``pooled_share`` is the pro-rata share of total listening time. ``listener_share`` is user-centric: each
    listener has equal weight, split by their own listening time, so heavy users count no more than others.
    """
    plays = facts.select(
        month_start("start_time").alias("play_month"), "user_id", "artist_id", "song_id"
    )
    user_artist_totals = materialize(
        skew_join(plays, _max_positive_per_song(catalogue, "duration"), ["song_id"])
        .groupBy("play_month", "user_id", "artist_id")
        .agg(count("*").alias("plays"), F.sum("duration").alias("seconds"))
    )
    user_totals = user_artist_totals.groupBy("play_month", "user_id").agg(
        F.sum(col("seconds").cast("double")).alias("own_seconds")
    )
    monthly_totals = user_totals.groupBy("play_month").agg(
        F.sum("own_seconds").alias("all_seconds"), count("*").alias("n_listeners")
    )
    artist_totals = (
        skew_join(user_artist_totals, user_totals, ["play_month", "user_id"])
        .groupBy("play_month", "artist_id")
        .agg(
            F.sum("plays").alias("n_plays"),
            F.sum("seconds").alias("total_seconds"),
            F.sum(col("seconds") / col("own_seconds")).alias("votes"),
        )
    )
    # One row per calendar month is always small enough to broadcast.
    return artist_totals.join(broadcast(monthly_totals), "play_month").select(
        "play_month",
        "artist_id",
        "n_plays",
        "total_seconds",
        (col("total_seconds") / col("all_seconds")).alias("pooled_share"),
        (col("votes") / col("n_listeners")).alias("listener_share"),
    )
