"""Audience reports: activity, retention and listener profiles.

Window partitions hold a user's distinct days or a cohort's months, so their size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from spinmart.functions.calendar import calendar_parts, day_of, month_start
from spinmart.functions.nulls import all_not_null
from spinmart.operators.ranking import most_frequent_per_key


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 hours of the week, filling empty hours with zeros."""
    parts = calendar_parts("start_time")
    counts = facts.groupBy(
        parts["weekday"].alias("weekday"), parts["hour"].alias("hour")
    ).agg(
        count("*").alias("n_plays"),
        count_if(col("level") == "paid").alias("n_paid"),
        count_distinct("user_id").alias("n_users"),
    )
    grid = facts.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        floor(col("id") / 24).cast("smallint").alias("weekday"),
        (col("id") % 24).cast("smallint").alias("hour"),
    )
    return grid.join(counts, ["weekday", "hour"], "left").fillna(
        0, ["n_plays", "n_paid", "n_users"]
    )


def plays_cube(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of play and listener counts by month, plan and the user's most frequent gender.

    ``rolled_up`` is the grouping id (bit values 4, 2 and 1, respectively), which distinguishes totals from real nulls.
    """
    genders = most_frequent_per_key(
        users.filter(all_not_null("gender")), "user_id", ["gender"]
    )
    per_user = facts.groupBy(
        month_start("start_time").alias("play_month"), "level", "user_id"
    ).count()
    cube = (
        per_user.join(genders, "user_id", "left")
        .cube("play_month", "level", "gender")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("n_plays"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    return cube.select(
        "rolled_up", "play_month", "level", "gender", "n_plays", "n_users"
    )


def rolling_active_users(facts: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts, and new user counts, for each active day.

    On any given day, only a user's latest active day contributes, so summing never double-counts a user.
    """
    window_sizes = (1, 7, 28)
    user_window = Window.partitionBy("user_id").orderBy("active_day")
    days_until_next = datediff(lead("active_day").over(user_window), "active_day")
    intervals = (
        facts.select("user_id", day_of("start_time").alias("active_day"))
        .distinct()
        .select(
            "active_day",
            least(days_until_next, lit(max(window_sizes))).alias("n_days"),
            lag("active_day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("active_day", "n_days", "is_first")
        .count()
    )
    age = col("age")
    conditions = {f"users_{size}d": age < size for size in window_sizes} | {
        "new_users": (age == 0) & col("is_first")
    }
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("n_days") - 1)))
        .groupBy(date_add("active_day", age).alias("play_day"))
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col("users_28d"))
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first play."""
    months = facts.groupBy("user_id").agg(
        collect_set(month_start("start_time")).alias("months")
    )
    user_months = months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_users = user_months.groupBy("cohort_month", "month").agg(
        count("*").alias("n_users")
    )
    # Every user is active in their first month, so the maximum monthly count is the cohort size.
    size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return active_users.select(
        "cohort_month",
        months_since,
        size.alias("cohort_size"),
        "n_users",
        (col("n_users") / size).alias("retention"),
    )


def _summarise_user_activity(facts: DataFrame) -> DataFrame:
    user_days = facts.groupBy("user_id", day_of("start_time").alias("day")).agg(
        F.min("start_time").alias("first"), F.max("start_time").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(user_window)).eqNullSafe(1)
    streak_start = F.max(when(~col("continues"), col("day"))).over(user_window)
    streaks = user_days.withColumn("continues", is_consecutive).withColumn(
        "streak", datediff("day", streak_start) + 1
    )
    return streaks.groupBy("user_id").agg(
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
        count("*").alias("n_days"),
        F.max("streak").cast("long").alias("longest_streak"),
    )


def listening_profiles(facts: DataFrame) -> DataFrame:
    """Summarise each user's plays, distinct songs and artists, longest daily streak and top artist."""
    top_artist = F.min(struct((-col("count")).alias("minus_plays"), "artist_id"))
    artist_stats = (
        facts.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_plays"),
            count("*").alias("n_artists"),
            top_artist["artist_id"].alias("top_artist_id"),
            (F.max("count") / F.sum("count")).alias("top_artist_share"),
        )
    )
    song_counts = facts.groupBy("user_id").agg(
        count_distinct("song_id").alias("n_songs")
    )
    activity = _summarise_user_activity(facts)
    return (
        artist_stats.join(song_counts, "user_id")
        .join(activity, "user_id")
        .select(
            "user_id",
            "n_plays",
            "n_songs",
            "n_artists",
            *activity.columns[1:],
            "top_artist_id",
            "top_artist_share",
        )
    )
