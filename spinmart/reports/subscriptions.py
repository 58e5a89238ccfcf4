"""Subscription reports: the upgrade funnel and listening activity before plan changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
)

from spinmart.functions.calendar import WEEK, duration, epoch_micros, week_start
from spinmart.functions.nulls import nulls_last, all_not_null
from spinmart.functions.requests import (
    CHECKOUT,
    CLOSE_ACCOUNT,
    DOWNGRADED,
    PLANS,
    SONG_NAME,
    UPGRADED,
    is_play,
    on_page,
)
from spinmart.operators.basics import union_by_name, merge_counts
from spinmart.operators.joins import skew_join
from spinmart.operators.timeline import (
    POSITION_COLUMN,
    last_before,
    with_running_aggregates,
    sum_before,
)
from spinmart.scratch import materialize


def upgrade_funnel(events: DataFrame, within: int = WEEK) -> DataFrame:
    """Count users who view the plans, check out and then upgrade, by the week of their first view.

    ``within`` is the conversion window, measured from that first view.
    """

    def get_page_views(page: str) -> DataFrame:
        return events.filter(on_page(page) & all_not_null("user_id", "ts")).select(
            "user_id", "ts"
        )

    def build_next_stage(users: DataFrame, page: str) -> DataFrame:
        in_window = col("ts").between(col("reached"), col("entered") + duration(within))
        return (
            skew_join(get_page_views(page), users, ["user_id"])
            .filter(in_window)
            .groupBy("user_id", "entered")
            .agg(F.min("ts").alias("reached"))
        )

    first_views = (
        get_page_views(PLANS).groupBy("user_id").agg(F.min("ts").alias("entered"))
    )
    entered = materialize(first_views).withColumn("reached", col("entered"))
    checked_out = materialize(build_next_stage(entered, CHECKOUT))
    stages = {
        "n_entered": entered,
        "n_checked_out": checked_out,
        "n_upgraded": build_next_stage(checked_out, UPGRADED),
    }
    cohort_week = week_start("entered").alias("week_start")
    weekly_counts = merge_counts(
        [
            users.select(cohort_week, lit(1).alias(name))
            for name, users in stages.items()
        ],
        ["week_start"],
        stages,
    )
    return weekly_counts.withColumn("conversion", col("n_upgraded") / col("n_entered"))


def listening_before_plan_changes(events: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Return each upgrade, downgrade and account closure with the user's previous play and recent play count.

    To avoid a range join with plays, each change adds markers to the user's timeline at both ends of its
    ``lookback`` window. The recent play count is the difference between the running counts at those markers.
    """
    valid_events = events.filter(all_not_null("user_id", "ts"))
    changes = materialize(
        valid_events.filter(on_page(UPGRADED, DOWNGRADED, CLOSE_ACCOUNT))
        .select("user_id", "ts", "page")
        .distinct()
    )
    window_markers = changes.select(
        "user_id",
        struct("ts", "page").alias("change"),
        explode(array(epoch_micros("ts") - lookback, epoch_micros("ts"))).alias(
            POSITION_COLUMN
        ),
    )
    plays = valid_events.filter(is_play()).select("user_id", "ts", *SONG_NAME)
    plays = skew_join(
        plays, changes.select("user_id").distinct(), ["user_id"], "left_semi"
    ).select(
        "user_id",
        epoch_micros("ts").alias(POSITION_COLUMN),
        nulls_last("ts", *SONG_NAME).alias("play"),
    )
    # collect_list is bounded: a group has at most two markers for each of the three pages.
    timeline = (
        union_by_name([plays, window_markers])
        .groupBy("user_id", POSITION_COLUMN)
        .agg(
            count("play").alias("n_plays"),
            F.min("play").alias("play"),
            collect_list("change").alias("changes"),
        )
    )
    running_stats = with_running_aggregates(
        timeline,
        ["user_id"],
        rows_like=valid_events,
        n_before=sum_before(col("n_plays")),
        last_play=last_before(col("play")),
    )
    last_play = max_by("last_play", POSITION_COLUMN)
    return (
        running_stats.select("*", inline("changes"))
        .groupBy("user_id", "ts", "page")
        .agg(
            last_play["ts"].alias("played_at"),
            *[last_play[name].alias(name) for name in SONG_NAME],
            (F.max("n_before") - F.min("n_before")).alias("n_recent_plays"),
        )
    )
