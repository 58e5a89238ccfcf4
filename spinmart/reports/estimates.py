"""Approximate aggregations using mergeable sketches, where exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
)

from spinmart.functions.calendar import day_of, month_start, week_start
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SESSION
from spinmart.plans.star import filter_matchable_plays

# 2**13 HyperLogLog registers take 8 KB at most and have a standard error of about 1.2%.
_HLL_BITS = 13

# Frequent-item sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def daily_artist_summaries(facts: DataFrame) -> DataFrame:
    """Build mergeable summaries per artist and day: a play count and a HyperLogLog sketch of listeners."""
    return facts.groupBy("artist_id", day_of("start_time").alias("play_day")).agg(
        count("*").alias("n_plays"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("listener_sketch"),
    )


def estimate_artist_listeners(summaries: DataFrame) -> DataFrame:
    """Return plays and estimated listeners per artist and month; a null month marks the all-time total."""
    periods = explode(array(month_start("play_day"), lit(None)))
    return (
        summaries.withColumn("play_month", periods)
        .groupBy("artist_id", "play_month")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            hll_sketch_estimate(hll_union_agg("listener_sketch")).alias("listeners"),
        )
    )


def estimate_session_length_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate session length percentiles in whole seconds, grouped by session start week."""
    sessions = (
        events.filter(all_not_null(*SESSION, "ts"))
        .groupBy(*SESSION)
        .agg(
            week_start(F.min("ts")).alias("week_start"),
            (F.max("ts") - F.min("ts")).cast("long").alias("seconds"),
        )
    )
    quantiles = percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], int(1 / rank_error)
    )
    weekly_stats = sessions.groupBy("week_start").agg(
        count("*").alias("n_sessions"), quantiles.alias("quantiles")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "pct", "length_seconds"
    )
    return weekly_stats.select("*", by_percentile).select(
        "week_start", "pct", "n_sessions", "length_seconds"
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all songs with at least ``min_share`` of plays in one pass, excluding any below half that threshold.

    Only Misra-Gries sketches are shuffled. The count error is less than ``min_share / 4``
    of total plays, regardless of row order.
    """
    max_tracked = int(8 / min_share)
    top_k = int(2 / min_share)
    song_key = concat_ws(
        ":", length("artist_name").cast("string"), concat("artist_name", "song")
    )
    sketches = (
        filter_matchable_plays(events)
        .select(
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            song_key.alias("name"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_plays"),
            expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would have to merge zero sketches, which Spark cannot do.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("n_plays").alias("total_plays"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_songs = merged.select(
        "total_plays", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    parts = split("item", ":", 2)
    artist_length = parts[0].cast("int")
    artist_and_title = parts[1]
    return top_songs.filter(
        col("count") >= 0.75 * min_share * col("total_plays")
    ).select(
        left(artist_and_title, artist_length).alias("artist_name"),
        substr(artist_and_title, artist_length + 1).alias("song"),
        col("count").alias("estimated_plays"),
        "total_plays",
    )
