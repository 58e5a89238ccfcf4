"""Sketch-based estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spinmart.reports import estimates, queries
from tests.support import run_sql, collect_sorted_rows


def test_artist_listener_estimates_are_within_error_bound(spark, any_folder):
    exact = run_sql(
        any_folder,
        """SELECT artist_id, date_trunc('month', start_time)::DATE AS month, count(*), count(DISTINCT user_id)
           FROM past_songplay GROUP BY artist_id, ROLLUP (month)""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05))
        for row in collect_sorted_rows(exact)
    ]
    assert (
        collect_sorted_rows(queries.approx_artist_listeners(spark, any_folder))
        == expected
    )


def test_listener_sketch_has_bounded_size_and_counts_distinct_users(spark):
    facts = spark.range(900_000).selectExpr(
        "'AR1' AS artist_id",
        "id % 200000 AS user_id",
        "make_timestamp_ntz(2020, 1, 1 + id % 3, 0, 0, 0) AS start_time",
    )
    summaries = estimates.daily_artist_summaries(facts)
    assert summaries.agg(F.max(F.length("listener_sketch"))).first()[0] < 9000
    january_listeners, all_time_listeners = collect_sorted_rows(
        estimates.estimate_artist_listeners(summaries).select("listeners")
    )
    assert (
        january_listeners == all_time_listeners == pytest.approx((200_000,), rel=0.04)
    )


def test_session_length_quantiles_are_within_rank_error_bound(spark, any_folder):
    session_lengths = run_sql(
        any_folder,
        """SELECT week, list(seconds) FROM (
               SELECT date_trunc('week', min(ts))::DATE AS week,
                      (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS seconds
               FROM staging_events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
               GROUP BY user_id, session_id
           ) GROUP BY week""",
    )
    lengths_by_week = dict(collect_sorted_rows(session_lengths))
    actual = collect_sorted_rows(
        queries.approx_session_length_quantiles(spark, any_folder)
    )
    assert [row[:3] for row in actual] == [
        (week, pct, len(lengths_by_week[week]))
        for week in lengths_by_week
        for pct in (50, 90, 99)
    ]
    for week, pct, n_sessions, seconds in actual:
        assert seconds in lengths_by_week[week]
        assert (
            100 * sum(length < seconds for length in lengths_by_week[week])
            <= (pct + 0.5) * n_sessions
        )
        assert (
            100 * sum(length <= seconds for length in lengths_by_week[week])
            >= (pct - 0.5) * n_sessions
        )


def assert_heavy_hitter_songs(actual, exact_counts):
    total = sum(exact_counts.values())
    reported = {
        (artist, song): (estimate, total_plays)
        for artist, song, estimate, total_plays in collect_sorted_rows(actual)
    }
    assert {
        song_key for song_key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(reported)
    for song_key, values in reported.items():
        assert exact_counts[song_key] >= 0.001 * total
        assert values == (
            pytest.approx(exact_counts[song_key], abs=0.001 * total),
            total,
        )


def test_finds_heavy_hitter_songs(spark, any_folder):
    play_counts = run_sql(
        any_folder,
        "SELECT artist_name, song, count(*) FROM staging_events WHERE page = 'NextSong' GROUP BY ALL",
    )
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(play_counts) if None not in row
    }
    assert_heavy_hitter_songs(
        queries.approx_heavy_join_keys(spark, any_folder), exact_counts
    )


def test_finds_heavy_hitters_despite_long_tail_of_rare_songs(spark):
    song = (
        when(col("id") < 610, -1)
        .when(col("id") % 490 == 0, -2)
        .when(col("id") % 1100 == 1, -3)
        .otherwise(col("id"))
    )
    events = spark.range(0, 300_000, numPartitions=3).select(
        lit("NextSong").alias("page"),
        lit("1:é").alias("artist_name"),
        song.cast("string").alias("song"),
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(events.groupBy("artist_name", "song").count())
    }
    assert_heavy_hitter_songs(estimates.find_heavy_hitter_songs(events), exact_counts)
