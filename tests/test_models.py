"""Tests that compare models with simple baselines on held-out data and check for leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinmart.functions.calendar import timestamp_ntz_literal
from spinmart.models import queries, release_years, segments
from spinmart.models.forecast import forecast_hourly_plays, forecast_week
from spinmart.models.propensity import CHURN, UPGRADE, PropensityModel
from spinmart.models.recommendations import TasteModel
from spinmart.schemas import SONGPLAY, STAGING_EVENTS, STAGING_SONGS
from spinmart.sources.dataset import Dataset
from tests.support import make_table_df, run_sql, collect_sorted_rows


def songs_by_user(rows):
    songs = defaultdict(set)
    for user, song in collect_sorted_rows(rows):
        songs[user].add(song)
    return songs


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_recommendations_beat_popularity_baseline(spark, large_folder):
    train_songs, test_songs = (
        songs_by_user(
            run_sql(
                large_folder,
                f"SELECT user_id, song_id FROM past_songplay WHERE start_time {op} '2020-09-01'",
            )
        )
        for op in ("<", ">=")
    )
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: [song for song in ranked_songs[: len(songs) + 10] if song not in songs][
            :10
        ]
        for user, songs in train_songs.items()
    }
    recommended = songs_by_user(
        queries.recommend_songs(spark, large_folder).select("user_id", "song_id")
    )

    def count_hits(recommendations):
        return sum(
            not test_songs[user].isdisjoint(songs)
            for user, songs in recommendations.items()
        )

    assert recommended.keys() == train_songs.keys()
    assert all(
        len(songs - train_songs[user]) == len(songs) == 10
        for user, songs in recommended.items()
    )
    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommendations_match_brute_force_top_k(spark, awkward_folder, no_broadcast):
    model = TasteModel.fit(Dataset(spark, awkward_folder).facts)
    songs = model.songs.collect()
    played_songs = songs_by_user(model.heard)
    artist_rates = {
        (row.user_id, row.artist_id): row.rate for row in model.tastes.collect()
    }
    expected = []
    for user_id, _, default_rate in collect_sorted_rows(model.users):
        scores = {
            song.song_id: song.listeners
            * artist_rates.get((user_id, song.artist_id), default_rate)
            for song in songs
        }
        assert sum(scores.values()) == pytest.approx(1)
        top_songs = sorted(
            scores.keys() - played_songs[user_id],
            key=lambda song: (-scores[song], song),
        )[:10]
        expected += [
            (user_id, rank, song, scores[song])
            for rank, song in enumerate(top_songs, 1)
        ]
    assert collect_sorted_rows(model.recommend()) == expected


def test_user_who_played_every_song_gets_no_recommendations(spark):
    plays = [
        {"user_id": user, "song_id": song, "artist_id": "AR1"}
        for user, song in [(1, "a"), (1, "b"), (2, "a")]
    ]
    assert collect_sorted_rows(
        TasteModel.fit(make_table_df(spark, SONGPLAY, plays)).recommend().drop("score")
    ) == [(2, 1, "b")]


def test_churn_score_auc_and_calibration(spark, large_folder):
    users = queries.predict_churn(spark, large_folder)
    active_days = run_sql(
        large_folder,
        """SELECT user_id, count(DISTINCT ts::DATE) FROM staging_events
           WHERE user_id IS NOT NULL AND ts >= '2020-12-14' AND ts < '2021-01-11' GROUP BY user_id""",
    )
    assert collect_sorted_rows(
        users.select("user_id", "active_days")
    ) == collect_sorted_rows(active_days)
    users = users.toPandas()
    retained_users = run_sql(
        large_folder,
        "SELECT user_id FROM staging_events WHERE ts >= '2021-01-11' AND ts < '2021-01-25'",
    )
    churned = ~users.user_id.isin(retained_users["user_id"].to_pylist())
    assert (
        compute_roc_auc(users.churn_score, churned)
        > compute_roc_auc(-users.active_days, churned) - 0.02
    )
    assert users.churn_score.mean() == pytest.approx(churned.mean(), abs=0.06)


def test_upgrade_score_auc_and_calibration(spark, large_folder):
    users = queries.predict_upgrade(spark, large_folder)
    plan_views = run_sql(
        large_folder,
        """SELECT user_id, count(*) FILTER (page = 'Plans') FROM staging_events
           WHERE user_id IS NOT NULL AND ts >= '2020-11-30' AND ts < '2020-12-28' GROUP BY user_id
           HAVING last(level ORDER BY ts, level) FILTER (level IS NOT NULL) = 'free'""",
    )
    assert collect_sorted_rows(
        users.select("user_id", "plan_views")
    ) == collect_sorted_rows(plan_views)
    users = users.toPandas()
    upgrade_events = run_sql(
        large_folder,
        "SELECT user_id FROM staging_events WHERE page = 'Upgraded' AND ts >= '2020-12-28'",
    )
    upgraded = users.user_id.isin(upgrade_events["user_id"].to_pylist())
    assert (
        compute_roc_auc(users.upgrade_score, upgraded)
        > compute_roc_auc(users.plan_views, upgraded) - 0.02
    )
    assert users.upgrade_score.mean() == pytest.approx(upgraded.mean(), abs=0.05)


def test_rows_after_cutoff_do_not_leak_into_models(spark, small_folder, tmp_path):
    events = Dataset(spark, small_folder).events
    cutoff = queries.CHURN_CUTOFF
    pre_cutoff_events = events.where(col("ts") < timestamp_ntz_literal(cutoff))
    model = PropensityModel.fit(events, CHURN, cutoff)
    assert model.coefficients == pytest.approx(
        PropensityModel.fit(pre_cutoff_events, CHURN, cutoff).coefficients
    )
    model.save(spark, str(tmp_path / "model.json"))
    assert PropensityModel.load(spark, str(tmp_path / "model.json")) == model

    all_events_forecast, pre_cutoff_forecast = (
        collect_sorted_rows(forecast_hourly_plays(df, cutoff).drop("actual_plays"))
        for df in (events, pre_cutoff_events)
    )
    assert all_events_forecast == pre_cutoff_forecast


@pytest.mark.parametrize("outcome", [CHURN, UPGRADE])
def test_probability_defaults_to_half_without_training_labels(spark, outcome):
    events = make_table_df(
        spark,
        STAGING_EVENTS,
        [{"user_id": 1, "ts": datetime(2021, 1, 10), "level": "free"}, {}],
    )
    model = PropensityModel.fit(events, outcome, queries.CHURN_CUTOFF)
    assert collect_sorted_rows(
        model.predict(events, outcome, queries.CHURN_CUTOFF).select(
            "user_id", "probability"
        )
    ) == [(1, 0.5)]


def test_segments_have_lower_inertia_than_peak_daypart_baseline(spark, large_folder):
    users = queries.segment_listeners(spark, large_folder).toPandas()
    points = users[segments.SHARE_COLUMNS]

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(users.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == list(range(6))
    assert compute_inertia(users.segment) < compute_inertia(
        points.iloc[:, :4].idxmax(axis=1)
    )
    assert (nearest_centroid == users.segment).mean() > 0.98


def test_listeners_with_identical_features_share_segment(spark):
    saturday_night = datetime(2020, 3, 7, 2, 30)
    monday_noon = datetime(2020, 3, 9, 12)
    plays = [
        {"user_id": user, "start_time": start_time}
        for user in (1, 2)
        for start_time in (saturday_night, monday_noon)
    ]
    users = segments.compute_listening_time_shares(
        make_table_df(spark, SONGPLAY, plays)
    )
    segmented = segments.assign_segments(users, segments.fit_centroids(users))
    assert collect_sorted_rows(segmented) == [
        (user, 0.5, 0, 0.5, 0, 0.5, 0) for user in (1, 2)
    ]


def test_release_year_imputation_beats_mean_baseline(spark, small_folder):
    songs = queries.impute_song_year(spark, small_folder).toPandas()
    held_out = songs[songs.held_out]
    train_years = songs.known_year[~songs.held_out].dropna()
    assert songs.predicted_year.between(train_years.min(), train_years.max()).all()
    model_mae, baseline_mae = (
        (held_out.known_year - prediction).abs().mean()
        for prediction in (held_out.predicted_year, train_years.mean())
    )
    assert model_mae < 0.5 * baseline_mae


def test_release_year_falls_back_from_artist_id_to_name_to_global_estimate(spark):
    rows = [
        ("a", "AR1", "Aster", 1980),
        ("b", "AR2", "Béla", 2000),
        ("c", "AR1", None, 0),
        ("d", "AR3", "Béla", -1),
    ]
    rows += [("e", None, "", None)]
    catalogue = make_table_df(
        spark,
        STAGING_SONGS,
        [
            dict(zip(("song_id", "artist_id", "artist_name", "year"), row))
            for row in rows
        ],
    )
    songs = release_years.extract_catalogue_songs(catalogue)

    def fit_and_predict(train_df):
        return [
            row[-1]
            for row in collect_sorted_rows(
                release_years.predict_years(
                    songs, release_years.fit_year_model(train_df)
                )
            )
        ]

    assert fit_and_predict(songs) == [1980, 2000, 1980, 2000, 1990]
    assert fit_and_predict(songs.where("song_id > 'b'")) == [None] * 5


def test_forecast_beats_previous_week_baseline(spark, large_folder):
    forecast = (
        queries.forecast_hourly_plays(spark, large_folder)
        .toPandas()
        .set_index("hour_start")
        .sort_index()
    )
    play_times = run_sql(
        large_folder, "SELECT ts FROM staging_events WHERE page = 'NextSong'"
    )["ts"].to_pandas()
    hourly_counts = (
        play_times.dt.floor("h")
        .value_counts()
        .reindex(pd.date_range("2021-01-11", periods=336, freq="h"), fill_value=0)
    )
    assert list(forecast.index) == list(hourly_counts.index[168:])
    assert [*forecast.last_week_plays, *forecast.actual_plays] == list(hourly_counts)
    model_mae, baseline_mae = (
        (forecast.actual_plays - forecast[column]).abs().mean()
        for column in ("forecast_plays", "last_week_plays")
    )
    assert model_mae < 0.9 * baseline_mae


def test_forecast_captures_seasonality_and_trend_but_not_outliers():
    week = np.random.default_rng(0).integers(50, 150, 168).astype(float)
    assert (forecast_week(np.stack([0 * week, week, week, week])) == week).all()
    assert forecast_week(np.outer([10, 11, 12, 13], week)).sum() == pytest.approx(
        14 * week.sum()
    )
    history_with_outlier = np.tile(week, (8, 1))
    history_with_outlier[7, 30] = 1e6
    assert np.abs(forecast_week(history_with_outlier) - week).mean() < 2
    assert not forecast_week(np.zeros((3, 168))).any()


def test_forecast_uses_full_play_history(spark):
    cutoff = datetime(2021, 1, 18)
    hours = [cutoff - timedelta(weeks=40, hours=n + 1) for n in range(4 * 168)] + [
        datetime(1, 1, 1)
    ]
    events = make_table_df(
        spark, STAGING_EVENTS, [{"page": "NextSong", "ts": hour} for hour in hours]
    )
    assert forecast_hourly_plays(events, cutoff).agg(F.sum("forecast_plays")).first()[
        0
    ] == pytest.approx(168)
    history = np.full((60, 168), 100.0)
    history[:10] *= 2
    assert forecast_week(history).sum() != pytest.approx(
        forecast_week(history[10:]).sum(), rel=0.01
    )
