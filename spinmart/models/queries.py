"""Queries that train and apply the models on a dataset directory.

Each cutoff leaves enough data after it to evaluate the predictions against actual outcomes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from spinmart.functions.calendar import timestamp_ntz_literal
from spinmart.functions.nulls import all_not_null
from spinmart.models import embeddings, forecast, release_years, segments
from spinmart.models.propensity import CHURN, UPGRADE, PredictionTarget, PropensityModel
from spinmart.models.recommendations import TasteModel
from spinmart.scratch import checkpoint, materialize, new_scratch_path
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse

RECOMMENDATION_CUTOFF = datetime(2020, 9, 1)
UPGRADE_CUTOFF = datetime(2020, 12, 28)
CHURN_CUTOFF = datetime(2021, 1, 11)
FORECAST_CUTOFF = datetime(2021, 1, 18)


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the taste model on play counts and store the top ten unplayed songs for each listener."""
    warehouse = Warehouse.scratch(spark)
    history = Dataset(spark, data_dir).facts.filter(
        col("start_time") < timestamp_ntz_literal(RECOMMENDATION_CUTOFF)
    )
    TasteModel.fit(history).save(warehouse, "taste_model")
    return warehouse.replace(
        "recommendations", TasteModel.load(warehouse, "taste_model").recommend()
    )


def _predict_propensities(
    spark: SparkSession, data_dir: str, target: PredictionTarget, cutoff: datetime
) -> DataFrame:
    events = Dataset(spark, data_dir).events
    model = PropensityModel.fit(events, target, cutoff)
    model.save(spark, f"{new_scratch_path(spark, 'propensity-model')}/model.json")
    return model.predict(events, target, cutoff)


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active users will be inactive for the next two weeks."""
    predictions = _predict_propensities(spark, data_dir, CHURN, CHURN_CUTOFF)
    return predictions.select(
        "user_id", "active_days", col("probability").alias("churn_score")
    )


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which free users will upgrade to the paid plan within four weeks."""
    predictions = _predict_propensities(spark, data_dir, UPGRADE, UPGRADE_CUTOFF)
    return predictions.select(
        "user_id", "plan_views", col("probability").alias("upgrade_score")
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by when they listen, and store the centroids."""
    users = checkpoint(
        segments.compute_listening_time_shares(Dataset(spark, data_dir).facts)
    )
    centroids = Warehouse.scratch(spark).replace(
        "segment_centres", segments.fit_centroids(users)
    )
    return segments.assign_segments(users, centroids)


def impute_song_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every song's release year. Dated songs whose id ends in 0 or 1 are held out for validation."""
    songs = materialize(
        release_years.extract_catalogue_songs(Dataset(spark, data_dir).catalogue)
    )
    songs = songs.withColumn(
        "held_out", all_not_null("known_year") & right("song_id", lit(1)).isin("0", "1")
    )
    fitted_model = release_years.fit_year_model(songs.filter(~col("held_out")))
    model = Warehouse.scratch(spark).replace("release_year_model", fitted_model)
    return release_years.predict_years(songs, model).select(
        "song_id", "known_year", "held_out", "predicted_year"
    )


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly plays and return the forecast alongside the actuals."""
    return forecast.forecast_hourly_plays(
        Dataset(spark, data_dir).events, FORECAST_CUTOFF
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each song from its neighbours in sessions, for similarity search."""
    return embeddings.fit_song_vectors(Dataset(spark, data_dir).facts)
