"""Impute missing release years from the years of the same artist's other songs.

This is a random-effects model: each artist's mean year is shrunk towards the overall mean, with less shrinkage
when the artist has more songs or the between-artist variance is higher. An artist id with no dated songs
falls back to the artist name, and then to the overall mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    nullif,
    try_divide,
    var_pop,
    when,
)

from spinmart.functions.nulls import all_not_null
from spinmart.operators.joins import skew_join
from spinmart.scratch import materialize

# Lookup keys for a song's year, most specific first.
_FEATURE_COLUMNS = ("artist_id", "artist_name")
_OVERALL = "overall"


def extract_catalogue_songs(catalogue: DataFrame) -> DataFrame:
    """Return one row per song id with its artist and ``known_year``, which is null for placeholder years."""
    return (
        catalogue.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(
            F.max(when(col("year") > 0, col("year"))).alias("known_year"),
            *[
                F.min(nullif(feature, lit(""))).alias(feature)
                for feature in _FEATURE_COLUMNS
            ],
        )
    )


def fit_year_model(songs: DataFrame) -> DataFrame:
    """Fit the model and return the expected ``year`` for each feature (``clue``) and ``value``."""
    dated_songs = songs.filter(all_not_null("known_year")).withColumn(_OVERALL, lit(""))
    group_stats = materialize(
        dated_songs.unpivot(
            "known_year", [*_FEATURE_COLUMNS, _OVERALL], "clue", "value"
        )
        .filter(all_not_null("value"))
        .groupBy("clue", "value")
        .agg(
            count("*").alias("n"),
            avg("known_year").alias("mean"),
            var_pop("known_year").alias("variance"),
        )
    )
    is_artist_id = col("clue") == "artist_id"
    is_overall = col("clue") == _OVERALL
    n = col("n")
    overall_mean, total_variance, within_variance = (
        group_stats.agg(
            F.max(when(is_overall, col("mean"))),
            F.max(when(is_overall, col("variance"))),
            try_divide(
                F.sum(when(is_artist_id, n * col("variance"))),
                F.sum(when(is_artist_id, n - 1)),
            ),
        )
        .fillna(0)
        .first()
    )
    prior_strength = within_variance / max(total_variance - within_variance, 1e-6)
    shrinkage = prior_strength / (n + prior_strength)
    return group_stats.select(
        "clue",
        "value",
        (col("mean") + shrinkage * (overall_mean - col("mean"))).alias("year"),
    )


def predict_years(songs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_year``, which is null only if the training data had no dated songs."""
    overall_mean = model.filter(col("clue") == _OVERALL).agg(F.max("year")).first()[0]
    predictions = songs
    for feature in _FEATURE_COLUMNS:
        years = model.filter(col("clue") == feature).select(
            col("value").alias(feature), col("year").alias(f"by_{feature}")
        )
        predictions = skew_join(predictions, years, [feature], "left", left_like=songs)
    predicted_year = coalesce(
        *[f"by_{feature}" for feature in _FEATURE_COLUMNS], lit(overall_mean)
    )
    return predictions.select(*songs.columns, predicted_year.alias("predicted_year"))
