"""Forecast of next week's hourly plays from weekly seasonality and trend.

Spark aggregates the log to hourly counts. The model is fitted on only those, 168 per week with a play, so its input
size is bounded by the date range. All such weeks are used, but old and incomplete ones are down-weighted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_add

from spinmart.functions.calendar import (
    HOUR,
    epoch_micros,
    timestamp_ntz_literal,
    bucket_index,
)
from spinmart.functions.requests import is_play
from spinmart.scratch import checkpoint

HOURS_PER_WEEK = 7 * 24

# Age, relative to the latest week, at which a week's weight decays to one quarter.
_DECAY_WEEKS = 26


def forecast_week(history: np.ndarray, weeks: np.ndarray | None = None) -> np.ndarray:
    """Forecast week 0's 168 hourly counts from one ``history`` row per entry in ``weeks`` (default: -n to -1)."""
    if not history.any():
        return np.zeros(HOURS_PER_WEEK)
    weeks = np.arange(-len(history), 0) if weeks is None else weeks
    # Down-weight weeks with gaps in the log and clip one-off spikes, since neither reflects normal demand.
    coverage = (
        np.count_nonzero(history, axis=1) / np.count_nonzero(history, axis=1).max()
    )
    weights = coverage**12 / (1 + (weeks.max() - weeks) / _DECAY_WEEKS) ** 2
    weights /= weights.sum()
    n_effective = 1 / (weights @ weights)
    median = np.quantile(history, 0.5, axis=0, weights=weights, method="inverted_cdf")
    clipped = np.minimum(history, 3 * median + median.mean() + 3)

    # Hourly means are noisy. The pooled estimate (weekday total times hour-of-day share) is smooth but may be
    # biased. Shrink towards it by the fraction of their mean squared difference that noise explains.
    hourly_mean = np.maximum(median + weights @ (clipped - median), 0)
    by_day = hourly_mean.reshape(7, 24)
    pooled = (
        np.outer(by_day.sum(axis=1), by_day.sum(axis=0)).ravel() / hourly_mean.sum()
    )
    noise_variance = (
        (weights @ (clipped - hourly_mean) ** 2).mean() / (n_effective - 1)
        if n_effective > 1.5
        else hourly_mean.mean()
    )
    mean_squared_diff = np.mean((hourly_mean - pooled) ** 2)
    shrinkage = (
        min(noise_variance / mean_squared_diff, 1.0) if mean_squared_diff else 0.0
    )
    seasonal_profile = shrinkage * pooled + (1 - shrinkage) * hourly_mean

    centred_weeks = weeks - weights @ weeks
    relative_deviation = clipped.sum(axis=1) / hourly_mean.sum() - 1
    growth_rate = (
        weights @ (centred_weeks * relative_deviation) / (weights @ centred_weeks**2)
        if n_effective > 2.5
        else 0.0
    )
    # Do not extrapolate the trend further than the span over which it was observed.
    horizon = min(-(weights @ weeks), 4 * np.sqrt(weights @ centred_weeks**2))
    return seasonal_profile * max(1 + growth_rate * horizon, 0.0)


def forecast_hourly_plays(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual, previous-week and forecast plays for the 168 hours from ``cutoff``, fitted on all earlier data."""
    plays = events.filter(
        is_play() & (col("ts") < timestamp_ntz_literal(cutoff + timedelta(weeks=1)))
    )
    hours_after_cutoff = bucket_index(
        epoch_micros("ts") - epoch_micros(timestamp_ntz_literal(cutoff)), HOUR
    )
    hourly = checkpoint(plays.groupBy(hours_after_cutoff.alias("hour")).count())

    hours, counts = (
        column.to_numpy() for column in hourly.filter(col("hour") < 0).toArrow().columns
    )
    weeks, week_indices = np.unique(hours // HOURS_PER_WEEK, return_inverse=True)
    history = np.zeros((len(weeks), HOURS_PER_WEEK))
    history[week_indices, hours % HOURS_PER_WEEK] = counts
    forecast = lit(forecast_week(history, weeks).tolist())

    hour_spine = events.sparkSession.range(0, HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour"
    )
    actual = hourly.toDF("hour", "actual_plays")
    last_week = hourly.select(col("hour") + HOURS_PER_WEEK, "count").toDF(
        "hour", "last_week_plays"
    )
    return (
        hour_spine.join(actual, "hour", "left")
        .join(last_week, "hour", "left")
        .fillna(0)
        .select(
            timestamp_add("HOUR", "hour", timestamp_ntz_literal(cutoff)).alias(
                "hour_start"
            ),
            "actual_plays",
            "last_week_plays",
            forecast[col("hour")].alias("forecast_plays"),
        )
    )
