"""Churn and upgrade propensity models based on logistic regression.

A model for a given cutoff is trained on earlier cutoffs whose label windows have closed by then. No data at or
after the cutoff is read, which prevents leakage.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from spinmart.functions.calendar import day_of, timestamp_ntz_literal
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import (
    CHECKOUT,
    CLOSE_ACCOUNT,
    PLANS,
    UPGRADED,
    on_page,
)
from spinmart.operators.basics import union_by_name
from spinmart.scratch import checkpoint
from spinmart.sources.filesystem import StoragePath

LOOKBACK = timedelta(days=28)


def _is_user_event_between(start: datetime, end: datetime) -> Column:
    return (
        all_not_null("user_id")
        & (col("ts") >= timestamp_ntz_literal(start))
        & (col("ts") < timestamp_ntz_literal(end))
    )


def build_behaviour_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one feature row per user who made a request in the four weeks before ``cutoff``."""
    days_ago = datediff(lit(cutoff.date()), day_of("ts"))
    active_days_mask = bit_or(call_function("shiftleft", lit(1), days_ago))
    latest_level = F.max(when(all_not_null("level"), struct("ts", "level")))["level"]
    return (
        events.filter(_is_user_event_between(cutoff - LOOKBACK, cutoff))
        .groupBy("user_id")
        .agg(
            bit_count(active_days_mask).alias("active_days"),
            F.min(days_ago).alias("days_away"),
            count("*").alias("n_requests"),
            count_if(on_page(PLANS)).alias("plan_views"),
            count_if(on_page(CHECKOUT)).alias("checkouts"),
            (count_if(on_page(CLOSE_ACCOUNT)) > 0).alias("has_closed"),
            latest_level.eqNullSafe("free").alias("is_free"),
        )
    )


@dataclass(frozen=True)
class PredictionTarget:
    """An outcome to predict within ``horizon`` for users whose features match the ``concerns`` filter.

    ``label`` is an SQL condition on ``n_later``, the count of the user's requests in that window matching ``evidence``.
    """

    horizon: timedelta
    features: tuple[str, ...]
    label: str
    concerns: str = "true"
    evidence: str = "true"


CHURN = PredictionTarget(
    horizon=timedelta(days=14),
    features=("active_days", "days_away", "n_requests", "has_closed", "is_free"),
    label="n_later = 0",
)

UPGRADE = PredictionTarget(
    horizon=timedelta(days=28),
    features=("plan_views", "checkouts", "active_days", "days_away", "n_requests"),
    label="n_later > 0",
    concerns="is_free",
    evidence=f"page = '{UPGRADED}'",
)


def _log_scale(feature: str) -> Column:
    """Apply ``log1p`` to a feature, since counts are long-tailed."""
    return log1p(col(feature).cast("double"))


def build_labelled_examples(
    events: DataFrame, target: PredictionTarget, cutoff: datetime
) -> DataFrame:
    """Return eligible users' features as of ``cutoff``, with ``label`` 1 if the outcome occurred within the horizon."""
    outcome_events = events.filter(
        _is_user_event_between(cutoff, cutoff + target.horizon)
    ).filter(target.evidence)
    outcome_counts = outcome_events.groupBy("user_id").agg(count("*").alias("n_later"))
    users = (
        build_behaviour_features(events, cutoff)
        .filter(target.concerns)
        .join(outcome_counts, "user_id", "left")
    )
    return (
        users.fillna({"n_later": 0})
        .withColumn("label", expr(target.label).cast("double"))
        .drop("n_later")
    )


@dataclass(frozen=True)
class PropensityModel:
    """A linear model of an outcome's log odds, with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        target: PredictionTarget,
        cutoff: datetime,
        history: timedelta = timedelta(days=28),
    ) -> PropensityModel:
        """Fit the model on consecutive label windows in the ``history`` before ``cutoff``."""
        training_cutoffs = [
            cutoff - target.horizon * lag
            for lag in range(1, max(history // target.horizon, 1) + 1)
        ]
        examples = union_by_name(
            build_labelled_examples(events, target, as_of) for as_of in training_cutoffs
        )
        examples = checkpoint(
            examples.select(
                "label",
                array_to_vector(array(*map(_log_scale, target.features))).alias(
                    "features"
                ),
            )
        )
        n_positive, n_negative = examples.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 0.5) / (n_negative + 0.5)), {})
        # The regularization acts as a fixed prior on the coefficients, so it weakens as the training set grows.
        lr_model = LogisticRegression(
            regParam=2 / (n_positive + n_negative), maxIter=50, tol=1e-5
        ).fit(examples)
        # The last digits depend on row order. Round them so that the same history gives the same model.
        coefficients = lr_model.coefficients.toArray().round(6).tolist()
        return cls(
            round(lr_model.intercept, 6), dict(zip(target.features, coefficients))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        StoragePath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropensityModel:
        return cls(**json.loads(StoragePath(spark, path).read_text()))

    def predict(
        self, events: DataFrame, target: PredictionTarget, cutoff: datetime
    ) -> DataFrame:
        """Return eligible users' features as of ``cutoff``, with the predicted ``probability`` of the outcome."""
        log_odds = sum(
            (
                weight * _log_scale(feature)
                for feature, weight in self.coefficients.items()
            ),
            lit(self.intercept),
        )
        return (
            build_behaviour_features(events, cutoff)
            .filter(target.concerns)
            .withColumn("probability", 1 / (1 + exp(-log_odds)))
        )
