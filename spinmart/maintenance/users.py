"""The user dimension with one row per user, and each user's subscription plan history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from spinmart.functions.calendar import epoch_micros, from_epoch_micros, week_start
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import is_play
from spinmart.operators.basics import union_by_name
from spinmart.operators.joins import skew_join
from spinmart.operators.ranking import first_row_per_group
from spinmart.operators.timeline import (
    POSITION_COLUMN,
    first_after,
    last_before,
    with_running_aggregates,
    sum_before,
)
from spinmart.schemas import USERS
from spinmart.scratch import checkpoint, materialize
from spinmart.sources.warehouse import Warehouse

# User attributes in tie-breaker order. The row with the greatest value wins.
ATTRIBUTES_BY_PRECEDENCE = ["level", "last_name", "first_name", "gender"]


def merge_users(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per user: the attributes from their latest play, or else their most frequent existing row.

    ``origin`` is 'inserted' for users only in ``events``, 'kept' for those only in ``existing``, otherwise 'updated'.
    """
    attributes = struct(*ATTRIBUTES_BY_PRECEDENCE)
    plays = events.filter(is_play() & all_not_null("user_id", "ts"))
    incoming_versions = plays.groupBy(*USERS.columns).agg(F.max("ts").alias("weight"))
    existing_versions = existing.groupBy(*USERS.columns).agg(count("*").alias("weight"))
    sort_order = [desc(name) for name in ("weight", *ATTRIBUTES_BY_PRECEDENCE)]
    new = first_row_per_group(incoming_versions, ["user_id"], sort_order).select(
        "user_id", attributes.alias("new")
    )
    old = first_row_per_group(existing_versions, ["user_id"], sort_order).select(
        "user_id", attributes.alias("old")
    )

    origin = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("updated")
    )
    merged = new.join(old, "user_id", "full").select(
        "user_id", coalesce("new", "old").alias("user"), origin.alias("origin")
    )
    return merged.select("user_id", "user.*", "origin").select(*USERS.columns, "origin")


def upsert_users(
    warehouse: Warehouse, events: DataFrame, table_name: str = "current_users"
) -> None:
    """Upsert users from staged plays, seeding the table from the ``users`` dimension if it does not exist."""
    existing = warehouse.read(
        table_name if warehouse.exists(table_name) else USERS.name
    )
    warehouse.replace(table_name, merge_users(existing, events))


def _find_candidate_period_starts(observations: DataFrame) -> DataFrame:
    """Return observations that may start a period, keeping only the first of any week a user spent on one plan."""
    user_week = ["user_id", "week"]
    observations = observations.withColumn("week", week_start("ts"))
    first_observations = materialize(
        observations.groupBy(*user_week, "level").agg(F.min("ts").alias("ts"))
    )
    multi_plan_weeks = (
        first_observations.groupBy(*user_week).count().filter(col("count") > 1)
    )
    return first_observations.unionByName(
        skew_join(observations, multi_plan_weeks, user_week, "left_semi")
    )


def build_level_history(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and contiguous period on the same plan.

    Each period is valid until the next one starts. If observations share a timestamp, the greatest level wins.
    """
    sources = [facts.withColumnRenamed("start_time", "ts"), events]
    combined = union_by_name(
        df.select("user_id", "ts", "level") for df in sources
    ).filter(all_not_null("user_id", "ts", "level"))
    by_timestamp = _find_candidate_period_starts(combined).groupBy(
        "user_id", epoch_micros("ts").alias(POSITION_COLUMN)
    )
    observations = checkpoint(by_timestamp.agg(F.max("level").alias("level")))
    with_previous = with_running_aggregates(
        observations, ["user_id"], previous=last_before(col("level"))
    )
    changes = checkpoint(
        with_previous.filter(~col("level").eqNullSafe(col("previous"))).drop("previous")
    )
    periods = with_running_aggregates(
        changes,
        ["user_id"],
        n_earlier=sum_before(lit(1)),
        until=first_after(col(POSITION_COLUMN)),
    )
    return periods.select(
        "user_id",
        (col("n_earlier") + 1).cast("int").alias("version"),
        "level",
        from_epoch_micros(POSITION_COLUMN).alias("valid_from"),
        from_epoch_micros("until").alias("valid_to"),
        col("until").isNull().alias("is_current"),
    )


def with_plan_period(facts: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each fact to its user's plan history, adding ``version``, ``period_level`` and ``valid_from``.

    Joining on user id alone would fan each fact out to all of that user's periods. Instead, each
    period is forward-filled from its start along the user's timeline.
    """
    keyed_facts = facts.withColumn(POSITION_COLUMN, epoch_micros("start_time"))
    period = struct("version", col("level").alias("period_level"), "valid_from").alias(
        "period"
    )
    timeline = union_by_name(
        [
            keyed_facts.select("user_id", POSITION_COLUMN),
            history.select(
                "user_id", epoch_micros("valid_from").alias(POSITION_COLUMN), period
            ),
        ]
    )
    by_timestamp = timeline.groupBy("user_id", POSITION_COLUMN).agg(
        F.max("period").alias("begun")
    )
    forward_filled = with_running_aggregates(
        by_timestamp, ["user_id"], rows_like=timeline, running=last_before(col("begun"))
    )
    active_periods = forward_filled.select(
        "user_id", POSITION_COLUMN, coalesce("begun", "running").alias("period")
    )
    return skew_join(
        keyed_facts, active_periods, ["user_id", POSITION_COLUMN], "left"
    ).select(*facts.columns, "period.*")
