"""Streaming aggregations for users, hourly totals and trending songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from spinmart.functions.calendar import (
    DAY,
    HOUR,
    day_of,
    epoch_micros,
    from_epoch_micros,
    hour_start,
    bucket_index,
)
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME, is_play
from spinmart.maintenance.users import ATTRIBUTES_BY_PRECEDENCE
from spinmart.operators.basics import build_date_filter
from spinmart.operators.ranking import top_rows
from spinmart.plans.star import filter_matchable_plays
from spinmart.schemas import USERS
from spinmart.scratch import checkpoint
from spinmart.session import get_shuffle_partitions, temporary_settings
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming.history import get_offset_days, write_batch_history, user_bucket
from spinmart.streaming.runner import each_batch

LIVE_USERS = "live_users"
HOURLY_PLAYS = "hourly_plays"
HOURLY_USER_PLAYS = "hourly_user_plays"
TRENDING_SONGS = "trending_songs"
SONG_COUNTS = "six_hourly_song_plays"

_TRENDING_WINDOW_SLIDE = 6 * HOUR

# Each task holds its plays or counts in memory, and each count is replicated once per window.
_PLAYS_PER_TASK = 1_000_000
_TASK_COUNTS = 100_000


def upsert_users(
    events: DataFrame, warehouse: Warehouse, n_buckets: int = 32
) -> DataStreamWriter:
    """Upsert one row per user into ``live_users``, with the attributes of their latest request by event time.

    The running aggregates are held in operator state, so replaying a batch is idempotent. The table is
    hash-partitioned by user id into ``n_buckets``, and a batch rewrites only the buckets containing its users.
    """
    user_aggregates = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            F.max(struct("ts", *ATTRIBUTES_BY_PRECEDENCE)).alias("latest"),
            F.min("ts").alias("first_seen"),
            count("*").alias("n_events"),
        )
    )
    attributes = [f"latest.{name}" for name in USERS.columns if name != "user_id"]
    users = user_aggregates.select(
        "user_id",
        *attributes,
        "first_seen",
        col("latest.ts").alias("last_seen"),
        "n_events",
    )
    warehouse.ensure(LIVE_USERS, users.withColumn("bucket", lit(0)).schema, ["bucket"])
    bucket = user_bucket(warehouse, LIVE_USERS, n_buckets)

    def write_batch(updates: DataFrame, _: str) -> None:
        updates = checkpoint(updates.withColumn("bucket", bucket))

        def merge_updates(existing: DataFrame) -> DataFrame:
            return updates.unionByName(existing.join(updates, "user_id", "left_anti"))

        warehouse.rewrite(LIVE_USERS, updates, merge_updates)

    return each_batch(users, write_batch, "update")


def hourly_plays(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain play counts, exact distinct listeners and listening time per hour and plan in ``hourly_plays``.

    Distinct counts are not additive, so each batch appends its per-user totals to ``hourly_user_plays``,
    and the affected ``day`` partitions are recomputed from that table.
    """

    def aggregate_hourly(user_totals: DataFrame) -> DataFrame:
        return user_totals.groupBy("hour_start", "level", "day").agg(
            F.sum("plays").alias("n_plays"),
            count_distinct("user_id").alias("n_users"),
            F.sum("seconds").alias("total_seconds"),
        )

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        user_totals = batch.groupBy("hour_start", "level", "user_id", "day").agg(
            F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds")
        )
        appended = write_batch_history(
            warehouse, HOURLY_USER_PLAYS, user_totals, batch_id
        )
        affected_history = warehouse.read(HOURLY_USER_PLAYS).filter(
            build_date_filter(appended, "day")
        )
        warehouse.write_partitions(
            HOURLY_PLAYS, aggregate_hourly(affected_history), ["day"], overwrite=True
        )

    plays = events.filter(is_play() & all_not_null("ts")).select(
        hour_start("ts").alias("hour_start"),
        day_of("ts").alias("day"),
        "level",
        "user_id",
        lit(1).alias("plays"),
        greatest(col("length").cast("long"), lit(0)).alias("seconds"),
    )
    warehouse.ensure(HOURLY_PLAYS, aggregate_hourly(plays).schema, ["day"])
    return each_batch(plays, write_batch)


def trending_songs(
    events: DataFrame, warehouse: Warehouse, places: int = 10
) -> DataStreamWriter:
    """Maintain the most played songs per 24-hour window, sliding every six hours, in ``trending_songs``.

    Each batch appends its counts per slide interval to ``six_hourly_song_plays``. The output is partitioned by
    window start ``day``, and only days with a window that overlaps the batch are re-ranked.
    A stream's shuffle partition count is fixed at startup, so both steps increase parallelism for large batches.
    """

    def explode_windows(counts: DataFrame) -> DataFrame:
        first_step = explode(
            sequence(col("step") - (DAY // _TRENDING_WINDOW_SLIDE - 1), "step")
        )
        start = from_epoch_micros(col("step") * _TRENDING_WINDOW_SLIDE)
        return counts.withColumn("step", first_step).withColumns(
            {"window_start": start, "day": day_of(start)}
        )

    def rank_songs(windowed: DataFrame) -> DataFrame:
        totals = windowed.groupBy("window_start", "day", *SONG_NAME).agg(
            F.sum("count").alias("n_plays")
        )
        ranked = top_rows(
            totals, ["window_start"], [desc("n_plays"), *SONG_NAME], places, "song_rank"
        )
        return ranked.select("window_start", "song_rank", *SONG_NAME, "n_plays", "day")

    def count_plays(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).count()

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        spark = batch.sparkSession
        min_partitions = get_shuffle_partitions(spark)
        n_partitions = max(min_partitions, batch.count() // _PLAYS_PER_TASK)
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            appended = write_batch_history(
                warehouse, SONG_COUNTS, count_plays(batch), batch_id
            )
        counts = warehouse.read(SONG_COUNTS).filter(
            build_date_filter(get_offset_days(appended, [-1, 0, 1]), "day")
        )
        # Repartition by song so that window totals are aggregated locally and only the top rows are shuffled again.
        counts = counts.repartition(
            max(min_partitions, counts.count() // _TASK_COUNTS), *SONG_NAME
        )
        # Safe to broadcast: there is at most one row per calendar day.
        affected = explode_windows(counts).join(
            broadcast(get_offset_days(appended, [-1, 0])), "day", "left_semi"
        )
        warehouse.write_partitions(
            TRENDING_SONGS, rank_songs(affected), ["day"], overwrite=True
        )

    step = bucket_index(epoch_micros("ts"), _TRENDING_WINDOW_SLIDE).alias("step")
    plays = (
        filter_matchable_plays(events)
        .filter(all_not_null("ts"))
        .select(*SONG_NAME, step, day_of("ts").alias("day"))
    )
    warehouse.ensure(
        TRENDING_SONGS, rank_songs(explode_windows(count_plays(plays))).schema, ["day"]
    )
    return each_batch(plays, write_batch)
