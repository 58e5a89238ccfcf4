"""Streaming sessionization: group each user's requests into visits, split by idle gaps of over 30 minutes.

Spark's session windows require a watermark, which drops late requests. Here a late request can extend or
merge visits at any time. ``visits`` is partitioned by a hash of the user id and by each visit's start and end
week, so a batch reads and rewrites only the partitions that its requests can affect, however late they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from spinmart.functions.calendar import (
    MINUTE,
    duration,
    epoch_micros,
    bucket_index,
    week_start,
)
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import is_play
from spinmart.scratch import checkpoint
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming.history import user_bucket
from spinmart.streaming.runner import each_batch

VISITS = "visits"
VISIT_COLUMNS = ["user_id", "started", "ended", "n_requests", "n_plays"]

_MAX_IDLE_GAP = 30 * MINUTE
_PARTITION_COLUMNS = ["start_week", "end_week", "bucket"]


def _aggregate_spans(spans: DataFrame, group: str) -> DataFrame:
    aggregated = spans.groupBy("user_id", group).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_plays").alias("n_plays"),
    )
    return aggregated.drop(group)


def _pieces(requests: DataFrame) -> DataFrame:
    """Pre-aggregate requests into one span per user and 30-minute tumbling window.

    Requests in the same window always belong to the same visit. This yields at most 48 spans per user per day.
    """
    spans = requests.select(
        "user_id", "ts", "ts", lit(1), col("is_play").cast("int")
    ).toDF(*VISIT_COLUMNS)
    return _aggregate_spans(
        spans.withColumn("slot", bucket_index(epoch_micros("started"), _MAX_IDLE_GAP)),
        "slot",
    )


def _merge_spans_into_visits(spans: DataFrame) -> DataFrame:
    """Merge each user's new spans and existing visits that are at most ``_MAX_IDLE_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    max_prior_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", col("started") - max_prior_end > duration(_MAX_IDLE_GAP)
    )
    return _aggregate_spans(
        flagged.withColumn("visit_no", count_if("opens").over(user_window)), "visit_no"
    )


def _build_partition_filter(spans: DataFrame) -> Column:
    """Build a predicate for the partitions whose visits could merge with ``spans``.

    Collects at most one row per calendar week to the driver.
    """
    max_gap = duration(_MAX_IDLE_GAP)
    week = explode(
        array(week_start(col("started") - max_gap), week_start(col("ended") + max_gap))
    )
    by_week = spans.select("bucket", week.alias("week")).groupBy(
        col("week").cast("string")
    )
    predicates = [
        f"(start_week <= DATE '{week}' AND end_week >= DATE '{week}' AND bucket IN ({', '.join(map(str, buckets))}))"
        for week, buckets in by_week.agg(collect_set("bucket")).collect()
    ]
    return expr(" OR ".join(predicates) or "false")


def track_visits(
    events: DataFrame, warehouse: Warehouse, n_buckets: int = 8
) -> DataStreamWriter:
    """Maintain one row per visit in ``visits``, with users hash-partitioned into ``n_buckets``."""

    def with_partition_columns(spans: DataFrame, bucket: Column) -> DataFrame:
        return spans.withColumns(
            dict(
                zip(
                    _PARTITION_COLUMNS,
                    [week_start("started"), week_start("ended"), bucket],
                )
            )
        )

    requests = events.filter(all_not_null("user_id", "ts")).select(
        "user_id", "ts", coalesce(is_play(), lit(False)).alias("is_play")
    )
    warehouse.ensure(
        VISITS,
        with_partition_columns(_pieces(requests), lit(0)).schema,
        _PARTITION_COLUMNS,
    )
    bucket = user_bucket(warehouse, VISITS, n_buckets)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        new_spans = checkpoint(with_partition_columns(_pieces(batch), bucket))
        pruned_visits = warehouse.read(VISITS).filter(
            _build_partition_filter(new_spans)
        )
        candidates = checkpoint(
            pruned_visits.join(new_spans.select("user_id").distinct(), "user_id")
        )
        merged = checkpoint(
            with_partition_columns(
                _merge_spans_into_visits(candidates.unionByName(new_spans)), bucket
            )
        )

        def replace_visits(existing: DataFrame) -> DataFrame:
            return existing.join(
                candidates, ["user_id", "started"], "left_anti"
            ).unionByName(merged)

        warehouse.rewrite(
            VISITS, candidates.unionByName(merged), replace_visits, label=batch_id
        )

    return each_batch(requests, write_batch)
