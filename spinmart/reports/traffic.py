"""Traffic reports: concurrent plays, shared accounts and error spikes.

Overlaps are computed with a sweep line over play start and end times, which avoids a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from spinmart.functions.calendar import (
    HOUR,
    SECOND,
    epoch_micros,
    from_epoch_micros,
    hour_start,
    bucket_index,
)
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import is_error, is_play
from spinmart.operators.timeline import (
    POSITION_COLUMN,
    max_before,
    with_running_aggregates,
    sum_before,
)
from spinmart.scratch import checkpoint

# A play of this many seconds ends after any valid timestamp, so capping lengths here does not change results.
_UNBOUNDED_SECONDS = 10**12


def _build_play_intervals(events: DataFrame, *columns: str) -> DataFrame:
    """Return plays as half-open intervals ``[at, until)``, in epoch microseconds."""
    plays = events.filter(
        is_play() & all_not_null("ts", *columns) & (col("length") > 0)
    )
    starts = plays.select(
        *columns, epoch_micros("ts").alias(POSITION_COLUMN), col("length").cast("long")
    )
    return starts.withColumn(
        "until",
        col(POSITION_COLUMN) + least("length", lit(_UNBOUNDED_SECONDS)) * SECOND,
    )


def _sweep_event(
    position: Column, change: Column | int = 0, started: Column | int = 0
) -> Column:
    """Build a sweep-line event with concurrency delta ``change`` and ``started`` new plays."""
    return struct(
        position.alias(POSITION_COLUMN),
        lit(change).cast("long").alias("change"),
        lit(started).cast("long").alias("n_started"),
    )


def _concurrency_at_starts(
    intervals: DataFrame, keys: list[str], sweep_events: list[Column]
) -> DataFrame:
    """Compute concurrency (``load``) per key at each play start time, from each row's ``sweep_events``."""
    deltas = (
        intervals.select(*keys, inline(array(*sweep_events)))
        .groupBy(*keys, POSITION_COLUMN)
        .agg(F.sum("change").alias("change"), F.sum("n_started").alias("n_started"))
    )
    running_totals = with_running_aggregates(
        deltas, keys, rows_like=intervals, earlier=sum_before(col("change"))
    )
    return running_totals.filter(col("n_started") > 0).withColumn(
        "load", col("earlier") + col("change")
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """For each hour with play starts, return the peak concurrency at those starts and when it first occurred."""
    sweep_events = [
        _sweep_event(col(POSITION_COLUMN), change=1, started=1),
        _sweep_event(col("until"), change=-1),
    ]
    concurrency = _concurrency_at_starts(
        _build_play_intervals(events), [], sweep_events
    )
    hourly_peaks = concurrency.groupBy(
        bucket_index(POSITION_COLUMN, HOUR).alias("hour")
    ).agg(
        F.sum("n_started").alias("n_started"),
        F.max("load").alias("peak_plays"),
        from_epoch_micros(
            F.min(struct(-col("load"), POSITION_COLUMN))[POSITION_COLUMN]
        ).alias("peak_at"),
    )
    return hourly_peaks.select(
        from_epoch_micros(col("hour") * HOUR).alias("hour_start"),
        "n_started",
        "peak_plays",
        "peak_at",
    )


def overlapping_plays(events: DataFrame) -> DataFrame:
    """Find users who start a play while they have another one running in a different location.

    Each interval is trimmed to exclude overlap with the user's earlier plays in the same location, so the
    concurrency of the trimmed intervals equals the number of active locations.
    """
    location_keys = ["user_id", "location"]
    plays = _build_play_intervals(events, *location_keys)
    starts = plays.groupBy(*location_keys, POSITION_COLUMN).agg(
        F.max("until").alias("until"), count_distinct("length").alias("plays")
    )
    intervals = checkpoint(
        with_running_aggregates(
            starts, location_keys, rows_like=plays, covered=max_before(col("until"))
        )
    )
    sweep_events = [
        _sweep_event(col(POSITION_COLUMN), started=col("plays")),
        _sweep_event(greatest(POSITION_COLUMN, "covered"), change=1),
        _sweep_event(greatest("until", "covered"), change=-1),
    ]
    overlaps = (
        _concurrency_at_starts(intervals, ["user_id"], sweep_events)
        .filter(col("load") > 1)
        .groupBy("user_id")
        .agg(
            F.sum("n_started").alias("n_clashing"),
            from_epoch_micros(F.min(POSITION_COLUMN)).alias("first_clash"),
        )
    )
    totals = intervals.groupBy("user_id").agg(
        F.sum("plays").alias("n_plays"), count_distinct("location").alias("n_locations")
    )
    return totals.join(overlaps, "user_id")


def error_spike_hours(
    events: DataFrame, baseline_hours: int = 168, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Compare each hour's error rate with a rolling baseline over the preceding ``baseline_hours``.

    An hour is a spike if its rate exceeds ``factor`` times the baseline and it has at least ``min_errors`` errors.
    """
    hourly_counts = (
        events.filter(all_not_null("ts", "status"))
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if(is_error()).alias("n_errors"),
            count_distinct(when(is_error(), col("user_id"))).alias("n_users_hit"),
        )
    )
    # An unpartitioned window is acceptable here because the input has only one row per hour.
    baseline_window = Window.orderBy(
        bucket_index(epoch_micros("hour_start"), HOUR)
    ).rangeBetween(-baseline_hours, -1)
    baseline_errors, baseline_requests = (
        F.sum(name).over(baseline_window) for name in ("n_errors", "n_requests")
    )
    errors, requests = (
        col(name).cast("decimal(38,0)") for name in ("n_errors", "n_requests")
    )
    exceeds_threshold = errors * baseline_requests > factor * requests * baseline_errors
    return hourly_counts.withColumns(
        {
            "error_rate": col("n_errors") / col("n_requests"),
            "baseline_rate": baseline_errors / baseline_requests,
            "is_spike": coalesce(
                exceeds_threshold & (col("n_errors") >= min_errors), lit(False)
            ),
        }
    )
