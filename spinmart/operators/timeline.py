"""Running aggregates over the preceding or following rows of each key, with skew handling.

``Window.partitionBy(key)`` sends all rows of a key to one task. To avoid that, hot keys are split into
slices by position. One window runs within each slice, and a second one, over a single summary row per
slice, carries the result across slices. With one input row per key and position, the first window is
bounded by the slice width and the second by the number of slices, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from spinmart.functions.calendar import HOUR, bucket_index
from spinmart.operators.basics import union_by_name
from spinmart.operators.hot_keys import HotKeys

POSITION_COLUMN = "at"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row.

    ``of_slice`` aggregates a whole slice. ``merge`` combines the result within the row's own slice
    with the one carried over from other slices, which may be null.
    """

    value: Column
    backwards: bool
    running: Callable[[Column, WindowSpec], Column]
    of_slice: Column
    merge: Callable[[Column, Column], Column]


def _running_total(value: Column, frame: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(frame), lit(0))


def _running_max(value: Column, frame: WindowSpec) -> Column:
    return F.max(value).over(frame)


def _running_last_non_null(value: Column, frame: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(frame)


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        True,
        _running_total,
        F.sum(value),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding rows."""
    return RunningAggregate(value, True, _running_max, F.max(value), greatest)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        value,
        True,
        _running_last_non_null,
        max_by(value, when(value.isNotNull(), col(POSITION_COLUMN))),
        coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(
        value,
        False,
        _running_last_non_null,
        min_by(value, when(value.isNotNull(), col(POSITION_COLUMN))),
        coalesce,
    )


def _build_window_spec(
    agg: RunningAggregate, partition_columns: Sequence[str], order_column: str
) -> WindowSpec:
    # Growing window frames take linear time and shrinking ones quadratic, so lookaheads sort descending.
    order = asc(order_column) if agg.backwards else desc(order_column)
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    width: int = HOUR,
    rows_like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named aggregate, partitioned by ``keys`` and ordered by the integer column ``at``.

    ``df`` must have at most one row per key and position, and neither may be null. The default slice
    ``width`` assumes epoch microseconds. ``rows_like`` is a cheaper DataFrame in which to detect hot
    keys, such as the one from which ``df`` was aggregated.
    """

    def apply_window(agg: RunningAggregate, partition_columns: Sequence[str]) -> Column:
        return agg.running(
            agg.value, _build_window_spec(agg, partition_columns, POSITION_COLUMN)
        )

    if not keys:
        is_hot = lit(True)
    elif hot_keys := HotKeys.find(df if rows_like is None else rows_like, keys):
        is_hot = hot_keys.is_hot()
    else:
        return df.withColumns(
            {name: apply_window(agg, keys) for name, agg in aggregates.items()}
        )

    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn(
        "_slice", when(is_hot, bucket_index(POSITION_COLUMN, width)).otherwise(0)
    )
    summaries = (
        sliced.filter(is_hot)
        .groupBy(*slice_keys)
        .agg(*[aggregates[name].of_slice.alias(name) for name in aggregates])
    )
    carry_columns = {
        f"_{name}": agg.running(col(name), _build_window_spec(agg, keys, "_slice"))
        for name, agg in aggregates.items()
    }
    merged_columns = {
        name: agg.merge(apply_window(agg, slice_keys), col(f"_{name}"))
        for name, agg in aggregates.items()
    }
    carry_df = summaries.withColumns(carry_columns).drop(*aggregates)
    return (
        sliced.join(carry_df, slice_keys, "left")
        .withColumns(merged_columns)
        .select(*df.columns, *aggregates)
    )


def asof_join_nearest(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], *, width: int = HOUR
) -> DataFrame:
    """Return the ``value`` of the nearest same-key candidate for each distinct key and ``at`` in ``probes``.

    ``distance`` is the absolute difference in ``at``. Ties in either direction go to the smallest value.
    Probes whose key has no candidate are dropped.
    """
    combined = union_by_name(
        [
            candidates.select(*keys, POSITION_COLUMN, "value"),
            probes.select(*keys, POSITION_COLUMN, lit(True).alias("is_probe")),
        ]
    )
    points = combined.groupBy(*keys, POSITION_COLUMN).agg(
        F.min("value").alias("value"), F.max("is_probe").alias("is_probe")
    )
    current = when(col("value").isNotNull(), struct(POSITION_COLUMN, "value"))
    neighbors = with_running_aggregates(
        points,
        keys,
        width=width,
        rows_like=combined,
        below=last_before(current),
        above=first_after(current),
    )

    def score_candidate(point: Column) -> Column:
        distance = F.abs(point[POSITION_COLUMN] - col(POSITION_COLUMN))
        return when(
            point.isNotNull(),
            struct(distance.alias("distance"), point["value"].alias("value")),
        )

    nearest = least(
        score_candidate(col("below")),
        score_candidate(current),
        score_candidate(col("above")),
    )
    matches = neighbors.filter("is_probe").select(
        *keys, POSITION_COLUMN, nearest.alias("best")
    )
    return matches.filter(col("best").isNotNull()).select(
        *keys, POSITION_COLUMN, "best.value", "best.distance"
    )
