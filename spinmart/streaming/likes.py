"""Join likes to the plays that started shortly before them in the same session.

Without a watermark, Spark's stream-stream join would retain every play in operator state. Instead, both
sides are written to ``plays_and_likes``, and each micro-batch scans only the day partitions near its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from spinmart.functions.calendar import (
    MINUTE,
    day_of,
    duration,
    epoch_micros,
    bucket_index,
)
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import LIKE, PLAY, SESSION, SONG_NAME, is_play, on_page
from spinmart.operators.basics import explode_range, build_date_filter, union_by_name
from spinmart.operators.joins import skew_join
from spinmart.schemas import BATCH_COLUMN
from spinmart.scratch import checkpoint
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming.history import write_batch_history
from spinmart.streaming.runner import each_batch

LIKED_PLAYS = "liked_plays"
PLAYS_AND_LIKES = "plays_and_likes"

_MAX_LIKE_DELAY = 5 * MINUTE
_PAIR_COLUMNS = [*SESSION, "played_at", "liked_at", *SONG_NAME]


def _slot() -> Column:
    return bucket_index(epoch_micros("ts"), _MAX_LIKE_DELAY)


def _extract_plays(requests: DataFrame) -> DataFrame:
    plays = requests.filter(is_play()).select(
        *SESSION, _slot().alias("slot"), *SONG_NAME, "ts", "count"
    )
    return plays.withColumnsRenamed({"ts": "played_at", "count": "n_plays"})


def _extract_likes(requests: DataFrame) -> DataFrame:
    """Emit each like for its own and the previous time slot, where its plays can be, to avoid a per-session cross join."""
    slots = explode(array(_slot() - 1, _slot())).alias("slot")
    likes = requests.filter(on_page(LIKE)).select(*SESSION, slots, "ts", "count")
    return likes.withColumnsRenamed({"ts": "liked_at", "count": "n_likes"})


def _join_new_pairs(earlier: DataFrame, new_requests: DataFrame) -> DataFrame:
    """Return the play-like pairs with at least one new side, with their multiplicity in ``n_copies``."""
    boundary_days = array(
        *[day_of(col("ts") + duration(sign * _MAX_LIKE_DELAY)) for sign in (-1, 1)]
    )
    earlier = earlier.filter(
        build_date_filter(
            new_requests.select(explode(boundary_days).alias("day")), "day"
        )
    )
    join_keys = [*SESSION, "slot"]
    new_like_pairs = skew_join(
        _extract_plays(earlier.unionByName(new_requests)),
        _extract_likes(new_requests),
        join_keys,
    )
    earlier_like_pairs = skew_join(
        _extract_likes(earlier),
        _extract_plays(new_requests),
        join_keys,
        right_skewed=True,
    )
    within_max_delay = (col("liked_at") - col("played_at")).between(
        duration(0), duration(_MAX_LIKE_DELAY)
    )
    pairs = new_like_pairs.unionByName(earlier_like_pairs).filter(within_max_delay)
    return pairs.select(
        *_PAIR_COLUMNS, (col("n_plays") * col("n_likes")).alias("n_copies")
    )


def join_likes_to_plays(
    plays: DataFrame, likes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join plays to likes up to five minutes later, in any arrival order, and append the pairs to ``liked_plays``."""

    def process_batch(requests: DataFrame, batch_id: str) -> None:
        request_counts = (
            requests.groupBy(*requests.columns).count().withColumn("day", day_of("ts"))
        )
        new_requests = write_batch_history(
            warehouse, PLAYS_AND_LIKES, request_counts, batch_id
        )
        pairs = checkpoint(
            _join_new_pairs(
                warehouse.read(PLAYS_AND_LIKES).filter(col(BATCH_COLUMN) != batch_id),
                new_requests,
            )
        )
        exploded_pairs = explode_range(pairs, "copy", lit(1), col("n_copies"))
        warehouse.append(LIKED_PLAYS, exploded_pairs.select(*_PAIR_COLUMNS), batch_id)

    plays_and_likes = union_by_name(
        [
            plays.select(*SESSION, "ts", *SONG_NAME, lit(PLAY).alias("page")),
            likes.select(*SESSION, "ts", lit(LIKE).alias("page")),
        ]
    )
    warehouse.ensure(
        LIKED_PLAYS,
        plays_and_likes.select(*SESSION, "ts", "ts", *SONG_NAME)
        .toDF(*_PAIR_COLUMNS)
        .schema,
    )
    return each_batch(
        plays_and_likes.filter(all_not_null(*SESSION, "ts")), process_batch
    )
