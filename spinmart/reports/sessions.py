"""Listening session reports: summaries, anonymous request attribution and skip rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
)

from spinmart.functions.calendar import MINUTE, SECOND, epoch_micros, bucket_index
from spinmart.functions.nulls import nulls_last, all_not_null
from spinmart.functions.requests import SESSION, SONG_NAME, is_error, is_play
from spinmart.operators.joins import skew_join
from spinmart.operators.timeline import (
    POSITION_COLUMN,
    first_after,
    with_running_aggregates,
    asof_join_nearest,
)
from spinmart.scratch import materialize


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per logged session. ``n_missing`` counts lost requests from gaps in ``item_in_session``.

    Request numbers are aggregated into 64-bit bitmaps, so only a few rows per session are shuffled.
    """
    item_number = col("item_in_session").cast("long")
    item_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("item_in_session", lit(64))
    )
    bucket_stats = (
        events.filter(all_not_null(*SESSION))
        .groupBy(*SESSION, bucket_index(item_number, 64))
        .agg(
            count("*").alias("n_requests"),
            count_if(is_play()).alias("n_plays"),
            count_if(is_error()).alias("n_errors"),
            F.min(nulls_last("ts", "item_in_session", "page")).alias("entry"),
            F.max("ts").alias("ended"),
            F.min(item_number).alias("first_item"),
            F.max(item_number).alias("last_item"),
            bit_count(bit_or(item_mask)).alias("n_items"),
        )
    )
    n_missing = F.max("last_item") - F.min("first_item") + 1 - F.sum("n_items")
    return bucket_stats.groupBy(*SESSION).agg(
        *[F.sum(name).alias(name) for name in ("n_requests", "n_plays", "n_errors")],
        F.min("entry")["ts"].alias("started"),
        F.max("ended").alias("ended"),
        F.min("entry")["page"].alias("entry_page"),
        coalesce(n_missing, lit(0)).alias("n_missing"),
    )


def attribute_anonymous_requests(
    events: DataFrame, columns: Sequence[str], within: int = 30 * MINUTE
) -> DataFrame:
    """Return ``columns`` for each anonymous request, with the user nearest in time as ``attributed_user_id``.

    Candidates must share the session id and be at most ``within`` microseconds away. Ties go to the smallest user id.
    """
    timed_events = events.withColumn(POSITION_COLUMN, epoch_micros("ts"))
    anonymous = timed_events.filter(col("user_id").isNull()).select(
        "session_id", POSITION_COLUMN, struct(*columns).alias("request")
    )
    probes = anonymous.filter(all_not_null("session_id", POSITION_COLUMN))
    identified = timed_events.filter(
        all_not_null("user_id", "session_id", "ts")
    ).select("session_id", POSITION_COLUMN, col("user_id").alias("value"))
    candidates = skew_join(
        identified, probes.select("session_id").distinct(), ["session_id"], "left_semi"
    )
    matches = materialize(
        asof_join_nearest(probes, candidates, ["session_id"]).filter(
            col("distance") <= within
        )
    )
    attributed = skew_join(anonymous, matches, ["session_id", POSITION_COLUMN], "left")
    return attributed.select("request.*", col("value").alias("attributed_user_id"))


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute the skip rate per song, excluding the last play of each session.

    A play is skipped if the session's next play starts before the song's midpoint.
    """
    plays = events.filter(is_play() & all_not_null(*SESSION, "ts")).select(
        *SESSION,
        epoch_micros("ts").alias(POSITION_COLUMN),
        *SONG_NAME,
        col("length").cast("long"),
    )
    start_times = plays.select(*SESSION, POSITION_COLUMN).distinct()
    next_starts = with_running_aggregates(
        start_times, SESSION, rows_like=plays, next_at=first_after(col(POSITION_COLUMN))
    ).filter(all_not_null("next_at"))
    eligible_plays = skew_join(
        plays.filter(all_not_null(*SONG_NAME) & (col("length") > 0)),
        next_starts,
        [*SESSION, POSITION_COLUMN],
    )
    # Lengths are whole seconds, so comparing whole seconds is exact, and it cannot overflow.
    is_skipped = bucket_index(
        2 * (col("next_at") - col(POSITION_COLUMN)), SECOND
    ) < col("length")
    counts = eligible_plays.groupBy(*SONG_NAME).agg(
        count("*").alias("n_judged"), count_if(is_skipped).alias("n_skipped")
    )
    return counts.withColumn("skip_rate", col("n_skipped") / col("n_judged"))
