"""Backfill and deduplication of the fact table, plus variants with one row per play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, min_by, struct

from spinmart.functions.calendar import month_start
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME, is_play
from spinmart.maintenance.deletion import delete_orphaned_time_rows
from spinmart.operators.joins import skew_join
from spinmart.operators.ordering import range_partition_and_sort
from spinmart.operators.ranking import most_frequent_per_key
from spinmart.operators.timeline import POSITION_COLUMN, asof_join_nearest
from spinmart.plans import star
from spinmart.plans.inserts import insert
from spinmart.schemas import BATCH_COLUMN, SONGPLAY
from spinmart.scratch import materialize
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse

WIDE_FACTS = "songplay_wide"
WIDE_COLUMNS = [
    "songplay_id",
    "start_time",
    "play_month",
    "user_id",
    "first_name",
    "last_name",
    "gender",
    "level",
    "song_id",
    "title",
    "duration",
    "artist_id",
    "artist_name",
]

# Durations are whole seconds, so this caps the number of a song's distinct durations in a single task.
_DURATIONS_PER_SLICE = 100_000


def backfill(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, delivery: JsonSource
) -> str:
    """Append facts for plays that have no match in ``catalogue`` but match a new catalogue delivery.

    Returns the batch id, which is derived from the delivery's fingerprint to make the append idempotent.
    """
    batch_id = f"backfill-{delivery.fingerprint()}"
    if not warehouse.has_batch(SONGPLAY.name, batch_id):
        # Filter the delivery to new songs first, so the event log is joined only once.
        incoming = star.select_matchable_recordings(delivery.valid_rows()).select(
            *SONG_NAME, "song_id", "artist_id"
        )
        existing = (
            star.select_matchable_recordings(catalogue).select(*SONG_NAME).distinct()
        )
        new_songs = materialize(
            skew_join(incoming, existing, SONG_NAME, "left_anti").withColumnRenamed(
                "song", "title"
            )
        )
        insert(
            warehouse,
            SONGPLAY,
            materialize(star.build_songplay_rows(events, new_songs)),
            batch_id=batch_id,
        )
    return batch_id


def _find_closest_recordings(
    plays: DataFrame, recordings: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the recording with the closest duration for each play length of each song in ``songs``."""

    def filter_candidates(df: DataFrame) -> DataFrame:
        return skew_join(
            df.filter(all_not_null(POSITION_COLUMN)), songs, SONG_NAME, "left_semi"
        )

    play_lengths = filter_candidates(plays.select(*SONG_NAME, POSITION_COLUMN))
    return asof_join_nearest(
        play_lengths,
        filter_candidates(recordings),
        SONG_NAME,
        width=_DURATIONS_PER_SLICE,
    ).drop("distance")


def build_play_facts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build one fact per play with a timestamp and user id, matched to the recording closest in duration, if any.

    A null length or duration ranks last, and ties go to the smallest ids. The match is resolved once
    per song and length, which avoids joining every play to every recording of its song.
    """
    plays = star.select_play_details(
        events.filter(is_play() & all_not_null("ts", "user_id")), "length"
    )
    plays = plays.withColumn(POSITION_COLUMN, col("length").cast("long")).drop("length")
    recordings = (
        star.select_matchable_recordings(catalogue)
        .filter(all_not_null("song_id", "artist_id"))
        .select(
            *SONG_NAME,
            col("duration").cast("long").alias(POSITION_COLUMN),
            struct("song_id", "artist_id").alias("value"),
        )
    )
    songs = materialize(
        recordings.groupBy(*SONG_NAME).agg(
            F.min("value").alias("smallest"),
            (F.min("value") != F.max("value")).alias("has_choice"),
            count_distinct("value.song_id").alias("n_recordings"),
        )
    )
    closest = materialize(
        _find_closest_recordings(
            plays, recordings, songs.filter("has_choice").select(*SONG_NAME)
        )
    )

    matched = skew_join(plays, songs, SONG_NAME, "left")
    resolved = skew_join(
        matched, closest, [*SONG_NAME, POSITION_COLUMN], "left", left_like=plays
    )
    id_cols = {
        name: coalesce("value", "smallest")[name] for name in ("song_id", "artist_id")
    }
    return (
        resolved.withColumns(id_cols)
        .select(*star.FACT_COLUMNS, "n_recordings")
        .fillna({"n_recordings": 0})
    )


def deduplicate_facts(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate facts that differ only by id, keeping the smallest id and counting the rows in ``n_copies``.

    ``n_copies`` values from an earlier deduplication are summed. ``extra_cols`` come from the retained row.
    """
    n_copies = coalesce("n_copies", lit(1)) if "n_copies" in facts.columns else lit(1)
    deduplicated = facts.groupBy(*star.FACT_COLUMNS).agg(
        F.min("songplay_id").alias("songplay_id"),
        F.sum(n_copies).alias("n_copies"),
        *[min_by(name, "songplay_id").alias(name) for name in extra_cols],
    )
    return deduplicated.select(*SONGPLAY.columns, "n_copies", *extra_cols)


def deduplicate_fact_table(warehouse: Warehouse) -> None:
    """Rewrite the fact table without duplicates, in its declared sort order, and delete orphaned time rows."""
    deduplicated = materialize(
        deduplicate_facts(warehouse.read_placed(SONGPLAY.name), BATCH_COLUMN)
    )
    warehouse.replace(
        SONGPLAY.name, range_partition_and_sort(deduplicated, SONGPLAY.layout.sort_by)
    )
    delete_orphaned_time_rows(warehouse)


def distinct_times(facts: DataFrame) -> DataFrame:
    """Build a time dimension with one row per timestamp, so joining it to the facts causes no fan-out."""
    return star.build_time_rows(facts.select("start_time").distinct())


def build_wide_facts(
    facts: DataFrame, users: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Denormalize the facts with the most frequent user, song and artist attributes, keeping one row per fact."""
    lookups = [
        (users, "user_id", ["first_name", "last_name", "gender"]),
        (catalogue, "song_id", ["title", "duration"]),
        (catalogue, "artist_id", ["artist_name"]),
    ]
    wide = facts.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id"
    )
    for source, join_key, attributes in lookups:
        wide = skew_join(
            wide,
            most_frequent_per_key(source, join_key, attributes),
            [join_key],
            "left",
            left_like=facts,
        )
    return wide.withColumn("play_month", month_start("start_time")).select(
        *WIDE_COLUMNS
    )


def publish_wide_facts(
    warehouse: Warehouse, facts: DataFrame, users: DataFrame, catalogue: DataFrame
) -> None:
    """Write the wide fact table, overwriting only the monthly partitions present in ``facts``."""
    warehouse.write_partitions(
        WIDE_FACTS,
        build_wide_facts(facts, users, catalogue),
        ["play_month"],
        overwrite=True,
    )


def read_wide_facts(warehouse: Warehouse) -> DataFrame:
    """Read the wide fact table in ``WIDE_COLUMNS`` order, since the catalog lists the partition column last."""
    return warehouse.read(WIDE_FACTS).select(*WIDE_COLUMNS)
