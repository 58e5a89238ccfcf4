"""Daily incremental load: add one delivery to an existing star schema.

The full ETL job appends all staged data again, so duplicates accumulate without a reset. This job
appends only the delivery's delta, with the same result as a reset followed by a full build.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinmart.functions.requests import SONG_NAME
from spinmart.operators.basics import distinct_except
from spinmart.plans import star
from spinmart.plans.etl import Step, load_staging, run_phases
from spinmart.schemas import (
    ARTISTS,
    BATCH_COLUMN,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from spinmart.scratch import materialize
from spinmart.sources.delivery import Delivery
from spinmart.sources.warehouse import Warehouse

# Index of the songs played in each batch of the staged event log.
PLAYED_SONGS_TABLE = f"{STAGING_EVENTS.name}__songs"


def _find_batches_with_songs(warehouse: Warehouse, catalogue: DataFrame) -> set[str]:
    """Return the ids of the event batches with a play of any song in ``catalogue``. Each batch is indexed only once."""
    events_table = STAGING_EVENTS.name
    if unindexed_batches := sorted(
        set(warehouse.batches(events_table))
        - set(warehouse.marks(events_table, "listed."))
    ):
        plays = star.filter_matchable_plays(
            warehouse.read_placed(events_table).filter(
                col(BATCH_COLUMN).isin(unindexed_batches)
            )
        )
        warehouse.append(
            PLAYED_SONGS_TABLE,
            plays.select(*SONG_NAME, col(BATCH_COLUMN).alias("log_batch")).distinct(),
        )
        for batch_id in unindexed_batches:
            warehouse.mark(events_table, f"listed.{batch_id}")
    songs = star.select_matchable_recordings(catalogue).select(*SONG_NAME).distinct()
    matches = warehouse.read(PLAYED_SONGS_TABLE).join(
        songs, list(SONG_NAME), "left_semi"
    )
    return {
        batch_id for (batch_id,) in matches.select("log_batch").distinct().collect()
    }


def extend_star(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> str:
    """Stage a delivery, append its delta to every star schema table, and return the run id.

    Earlier event batches are read only if they reference a newly delivered song. An interrupted run must be
    resumed by its id before the next delivery is loaded. A data erasure may run in between.
    """
    run_id = load_staging(warehouse, delivery, run_id=run_id, strict=strict)
    new_events, new_songs = (
        warehouse.read_batch(table.name, run_id) for table in STAGING_TABLES
    )
    candidate_batches = [
        _find_batches_with_songs(warehouse, new_songs),
        set(warehouse.batches(STAGING_SONGS.name)),
    ]
    old_events, old_songs = (
        warehouse.read_batches(table.name, sorted(batches - {run_id}))
        for table, batches in zip(STAGING_TABLES, candidate_batches)
    )
    # Few earlier plays match a late-arriving song, so materialize their facts instead of estimating them.
    get_late_facts = cache(
        lambda: materialize(star.build_songplay_rows(old_events, new_songs))
    )

    def build_new_facts() -> DataFrame:
        return star.build_songplay_rows(
            new_events, old_songs.unionByName(new_songs)
        ).unionByName(get_late_facts())

    def build_new_artists() -> DataFrame:
        return distinct_except(
            star.select_artist_attributes(new_songs),
            star.select_artist_attributes(old_songs),
        )

    steps_from_staging = [
        Step(
            SONGPLAY,
            build_new_facts,
            lambda: star.select_play_times(new_events).union(
                get_late_facts().select("start_time")
            ),
        ),
        Step(USERS, lambda: star.build_user_rows(new_events)),
        Step(SONGS, lambda: star.build_song_rows(new_songs)),
        Step(ARTISTS, build_new_artists),
    ]
    steps_from_facts = [
        Step(
            TIME,
            lambda: star.build_time_rows(warehouse.read_batch(SONGPLAY.name, run_id)),
        )
    ]
    return run_phases(warehouse, [steps_from_staging, steps_from_facts], run_id, strict)
