"""Append-only streams: raw records to staging, deduplicated events to the event store, and plays to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spinmart.maintenance.events import (
    create_event_store,
    append_events,
    find_new_events,
)
from spinmart.plans import star
from spinmart.plans.inserts import insert
from spinmart.schemas import SONGPLAY, STAGING_EVENTS, TEXT, TIME, Field, Table
from spinmart.sources.files import ensure_min_parallelism
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming.runner import each_batch

LANDED_EVENTS = Table(
    "landed_events", (Field("file_path", TEXT), *STAGING_EVENTS.fields)
)


def load_events(log: JsonSource, warehouse: Warehouse) -> DataStreamWriter:
    """Load a streaming log into ``landed_events``, a staging table that includes each row's source file path."""

    def process_batch(records: DataFrame, batch_id: str) -> None:
        insert(
            warehouse,
            LANDED_EVENTS,
            JsonSource(ensure_min_parallelism(records), log.mapping).rows(),
            batch_id=batch_id,
        )

    warehouse.ensure(LANDED_EVENTS.name, LANDED_EVENTS.schema)
    return each_batch(log.records, process_batch)


def dedupe_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each request to ``events_by_day`` once, no matter how late a duplicate arrives.

    Events are deduplicated against the target table. Operator state would have to store the whole
    log again, whereas a duplicate can only be in the same day partition.
    """
    create_event_store(warehouse)
    return each_batch(
        events,
        lambda batch_df, _: append_events(
            warehouse, find_new_events(warehouse, batch_df)
        ),
    )


def build_songplay(
    events: DataFrame, catalogue: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join each micro-batch of plays to a static catalogue, and append to the fact table and time dimension."""

    def process_batch(plays: DataFrame, batch_id: str) -> None:
        facts = star.build_songplay_rows(plays, catalogue)
        insert(
            warehouse,
            SONGPLAY,
            facts,
            batch_id=batch_id,
            rows_like=star.select_play_times(plays),
        )
        insert(
            warehouse,
            TIME,
            star.build_time_rows(warehouse.read_batch(SONGPLAY.name, batch_id)),
            batch_id=batch_id,
        )

    for table in (SONGPLAY, TIME):
        warehouse.ensure(table.name, table.schema)
    return each_batch(star.filter_matchable_plays(events), process_batch)
