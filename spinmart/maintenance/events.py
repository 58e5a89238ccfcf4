"""An event table partitioned by day that supports merging late-arriving and redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from spinmart.functions.calendar import day_of
from spinmart.functions.requests import SESSION
from spinmart.operators.basics import distinct_except, build_date_filter, merge_counts
from spinmart.operators.constraints import REJECTION, filter_accepted, filter_rejected
from spinmart.operators.joins import skew_join
from spinmart.plans.inserts import quarantine_table_name
from spinmart.schemas import STAGING_EVENTS
from spinmart.scratch import checkpoint, materialize
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse

EVENTS_BY_DAY = "events_by_day"


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.select(*STAGING_EVENTS.columns, day_of("ts").alias("event_day"))


def create_event_store(warehouse: Warehouse) -> None:
    """Create the event table if it does not exist."""
    warehouse.ensure(
        EVENTS_BY_DAY, STAGING_EVENTS.schema.add("event_day", "date"), ["event_day"]
    )


def append_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append events to their daily partitions. Existing files are never rewritten."""
    warehouse.write_partitions(
        EVENTS_BY_DAY, _with_event_day(events), ["event_day"], overwrite=False
    )


def find_new_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the distinct events that are not already in the table.

    The scan is pruned to the incoming events' daily partitions. A few late events can still span many days, so
    only rows with a matching hash of timestamp and session are shuffled and compared in full.
    """
    incoming = _with_event_day(events)
    key_hash = xxhash64("ts", *SESSION).alias("mark")
    existing = (
        warehouse.read(EVENTS_BY_DAY)
        .filter(build_date_filter(incoming, "event_day"))
        .select("*", key_hash)
    )
    matching_hashes = materialize(
        existing.select("mark")
        .distinct()
        .join(incoming.select(key_hash).distinct(), "mark")
    )
    return distinct_except(
        incoming, skew_join(existing, matching_hashes, ["mark"], "left_semi")
    )


def _count_per_day(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy("event_day").agg(count("*").alias(count_col))


def merge_late_events(warehouse: Warehouse, delivery: JsonSource) -> DataFrame:
    """Insert the new events of a log delivery and return daily row counts for reconciliation.

    Only missing rows are written, so the merge is idempotent and safe to retry after a failure.
    """
    records = materialize(delivery.rows().select(*STAGING_EVENTS.columns, REJECTION))
    warehouse.append(
        quarantine_table_name(EVENTS_BY_DAY),
        filter_rejected(records),
        delivery.fingerprint(),
    )
    incoming = _with_event_day(filter_accepted(records))
    create_event_store(warehouse)
    counts_before = checkpoint(
        _count_per_day(warehouse.read(EVENTS_BY_DAY), "n_before")
    )
    inserted = checkpoint(find_new_events(warehouse, incoming))
    append_events(warehouse, inserted)

    counts_after = _count_per_day(warehouse.read(EVENTS_BY_DAY), "n_after")
    counts = [
        counts_before,
        _count_per_day(incoming, "n_offered"),
        _count_per_day(inserted, "n_inserted"),
        counts_after,
    ]
    return merge_counts(
        counts, ["event_day"], ["n_before", "n_offered", "n_inserted", "n_after"]
    )
