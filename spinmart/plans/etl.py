"""The end-to-end batch ETL job, and the schema reset that precedes a full refresh.

The job has seven steps, each an independently committed append to one table. Commits are recorded
under the run id: rerunning with the same id executes only the remaining steps, while a new id
appends everything again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from spinmart.concurrency import run_concurrently
from spinmart.operators.basics import union_by_name
from spinmart.plans import star
from spinmart.plans.inserts import insert, read_quarantine
from spinmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    REQUIRED,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)
from spinmart.sources.delivery import Delivery
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse, new_batch_id

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """An append to one table. ``rows`` is called only when the step runs, so that it sees earlier commits."""

    table: Table
    rows: Callable[[], DataFrame]
    rows_like: Callable[[], DataFrame | None] = lambda: None


Phase = Sequence[Step]
"""Independent steps that do not read each other's tables."""


def build_staging_phases(delivery: Delivery) -> list[Phase]:
    """Build the two staging phases: the event log, then the catalogue."""
    return [[Step(source.table, source.rows) for source in delivery]]


def build_star_phases(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    catalogue: DataFrame | None = None,
) -> list[Phase]:
    """Build the phases for the five star schema tables. Inputs default to the warehouse's staging tables."""

    def get_staged_events() -> DataFrame:
        return warehouse.read(STAGING_EVENTS.name) if events is None else events

    def get_staged_songs() -> DataFrame:
        return warehouse.read(STAGING_SONGS.name) if catalogue is None else catalogue

    def build_facts() -> DataFrame:
        return star.build_songplay_rows(get_staged_events(), get_staged_songs())

    return [
        [
            Step(
                SONGPLAY,
                build_facts,
                lambda: star.select_play_times(get_staged_events()),
            ),
            Step(USERS, lambda: star.build_user_rows(get_staged_events())),
            Step(SONGS, lambda: star.build_song_rows(get_staged_songs())),
            Step(ARTISTS, lambda: star.build_artist_rows(get_staged_songs())),
        ],
        [Step(TIME, lambda: star.build_time_rows(warehouse.read(SONGPLAY.name)))],
    ]


def _truncate_phases(phases: Sequence[Phase], last_table: str) -> list[Phase]:
    for phase_index, phase in enumerate(phases):
        for step_index, step in enumerate(phase):
            if step.table.name == last_table:
                return [*phases[:phase_index], phase[: step_index + 1]]
    raise ValueError(f"No step writes a table called {last_table}")


def run_phases(
    warehouse: Warehouse, phases: Sequence[Phase], run_id: str | None, strict: bool
) -> str:
    """Run each phase's steps concurrently, or sequentially if ``strict`` so that a failure blocks later steps."""
    run_id = run_id or new_batch_id()
    _log.info("Run %s starts", run_id)

    def run_step(step: Step) -> None:
        if not warehouse.has_batch(step.table.name, run_id):
            insert(
                warehouse,
                step.table,
                step.rows(),
                batch_id=run_id,
                strict=strict,
                rows_like=step.rows_like(),
            )
            _log.info("Run %s committed %s", run_id, step.table.name)

    for phase in phases:
        if strict:
            for step in phase:
                run_step(step)
        else:
            run_concurrently(warehouse.spark, run_step, phase)
    return run_id


def load_source(
    warehouse: Warehouse,
    source: JsonSource,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> str:
    """Append the valid event log or catalogue records to their staging table and return the run id."""
    return run_phases(warehouse, [[Step(source.table, source.rows)]], run_id, strict)


def load_staging(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> str:
    """Append a delivery to the two staging tables and return the run id."""
    return run_phases(warehouse, build_staging_phases(delivery), run_id, strict)


def build_star(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    catalogue: DataFrame | None = None,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> str:
    """Append all staged data to the five star schema tables and return the run id."""
    return run_phases(
        warehouse, build_star_phases(warehouse, events, catalogue), run_id, strict
    )


def run_etl(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    run_id: str | None = None,
    strict: bool = False,
    stop_after: str | None = None,
) -> str:
    """Load a delivery, build the star schema from all staged data, and return the run id.

    Invalid rows are quarantined. If ``strict``, the first step with one raises ``RejectedRowError``
    instead, and earlier steps stay committed. ``stop_after`` names the last table to write in this call.
    """
    phases = build_staging_phases(delivery) + build_star_phases(warehouse)
    return run_phases(
        warehouse,
        _truncate_phases(phases, stop_after) if stop_after else phases,
        run_id,
        strict,
    )


def list_committed_steps(warehouse: Warehouse, run_id: str) -> list[str]:
    """Return the names of the tables that a run has committed."""
    return [
        table.name for table in ALL_TABLES if warehouse.has_batch(table.name, run_id)
    ]


def reset_schema(warehouse: Warehouse) -> None:
    """Drop the seven tables, including quarantined rows, and recreate them empty. Other tables are unaffected."""
    for table in ALL_TABLES:
        warehouse.drop(table.name)
    for table in ALL_TABLES:
        warehouse.create(table.name, table.schema)


def describe_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return one row of catalog metadata per table column, with the table's row count."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        columns = [
            struct(
                lit(ordinal).alias("column_no"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                    "data_type"
                ),
                lit(field.metadata.get("comment") == REQUIRED).alias("required"),
            )
            for ordinal, field in enumerate(df.schema, start=1)
        ]
        row_count_df = df.agg(count("*").alias("n_rows"))
        return row_count_df.select(
            lit(name).alias("table_name"), inline(array(*columns)), "n_rows"
        )

    return union_by_name(map(describe_table, table_names))


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count each table's stored rows, distinct primary keys (if it declares a key) and quarantined rows."""

    def count_rows(table: Table) -> DataFrame:
        key_count = (
            count_distinct(table.primary_key)
            if table.primary_key
            else lit(None).cast("long")
        )
        stored_counts = warehouse.read(table.name).agg(
            count("*").alias("n_rows"), key_count.alias("n_keys")
        )
        rejected_counts = read_quarantine(warehouse, table).agg(
            count("*").alias("n_rejected")
        )
        return union_by_name([stored_counts, rejected_counts]).withColumn(
            "table_name", lit(table.name)
        )

    totals = [F.max(name).alias(name) for name in ("n_rows", "n_keys", "n_rejected")]
    return union_by_name(map(count_rows, tables)).groupBy("table_name").agg(*totals)
