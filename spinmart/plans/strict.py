"""All-or-nothing loads that report each step's status instead of raising."""

from __future__ import annotations

import logging
from collections.abc import Set
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from spinmart.functions.calendar import day_of
from spinmart.operators.basics import union_by_name, merge_counts
from spinmart.plans.etl import build_star_phases
from spinmart.plans.inserts import (
    ACCEPTED_FOLDER,
    IS_REJECTED,
    RejectedRowError,
    validate_rows,
    insert,
)
from spinmart.schemas import BATCH_COLUMN
from spinmart.sources.delivery import Delivery
from spinmart.sources.json_records import JsonSource
from spinmart.sources.warehouse import Warehouse, new_batch_id

COMMITTED = "committed"
FAILED = "failed"
SKIPPED = "skipped"

_log = logging.getLogger(__name__)

_LOAD_OUTCOME_SCHEMA = pa.schema(
    {
        "delivery_day": pa.date32(),
        "table_name": pa.string(),
        "status": pa.string(),
        "n_records": pa.int64(),
        "n_invalid": pa.int64(),
    }
)


def _load_valid_days(
    warehouse: Warehouse, source: JsonSource, run_id: str, skip: Set[date]
) -> dict[date, tuple[int, int]]:
    """Commit each fully valid delivery day not in ``skip``; return total and invalid record counts for all days.

    All days are parsed and written in one pass. Each is then committed separately by moving its partition directory.
    """
    table = source.table
    warehouse.ensure(table.name, table.schema)
    df = validate_rows(
        table,
        source.rows().withColumn("delivery_day", day_of("delivered_at")),
        "delivery_day",
    )
    df = df.withColumn("load", col("delivery_day"))
    with warehouse.pending(
        table.name, df, run_id, ["load", IS_REJECTED]
    ) as pending_dir:
        violation = struct(
            *[
                f"rejection.{name}"
                for name in ("file_path", "line_no", "reason", "column_name")
            ]
        )
        daily_stats = (
            warehouse.spark.read.schema(df.schema)
            .parquet(str(pending_dir))
            .groupBy("delivery_day")
            .agg(
                count("*"),
                count_if(IS_REJECTED),
                F.min(when(col(IS_REJECTED), violation)),
            )
            .collect()
        )
        for day, _, n_invalid, first_violation in sorted(daily_stats):
            if n_invalid:
                _log.warning(
                    "The delivery of %s is not loaded. %s",
                    day,
                    RejectedRowError(table.name, first_violation),
                )
            elif day not in skip:
                warehouse.commit(
                    table.name,
                    f"{run_id}.{day}",
                    pending_dir / f"load={day}/{ACCEPTED_FOLDER}",
                )
    return {day: (n_records, n_invalid) for day, n_records, n_invalid, _ in daily_stats}


def _count_stored_rows_by_day(
    warehouse: Warehouse, table_name: str, run_id: str
) -> DataFrame:
    batch_id = col(BATCH_COLUMN)
    day = substring_index(batch_id, ".", -1).try_cast("date")
    run_rows = warehouse.read_placed(table_name).filter(
        batch_id == concat(lit(f"{run_id}."), day.cast("string"))
    )
    counts = run_rows.groupBy(day.alias("delivery_day")).agg(
        count("*").alias("n_loaded")
    )
    return counts.withColumn("table_name", lit(table_name))


def load_daily(
    warehouse: Warehouse, delivery: Delivery, *, run_id: str | None = None
) -> DataFrame:
    """Load each day's log and then that day's catalogue, committing each load atomically.

    A single invalid record fails its load, and a failed log load skips that day's catalogue. Days are
    independent. To resume an interrupted run, pass its ``run_id`` with the same delivery.
    """
    run_id = run_id or new_batch_id()
    log_counts = _load_valid_days(warehouse, delivery.log, run_id, skip=set())
    failed_days = {day for day, (_, n_invalid) in log_counts.items() if n_invalid}
    catalogue_counts = _load_valid_days(
        warehouse, delivery.catalogue, run_id, skip=failed_days
    )

    # A day with only blank bodies has no records, but must still appear in the report.
    all_days = union_by_name(
        source.records.select(day_of("delivered_at").alias("day"))
        for source in delivery
    ).distinct()
    outcomes = []
    for (day,) in sorted(all_days.collect()):
        for source, counts, skip in (
            (delivery.log, log_counts, set()),
            (delivery.catalogue, catalogue_counts, failed_days),
        ):
            n_records, n_invalid = counts.get(day, (0, 0))
            status = SKIPPED if day in skip else FAILED if n_invalid else COMMITTED
            outcomes.append(
                dict(
                    zip(
                        _LOAD_OUTCOME_SCHEMA.names,
                        (day, source.table.name, status, n_records, n_invalid),
                    )
                )
            )
    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(outcomes, _LOAD_OUTCOME_SCHEMA)
    )
    stored_counts = union_by_name(
        _count_stored_rows_by_day(warehouse, source.table.name, run_id)
        for source in delivery
    )
    return report.join(stored_counts, ["delivery_day", "table_name"], "left").fillna(
        {"n_loaded": 0}
    )


def build_star_strictly(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Load the star schema, stopping at the first NOT NULL violation, and report on all five steps.

    Skipped steps are still validated, so a single run reports every violation.
    """
    steps = [
        step
        for phase in build_star_phases(warehouse, events, catalogue)
        for step in phase
    ]
    status = COMMITTED
    reports = []
    for step_no, (table, build_rows, rows_like) in enumerate(steps, start=1):
        warehouse.ensure(table.name, table.schema)
        df = build_rows()
        if status != COMMITTED:
            status = SKIPPED
        else:
            try:
                insert(warehouse, table, df, strict=True, rows_like=rows_like())
            except RejectedRowError as error:
                _log.warning("The star build stops. %s", error)
                status = FAILED
        input_counts = validate_rows(table, df).agg(
            count("*").alias("n_offered"), count_if(IS_REJECTED).alias("n_violations")
        )
        stored_counts = warehouse.read(table.name).agg(count("*").alias("n_rows"))
        labels = {
            "step_no": lit(step_no),
            "table_name": lit(table.name),
            "status": lit(status),
        }
        reports.append(union_by_name([input_counts, stored_counts]).withColumns(labels))
    return merge_counts(
        reports,
        ["step_no", "table_name", "status"],
        ["n_offered", "n_violations", "n_rows"],
    )
