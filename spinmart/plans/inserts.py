"""Inserts into declared tables: cast, validate, sort, assign ids, then store or quarantine, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, when
from pyspark.sql.types import StructField, StructType

from spinmart.functions.calendar import day_of, epoch_micros
from spinmart.operators.constraints import REJECTION, REJECTION_TYPE, require_not_null
from spinmart.operators.ordering import (
    KeyRanges,
    range_partition_and_sort,
    sort_with_consecutive_ids,
    with_unique_ids,
)
from spinmart.schemas import Table
from spinmart.scratch import checkpoint
from spinmart.sources.filesystem import StoragePath
from spinmart.sources.warehouse import Warehouse, new_batch_id

# A pending write is partitioned into two folders by this column.
IS_REJECTED = "is_rejected"
ACCEPTED_FOLDER = f"{IS_REJECTED}=false"
REJECTED_FOLDER = f"{IS_REJECTED}=true"

# A batch's id watermark is recorded in a marker of the form ``ids-below.<id>.<batch>``.
_ID_WATERMARK_PREFIX = "ids-below."

# Data skipping works on whole Parquet pages, so small batches use pages below the default 20,000 rows.
_MIN_PAGES = 128


class RejectedRowError(Exception):
    """Raised when a strict write encounters an invalid row. The table is left unchanged."""

    def __init__(self, table_name: str, rejection: Row):
        self.table_name = table_name
        self.rejection = rejection
        details = {
            "column": rejection.column_name,
            "file": rejection.file_path,
            "line": rejection.line_no,
        }
        location = "".join(
            f", {label} {value}"
            for label, value in details.items()
            if value is not None
        )
        super().__init__(f"{table_name} refused a row: {rejection.reason}{location}")

    @classmethod
    def citing(
        cls, spark: SparkSession, table: Table, rejected_folder: StoragePath
    ) -> RejectedRowError:
        """Build an error from one of the rejected rows of a pending write."""
        rejected_df = spark.read.schema(_quarantine_schema(table)).parquet(
            str(rejected_folder)
        )
        return cls(table.name, rejected_df.select(f"{REJECTION}.*").first())


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table, which holds rejected rows with the reason in ``rejection``."""
    return f"{table_name}__rejects"


def _quarantine_schema(table: Table) -> StructType:
    return StructType(
        [StructField(field.name, field.type) for field in table.fields]
    ).add(REJECTION, REJECTION_TYPE)


def read_quarantine(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows rejected by inserts into ``table``."""
    if warehouse.exists(quarantine_table_name(table.name)):
        return warehouse.read(quarantine_table_name(table.name))
    return (
        warehouse.read(table.name)
        .limit(0)
        .withColumn(REJECTION, lit(None).cast(REJECTION_TYPE))
    )


def validate_rows(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Check required columns, cast ``df`` to the table's types, and flag invalid rows in ``is_rejected``."""
    typed_columns = [
        col(field.name).cast(field.type).alias(field.name)
        for field in table.supplied_fields
    ]
    is_rejected = col(REJECTION).isNotNull().alias(IS_REJECTED)
    return require_not_null(df, table.required_columns).select(
        *typed_columns, REJECTION, is_rejected, *extra_columns
    )


def next_id(warehouse: Warehouse, table: Table) -> int:
    """Return the highest id the table has ever held plus one, or 0 if it never held any.

    Inserts record an id watermark on commit. Batches written any other way are scanned once to backfill it.
    """
    committed_batches = set(warehouse.batches(table.name))
    watermarks = [
        marker.split(".", 1)
        for marker in warehouse.marks(table.name, _ID_WATERMARK_PREFIX)
    ]
    upper_bounds = [
        int(bound)
        for bound, batch_id in watermarks
        if bound and batch_id in committed_batches
    ]
    if untracked_batches := sorted(
        committed_batches - {batch_id for _, batch_id in watermarks}
    ):
        max_id = (
            warehouse.read_batches(table.name, untracked_batches)
            .agg(F.max(table.identity))
            .first()[0]
        )
        upper_bounds += [] if max_id is None else [max_id + 1]
        for batch_id in untracked_batches:
            _record_id_watermark(warehouse, table, batch_id, max_id)
    return max(upper_bounds, default=0)


def _record_id_watermark(
    warehouse: Warehouse, table: Table, batch_id: str, max_id: int | None
) -> None:
    warehouse.mark(
        table.name,
        f"{_ID_WATERMARK_PREFIX}{'' if max_id is None else max_id + 1}.{batch_id}",
    )


def _assign_ids(
    table: Table, df: DataFrame, rows_like: DataFrame, first_id: int, consecutive: bool
) -> tuple[DataFrame, int]:
    """Range-partition ``df`` by time and assign ids to valid rows. Return it with its approximate row count."""
    (time_column,) = table.layout.sort_by
    if consecutive:
        # Rejected rows sort last, so that they leave no gap in the ids.
        tiebreakers = [
            field.name for field in table.supplied_fields if field.name != time_column
        ]
        df = checkpoint(df)
        order = [IS_REJECTED, *map(asc_nulls_last, [time_column, *tiebreakers])]
        numbered_df = sort_with_consecutive_ids(df, order, table.identity, first_id)
        n_rows = df.count()
    else:
        ranges = KeyRanges.of(rows_like, epoch_micros(time_column))
        partitioned_df = ranges.deal(df, epoch_micros(time_column))
        numbered_df = with_unique_ids(
            partitioned_df, len(ranges), table.identity, max(first_id, 0)
        )
        n_rows = ranges.n_rows
    return (
        numbered_df.withColumn(
            table.identity, when(~col(IS_REJECTED), col(table.identity))
        ),
        n_rows,
    )


def insert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *,
    batch_id: str | None = None,
    strict: bool = False,
    consecutive_ids: bool = False,
    rows_like: DataFrame | None = None,
) -> None:
    """Append ``df`` to ``table``, creating the table if needed. Columns are matched by name.

    A row is invalid if it lacks a required value or already has a ``rejection``. Invalid rows are
    quarantined; if ``strict``, any invalid row raises ``RejectedRowError`` and nothing is stored.
    The insert is idempotent: it is a no-op if ``batch_id`` is already committed.

    Generated ids are unique across inserts. With ``consecutive_ids`` they also continue the stored ids
    without gaps, ordered by row values, at the cost of two extra passes. If ``df`` is expensive to compute,
    ``rows_like`` is a cheaper DataFrame with the same time distribution, used to plan the output files.
    """
    batch_id = batch_id or new_batch_id()
    warehouse.ensure(table.name, table.schema)
    if warehouse.has_batch(table.name, batch_id):
        return
    lineage_columns = (
        {"delivery_day": day_of("delivered_at")} if "delivered_at" in df.columns else {}
    )
    validated_df = validate_rows(
        table, df.withColumns(lineage_columns), *lineage_columns
    )
    id_observation, write_options = Observation(), {}
    if table.identity:
        proxy_df = validated_df if rows_like is None else rows_like
        validated_df, n_rows = _assign_ids(
            table, validated_df, proxy_df, next_id(warehouse, table), consecutive_ids
        )
        validated_df = validated_df.observe(
            id_observation, F.max(table.identity).alias("greatest")
        )
        write_options = {
            "parquet.page.row.count.limit": min(max(n_rows // _MIN_PAGES, 100), 20_000)
        }
    elif table.layout.sort_by:
        validated_df = range_partition_and_sort(
            validated_df, [IS_REJECTED, *map(asc_nulls_last, table.layout.sort_by)]
        )
    output_df = validated_df.select(
        *table.columns, *lineage_columns, REJECTION, IS_REJECTED
    )
    with warehouse.pending(
        table.name, output_df, batch_id, [IS_REJECTED], **write_options
    ) as folder:
        if (folder / REJECTED_FOLDER).exists():
            if strict:
                raise RejectedRowError.citing(
                    warehouse.spark, table, folder / REJECTED_FOLDER
                )
            # Commit the quarantine first, because committing the valid rows marks the insert as complete.
            warehouse.ensure(
                quarantine_table_name(table.name), _quarantine_schema(table)
            )
            warehouse.commit(
                quarantine_table_name(table.name), batch_id, folder / REJECTED_FOLDER
            )
        if table.identity:
            has_accepted_rows = (folder / ACCEPTED_FOLDER).exists()
            _record_id_watermark(
                warehouse,
                table,
                batch_id,
                id_observation.get["greatest"] if has_accepted_rows else None,
            )
        warehouse.commit(table.name, batch_id, folder / ACCEPTED_FOLDER)
