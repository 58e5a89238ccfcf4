"""Write facts sorted by time and read time ranges with partition pruning."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinmart.functions.calendar import timestamp_ntz_literal
from spinmart.operators.ordering import range_partition_and_sort
from spinmart.schemas import SONGPLAY
from spinmart.sources.warehouse import Warehouse


def store_facts(
    warehouse: Warehouse, facts: DataFrame, table_name: str = SONGPLAY.name
) -> None:
    """Append facts that already have ids, as sorted files whose time ranges can overlap only at the boundaries."""
    warehouse.append(
        table_name, range_partition_and_sort(facts, SONGPLAY.layout.sort_by)
    )


def read_time_range(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Read the facts from ``start`` (inclusive) to ``end`` (exclusive)."""
    first_day = start.date()
    last_day = (end - timedelta(microseconds=1)).date()
    in_range = (
        col("play_month").between(first_day.replace(day=1), last_day)
        & col("play_day").between(first_day, last_day)
        & (col("start_time") >= timestamp_ntz_literal(start))
        & (col("start_time") < timestamp_ntz_literal(end))
    )
    return (
        warehouse.read_placed(SONGPLAY.name).filter(in_range).select(*SONGPLAY.columns)
    )


def read_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the facts for one calendar day."""
    start = datetime(day.year, day.month, day.day)
    return read_time_range(warehouse, start, start + timedelta(days=1))
