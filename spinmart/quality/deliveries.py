"""Quality reports on raw deliveries, for data producers and pipeline operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    when,
)

from spinmart.functions.calendar import SECOND, day_of, epoch_micros
from spinmart.functions.conversion import convert_field
from spinmart.functions.nulls import all_not_null
from spinmart.operators.basics import union_by_name
from spinmart.operators.constraints import filter_rejected
from spinmart.sources.delivery import Delivery
from spinmart.sources.json_records import JsonSource


def load_errors(delivery: Delivery) -> DataFrame:
    """Return each rejected record with its file path, line number, first violation and raw body."""
    columns = [
        "file_path",
        "line_no",
        "rejection.reason",
        "rejection.column_name",
        "body",
    ]
    return union_by_name(
        filter_rejected(source.rows()).select(
            lit(source.table.name).alias("table_name"), *columns
        )
        for source in delivery
    )


def _profile_source_widths(source: JsonSource) -> DataFrame:
    fields = [field for field in source.table.fields if field.width]
    length_exprs = [
        f"octet_length({convert_field(field)}) AS {field.name}" for field in fields
    ]
    lengths = source.texts().filter("well_formed").selectExpr(*length_exprs)
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.width).alias("width"),
            count(field.name).alias("n_values"),
            F.max(field.name).alias("max_bytes"),
            count_if(col(field.name) > field.width).alias("n_too_wide"),
        )
        for field in fields
    ]
    return lengths.agg(array(*summaries).alias("columns")).select(
        lit(source.table.name).alias("table_name"), inline("columns")
    )


def profile_text_widths(delivery: Delivery) -> DataFrame:
    """Compare byte lengths in well-formed records with each text column's declared width."""
    return union_by_name(map(_profile_source_widths, delivery))


def detect_schema_drift(source: JsonSource) -> DataFrame:
    """Count JSON value types per delivery day and top-level key, and flag whether each key is mapped."""
    by_type = source.entries().groupBy(
        day_of("delivered_at").alias("delivery_day"),
        "json_key",
        substring_index(schema_of_variant("json_value"), "<", 1).alias("json_type"),
    )
    type_patterns = {
        "n_strings": "STRING",
        "n_numbers": "BIGINT|DECIMAL|DOUBLE",
        "n_nulls": "VOID",
    }
    counts = [
        F.sum(when(col("json_type").rlike(pattern), col("count")).otherwise(0)).alias(
            name
        )
        for name, pattern in type_patterns.items()
    ]
    is_mapped = col("json_key").isin(source.mapping.top_level_keys).alias("is_mapped")
    return (
        by_type.count()
        .groupBy("delivery_day", "json_key", is_mapped)
        .agg(F.sum("count").alias("n_records"), *counts)
    )


def measure_delivery_lag(log: JsonSource) -> DataFrame:
    """Return the record count, maximum delay and cumulative completeness per event day and delivery day."""
    delay = (epoch_micros(col("delivered_at")) - epoch_micros("ts")) / SECOND
    arrivals = (
        log.valid_rows()
        .filter(all_not_null("ts"))
        .groupBy(
            day_of("ts").alias("event_day"),
            day_of("delivered_at").alias("delivery_day"),
        )
        .agg(count("*").alias("n_records"), F.max(delay).alias("max_delay_seconds"))
    )
    day_window = Window.partitionBy("event_day")
    running_total, total = (
        F.sum("n_records").over(window)
        for window in (day_window.orderBy("delivery_day"), day_window)
    )
    return arrivals.withColumn("complete_share", running_total / total)
