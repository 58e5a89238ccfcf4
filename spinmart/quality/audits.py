"""Table audits: duplicate keys, required columns, orphan keys and column profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, octet_length, when

from spinmart.functions.calendar import epoch_micros
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import SONG_NAME
from spinmart.operators.basics import union_by_name
from spinmart.operators.constraints import find_duplicate_keys
from spinmart.plans import star
from spinmart.schemas import ARTISTS, SONGPLAY, SONGS, TEXT, TIMESTAMP, Table


def find_duplicate_primary_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Find duplicate primary keys among the rows that satisfy their table's NOT NULL constraints.

    Keys are returned as strings, with timestamps converted to epoch microseconds.
    """

    def audit_table(table: Table, df: DataFrame) -> DataFrame:
        key = table.primary_key
        value = epoch_micros(key) if df.schema[key].dataType == TIMESTAMP else col(key)
        duplicates = find_duplicate_keys(
            df.filter(all_not_null(*table.required_columns)), key
        )
        return duplicates.select(
            lit(table.name).alias("table_name"),
            value.cast("string").alias("key_value"),
            "n_rows",
        )

    return union_by_name(audit_table(table, df) for table, df in tables.items())


def _build_null_report(
    table: Table, df: DataFrame, n_input: Column, n_null: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        n_input.alias("n_offered"),
        *[n_null[name].alias(name) for name in table.required_columns],
    )
    per_column = totals.fillna(0).unpivot(
        "n_offered", table.required_columns, "column_name", "n_null"
    )
    return per_column.select(
        lit(table.name).alias("table_name"), "column_name", "n_offered", "n_null"
    )


def count_missing_required_values(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count input rows and nulls for each required column whose input can be null.

    Fact counts are computed per song as plays times catalogue rows, without building the fact table.
    """

    def count_nulls(name: str) -> Column:
        return count_if(col(name).isNull())

    def count_by_song(df: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
        return df.groupBy(*SONG_NAME).agg(
            count("*").alias(count_col),
            *[count_nulls(name).alias(name) for name in columns],
        )

    play_cols = ["start_time", "user_id"]
    recording_cols = ["song_id", "artist_id"]
    plays = count_by_song(
        star.select_play_details(star.filter_matchable_plays(events)),
        "n_plays",
        play_cols,
    )
    matches = plays.join(
        count_by_song(
            star.select_matchable_recordings(catalogue), "n_records", recording_cols
        ),
        SONG_NAME,
    )
    null_counts = {name: F.sum(col(name) * col("n_records")) for name in play_cols}
    null_counts |= {name: F.sum(col(name) * col("n_plays")) for name in recording_cols}

    reports = [
        _build_null_report(
            SONGPLAY, matches, F.sum(col("n_plays") * col("n_records")), null_counts
        )
    ]
    for table, df in (
        (SONGS, star.build_song_rows(catalogue)),
        (ARTISTS, star.build_artist_rows(catalogue)),
    ):
        reports.append(
            _build_null_report(
                table,
                df,
                count("*"),
                {name: count_nulls(name) for name in table.required_columns},
            )
        )
    return union_by_name(reports)


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values in the facts that are missing from the corresponding dimension."""

    def find_orphans(key: str, dimension: DataFrame) -> DataFrame:
        fact_keys = facts.groupBy(key).agg(
            count("*").alias("n_facts"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        return fact_keys.join(
            dimension.select(key).distinct(), key, "left_anti"
        ).select(
            lit(key).alias("column_name"),
            col(key).cast("string").alias("key_value"),
            "n_facts",
            "first_seen",
            "last_seen",
        )

    return union_by_name(
        find_orphans(key, dimension) for key, dimension in dimensions.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency and maximum string size in bytes.

    Columns are aggregated separately in their native types. With a columnar format, each value is still read once.
    """

    def value_counts(name: str) -> DataFrame:
        n_bytes = (
            octet_length(name)
            if df.schema[name].dataType == TEXT
            else lit(None).cast("int")
        )
        counts = df.groupBy(name).agg(count("*").alias("n"))
        return counts.select(
            lit(name).alias("column_name"),
            "n",
            all_not_null(name).alias("is_value"),
            n_bytes.alias("n_bytes"),
        )

    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    profiles = (
        union_by_name([*map(value_counts, df.columns), column_names_df])
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(~col("is_value"), col("n"))).alias("n_null"),
            count_if("is_value").alias("n_distinct"),
            F.max(when(col("is_value"), col("n"))).alias("top_count"),
            F.max("n_bytes").alias("max_bytes"),
        )
    )
    return profiles.fillna(0, ["n_rows", "n_null", "top_count"])
