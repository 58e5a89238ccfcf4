"""Individual steps of the staging load and star schema build, each run in isolation on a dataset folder.

They return intermediate results, which helps to trace where in the job a row was dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from spinmart.functions.conversion import convert_field, exceeds_max_bytes
from spinmart.functions.nulls import all_not_null
from spinmart.functions.requests import is_play
from spinmart.operators.constraints import (
    REJECTION,
    TOO_WIDE,
    Check,
    first_violation,
    find_duplicate_keys,
    require_not_null,
)
from spinmart.operators.ordering import sort_with_consecutive_ids
from spinmart.plans import etl, star
from spinmart.plans.inserts import insert
from spinmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create, populate and describe the catalogue's staging table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(STAGING_SONGS.name, STAGING_SONGS.schema)
    insert(warehouse, STAGING_SONGS, Dataset(spark, folder).catalogue)
    return etl.describe_tables(warehouse, [STAGING_SONGS.name])


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the staged catalogue from a database that also holds users, and describe the remaining tables."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(
        spark, staging_songs=dataset.catalogue, users=dataset.users
    )
    warehouse.drop(STAGING_SONGS.name)
    return etl.describe_tables(
        warehouse,
        [name for name in (STAGING_SONGS.name, USERS.name) if warehouse.exists(name)],
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored copy of the staged song catalogue through the Spark catalog."""
    return Warehouse.scratch(
        spark, staging_songs=Dataset(spark, folder).catalogue
    ).read(STAGING_SONGS.name)


def insert_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the users from the staged plays to the existing user dimension."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark, users=dataset.users)
    insert(warehouse, USERS, star.build_user_rows(dataset.events))
    return warehouse.read(USERS.name)


def sorted_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user dimension ordered by its sort key, the subscription level, and read it back."""
    warehouse = Warehouse.scratch(spark)
    insert(warehouse, USERS, Dataset(spark, folder).users)
    return warehouse.read(USERS.name)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select each catalogue record's artist columns, renamed to match the dimension."""
    return star.select_artist_attributes(Dataset(spark, folder).catalogue)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct artist rows, including those with a null id."""
    return star.build_artist_rows(Dataset(spark, folder).catalogue)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play events."""
    return Dataset(spark, folder).events.filter(is_play())


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events with a non-null ``user_id``."""
    return Dataset(spark, folder).events.filter(all_not_null("user_id"))


def filter_and(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays with a non-null ``user_id``, which feed the user dimension."""
    return Dataset(spark, folder).events.filter(is_play() & all_not_null("user_id"))


def join_inner_two_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join plays to catalogue records, including rows that the fact table would reject."""
    dataset = Dataset(spark, folder)
    return star.join_plays_to_catalogue(dataset.events, dataset.catalogue)


def _read_parsed_log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return (
        Dataset(spark, folder)
        .raw_log()
        .valid_rows()
        .select("file_path", "line_no", *columns)
    )


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each valid log record's user id to an integer, whether the raw value is a number, a string or empty."""
    return _read_parsed_log(spark, folder, "user_id")


def epoch_millis_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each valid log record's epoch milliseconds to a timestamp."""
    return _read_parsed_log(spark, folder, "ts")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each valid catalogue record's numeric columns to their declared types."""
    numeric_columns = ["artist_latitude", "artist_longitude", "duration", "year"]
    return (
        Dataset(spark, folder)
        .raw_catalogue()
        .valid_rows()
        .select("file_path", *numeric_columns)
    )


def _extract_calendar_field(
    spark: SparkSession, folder: str, field_name: str
) -> DataFrame:
    return star.build_time_rows(Dataset(spark, folder).facts).select(
        "start_time", field_name
    )


def extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's hour, 0 to 23."""
    return _extract_calendar_field(spark, folder, "hour")


def extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's day of the month."""
    return _extract_calendar_field(spark, folder, "day")


def extract_week(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's ISO-8601 week."""
    return _extract_calendar_field(spark, folder, "week")


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's month, 1 to 12."""
    return _extract_calendar_field(spark, folder, "month")


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's calendar year."""
    return _extract_calendar_field(spark, folder, "year")


def extract_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each fact's day of the week, where Sunday is 0."""
    return _extract_calendar_field(spark, folder, "weekday")


def identity_key(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign consecutive ids from 0 to the stored facts, ordered by their column values."""
    facts = Dataset(spark, folder).facts.select(*star.FACT_COLUMNS)
    order = [asc_nulls_last(name) for name in star.FACT_COLUMNS]
    return sort_with_consecutive_ids(facts, order, SONGPLAY.identity).select(
        *SONGPLAY.columns
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song dimension's input rows, each with its first null required column, if any."""
    validated_df = require_not_null(
        star.build_song_rows(Dataset(spark, folder).catalogue), SONGS.required_columns
    )
    return validated_df.select(
        *SONGS.columns, col(f"{REJECTION}.column_name").alias("missing_column")
    )


def check_string_width(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed log records, each with the first column that exceeds its byte limit, if any."""
    fields = [field for field in STAGING_EVENTS.fields if field.width]
    violation = first_violation(
        Check(exceeds_max_bytes(field), TOO_WIDE, field.name) for field in fields
    )
    raw_df = Dataset(spark, folder).raw_log().texts().filter("well_formed")
    records = raw_df.withColumns(
        {field.name: expr(convert_field(field)) for field in fields}
    )
    return records.select(
        "file_path", "line_no", violation["column_name"].alias("too_wide_column")
    )


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find the primary keys that would be duplicated in the artist dimension."""
    artists = star.build_artist_rows(Dataset(spark, folder).catalogue)
    return find_duplicate_keys(
        artists.filter(all_not_null(*ARTISTS.required_columns)), ARTISTS.primary_key
    )
