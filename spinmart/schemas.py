"""Schema definitions for the two staging tables and the five star schema tables.

Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
WHOLE_DECIMAL = DecimalType(18, 0)
DEGREES = DecimalType(7, 4)
TIMESTAMP = TimestampNTZType()

REQUIRED = "required"


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum size of loaded text in UTF-8 bytes; ``required`` means NOT NULL."""

    name: str
    type: DataType
    width: int | None = None
    required: bool = False


# Partition columns for appended tables: one partition per batch, with one subpartition per file.
BATCH_COLUMN = "batch_id"
PART_COLUMN = "part_no"


class Layout(NamedTuple):
    """A table's storage layout: partitioning, sort order and hidden columns."""

    partition_by: Sequence[str] = (BATCH_COLUMN, PART_COLUMN)
    sort_by: Sequence[str] = ()
    hidden: Sequence[tuple[str, str, str]] = ()
    """Columns that are stored but not exposed, as (name, type, default SQL expression) tuples."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``primary_key`` is audited but not enforced. ``identity`` names a column that is generated on
    insert.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    identity: str | None = None
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields supplied on insert: all except the identity column."""
        return [field for field in self.fields if field.name != self.identity]

    @property
    def required_columns(self) -> list[str]:
        """The supplied columns that must not be null."""
        return [field.name for field in self.supplied_fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Parquet tables do not preserve NOT NULL, so it is recorded as a column comment."""
        return StructType(
            [
                StructField(
                    field.name,
                    field.type,
                    metadata={"comment": REQUIRED} if field.required else None,
                )
                for field in self.fields
            ]
        )


# Staged rows store their delivery date so that a bad delivery can be rolled back.
_DELIVERY_LAYOUT = Layout(hidden=(("delivery_day", "date", "NULL"),))

# Spark ignores Parquet statistics for TIMESTAMP_NTZ, so sorting alone would not enable data skipping. Partition
# by month, and rely on play_day statistics to skip files, row groups and pages within a month.
_TIME_LAYOUT = Layout(
    partition_by=(BATCH_COLUMN, "play_month", PART_COLUMN),
    sort_by=("start_time",),
    hidden=(
        ("play_day", "date", "date(start_time)"),
        ("play_month", "date", "trunc(date(start_time), 'month')"),
    ),
)

STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("artist_name", TEXT, width=500),
        Field("auth", TEXT, width=30),
        Field("first_name", TEXT, width=50),
        Field("gender", TEXT, width=1),
        Field("item_in_session", INT),
        Field("last_name", TEXT, width=50),
        Field("length", WHOLE_DECIMAL),
        Field("level", TEXT, width=4),
        Field("location", TEXT, width=100),
        Field("method", TEXT, width=3),
        Field("page", TEXT, width=40),
        Field("registration", WHOLE_DECIMAL),
        Field("session_id", BIGINT),
        Field("song", TEXT, width=300),
        Field("status", SMALLINT),
        Field("ts", TIMESTAMP),
        Field("user_agent", TEXT, width=200),
        Field("user_id", BIGINT),
    ),
    layout=_DELIVERY_LAYOUT,
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("artist_id", TEXT, width=18),
        Field("artist_latitude", DEGREES),
        Field("artist_longitude", DEGREES),
        Field("artist_location", TEXT, width=300),
        Field("artist_name", TEXT, width=500),
        Field("song_id", TEXT, width=18),
        Field("title", TEXT, width=300),
        Field("duration", WHOLE_DECIMAL),
        Field("year", SMALLINT),
    ),
    layout=_DELIVERY_LAYOUT,
)

SONGPLAY = Table(
    "songplay",
    (
        Field("songplay_id", BIGINT, required=True),
        Field("start_time", TIMESTAMP, required=True),
        Field("user_id", BIGINT, required=True),
        Field("level", TEXT),
        Field("song_id", TEXT, required=True),
        Field("artist_id", TEXT, required=True),
        Field("session_id", BIGINT),
        Field("location", TEXT),
        Field("user_agent", TEXT),
    ),
    primary_key="songplay_id",
    identity="songplay_id",
    layout=_TIME_LAYOUT,
)

USERS = Table(
    "users",
    (
        Field("user_id", BIGINT, required=True),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("gender", TEXT),
        Field("level", TEXT),
    ),
    primary_key="user_id",
    layout=Layout(sort_by=("level",)),
)

SONGS = Table(
    "songs",
    (
        Field("song_id", TEXT, required=True),
        Field("title", TEXT),
        Field("artist_id", TEXT, required=True),
        Field("year", SMALLINT),
        Field("duration", WHOLE_DECIMAL),
    ),
    primary_key="song_id",
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", TEXT, required=True),
        Field("name", TEXT),
        Field("location", TEXT),
        Field("latitude", DEGREES),
        Field("longitude", DEGREES),
    ),
    primary_key="artist_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", TIMESTAMP, required=True),
        Field("hour", SMALLINT),
        Field("day", SMALLINT),
        Field("week", SMALLINT),
        Field("month", SMALLINT),
        Field("year", SMALLINT),
        Field("weekday", SMALLINT),
    ),
    primary_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES


def layout_for(columns: Sequence[str]) -> Layout:
    """Return the layout of the declared table whose columns are a prefix of ``columns``, or the default layout.

    This lets copies and quarantine tables inherit the layout of their source table.
    """
    matching_layouts = (
        table.layout
        for table in ALL_TABLES
        if list(columns[: len(table.fields)]) == table.columns
    )
    return next(matching_layouts, Layout())
