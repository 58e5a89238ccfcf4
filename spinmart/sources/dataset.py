"""Readers for a dataset directory containing a service's raw, staging and star schema data as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spinmart.schemas import SONGPLAY, STAGING_EVENTS, STAGING_SONGS, USERS
from spinmart.sources.delivery import Delivery
from spinmart.sources.files import ensure_min_parallelism
from spinmart.sources.json_records import JsonSource, PathMapping


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<name>.parquet`` with declared schemas. Jobs never write to the directory."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def events(self) -> DataFrame:
        """The staged request log."""
        return self._read("staging_events", STAGING_EVENTS.schema)

    @property
    def catalogue(self) -> DataFrame:
        """The staged song catalogue."""
        return self._read("staging_songs", STAGING_SONGS.schema)

    @property
    def facts(self) -> DataFrame:
        """The fact table written by previous runs."""
        return self._read("past_songplay", SONGPLAY.schema)

    @property
    def users(self) -> DataFrame:
        """The user dimension written by previous runs, with one row per play."""
        return self._read("past_users", USERS.schema)

    @property
    def log_lines(self) -> DataFrame:
        """The raw records of a new log delivery."""
        return self._read(
            "log_lines",
            "file_path string, line_no bigint, delivered_at timestamp_ntz, body string",
        )

    @property
    def song_files(self) -> DataFrame:
        """The raw records of a new catalogue delivery."""
        files = self._read(
            "song_files", "file_path string, delivered_at timestamp_ntz, body string"
        )
        return files.select(
            "file_path", lit(1).cast("long").alias("line_no"), "delivered_at", "body"
        )

    def log_mapping(self) -> PathMapping:
        """Eagerly read and validate the log's JSONPath mapping."""
        return PathMapping.from_rows(
            STAGING_EVENTS,
            self._read("log_jsonpaths", "column_no bigint, json_path string"),
        )

    def raw_log(self) -> JsonSource:
        """Return the delivered log as a JSON source."""
        return JsonSource(ensure_min_parallelism(self.log_lines), self.log_mapping())

    def raw_catalogue(self) -> JsonSource:
        """Return the delivered catalogue as a JSON source."""
        return JsonSource(
            ensure_min_parallelism(self.song_files), PathMapping.by_name(STAGING_SONGS)
        )

    def delivery(self) -> Delivery:
        return Delivery(self.raw_log(), self.raw_catalogue())
