"""Readers for a delivery: the raw request log and song catalogue loaded by one run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from spinmart.schemas import STAGING_EVENTS, STAGING_SONGS
from spinmart.sources.files import Framing, read_numbered_lines, read_records
from spinmart.sources.json_records import JsonSource, PathMapping


class Delivery(NamedTuple):
    """The log and catalogue sources, in load order."""

    log: JsonSource
    catalogue: JsonSource


def read_log_source(
    spark: SparkSession, location: str, mapping_file: str, *, numbered: bool = False
) -> JsonSource:
    """Read the JSON Lines request log under ``location``. The mapping is validated before any data is read."""
    mapping = PathMapping.from_file(spark, STAGING_EVENTS, mapping_file)
    records = (
        read_numbered_lines(spark, location)
        if numbered
        else read_records(spark, location, Framing.LINES)
    )
    return JsonSource(records, mapping)


def read_catalogue_source(
    spark: SparkSession, location: str, framing: Framing = Framing.WHOLE_FILE
) -> JsonSource:
    """Read the song catalogue under ``location``, mapping JSON keys to staging columns by name."""
    return JsonSource(
        read_records(spark, location, framing), PathMapping.by_name(STAGING_SONGS)
    )


def read_delivery(
    spark: SparkSession,
    log_location: str,
    mapping_file: str,
    catalogue_location: str,
    catalogue_framing: Framing = Framing.WHOLE_FILE,
) -> Delivery:
    """Read the log and catalogue from JSON files in nested directories."""
    log = read_log_source(spark, log_location, mapping_file)
    return Delivery(
        log, read_catalogue_source(spark, catalogue_location, catalogue_framing)
    )
