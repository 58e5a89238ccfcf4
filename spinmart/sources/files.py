"""Read raw records from files under a location.

A location is a path prefix: it matches every file whose path starts with it, at any depth, and it
may end in the middle of a name. Spark cannot read files or directories named ``_*`` or ``.*``, so a location
that includes one is rejected. Hadoop's own marker files are exempt.

Raw records have the columns ``file_path``, ``line_no``, ``delivered_at`` and ``body``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from enum import Enum
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    unix_micros,
    url_decode,
)

from spinmart.functions.calendar import from_epoch_micros
from spinmart.sizes import estimate_size_bytes
from spinmart.sources.filesystem import StoragePath

_MIN_BYTES_PER_TASK = 256 * 1024
_SPLIT_BYTES = 64 * 1024**2

# Names that Hadoop and Spark use for marker files, checksums and uncommitted output.
_MARKER_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


class HiddenFilesError(OSError):
    """Raised when a location contains hidden paths that Spark would silently skip."""


class Framing(Enum):
    """How records are delimited within a file."""

    LINES = "lines"
    WHOLE_FILE = "whole-file"


def is_record() -> Column:
    """Return whether ``body`` contains anything other than spaces, tabs and line endings."""
    return col("body").startswith("{") | col("body").rlike(r"[^ \t\r\n]")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _as_glob(location: str) -> str:
    return _escape_glob(location) + ("" if location.endswith("/") else "*")


def _text_options(framing: Framing) -> dict[str, object]:
    # Split on line feeds only. A carriage return is JSON whitespace and may appear in the middle of a record.
    return {
        "recursiveFileLookup": True,
        "wholetext": framing is Framing.WHOLE_FILE,
        "lineSep": "\n",
    }


def _find_hidden_paths(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield paths under ``location`` that Spark would skip, excluding markers, by globbing one level at a time."""
    parent_dir, _, name_prefix = location.rpartition("/")
    base_length = len(StoragePath(spark, parent_dir or ".").uri()) + 1
    level_glob = f"{_escape_glob(location)}*"
    hidden_glob = (
        level_glob
        if name_prefix.startswith(("_", "."))
        else None if name_prefix else f"{_escape_glob(location)}[_.]*"
    )
    while StoragePath(spark, level_glob).matches(limit=0) is None:
        for path in StoragePath(spark, hidden_glob).matches() if hidden_glob else []:
            if not any(map(_MARKER_PATTERN.fullmatch, path[base_length:].split("/"))):
                yield path
        level_glob, hidden_glob = f"{level_glob}/*", f"{level_glob}/[_.]*"


def _check_no_hidden_paths(spark: SparkSession, location: str) -> None:
    if hidden_paths := list(islice(_find_hidden_paths(spark, location), 20)):
        raise HiddenFilesError(
            f"Spark cannot read names that start with _ or a dot: {', '.join(hidden_paths)}"
        )


def _read_text(spark: SparkSession, location: str, framing: Framing) -> DataFrame:
    # Spark logs a stack trace for every glob pattern, so pass explicit paths when there are few matches.
    matches = StoragePath(spark, _as_glob(location)).matches(limit=1000)
    if matches == []:
        raise FileNotFoundError(f"No path starts with {location}")
    _check_no_hidden_paths(spark, location)
    paths = list(map(_escape_glob, matches)) if matches else _as_glob(location)
    return spark.read.text(paths, **_text_options(framing))


def _record_columns(framing: Framing) -> list[Column]:
    return [
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
            "file_path"
        ),
        lit(1 if framing is Framing.WHOLE_FILE else None).cast("long").alias("line_no"),
        from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
            "delivered_at"
        ),
        col("value").alias("body"),
    ]


def read_records(spark: SparkSession, location: str, framing: Framing) -> DataFrame:
    """Read raw records under ``location``, including blank ones, in a single pass without numbering lines."""
    records = _read_text(spark, location, framing).select(*_record_columns(framing))
    # Each task reads only a few dozen files, so rebalance whole-file records to avoid small output files.
    return records.hint("rebalance") if framing is Framing.WHOLE_FILE else records


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read line-delimited files with line numbers, at the cost of a second pass.

    Large files are still split into blocks and read in parallel. The first pass counts the lines in each block.
    """
    lines = _read_text(spark, location, Framing.LINES).select(
        *_record_columns(Framing.LINES),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )
    blocks = lines.groupBy("file_path", "block").agg(
        count("*").alias("n_lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = blocks.select(
        "file_path", "block", (cumulative_lines - col("last")).alias("shift")
    )
    return lines.join(offsets, ["file_path", "block"]).select(
        "file_path",
        (col("position") + col("shift")).alias("line_no"),
        "delivered_at",
        "body",
    )


def stream_records(
    spark: SparkSession, location: str, framing: Framing, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw records as files arrive under ``location``. Hidden paths are checked only at startup."""
    _check_no_hidden_paths(spark, location)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(_as_glob(location), **_text_options(framing)).select(
        *_record_columns(framing)
    )


def ensure_min_parallelism(records: DataFrame) -> DataFrame:
    """Repartition records across cores when the input files are too small to yield enough splits.

    Raw text compresses so well that a single Parquet row group can take minutes to parse. Large
    inputs already have enough splits and are not shuffled.
    """
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(records)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        records.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _SPLIT_BYTES
        else records
    )


def list_source_files(records: DataFrame, locations: Sequence[str]) -> DataFrame:
    """List the files with records under each location, with their record and byte counts."""
    file_stats = (
        records.filter(is_record())
        .groupBy("file_path")
        .agg(
            count("*").alias("n_records"), F.sum(octet_length("body")).alias("n_bytes")
        )
    )
    matching_locations = F.filter(
        lit(sorted(set(locations))),
        lambda location: col("file_path").startswith(location),
    )
    return file_stats.select(
        explode(matching_locations).alias("location"),
        "file_path",
        "n_records",
        "n_bytes",
    )
