"""Distributed listing and selective reading of directory trees with many small files.

Spark's built-in file sources collect the whole listing on the driver, skip empty files and those named ``_*`` or
``.*``, and cannot restrict a read to paths listed in a table. Here, tasks access files through PyArrow, which
supports local and mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spinmart.operators.basics import union_by_name
from spinmart.scratch import checkpoint
from spinmart.sources.filesystem import StoragePath

# Opening a file costs far more than its row size suggests, so tasks are sized by path count.
_PATHS_PER_TASK = 5000
_MIN_PATHS_PER_TASK = 500

# Maximum number of files whose contents a task holds in memory at once.
_FILES_PER_BATCH = 100


def _repartition_paths(paths: DataFrame, n_paths: int) -> DataFrame:
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_paths // _PATHS_PER_TASK, min(n_paths // _MIN_PATHS_PER_TASK, n_cores), 1
    )
    return paths.repartition(n_partitions, "file_path")


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List files recursively, with ``file_path`` relative to ``root_dir``. Each level of the tree is one job."""
    uri = StoragePath(spark, root_dir).escaped_uri()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                if entries := filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{path}")
                ):
                    entry_paths = [
                        f"{path}/{entry.base_name}".lstrip("/") for entry in entries
                    ]
                    yield pa.record_batch(
                        [entry_paths, [entry.is_file for entry in entries]],
                        ["file_path", "is_file"],
                    )

    levels = []
    pending_dirs = spark.sql("SELECT '' AS file_path")
    while n_dirs := pending_dirs.count():
        level = _repartition_paths(pending_dirs, n_dirs).mapInArrow(
            list_entries, "file_path string, is_file boolean"
        )
        levels.append(checkpoint(level))
        pending_dirs = levels[-1].filter("NOT is_file")
    return union_by_name(levels).filter("is_file").select("file_path")


def read_files(root_dir: str, paths: DataFrame) -> DataFrame:
    """Read each ``file_path`` under ``root_dir`` as one raw record with ``n_bytes``, preserving the original bytes."""
    uri = StoragePath(paths.sparkSession, root_dir).escaped_uri()
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "delivered_at": pa.timestamp("us"),
            "content": pa.binary(),
        }
    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def read_record(path: str) -> dict:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return dict(
                    zip(
                        arrow_schema.names,
                        (
                            path,
                            filesystem.get_file_info(f"{root}/{path}").mtime,
                            stream.read(),
                        ),
                    )
                )

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk_paths = (
                    batch["file_path"].slice(start, _FILES_PER_BATCH).to_pylist()
                )
                yield pa.RecordBatch.from_pylist(
                    [read_record(path) for path in chunk_paths], arrow_schema
                )

    spark_schema = "file_path string, delivered_at timestamp_ntz, content binary"
    return (
        _repartition_paths(paths, paths.count())
        .mapInArrow(read_contents, spark_schema)
        .selectExpr(
            "file_path",
            "1L AS line_no",
            "delivered_at",
            "string(content) AS body",
            "bigint(length(content)) AS n_bytes",
        )
    )
