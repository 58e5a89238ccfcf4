"""Helpers for starting streaming jobs and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinmart.scratch import new_scratch_path
from spinmart.session import get_shuffle_partitions, temporary_settings
from spinmart.sources.filesystem import StoragePath

# State that is never evicted outgrows the heap, so store it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its warehouse batch ID.

    The ID is stable across retries. It includes the query ID because every checkpoint numbers its batches from 0.
    """

    def process_with_batch_id(batch_df: DataFrame, batch_no: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"stream-{query_id}-{batch_no}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_batch_id
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a job or resume it from its checkpoint. The number of state ``partitions`` is fixed on the first run."""
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_CONFIG.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    # A query copies the session config on startup, so the caller's settings can be restored afterwards.
    with temporary_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_location).start()


def _write_in_batches(df: DataFrame, output_dir: StoragePath, n_batches: int) -> None:
    """Write the rows of ``df`` unchanged, split in stored order into partitions ``batch=0``, ``batch=1`` and so on."""
    indexed_df = df.withColumn("batch", monotonically_increasing_id())
    boundaries = indexed_df.agg(
        percentile_approx(
            "batch", [n / n_batches for n in range(1, n_batches + 1)], 100
        )
    ).first()[0]
    batch_no = sum(
        ((col("batch") > boundary).cast("int") for boundary in (boundaries or [])[:-1]),
        lit(0),
    )
    indexed_df.withColumn("batch", batch_no).write.partitionBy("batch").parquet(
        str(output_dir)
    )


def replay(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], n_batches: int = 3
) -> None:
    """Replay ``df`` through a streaming job as ``n_batches`` batches of files, for backfills or testing.

    The job is stopped midway, and a new query resumes from its checkpoint.
    """
    spark = df.sparkSession
    root = StoragePath(spark, new_scratch_path(spark, "replay"))
    staging_dir = root / "waiting"
    landing_dir = root / "landing"
    _write_in_batches(df, staging_dir, n_batches)
    landing_dir.make_folder()
    landing_dir.remove_at_exit()
    batches = [
        name
        for name in (f"batch={batch_no}" for batch_no in range(n_batches))
        if (staging_dir / name).exists()
    ]
    partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )

    for batch_group in (batches[: len(batches) // 2], batches[len(batches) // 2 :]):
        stream = spark.readStream.schema(df.schema).parquet(
            str(landing_dir), recursiveFileLookup=True
        )
        query = start(spark, job(stream), str(root / "checkpoint"), partitions)
        try:
            for name in batch_group:
                (staging_dir / name).move_to(landing_dir / name)
                query.processAllAvailable()
        finally:
            query.stop()
