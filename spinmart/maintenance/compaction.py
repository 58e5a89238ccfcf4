"""Compaction of many small raw files into a few Parquet files, called bundles.

Listing and opening files dominates the time to load single-record files. Bundles preserve each file's
contents byte for byte and can be loaded like any other raw source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from spinmart.scratch import materialize
from spinmart.sources.files import is_record
from spinmart.sources.warehouse import Warehouse

SONG_BUNDLES = "song_bundles"

# A redelivered path is a new revision and is stored alongside the earlier one.
_FILE_KEY = ["file_path", "delivered_at"]


def compact_files(
    warehouse: Warehouse, files: DataFrame, bundle_bytes: int = 512 * 1024**2
) -> None:
    """Append the non-blank files that are not yet compacted, in bundles of about ``bundle_bytes`` of text."""
    new_files = files.filter(is_record()).select(
        *_FILE_KEY, "body", octet_length("body").cast("long").alias("n_bytes")
    )
    warehouse.ensure(SONG_BUNDLES, new_files.schema)
    if warehouse.batches(SONG_BUNDLES):
        new_files = new_files.join(warehouse.read(SONG_BUNDLES), _FILE_KEY, "left_anti")
    # The size calculation and the write share this materialized copy, so each small file is opened only once.
    new_files = materialize(new_files)
    total_bytes = new_files.agg(F.sum("n_bytes")).first()[0]
    if total_bytes:
        bundled = new_files.repartition(
            math.ceil(total_bytes / bundle_bytes), *_FILE_KEY
        )
        warehouse.append(SONG_BUNDLES, bundled.sortWithinPartitions("file_path"))
