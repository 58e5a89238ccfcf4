"""Incremental load of the staged catalogue from a growing folder of single-object JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spinmart.operators.basics import union_by_name
from spinmart.operators.constraints import REJECTION
from spinmart.plans.inserts import insert
from spinmart.schemas import STAGING_SONGS
from spinmart.scratch import checkpoint
from spinmart.sources.files import is_record
from spinmart.sources.folders import list_files, read_files
from spinmart.sources.json_records import JsonSource, PathMapping
from spinmart.sources.warehouse import Warehouse

# Both are dropped with the staging table, so every file is reprocessed after a reset.
LEDGER_TABLE = f"{STAGING_SONGS.name}__ledger"
_INBOX_TABLE = f"{STAGING_SONGS.name}__inbox"


def _build_ledger_entries(source: JsonSource, run_no: int) -> DataFrame:
    is_valid = col(REJECTION).isNull()
    song_columns = {name: when(is_valid, col(name)) for name in ("song_id", "title")}
    records = source.rows().withColumns(
        {"status": when(is_valid, "loaded").otherwise("invalid"), **song_columns}
    )
    blank_files = source.records.filter(~is_record()).withColumn("status", lit("blank"))
    return union_by_name([records, blank_files]).select(
        "file_path", lit(run_no).alias("run_no"), "n_bytes", "status", *song_columns
    )


def sync_catalogue(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the unprocessed files under ``folder`` and return the ledger of all processed files.

    Every file gets an entry, regardless of its name: ``loaded``, ``blank`` or ``invalid`` (quarantined). A run saves
    the raw file contents first and writes the ledger last, so the next call resumes an interrupted run from that copy.
    """
    run_no = len(warehouse.batches(LEDGER_TABLE)) + 1
    batch_id = f"sync-{run_no}"
    if not warehouse.has_batch(_INBOX_TABLE, batch_id):
        paths = list_files(warehouse.spark, folder)
        if run_no > 1:
            paths = checkpoint(
                paths.join(warehouse.read(LEDGER_TABLE), "file_path", "left_anti")
            )
        warehouse.append(_INBOX_TABLE, read_files(folder, paths), batch_id)
    source = JsonSource(
        warehouse.read_batch(_INBOX_TABLE, batch_id), PathMapping.by_name(STAGING_SONGS)
    )
    insert(warehouse, STAGING_SONGS, source.rows(), batch_id=batch_id)
    warehouse.append(LEDGER_TABLE, _build_ledger_entries(source, run_no), batch_id)
    warehouse.drop(_INBOX_TABLE)
    return warehouse.read(LEDGER_TABLE)
