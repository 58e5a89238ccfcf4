"""A database of managed Parquet tables in the Spark catalog, with atomic writes.

A plain append can be duplicated on restart, and a failed overwrite loses rows, so writes are staged first.
An append is then moved into the table as one named partition, a replacement is renamed to the target table,
and rewritten partitions are swapped in using a plan that can be resumed after a restart. This requires atomic
directory renames, as provided by HDFS and hierarchical cloud stores, and a single writer per table at a time.
Stored rows are only ever deleted through the catalog, by dropping tables or partitions.

Names with a double underscore, such as ``songplay__rejects``, are reserved for a table's auxiliary tables.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from spinmart.concurrency import run_concurrently
from spinmart.schemas import BATCH_COLUMN, PART_COLUMN, Layout, layout_for
from spinmart.scratch import new_scratch_path
from spinmart.sources.filesystem import StoragePath

_DEFINITION_FILE = "_table.json"
_INCOMING = "__incoming"
_RETIRED = "__retired"
_PATCH = "__patch"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_LABEL = r"[A-Za-z0-9][\w.-]*"


class MergedBatchError(LookupError):
    """Raised when reading a batch whose rows were merged with the others by a table replacement."""


def new_batch_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _validate_name(name: str, pattern: str = r"[A-Za-z]\w*") -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"The name {name!r} does not have the form {pattern}")
    return name


def _quote_sql_string(text: object) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", str(text)) + "'"


def _list_partition_paths(directory: StoragePath, columns: Sequence[str]) -> list[str]:
    """List the relative partition paths under a directory, such as ``a=1/b=2``."""
    names = [name for name in directory.names() if name.startswith(f"{columns[0]}=")]
    if len(columns) == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_partition_paths(directory / name, columns[1:])
    ]


def _partition_spec(path: str) -> str:
    pairs = [segment.split("=") for segment in path.split("/")]
    assignments = [
        f"{column} = {'NULL' if value == _NULL_PARTITION_VALUE else _quote_sql_string(unquote(value))}"
        for column, value in pairs
    ]
    return f"PARTITION ({', '.join(assignments)})"


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to one file per small partition. Splitting skewed ones requires AQE, which stateful streams lack."""
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return (
        df.hint("rebalance", *partition_by)
        if aqe_enabled
        else df.repartition(*partition_by)
    )


class _TableDefinition(NamedTuple):
    """The metadata needed to register a table. Its file identifies the containing directory as a table."""

    schema: StructType
    layout: Layout

    def to_json(self) -> str:
        return json.dumps(
            {"schema": self.schema.jsonValue(), "layout": self.layout._asdict()}
        )

    @classmethod
    def from_json(cls, text: str) -> _TableDefinition:
        content = json.loads(text)
        return cls(StructType.fromJson(content["schema"]), Layout(**content["layout"]))

    def hidden(self) -> list[Sequence[str]]:
        system_columns = [
            (BATCH_COLUMN, "string", "NULL"),
            (PART_COLUMN, "int", "spark_partition_id()"),
        ]
        missing_names = set(self.layout.partition_by) - set(self.schema.names)
        return [
            *self.layout.hidden,
            *[column for column in system_columns if column[0] in missing_names],
        ]

    def arranged(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Add missing hidden columns and sort each task's rows by ``partition_by``, then the layout's sort keys."""
        input_columns = df.columns
        missing_exprs = [
            f"CAST({expr} AS {data_type}) AS {name}"
            for name, data_type, expr in self.hidden()
            if name not in input_columns
        ]
        sort_keys = [*partition_by, *map(asc_nulls_last, self.layout.sort_by)]
        return df.selectExpr("*", *missing_exprs).sortWithinPartitions(*sort_keys)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, preserving any hidden columns it already has."""
        hidden_fields = [
            df.schema[name] for name, _, _ in self.hidden() if name in df.columns
        ]
        return df.to(StructType([*self.schema, *hidden_fields]))


class Warehouse:
    """Manages ``database``, creating it if needed in ``location`` or Spark's default warehouse directory."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _validate_name(database)
        location_clause = (
            f"LOCATION {_quote_sql_string(StoragePath(spark, location).uri())}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        self.root = StoragePath(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        self._swapping: set[str] = set()
        stored_tables = self._table_folders()
        self._attach([name for name in stored_tables if not self.exists(name)])
        for name in stored_tables:
            if name.endswith(_RETIRED):
                self._settle_replacement(name.removesuffix(_RETIRED))
            elif name.endswith(_PATCH):
                self._apply_patch(name.removesuffix(_PATCH))
            elif (self._folder(name) / "_pending").names():
                spark.catalog.recoverPartitions(self.qualified(name))

    @classmethod
    def scratch(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Create a database in the session's shared scratch directory and write ``tables`` to it."""
        warehouse = cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )
        run_concurrently(
            spark, lambda name: warehouse.append(name, tables[name]), tables
        )
        return warehouse

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{_validate_name(name)}`"

    def tables(self) -> list[str]:
        """List the tables created through a warehouse, in this session or an earlier one."""
        return [
            name
            for name in self._table_folders()
            if not name.endswith((_INCOMING, _RETIRED, _PATCH))
        ]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read_placed(self, name: str) -> DataFrame:
        """Read a table including its hidden columns. Filtering on them enables data skipping."""
        if name in self._swapping:
            self._apply_patch(name)
        df = self.spark.table(self.qualified(name))
        # Spark only estimates a partitioned table's size from its files when there is a partition filter.
        return (
            df.filter(col(BATCH_COLUMN).isNotNull())
            if PART_COLUMN in df.columns
            else df
        )

    def read(self, name: str) -> DataFrame:
        if not self._is_own(name):
            return self.spark.table(self.qualified(name))
        return self.read_placed(name).select(self._definition(name).schema.names)

    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns, including hidden ones."""
        return list(self._definition(name).layout.partition_by)

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, failing if it exists. It supports ``append`` unless ``partition_by`` is set."""
        layout = Layout(partition_by) if partition_by else layout_for(schema.names)
        self._create(name, _TableDefinition(schema.toNullable(), layout))

    def ensure(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it is missing; otherwise validate that its partitioning matches ``partition_by``."""
        if not self.exists(name):
            self.create(name, schema, partition_by)
        elif self._chosen_partitioning(name) != list(partition_by):
            raise ValueError(
                f"The table {name} is not partitioned by {list(partition_by)}"
            )

    def drop(self, name: str) -> None:
        """Drop a table if it exists, along with its data and warehouse-managed auxiliary tables."""
        for other_name in self.root.names():
            if other_name.startswith(
                f"{_validate_name(name).lower()}__"
            ) and self._is_own(other_name):
                self._drop(other_name)
        self._drop(name)

    def mark(self, name: str, label: str) -> None:
        """Write a marker that persists for the lifetime of the table."""
        (self._folder(name) / f"_marks/{_validate_name(label, _LABEL)}").make_folder()

    def has_mark(self, name: str, label: str) -> bool:
        return (self._folder(name) / f"_marks/{_validate_name(label, _LABEL)}").exists()

    def marks(self, name: str, prefix: str = "") -> list[str]:
        """List the marker labels that start with ``prefix``, with the prefix removed."""
        labels = (self._folder(name) / "_marks").names()
        return [
            label.removeprefix(prefix) for label in labels if label.startswith(prefix)
        ]

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Check whether a batch is committed. Its data directory is the commit record, so the two cannot diverge."""
        return self._batch_folder(name, batch_id).exists()

    def batches(self, name: str) -> list[str]:
        """List the table's committed batch IDs."""
        return [
            path.removeprefix(f"{BATCH_COLUMN}=")
            for path in _list_partition_paths(self._folder(name), [BATCH_COLUMN])
        ]

    def read_batches(self, name: str, batch_ids: Sequence[str]) -> DataFrame:
        """Read the given batches, scanning only their partitions."""
        batch_filter = (
            f"{BATCH_COLUMN} IN ({', '.join(map(_quote_sql_string, batch_ids))})"
            if batch_ids
            else "false"
        )
        return (
            self.read_placed(name)
            .filter(batch_filter)
            .select(self._definition(name).schema.names)
        )

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """Read the rows from one batch that are still in the table."""
        if self.has_mark(name, f"merged.{batch_id}"):
            raise MergedBatchError(
                f"{name} was replaced, so the rows of {batch_id} can no longer be told apart"
            )
        return self.read_batches(name, [batch_id])

    @contextmanager
    def pending(
        self,
        name: str,
        df: DataFrame,
        batch_id: str,
        extra_partition_by: Sequence[str] = (),
        **options: object,
    ) -> Iterator[StoragePath]:
        """Stage ``df`` in a directory hidden from readers. Uncommitted files are deleted on exit.

        The directory is keyed by batch ID, so a restarted run overwrites the files from its interrupted attempt.
        """
        definition = self._definition(name)
        partition_by = [*extra_partition_by, *definition.layout.partition_by[1:]]
        staging_dir = (
            self._folder(name) / f"_pending/{_validate_name(batch_id, _LABEL)}"
        )
        try:
            writer = (
                definition.arranged(df, partition_by)
                .drop(BATCH_COLUMN)
                .write.options(**options)
            )
            writer.parquet(
                str(staging_dir / "rows"), mode="overwrite", partitionBy=partition_by
            )
            yield staging_dir / "rows"
        finally:
            staging_dir.remove()

    def commit(self, name: str, batch_id: str, staging_dir: StoragePath) -> None:
        """Move staged files into the table unless the batch is already committed. A missing directory means no rows."""
        batch_dir = self._batch_folder(name, batch_id)
        if not batch_dir.exists():
            staging_dir.make_folder()
            staging_dir.move_to(batch_dir)
        partition_paths = _list_partition_paths(
            batch_dir, self.partition_columns(name)[1:]
        )
        self._add_partitions(
            name, [f"{BATCH_COLUMN}={batch_id}/{path}" for path in partition_paths]
        )

    def append(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        """Append ``df`` atomically, at most once per ``batch_id``, creating the table if needed."""
        batch_id = batch_id or new_batch_id()
        self.ensure(name, df.schema)
        if not self.has_batch(name, batch_id):
            with self.pending(
                name, self._definition(name).conformed(df), batch_id
            ) as staging_dir:
                self.commit(name, batch_id, staging_dir)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which may read from the same table, and return the stored rows.

        Rows keep their batch if ``df`` includes ``BATCH_COLUMN``. A failure leaves the table unchanged.
        """
        partition_by = self._chosen_partitioning(name) if self.exists(name) else []
        incoming_table = name + _INCOMING
        self._drop(incoming_table)
        try:
            if partition_by:
                self.write_partitions(incoming_table, df, partition_by, overwrite=False)
            elif BATCH_COLUMN in df.columns:
                self.create(incoming_table, df.drop(BATCH_COLUMN).schema)
                self._insert(incoming_table, df)
            else:
                self.append(incoming_table, df)
            # Preserve commit records so that a restarted run does not append the same batches again.
            merged_labels = (
                []
                if BATCH_COLUMN in df.columns
                else [f"merged.{batch_id}" for batch_id in self.batches(name)]
            )
            for label in self.marks(name) + merged_labels:
                self.mark(incoming_table, label)
            for batch_id in self.batches(name):
                self._batch_folder(incoming_table, batch_id).make_folder()
            if self.exists(name):
                self._rename(name, name + _RETIRED)
            self._rename(incoming_table, name)
        finally:
            self._settle_replacement(name)
        return self.read(name)

    def rewrite(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions in ``affected_df`` by applying ``transform`` to their rows, hidden columns included.

        Other partitions are not scanned, so output rows must stay in the affected partitions or go to new ones.
        A ``label`` makes the rewrite idempotent. Concurrent readers may miss the partitions during the swap. An
        interrupted swap is completed when this instance next reads the table, or when the database is opened.
        """
        if label and self.has_mark(name, label):
            return
        definition = self._definition(name)
        patch_table = name + _PATCH
        partition_by, sort_by, _ = definition.layout
        path_expr = " || '/' || ".join(
            f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION_VALUE}')"
            for column in partition_by
        )
        stale_paths = [
            path
            for (path,) in affected_df.select(partition_by)
            .distinct()
            .selectExpr(path_expr)
            .collect()
        ]
        if stale_paths:
            updated_df = transform(
                self.read_placed(name).filter(
                    f"({path_expr}) IN ({', '.join(map(_quote_sql_string, stale_paths))})"
                )
            )
            self._drop(patch_table)
            self._create(patch_table, definition)
            self._insert(
                patch_table,
                (
                    updated_df.repartition(*partition_by)
                    if sort_by
                    else _repartition_for_write(updated_df, partition_by)
                ),
            )
            plan = {
                "stale": stale_paths,
                "fresh": _list_partition_paths(self._folder(patch_table), partition_by),
                "label": label,
            }
            (self._folder(patch_table) / "_draft").write_text(json.dumps(plan))
            (self._folder(patch_table) / "_draft").move_to(
                self._folder(patch_table) / "_plan"
            )
            self._apply_patch(name)
        elif label:
            self.mark(name, label)

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str], *, overwrite: bool
    ) -> None:
        """Append ``df`` to a partitioned table, or overwrite only the partitions present in ``df``."""
        self.ensure(name, df.schema, partition_by)
        self._insert(name, _repartition_for_write(df, partition_by), overwrite)

    def _insert(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        definition = self._definition(name)
        qualified_name = self.qualified(name)
        sorted_df = definition.arranged(df, definition.layout.partition_by)
        sorted_df.select(self.spark.table(qualified_name).columns).write.insertInto(
            qualified_name, overwrite=overwrite
        )
        self.spark.catalog.refreshTable(qualified_name)

    def _add_partitions(self, name: str, paths: Sequence[str]) -> None:
        if paths:
            partition_specs = " ".join(map(_partition_spec, paths))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition_specs}"
            )

    def _apply_patch(self, name: str) -> None:
        """Swap in rewritten partitions if their plan was fully written. Every step is idempotent."""
        patch_table = name + _PATCH
        if not (self._folder(patch_table) / "_plan").exists():
            return
        self._swapping.add(name)
        plan = json.loads((self._folder(patch_table) / "_plan").read_text())
        if not self.has_mark(patch_table, "cleared"):
            stale_specs = ", ".join(map(_partition_spec, plan["stale"]))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {stale_specs} PURGE"
            )
            self.mark(patch_table, "cleared")
        for parent in {
            path.rpartition("/")[0] for path in plan["stale"] + plan["fresh"]
        }:
            (self._folder(name) / parent).make_folder()
        for path in _list_partition_paths(
            self._folder(patch_table), self.partition_columns(name)
        ):
            (self._folder(patch_table) / path).move_to(self._folder(name) / path)
        self._add_partitions(name, plan["fresh"])
        if plan["label"]:
            self.mark(name, plan["label"])
        self._drop(patch_table)
        self._swapping.discard(name)

    def _is_own(self, name: str) -> bool:
        return (self.root / f"{name.lower()}/{_DEFINITION_FILE}").exists()

    def _table_folders(self) -> list[str]:
        return list(filter(self._is_own, self.root.names()))

    def _folder(self, name: str) -> StoragePath:
        return self.root / _validate_name(name).lower()

    def _batch_folder(self, name: str, batch_id: str) -> StoragePath:
        return self._folder(name) / f"{BATCH_COLUMN}={_validate_name(batch_id, _LABEL)}"

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)} PURGE")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )
        # A catalog without a metastore loses track of partitions whose paths need URI escaping (e.g. spaces).
        if self.root.uri() != self.root.escaped_uri():
            self.spark.sql(f"REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")

    def _definition(self, name: str) -> _TableDefinition:
        definition_path = self._folder(name) / _DEFINITION_FILE
        if not definition_path.exists():
            raise ValueError(
                f"The table {name} was not created by a Warehouse, so it cannot be written to"
            )
        return _TableDefinition.from_json(definition_path.read_text())

    def _chosen_partitioning(self, name: str) -> list[str]:
        partition_by = self.partition_columns(name)
        return [] if PART_COLUMN in partition_by else partition_by

    def _create(self, name: str, definition: _TableDefinition) -> None:
        self._register(name, definition)
        (self._folder(name) / _DEFINITION_FILE).write_text(definition.to_json())

    def _register(self, name: str, definition: _TableDefinition) -> None:
        column_defs = [
            definition.schema.toDDL(),
            *[f"{column} {data_type}" for column, data_type, _ in definition.hidden()],
        ]
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({', '.join(column_defs)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(definition.layout.partition_by)})"
        )

    def _settle_replacement(self, name: str) -> None:
        """Drop the previous table if the replacement succeeded; otherwise roll back to it."""
        if self.exists(name):
            self._drop(name + _RETIRED)
        elif self.exists(name + _RETIRED):
            self._rename(name + _RETIRED, name)
        self._drop(name + _INCOMING)

    def _attach(self, names: Sequence[str]) -> None:
        """Register tables from an earlier session, since a catalog without a metastore does not persist them.

        Spark only creates managed tables in empty directories, so the database location is changed temporarily.
        """
        if not names:
            return
        temp_dir = self.root / f"_attach-{uuid.uuid4().hex}"
        self.spark.sql(
            f"ALTER DATABASE `{self.database}` SET LOCATION {_quote_sql_string(temp_dir)}"
        )
        try:
            for name in names:
                self._register(name, self._definition(name))
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(self._folder(name))}"
                )
                self.spark.catalog.recoverPartitions(self.qualified(name))
        finally:
            self.spark.sql(
                f"ALTER DATABASE `{self.database}` SET LOCATION {_quote_sql_string(self.root)}"
            )
            temp_dir.remove()
