"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spinmart.schemas import (
    ALL_TABLES,
    SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)
from spinmart.sources.json_records import JsonSource, PathMapping
from spinmart.sources.warehouse import Warehouse

# Event log JSON keys, in the same order as the staging columns they map to.
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location "
    "method page registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = tuple(f"$['{key}']" for key in LOG_KEYS)

_DELIVERY_FIELDS = {"delivered_at": pa.timestamp("us"), "body": pa.string()}
DATASET_SCHEMAS = {
    "log_lines": pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64()} | _DELIVERY_FIELDS
    ),
    "log_jsonpaths": pa.schema({"column_no": pa.int64(), "json_path": pa.string()}),
    "song_files": pa.schema({"file_path": pa.string()} | _DELIVERY_FIELDS),
    "staging_events": to_arrow_schema(STAGING_EVENTS.schema),
    "staging_songs": to_arrow_schema(STAGING_SONGS.schema),
    "past_songplay": to_arrow_schema(SONGPLAY.schema),
    "past_users": to_arrow_schema(USERS.schema),
}


def make_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), table.schema
    )


def columns(spark: SparkSession, column_names: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, inferring column types from the values."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def make_json_source(
    spark: SparkSession, table: Table, bodies: list[str]
) -> JsonSource:
    """Create a JsonSource with each body as a numbered line of a single file."""
    records = columns(
        spark,
        "file_path line_no body",
        [("a.json", line_no, body) for line_no, body in enumerate(bodies, 1)],
    )
    records = records.selectExpr("*", "TIMESTAMP_NTZ '2021-02-01' AS delivered_at")
    return JsonSource(
        records,
        (
            PathMapping(table, LOG_PATHS)
            if table is STAGING_EVENTS
            else PathMapping.by_name(table)
        ),
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset folder of Parquet tables. Omitted tables are written empty."""
    tables["log_jsonpaths"] = [
        {"column_no": n, "json_path": path} for n, path in enumerate(LOG_PATHS, 1)
    ][::-1]
    folder.mkdir(exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_file(path: Path, *lines: str | dict) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ),
        encoding="utf-8",
    )
    return str(path)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a dataset folder."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, excluding floating-point columns from the sort key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*[column.to_pylist() for column in table.columns])
    sort_key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value)
            for value, is_sort_key in zip(row, sort_key_mask)
            if is_sort_key
        ],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(warehouse: Warehouse, table_name: str = "") -> set[Path]:
    """Return the Parquet files of a table, or of all tables if no name is given."""
    return set(
        Path(str(warehouse.root).removeprefix("file:"), table_name).rglob("*.parquet")
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job that reads one inside the block fails."""
    contents = {path: path.read_bytes() for path in files}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned by a simple filtered read of a single table."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def collect_table_contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of all seven tables, excluding the fact table's surrogate key."""
    return {
        table.name: collect_sorted_rows(warehouse.read(table.name).drop("songplay_id"))
        for table in ALL_TABLES
    }


def assert_stored_in_order(folder: str | Path, column: str) -> None:
    values_by_file = [
        pq.ParquetFile(path).read([column])[column].to_pylist()
        for path in Path(folder).rglob("*.parquet")
    ]
    keys_by_file = sorted(
        [(value is None, value) for value in values] for values in values_by_file
    )
    all_keys = [key for file_keys in keys_by_file for key in file_keys]
    assert len(keys_by_file) > 2
    assert all_keys == sorted(all_keys)


@contextmanager
def cut_off(owner: object, method: str, table_name: str) -> Iterator[None]:
    """Inject a ConnectionError when ``method`` is called for ``table_name``, and assert that the block raises it."""
    original = getattr(owner, method)

    def fail_on_table(name: str, *args: object, **kwargs: object) -> object:
        if name == table_name:
            raise ConnectionError
        return original(name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, method, fail_on_table)
        yield
