"""The Spark side that all text operators share: batches of bounded size, document keys and stored results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinmart.llm import arrays
from spinmart.llm.sparse_joins import sparse_join
from spinmart.llm.texts import Texts
from spinmart.operators.joins import skew_join
from spinmart.scratch import write_scratch
from spinmart.session import temporary_settings

# Working arrays take tens of bytes per byte of text. At this size they stay in the processor's cache.
BATCH_BYTES = 256 * 1024

# How much Spark hands to Python at a time. Its default, 16 times this, is buffered several times over off the heap.
MAX_ARROW_BATCH_BYTES = 4 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The columns that tell documents apart and put them in order, even where ids repeat or are null.
DOCUMENT_KEY = ["id", "variant"]


def _key() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        xxhash64(col("text").cast("string")),
    ]


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The ``DOCUMENT`` key of every row, followed by ``columns``."""
    return docs.select(
        *[part.alias(name) for part, name in zip(_key(), DOCUMENT_KEY)], *columns
    )


def temp_column_name() -> str:
    """A name for a working column that no input column can have."""
    return f"_{uuid.uuid4().hex}"


def left_join_as_struct(
    docs: DataFrame,
    facts: DataFrame,
    name: str,
    on: dict[str, Column] | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Add to each row of ``docs`` its row of ``facts``, or null, as a struct column called ``name``.

    ``on`` gives the value in ``docs`` of each key column of ``facts``; by default the key is ``DOCUMENT``.
    Where facts are ``sparse``, the rows without any stay out of the shuffle.
    """
    on = on or dict(zip(DOCUMENT_KEY, _key()))
    spare = {key: temp_column_name() for key in on}
    values = struct(*[column for column in facts.columns if column not in on]).alias(
        name
    )
    right = facts.select(*[col(key).alias(spare[key]) for key in on], values)
    left = docs.withColumns({spare[key]: value for key, value in on.items()})
    join = sparse_join if sparse else skew_join
    return join(left, right, list(spare.values()), "left").drop(*spare.values())


def flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace a struct column by its fields."""
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def compressed_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Within this block, files are compressed tightly, and a finished write frees its shuffle files at once."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return temporary_settings(spark, settings)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into the shared folder, where they outlive any executor."""
    with compressed_write_settings(rows.sparkSession):
        return write_scratch(rows)


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def record_batch(values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy arrays or Arrow arrays as the columns of ``schema``."""
    columns = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(values, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def split_batch(
    batch: pa.RecordBatch, column: str, max_length: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts or lists in ``column`` exceed ``max_length`` by less than one."""
    length = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    offsets = arrays.lengths_to_offsets(length(batch[column]).fill_null(0).to_numpy())
    cuts = np.flatnonzero(arrays.changes(offsets[:-1] // max_length))
    for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set ``TRANSFER_BYTES`` for the session, unless it has a limit of its own. Spark reads it when a job runs."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(MAX_ARROW_BATCH_BYTES))


def with_batch_columns(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    columns: str,
    inputs: Sequence[Column],
) -> DataFrame:
    """Add ``columns``, whose values ``compute`` yields for one run of a task's rows after another.

    Only ``inputs`` leave the JVM, and nothing is shuffled.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    schema = arrow_schema(columns)

    def text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in compute(map(pa.RecordBatch.from_struct_array, batches)):
            yield record_batch(values, schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Spark would otherwise evaluate the function a second time for a filter on its result.
    function = arrow_udf(text_columns, StructType.fromDDL(columns)).asNondeterministic()
    name = temp_column_name()
    return flatten_struct(rows.withColumn(name, function(struct(*inputs))), name)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    columns: str,
    *more: Column,
    text: str = "text",
) -> DataFrame:
    """Add ``columns``, which ``compute`` returns for a bounded batch of ``Texts`` and the arrays of ``more``."""

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for part in split_batch(batch, "text"):
                yield compute(Texts.of(part["text"]), *part.columns[1:])

    inputs = [
        col(text).cast("string").alias("text"),
        *[value.alias(f"more{n}") for n, value in enumerate(more)],
    ]
    return with_batch_columns(docs, in_parts, columns, inputs)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Any number of new rows, with ``columns``, for each batch of ``rows`` with a bounded amount of ``text``."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = arrow_schema(columns)

    def new_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text", batch_bytes):
                yield record_batch(compute(part), schema)
        pa.default_memory_pool().release_unused()

    # Plans show the step under this name.
    new_rows.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(new_rows, columns)
