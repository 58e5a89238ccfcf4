"""Parse raw JSON records into typed staging rows without silent data loss.

Spark's JSON readers ignore content after a record's first object, treat quoted numbers as corrupt,
and accept duplicate keys. To avoid this, records are parsed as variants, each column is extracted
as a string by its JSON path, and the string is cast and validated against the declared field.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    is_valid_utf8,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from spinmart.functions.conversion import convert_field, has_value, exceeds_max_bytes
from spinmart.operators.basics import with_computed_once
from spinmart.operators.constraints import (
    BAD_NUMBER,
    MALFORMED,
    REJECTION,
    TOO_WIDE,
    Check,
    filter_accepted,
    apply_checks,
)
from spinmart.schemas import TEXT, Field, Table
from spinmart.sources.files import is_record
from spinmart.sources.filesystem import StoragePath

_PATH_SEGMENT_PATTERN = r"""\['([^']*)'\]|\["([^"]*)"\]|\.([^.\[]+)|\[[0-9]+\]"""

# Each body is parsed as ``[body, sentinel]``. The sentinel is the second element only if the body is
# exactly one JSON value. It is random so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

# The parser reads numbers with an exponent or more than 38 digits as doubles. The rare body that may contain one
# is parsed with a third element: a copy of the body with every number quoted to preserve its original text.
_INEXACT_NUMBER_PATTERN = r"[:,\[][ \t\r\n]*+-?+(?:[0-9.]{39}|[0-9.]++[eE])"
_NEXT_NUMBER_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)"""
)


@dataclass(frozen=True)
class PathMapping:
    """The JSON path for each column of a table, in column order."""

    table: Table
    paths: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.table.fields):
            raise ValueError(
                f"{self.table.name} needs {len(self.table.fields)} JSON paths, not {len(self.paths)}"
            )
        for path in self.paths:
            if not (
                isinstance(path, str)
                and re.fullmatch(rf"\$(?:{_PATH_SEGMENT_PATTERN})+", path)
            ):
                raise ValueError(
                    f"{path!r} is not a JSON path such as $['key'] or $.key[0]"
                )

    @classmethod
    def by_name(cls, table: Table) -> PathMapping:
        """Map each column to the top-level key with exactly the same name."""
        return cls(table, tuple(f"$['{name}']" for name in table.columns))

    @classmethod
    def from_file(cls, spark: SparkSession, table: Table, path: str) -> PathMapping:
        """Read a mapping file of the form ``{"jsonpaths": ["$['key']", ...]}``."""
        content = json.loads(StoragePath(spark, path).read_text())
        if not isinstance(content, dict) or not isinstance(
            content.get("jsonpaths"), list
        ):
            raise ValueError(f'{path} holds no "jsonpaths" list')
        return cls(table, tuple(content["jsonpaths"]))

    @classmethod
    def from_rows(cls, table: Table, mapping_df: DataFrame) -> PathMapping:
        """Read a mapping table with the columns ``column_no`` (1-based) and ``json_path``."""
        expected_positions = list(range(1, len(table.fields) + 1))
        mapping_rows = sorted(
            mapping_df.select("column_no", "json_path").take(
                len(expected_positions) + 1
            )
        )
        if [position for position, _ in mapping_rows] != expected_positions:
            raise ValueError(
                f"{table.name} needs {len(expected_positions)} JSON paths, numbered from 1"
            )
        return cls(table, tuple(path for _, path in mapping_rows))

    @property
    def top_level_keys(self) -> list[str]:
        """The top-level JSON keys referenced by the paths."""
        first_segments = [
            re.match(_PATH_SEGMENT_PATTERN, path[1:]) for path in self.paths
        ]
        return [
            segment[segment.lastindex]
            for segment in first_segments
            if segment.lastindex
        ]


@dataclass(frozen=True)
class JsonSource:
    """A batch or streaming source of raw JSON records, with their mapping to a staging table."""

    records: DataFrame
    mapping: PathMapping

    @property
    def table(self) -> Table:
        return self.mapping.table

    def fingerprint(self) -> str:
        """Return a fingerprint based only on file paths and record bodies, used to detect duplicate deliveries."""
        digest = F.sum(xxhash64("file_path", "body").cast("decimal(38,0)"))
        n_records, hash_sum = self.records.agg(count("*"), digest).first()
        return f"{n_records}-{int(hash_sum or 0) % 2**64:016x}"

    def _parsed(self) -> DataFrame:
        body = col("body")
        quoted_body = when(
            body.rlike(_INEXACT_NUMBER_PATTERN),
            regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
        ).otherwise("0")
        wrapped = try_parse_json(
            concat(lit("["), body, lit(f',"{_END_SENTINEL}",'), quoted_body, lit("]"))
        )
        well_formed = (
            try_variant_get("wrapped", "$[1]", "string").eqNullSafe(_END_SENTINEL)
            & (body.startswith("{") | body.rlike(r"\A[ \t\r\n]*\{"))
            & is_valid_utf8(body)
        )
        parsed_df = with_computed_once(
            self.records.filter(is_record()), "wrapped", wrapped
        )
        return parsed_df.withColumn("well_formed", well_formed)

    def entries(self) -> DataFrame:
        """Explode well-formed records into one row per top-level ``json_key``, with its variant ``json_value``."""
        entry = explode(
            try_variant_get("wrapped", "$[0]", "map<string, variant>")
        ).alias("json_key", "json_value")
        return self._parsed().filter("well_formed").select(*self.records.columns, entry)

    def texts(self) -> DataFrame:
        """Extract the table's columns as strings. The values are only meaningful for ``well_formed`` records."""

        def extract_text(field: Field, path: str) -> Column:
            root_paths = ["$[0]"] if field.type == TEXT else ["$[2]", "$[0]"]
            return coalesce(
                *[
                    try_variant_get("wrapped", root + path[1:], "string")
                    for root in root_paths
                ]
            )

        text_columns = [
            extract_text(field, path).alias(field.name)
            for field, path in zip(self.table.fields, self.mapping.paths)
        ]
        return self._parsed().select("*", *text_columns).drop("wrapped")

    def _checks(self) -> Iterator[Check]:
        yield Check("NOT well_formed", MALFORMED)
        for field in self.table.fields:
            if field.type == TEXT:
                yield Check(exceeds_max_bytes(field), TOO_WIDE, field.name)
            else:
                yield Check(
                    f"has_{field.name} AND {field.name} IS NULL", BAD_NUMBER, field.name
                )

    def rows(self) -> DataFrame:
        """Return each record with the table's typed columns and a ``rejection`` for its first failed check."""
        cast_exprs = [
            f"{convert_field(field)} AS {field.name}" for field in self.table.fields
        ]
        has_value_exprs = [
            f"{has_value(field)} AS has_{field.name}" for field in self.table.fields
        ]
        typed_df = self.texts().selectExpr(
            *self.records.columns, "well_formed", *cast_exprs, *has_value_exprs
        )
        checked_df = apply_checks(typed_df, self._checks()).select(
            *self.records.columns, *self.table.columns, REJECTION
        )
        return with_computed_once(checked_df, REJECTION, col(REJECTION))

    def valid_rows(self) -> DataFrame:
        """Return the rows that pass validation, including their raw record columns."""
        return filter_accepted(self.rows())
