"""Column expressions for null handling."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, struct


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def nulls_last(*columns: str) -> Column:
    """Return a struct sort key that orders by each column with nulls last, for use with ``min``."""
    sort_keys = [
        (col(name).isNull().alias(f"{name}_is_null"), col(name)) for name in columns
    ]
    return struct(*[key for pair in sort_keys for key in pair])
