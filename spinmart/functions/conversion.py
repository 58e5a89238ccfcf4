"""Strict conversion of JSON values from strings to their declared column types.

A plain cast is too permissive: it accepts ``+5`` and ``007``, and can truncate fractional values.

Functions return SQL expressions that reference the column named after the field. A load needs hundreds
of these expressions, and building them through the Column API takes longer than running a small load.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.types import DecimalType

from spinmart.schemas import TEXT, TIMESTAMP, Field

# JSON number grammar. Exponents are limited to four digits: longer ones fit no type and are costly to evaluate.
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?0*[0-9]{1,4})?"

_MIN_EPOCH_MILLIS = (datetime.min - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
_MAX_EPOCH_MILLIS = (datetime.max - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[-.]', ''), '0')"


def _bind_variable(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``.

    Spark skips codegen for lambdas. Inlining the rare cases for every column makes the generated
    conversion method too large for the JVM to JIT-compile, so it runs several times slower.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _to_decimal(number: str, target: str) -> str:
    """Return SQL that casts to a decimal, rounding half away from zero. Invalid input or overflow yields null."""
    return (
        f"if({_matches_pattern(number, _NUMBER)}, try_cast({number} AS {target}), NULL)"
    )


def _to_integer(number: str, target: str) -> str:
    """Return SQL that casts integral values (e.g. 7, 7.0, 7e2) to ``target``. Other input or overflow yields null."""
    rounded = _to_decimal("rare", "decimal(19, 0)")
    is_integral = (
        f"{_significant_digits(f'string({rounded})')} = {_significant_digits('rare')}"
    )
    fallback_cast = _bind_variable(
        "rare", number, f"if({is_integral}, try_cast({rounded} AS {target}), NULL)"
    )
    return f"if({_matches_pattern(number, _INTEGER)}, try_cast({number} AS {target}), {fallback_cast})"


def convert_field(field: Field) -> str:
    """Return SQL that converts a raw string to the field's type. Timestamps are parsed from epoch milliseconds."""
    if field.type == TEXT:
        return f"rtrim({field.name})"
    number = f"trim({field.name})"
    if field.type == TIMESTAMP:
        timestamp = "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01')"
        in_range = f"millis >= {_MIN_EPOCH_MILLIS} AND millis <= {_MAX_EPOCH_MILLIS}"
        return _bind_variable(
            "millis",
            _to_integer(number, "bigint"),
            f"if({in_range}, {timestamp}, NULL)",
        )
    to_number = _to_decimal if isinstance(field.type, DecimalType) else _to_integer
    return to_number(number, field.type.simpleString())


def has_value(field: Field) -> str:
    """Return SQL that checks whether a numeric field's raw string is non-blank. Blank strings represent null."""
    return f"trim({field.name}) <> ''"


def exceeds_max_bytes(field: Field) -> str:
    """Return SQL that checks whether converted text exceeds the field's width in bytes (not characters)."""
    return f"octet_length({field.name}) > {field.width}" if field.width else "false"
