"""Type checks and handling of missing and non-finite values. Missing means null or NaN, not blank strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablewash.functions.sql import Sql, all_of, concat_matching_names, quote

FLOATING_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (DateType, *TIMESTAMP_TYPES)

# HyperLogLog sketches use 2^14 registers, which gives a standard error of 0.8%.
HLL_PRECISION = 14


def is_number(field: StructField) -> bool:
    """Return whether the column has an integer, decimal or floating-point type."""
    return isinstance(field.dataType, NumericType)


def is_integer(field: StructField) -> bool:
    """Return whether the column has an integer type of any width."""
    return isinstance(field.dataType, IntegralType)


def is_floating(field: StructField) -> bool:
    """Return whether the column has a floating-point type, which allows NaN and infinities."""
    return isinstance(field.dataType, FLOATING_TYPES)


def is_temporal(field: StructField) -> bool:
    """Return whether the column has a date or timestamp type."""
    return isinstance(field.dataType, TEMPORAL_TYPES)


def is_text(field: StructField) -> bool:
    """Return whether the column has a string type."""
    return isinstance(field.dataType, StringType)


def is_scalar(field: StructField) -> bool:
    """Return whether the column has a numeric, temporal, string or boolean type rather than a nested or binary one."""
    return isinstance(
        field.dataType, (NumericType, StringType, BooleanType, *TEMPORAL_TYPES)
    )


def missing(field: StructField) -> Sql:
    """Return a predicate that is true when the column is null or NaN. It never evaluates to null."""
    column = quote(field.name)
    return (
        f"({column} IS NULL OR isnan({column}))"
        if is_floating(field)
        else f"({column} IS NULL)"
    )


def none_missing(fields: Iterable[StructField]) -> Sql:
    """Return a predicate that is true when none of the columns is null or NaN."""
    return all_of(f"NOT {missing(field)}" for field in fields)


def missing_column_names(fields: Iterable[StructField]) -> Sql:
    """Return the comma-separated names of a row's null or NaN columns; empty for a complete row."""
    return concat_matching_names({field.name: missing(field) for field in fields})


def nan_to_null(field: StructField) -> Sql:
    """Replace NaN with null, preserving the column's type."""
    column = quote(field.name)
    return f"IF(isnan({column}), NULL, {column})" if is_floating(field) else column


def finite_or_null(field: StructField) -> Sql:
    """Replace NaN and infinities with null, preserving the column's type."""
    column = quote(field.name)
    # Spark orders NaN above infinity, so one comparison excludes both.
    return (
        f"IF(abs({column}) < double('inf'), {column}, NULL)"
        if is_floating(field)
        else column
    )


def finite_double(field: StructField) -> Sql:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return f"CAST({finite_or_null(field)} AS DOUBLE)"


def value_hash(value: Sql) -> Sql:
    """Hash a value of any scalar type to 64 bits for a distinct-count sketch. Nulls are preserved."""
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"
