"""Safe composition of Spark SQL expressions.

Profiles and rule sets expand to hundreds of expressions. As SQL strings they need one JVM call each,
whereas the equivalent ``Column`` trees take seconds to build. Identifiers and values are interpolated only
through ``quote`` and ``literal``, which prevents SQL injection from data or rule files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType

Sql = str

# Excludes quotes, backslashes and ``$``, whose meaning depends on the session's parser settings.
_PLAIN_TEXT = re.compile(r"[\w .,:;/@()<>=|*+-]*", re.ASCII)


def quote(name: str) -> Sql:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool) -> Sql:
    """Render a Python value as a SQL literal of type string, double, bigint or boolean."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def typed_literal(value: object, data_type: DataType) -> Sql:
    """Render a number, date, timestamp, string or ``None`` as a SQL literal of ``data_type``."""
    return cast("NULL" if value is None else literal(str(value)), data_type)


def cast(value: Sql, data_type: DataType) -> Sql:
    """Cast ``value`` to ``data_type``."""
    return f"CAST({value} AS {data_type.simpleString()})"


def cast_if_needed(value: Sql, source_type: DataType, target_type: DataType) -> Sql:
    """Cast ``value`` to ``target_type`` unless it already has that type."""
    return (
        value
        if source_type.simpleString() == target_type.simpleString()
        else cast(value, target_type)
    )


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def is_in(value: Sql, options: Iterable[Sql]) -> Sql:
    """Return an IN predicate for ``value``; false if ``options`` is empty."""
    in_list = ", ".join(options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def differs(left: Sql, right: Sql) -> Sql:
    """Return a null-safe inequality predicate. Null equals null and NaN equals NaN, but null does not equal NaN."""
    return f"(NOT ({left} <=> {right}))"


def struct(fields: Mapping[str, Sql]) -> Sql:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in fields.items())
        + ")"
    )


def array(elements: Iterable[Sql]) -> Sql:
    """Build an array from expressions of the same type."""
    return "array(" + ", ".join(elements) + ")"


def explode_records(records: Iterable[Mapping[str, Sql]]) -> Sql:
    """Generate one output row per record. For many or expensive column expressions, use ``reshape.unpivot_records``."""
    return f"inline({array(map(struct, records))})"


def concat_matching_names(conditions: Mapping[str, Sql], separator: str = ",") -> Sql:
    """Concatenate the names of the conditions that are true, in the given order."""
    names = [
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([literal(separator), *names])})"


def count_where(condition: Sql) -> Sql:
    """Count the rows that meet a condition.

    Spark's ``count_if`` hoists all conditions of an aggregate into one generated method, which with many
    rules exceeds the JIT compiler's size limit. This form generates a separate method for each count.
    """
    return f"count(IF({condition}, 1, NULL))"


def count_true(conditions: Iterable[Sql]) -> Sql:
    """Count the conditions that are true for each row."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def pushdown_barrier(value: Sql) -> Sql:
    """Wrap ``value`` in a generator to block predicate pushdown, so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    Filters on a generator's output are not pushed down, so expensive expressions are not duplicated.
    """
    return f"explode(array({value}))"
