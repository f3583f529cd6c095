"""A strict reader for messy CSV that accounts for every input line.

Spark's CSV reader silently repairs broken quoting, lets an unclosed quote consume the rest of a line, and
reports corrupt records only for the columns that a query references. This module reads files as text and splits
them into fields with built-in string functions.

A *header* is any line consisting of exactly the column names, in any order; each file's columns are mapped by its
own header. Every other non-empty line is a *record*. A record is *well formed* if it has exactly one RFC 4180 field
per column: a field may be enclosed in double quotes, with inner quotes doubled, and backslashes are not escapes.

A rejected record has one of these ``fault`` values:

* ``header``: its file has no header, or has conflicting headers;
* ``encoding``: it contains bytes that are invalid in the configured encoding;
* ``structure``: it is not well formed;
* ``type``: a field cannot be parsed as its column's type.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablewash.frames import aggregate, observe_metrics, get_single_row, select_columns
from tablewash.functions.spelling import exported, spelled
from tablewash.functions.sql import (
    Sql,
    all_of,
    array,
    pushdown_barrier,
    literal,
    quote,
    struct,
)
from tablewash.functions.text import matches
from tablewash.functions.values import is_text
from tablewash.operators.skew import lookup_join, materialize
from tablewash.sources import files
from tablewash.sources.csv_text import CsvFormat, read_lines
from tablewash.sources.parquet import export_parquet
from tablewash.workspace import store

# Output is partitioned by parse outcome: ``good``, ``mistyped`` or ``malformed`` (any other fault).
OUTCOME_COLUMN = "csv_outcome"
_REJECTION_COLUMN = "csv_rejection"


@dataclass(frozen=True)
class MaterializedRecords:
    """CSV records parsed once and read back from Parquet. The three counts sum to the total record count."""

    table: DataFrame
    n_good: int
    n_mistyped: int
    n_malformed: int

    def good(self) -> DataFrame:
        """Return the records that parsed without data loss."""
        return self.table.where(f"{OUTCOME_COLUMN} = 'good'").drop(
            OUTCOME_COLUMN, _REJECTION_COLUMN
        )

    def well_formed(self) -> DataFrame:
        """Return the ``good`` and ``mistyped`` records; fields that fail type conversion are null."""
        return self.table.where(f"{OUTCOME_COLUMN} != 'malformed'").drop(
            OUTCOME_COLUMN, _REJECTION_COLUMN
        )

    def rejects(self) -> DataFrame:
        """Return all rejected records in the same format as ``CsvRecords.rejects``."""
        return self.table.where(f"{OUTCOME_COLUMN} != 'good'").select(
            f"{_REJECTION_COLUMN}.*"
        )

    def account(self) -> dict[str, int]:
        """Return the total, good and quarantined record counts."""
        n_rejected = self.n_mistyped + self.n_malformed
        return {
            "n_records": self.n_good + n_rejected,
            "n_good": self.n_good,
            "n_quarantined": n_rejected,
        }


class CsvRecords:
    """Records parsed from raw CSV lines against a schema.

    ``lines`` has a ``line`` column and an optional ``_order`` column giving each schema column's position in that
    line: null if the line is in schema order, empty if the order is unknown. Any other columns, such as the file
    name, are source metadata and are retained on every rejected record.
    """

    def __init__(
        self, lines: DataFrame, schema: StructType, form: CsvFormat = CsvFormat()
    ) -> None:
        self.schema = schema
        self._form = form
        self._origin = [
            name for name in lines.columns if name not in ("line", "_order")
        ]
        self._reordered = "_order" in lines.columns
        records = lines.where(
            f"line NOT IN ('', {literal(form.delimiter.join(schema.names))})"
        )
        self._split = records.selectExpr(
            "*", f"{pushdown_barrier(_fields('line', len(schema), form))} AS _fields"
        )
        self._fault = (
            f"CASE WHEN {'size(_order) = 0' if self._reordered else 'false'} THEN 'header' "
            "WHEN NOT is_valid_utf8(line) THEN 'encoding' "
            f"WHEN NOT size(_fields) <=> {len(schema)} THEN 'structure' END"
        )

    def as_text(self) -> DataFrame:
        """Return the well-formed records with every field as an unquoted string; empty fields are null."""
        field_exprs = (
            f"{self._cell(index)} AS {quote(name)}"
            for index, name in enumerate(self.schema.names)
        )
        return self._split.where(f"{self._fault} IS NULL").selectExpr(*field_exprs)

    def good(self) -> DataFrame:
        """Return the records that parse without data loss, cast to the schema's types."""
        return select_columns(
            self._outcomes().where(f"{OUTCOME_COLUMN} = 'good'"), self.schema.names
        )

    def rejects(self) -> DataFrame:
        """Return all rejected records with their source metadata, raw ``line``, ``fault`` and ``column_name``.

        For ``type`` faults, ``column_name`` is the first column that failed type conversion.
        """
        return (
            self._outcomes()
            .where(f"{OUTCOME_COLUMN} != 'good'")
            .select(f"{_REJECTION_COLUMN}.*")
        )

    def write(
        self, path: str, metadata_columns: Sequence[str] = ()
    ) -> MaterializedRecords:
        """Parse all records once and write them to a new Parquet directory, retaining ``metadata_columns``."""
        count_exprs = (
            f"count_if({OUTCOME_COLUMN} = '{outcome}') AS n_{outcome}"
            for outcome in ("good", "mistyped", "malformed")
        )
        observed_df, observation = observe_metrics(
            self._outcomes(metadata_columns), *count_exprs
        )
        return MaterializedRecords(
            export_parquet(observed_df, path, [OUTCOME_COLUMN]), **observation.get
        )

    def _outcomes(self, metadata_columns: Sequence[str] = ()) -> DataFrame:
        fields = list(enumerate(self.schema))
        parse = exported if self._form.exported else spelled
        type_errors = [
            f"IF(_text{index} IS NOT NULL AND _value{index} IS NULL, {literal(field.name)}, NULL)"
            for index, field in fields
            if not is_text(field)
        ]
        first_type_error = f"coalesce({', '.join([*type_errors, 'string(NULL)'])})"
        rejection_fields = {name: quote(name) for name in (*self._origin, "line")}
        rejection_fields |= {
            "fault": "coalesce(_fault, 'type')",
            "column_name": "_misfit",
        }
        outcome = "CASE WHEN _fault IS NOT NULL THEN 'malformed' WHEN _misfit IS NULL THEN 'good' ELSE 'mistyped' END"
        return (
            self._split.selectExpr("*", f"{self._fault} AS _fault")
            .selectExpr(
                "*",
                *(
                    f"IF(_fault IS NULL, {self._cell(i)}, NULL) AS _text{i}"
                    for i, _ in fields
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{parse(f'_text{i}', field.dataType)} AS _value{i}"
                    for i, field in fields
                ),
            )
            .selectExpr("*", f"{pushdown_barrier(first_type_error)} AS _misfit")
            .selectExpr(
                *map(quote, metadata_columns),
                *(f"_value{index} AS {quote(field.name)}" for index, field in fields),
                f"IF(coalesce(_fault, _misfit) IS NULL, NULL, {struct(rejection_fields)}) AS {_REJECTION_COLUMN}",
                f"{outcome} AS {OUTCOME_COLUMN}",
            )
        )

    def _cell(self, index: int) -> Sql:
        field = f"get(_fields, {f'coalesce(get(_order, {index}), {index})' if self._reordered else index})"
        return field if self._form.exported else f"nullif({field}, '')"


def scan_csv(
    spark: SparkSession, path: str, form: CsvFormat = CsvFormat()
) -> CsvRecords:
    """Read a CSV file or directory.

    Without a schema, column names come from the most common first line and all columns are strings.
    Detecting each file's header takes one scan that parses nothing else.
    """
    schema = form.schema
    if next(files.iter_data_files(spark, path), None) is None and schema is None:
        raise ValueError(f"{path} holds no CSV text")
    lines = read_lines(spark, path, form)
    if not form.header:
        if schema is None:
            raise ValueError("files without a header need a schema")
        return CsvRecords(lines.drop("_place"), schema, form)

    if form.multi_line or form.encoding != "utf-8":
        lines = store(lines)
    schema = schema or _infer_header_schema(lines, form)
    tagged_lines = lines.drop("_place").selectExpr(
        "*", f"{_header_positions_sql('line', schema.names, form)} AS _header"
    )
    headers_by_file = aggregate(
        tagged_lines.where("line != ''"), ["file"], "collect_set(_header) AS headers"
    )
    column_orders = headers_by_file.selectExpr(
        "file", "IF(size(headers) = 1, headers[0], array()) AS _order"
    )
    order_overrides = materialize(
        column_orders.where(f"_order != {array(map(str, range(len(schema))))}")
    )
    records = tagged_lines.where("_header IS NULL").drop("_header")
    return CsvRecords(
        (
            lookup_join(records, order_overrides, ["file"])
            if order_overrides.n_rows
            else records
        ),
        schema,
        form,
    )


def _infer_header_schema(lines: DataFrame, form: CsvFormat) -> StructType:
    """Infer column names from the most common first line across files, so a banner is not mistaken for the header."""
    first_lines = aggregate(
        lines.where("line != ''"), ["file"], "min_by(line, _place) AS line"
    )
    (header,) = get_single_row(
        first_lines.selectExpr("make_valid_utf8(coalesce(mode(line, true), ''))")
    )
    try:
        names = next(csv.reader([header], delimiter=form.delimiter), [])
    except csv.Error:
        names = []
    if not names or "" in names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"the files do not start with a header of distinct column names: {header[:200]!r}"
        )
    return StructType([StructField(name, StringType()) for name in names])


def _header_positions_sql(line: Sql, names: Sequence[str], form: CsvFormat) -> Sql:
    """Build SQL that returns each column's position if the line is a header, or null otherwise.

    A substring check for the longest column name skips most non-header lines without parsing them.
    """
    positions = f"transform({array(map(literal, names))}, name -> int(array_position(fields, name)) - 1)"
    is_header = all_of(
        [f"size(fields) = {len(names)}", f"NOT array_contains({positions}, -1)"]
    )
    column_order = f"transform(array({_fields(line, len(names), form)}), fields -> IF({is_header}, {positions}, NULL))[0]"
    return f"IF(contains({line}, {literal(max(names, key=len).replace('"', '""'))}), {column_order}, NULL)"


def _fields(line: Sql, n_columns: int, form: CsvFormat) -> Sql:
    """Build SQL that splits a line into unquoted fields. Most lines have no quotes and need only a plain split."""
    field = form.field_pattern
    delimiter = form.delimiter_pattern
    is_well_formed = matches(line, f"{field}(?:{delimiter}{field}){{{n_columns - 1}}}+")
    plain_fields = f"split({line}, {literal(delimiter)})"
    quoted_fields = f"regexp_extract_all(concat({line}, {literal(form.delimiter)}), {literal(f'({field}){delimiter}')}, 1)"
    plain_value = "nullif(f, '')" if form.exported else "f"
    unquote = f"""f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), {plain_value})"""
    if form.exported:
        plain_fields = f"transform({plain_fields}, f -> {plain_value})"
    has_no_quotes = f"""NOT contains({line}, '"')"""
    return f"CASE WHEN {has_no_quotes} THEN {plain_fields} WHEN {is_well_formed} THEN transform({quoted_fields}, {unquote}) END"
