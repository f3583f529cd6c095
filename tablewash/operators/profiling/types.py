"""Type inference for text columns, and classification of columns by kind."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StructField,
    TimestampNTZType,
)

from tablewash.frames import (
    aggregate,
    collect_small,
    create_local_dataframe,
    with_columns,
)
from tablewash.functions.shares import ratio_at_least
from tablewash.functions.spelling import (
    DATE_FORMATS,
    INFERRED_TYPES,
    spelled,
    parse_date,
    infer_value_type,
)
from tablewash.functions.sql import Sql, count_where, literal, quote, struct
from tablewash.functions.values import (
    is_integer,
    is_number,
    is_temporal,
    is_text,
    missing,
    value_hash,
)
from tablewash.operators.profiling.frequencies import distinct_counts
from tablewash.operators.reshape import pad_column_report, melt, summarize

# Minimum share of a text column's values that must parse as a type, so a few malformed values are tolerated.
MIN_TYPE_SHARE = 0.95
MAX_CATEGORIES = 50


def infer_types(table: DataFrame, min_share: float = MIN_TYPE_SHARE) -> DataFrame:
    """Infer each text column's type: the first of ``INFERRED_TYPES`` that meets ``min_share``, else ``string``.

    Returns ``n_rows``, ``n_missing``, ``inferred_type``, the ``share`` of values that parse as that type, and
    ``min_number`` and ``max_number`` of those values for numeric types.
    """
    text_columns = [field.name for field in table.schema if is_text(field)]
    cells_df = _typed_cells(table, text_columns)
    number_expr = "IF(value_type IN ('bigint', 'double'), double(value), NULL)"
    type_stats_df = aggregate(
        with_columns(cells_df, {"number": number_expr}),
        ["column_name", "value_type"],
        "count(*) AS n",
        "min(number) AS lo",
        "max(number) AS hi",
    )

    def agg_for_types(types: Sequence[str], agg_expr: Sql = "sum(n)") -> Sql:
        return f"{agg_expr} FILTER (WHERE value_type IN ({', '.join(map(literal, types))}))"

    n_present = agg_for_types([*INFERRED_TYPES, "string"])
    when_clauses = []
    for name, data_type in INFERRED_TYPES.items():
        matching_types = ["bigint", "double"] if data_type == DoubleType() else [name]
        share = f"{agg_for_types(matching_types)} / {n_present}"
        type_struct = _inferred_type_struct(
            name,
            share,
            agg_for_types(matching_types, "min(lo)"),
            agg_for_types(matching_types, "max(hi)"),
        )
        when_clauses.append(
            f"WHEN {ratio_at_least(agg_for_types(matching_types), n_present, min_share)} THEN {type_struct}"
        )
    fallback = _inferred_type_struct(
        "string", f"IF({n_present} > 0, 1D, NULL)", "NULL", "NULL"
    )
    inferred_df = aggregate(
        type_stats_df,
        ["column_name"],
        "sum(n) AS n_rows",
        f"{agg_for_types(['missing'])} AS n_missing",
        f"CASE {' '.join(when_clauses)} ELSE {fallback} END AS verdict",
    )
    report_df = pad_column_report(inferred_df, text_columns, ["n_rows", "n_missing"])
    return report_df.select("column_name", "n_rows", "n_missing", "verdict.*").fillna(
        "string", ["inferred_type"]
    )


def lossless_types(
    table: DataFrame,
) -> tuple[dict[str, DataType], dict[str, dict[str, object]]]:
    """Find target types for text columns whose values all cast losslessly, to pass to ``fix_types``.

    Numbers with a leading zero (treated as codes) and doubles over 15 digits are not cast. The second result
    holds columns that stay text despite a majority type (``mostly``), with ``n_unparsed`` counting the other values.
    """
    cells_df = _typed_cells(
        table, [field.name for field in table.schema if is_text(field)]
    )
    is_numeric = "value_type IN ('bigint', 'double')"
    lossless_type_expr = (
        f"CASE WHEN NOT {is_numeric} THEN value_type WHEN value RLIKE '^-?0[0-9]' THEN 'string' "
        "WHEN length(translate(value, '-.', '')) <= 15 THEN IF(value_type = 'bigint', 'small', 'double') "
        "ELSE IF(value_type = 'bigint', 'bigint', 'string') END"
    )
    typed_df = with_columns(
        cells_df.where("value IS NOT NULL"), {"value_type": lossless_type_expr}
    )
    counts_by_column = defaultdict(Counter)
    for name, value_type, n in collect_small(
        aggregate(typed_df, ["column_name", "value_type"], "count(*) AS n")
    ):
        counts_by_column[name][value_type] = n

    target_types, mixed_type_columns = {}, {}
    for name, type_counts in sorted(counts_by_column.items()):
        castable_counts = {
            type_name: type_counts[type_name]
            + type_counts["small"] * (type_name in ("bigint", "double"))
            for type_name in INFERRED_TYPES
        }
        best_type = max(castable_counts, key=castable_counts.get)
        if castable_counts[best_type] == type_counts.total():
            target_types[name] = INFERRED_TYPES[best_type]
        elif 2 * castable_counts[best_type] > type_counts.total():
            mixed_type_columns[name] = {
                "mostly": best_type,
                "n_unparsed": type_counts.total() - castable_counts[best_type],
            }
    return target_types, mixed_type_columns


def column_types(table: DataFrame, min_share: float = MIN_TYPE_SHARE) -> DataFrame:
    """Return each column's ``declared`` type and, for text columns, the ``inferred`` type with its ``share``."""
    declared_types = [
        (field.name, field.dataType.simpleString()) for field in table.schema
    ]
    declared_df = create_local_dataframe(
        table.sparkSession, declared_types, "column_name string, declared string"
    )
    if not any(map(is_text, table.schema)):
        return declared_df.selectExpr(
            "*", "declared AS inferred", "double(NULL) AS share"
        )
    joined_df = declared_df.join(infer_types(table, min_share), "column_name", "left")
    return joined_df.selectExpr(
        "column_name",
        "declared",
        "coalesce(inferred_type, declared) AS inferred",
        "share",
    )


def type_conflicts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every ``value_type`` found in each text column, with its count ``n`` and an ``example``."""
    return aggregate(
        _typed_cells(table, columns),
        ["column_name", "value_type"],
        "count(*) AS n",
        "min(value) AS example",
    )


def date_formats(
    table: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count the values of text columns per ``date_format``, including ``missing`` and ``unparsed``.

    ``n_ambiguous`` counts the values that parse to a different valid date when day and month are swapped.
    It only applies to formats that start with a numeric day or month.
    """
    values_df = melt(
        table, {name: f"trim({quote(name)})" for name in columns}, keep_nulls=True
    )
    # Dates repeat heavily, so aggregate first to parse each distinct string only once.
    counts_df = aggregate(values_df, ["column_name", "value"], "count(*) AS n")
    when_clauses, ambiguity_conditions = [], []
    for date_format in formats:
        parsed_date = parse_date("value", [date_format])
        when_clauses.append(
            f"WHEN {parsed_date} IS NOT NULL THEN {literal(date_format)}"
        )
        if "MMM" not in date_format and not date_format.startswith("yyyy"):
            swapped_format = date_format.translate(str.maketrans("Md", "dM"))
            ambiguity_conditions.append(
                f"date_format = {literal(date_format)} AND {parse_date('value', [swapped_format])} != {parsed_date}"
            )
    format_expr = f"CASE WHEN value IS NULL THEN 'missing' {' '.join(when_clauses)} ELSE 'unparsed' END"
    return aggregate(
        with_columns(counts_df, {"date_format": format_expr}),
        ["column_name", "date_format"],
        "sum(n) AS n",
        f"sum(IF({' OR '.join(ambiguity_conditions) or 'false'}, n, 0)) AS n_ambiguous",
    )


def column_kinds(table: DataFrame) -> DataFrame:
    """Return each column's ``kind`` (see ``classify_column``) and ``n_missing``.

    Each value is hashed into a 64-bit bitmap. The number of set bits is a lower bound on cardinality, so
    only columns with at most ``MAX_CATEGORIES`` set bits need an exact distinct count.
    """
    agg_exprs = {}
    for field in table.schema:
        col = quote(field.name)
        is_datetime = f"{parse_date(col)} IS NOT NULL OR {spelled(col, TimestampNTZType())} IS NOT NULL"
        maybe_low_cardinality = f"coalesce(bit_count(bit_or(shiftleft(1L, int({value_hash(col)} & 63)))), 0) <= {MAX_CATEGORIES}"
        agg_exprs[field.name] = {
            "n_missing": count_where(missing(field)),
            "mostly_times": (
                meets_type_threshold(count_where(is_datetime), f"count({col})")
                if is_text(field)
                else "false"
            ),
            "maybe_few": (
                maybe_low_cardinality
                if is_text(field) or is_integer(field)
                else "false"
            ),
        }
    column_stats = collect_small(summarize(table, agg_exprs))
    candidate_columns = [row.column_name for row in column_stats if row.maybe_few]
    exact_counts = (
        collect_small(distinct_counts(table, candidate_columns))
        if candidate_columns
        else []
    )
    low_cardinality_columns = {
        row.column_name for row in exact_counts if row.n_distinct <= MAX_CATEGORIES
    }
    kinds = [
        (
            name,
            classify_column(
                table.schema[name], is_mostly_temporal, name in low_cardinality_columns
            ),
            n_missing,
        )
        for name, n_missing, is_mostly_temporal, _ in column_stats
    ]
    return create_local_dataframe(
        table.sparkSession, kinds, "column_name string, kind string, n_missing bigint"
    )


def classify_column(
    field: StructField, is_mostly_temporal: bool, is_low_cardinality: bool
) -> str:
    """Return the first matching kind: ``temporal``, ``categorical``, ``numerical``, ``textual`` or ``other``."""
    if is_temporal(field) or (is_text(field) and is_mostly_temporal):
        return "temporal"
    if isinstance(field.dataType, BooleanType) or (
        is_low_cardinality and (is_text(field) or is_integer(field))
    ):
        return "categorical"
    if is_number(field):
        return "numerical"
    return "textual" if is_text(field) else "other"


def meets_type_threshold(n_matching: Sql, n_total: Sql) -> Sql:
    """Build a predicate that ``n_total`` is positive and ``n_matching`` is at least ``MIN_TYPE_SHARE`` of it."""
    return f"({n_total} > 0 AND {ratio_at_least(n_matching, n_total, MIN_TYPE_SHARE)})"


def _typed_cells(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells_df = melt(table, {name: quote(name) for name in columns}, keep_nulls=True)
    return with_columns(cells_df, {"value_type": infer_value_type("value")})


def _inferred_type_struct(type_name: str, share: Sql, lo: Sql, hi: Sql) -> Sql:
    return struct(
        {
            "inferred_type": literal(type_name),
            "share": share,
            "min_number": lo,
            "max_number": hi,
        }
    )
