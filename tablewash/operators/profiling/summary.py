"""The core profile: each column's type, missing rate, min, max and histogram, computed in two scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField

from tablewash.frames import aggregate, collect_small, materialize_locally
from tablewash.functions.sql import Sql, count_where, literal, quote
from tablewash.functions.times import epoch_seconds
from tablewash.functions.values import (
    finite_or_null,
    finite_double,
    is_number,
    is_temporal,
    is_text,
    missing,
)
from tablewash.operators.profiling.distributions import BinSpec, count_bins
from tablewash.operators.reshape import summarize, summarize_columns

_MIN_MAX_COLUMNS = (
    "min_number",
    "max_number",
    "min_time",
    "max_time",
    "min_text",
    "max_text",
)
_PROFILE_COLUMNS = (
    "column_name",
    "data_type",
    "n_rows",
    "n_missing",
    "pct_missing",
    *_MIN_MAX_COLUMNS,
)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as ``n_rows``."""
    return df.selectExpr("count(*) AS n_rows")


def missing_values(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` and ``pct_missing`` (null or NaN) for each column."""
    return summarize(df, {field.name: _missing_metrics(field) for field in df.schema})


def min_max_values(df: DataFrame) -> DataFrame:
    """Return each column's min and max, in the pair of result columns that matches its type.

    NaN and infinities are ignored, and text is compared in code point order.
    """
    return summarize_columns(
        df, {field.name: _min_max_metrics(field) for field in df.schema}
    )


def profile(df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return each column's type, counts, min and max, and a JSON ``summary`` that also includes a histogram.

    Histograms bin numeric columns by value, temporal columns by epoch seconds and text columns by length.
    Nested and binary columns have counts only.
    """
    scales = {field.name: _histogram_scale(field) for field in df.schema}
    agg_exprs = {}
    for field in df.schema:
        unit, value_expr = scales[field.name]
        agg_exprs[field.name] = (
            {"data_type": literal(field.dataType.simpleString()), "n_rows": "count(*)"}
            | _missing_metrics(field)
            | _min_max_metrics(field)
            | {
                "histogram_of": literal(unit),
                "_lo": _end("min", field, value_expr),
                "_hi": _end("max", field, value_expr),
            }
        )
    metrics_df = materialize_locally(summarize_columns(df, agg_exprs))

    bounds = collect_small(
        metrics_df.where("_lo IS NOT NULL").select("column_name", "_lo", "_hi")
    )
    bin_specs = {
        name: BinSpec(scales[name][1], lo, hi, n_bins) for name, lo, hi in bounds
    }
    bins_expr = "sort_array(collect_list(struct(bin, lo, hi, n))) AS _bins"
    histograms_df = aggregate(count_bins(df, bin_specs), ["column_name"], bins_expr)
    summary_struct = f"struct({', '.join(_PROFILE_COLUMNS)}, histogram_of, coalesce(_bins, array()) AS histogram)"
    json_options = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    profile_df = metrics_df.join(histograms_df, "column_name", "left")
    return profile_df.selectExpr(
        *_PROFILE_COLUMNS, f"to_json({summary_struct}, {json_options}) AS summary"
    )


def _missing_metrics(field: StructField) -> dict[str, Sql]:
    n_missing = count_where(missing(field))
    return {
        "n_missing": n_missing,
        "pct_missing": f"try_divide(100 * {n_missing}, count(*))",
    }


def _min_max_metrics(field: StructField) -> dict[str, Sql]:
    is_text_or_bool = is_text(field) or isinstance(field.dataType, BooleanType)
    type_families = (
        ("number", "DOUBLE", is_number(field)),
        ("time", "TIMESTAMP_NTZ", is_temporal(field)),
        ("text", "STRING", is_text_or_bool),
    )
    return {
        f"{agg_func}_{family}": f"CAST({f'{agg_func}({finite_or_null(field)})' if matches else 'NULL'} AS {data_type})"
        for family, data_type, matches in type_families
        for agg_func in ("min", "max")
    }


def _end(agg_func: str, field: StructField, value_expr: Sql) -> Sql:
    """Build the aggregate expression for a histogram bound, reusing the column's min or max where equivalent."""
    if is_temporal(field):
        return epoch_seconds(f"{agg_func}({finite_or_null(field)})", field.dataType)
    return f"double({agg_func}({finite_or_null(field) if is_number(field) else value_expr}))"


def _histogram_scale(field: StructField) -> tuple[str, Sql]:
    """Return the unit of a column's histogram and the SQL expression to bin."""
    if is_number(field):
        return "value", finite_double(field)
    if is_temporal(field):
        return "epoch_seconds", epoch_seconds(quote(field.name), field.dataType)
    if is_text(field):
        return "length", f"double(length({quote(field.name)}))"
    if isinstance(field.dataType, BooleanType):
        return "value", f"double({quote(field.name)})"
    return "nothing", "double(NULL)"
