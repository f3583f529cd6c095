"""Aggregate and unpivot many columns in a single scan."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from tablewash.frames import (
    aggregate,
    get_fields,
    limit_partitions,
    create_local_dataframe,
    stack,
)
from tablewash.functions.sql import (
    Sql,
    count_where,
    literal,
    quote,
    explode_records,
    struct,
)
from tablewash.functions.values import is_integer, is_text, none_missing

_SKETCH_GROUPS = 128


def summarize(
    df: DataFrame,
    metrics: Mapping[str, Mapping[str, Sql]],
    label_col: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same named aggregates for several subjects in one pass, returning one row per subject and group.

    ``metrics`` maps each subject (such as a column or a rule) to its aggregates. The table is aggregated in wide
    format and only the result is unpivoted, so the input rows are never exploded.
    """
    if not metrics:
        raise ValueError(f"nothing to summarize: no {label_col} was given")
    distinct_exprs = dict.fromkeys(
        sql for agg_exprs in metrics.values() for sql in agg_exprs.values()
    )
    aliases = {sql: f"_figure{index}" for index, sql in enumerate(distinct_exprs)}
    wide_df = aggregate(
        df, by, *(f"{sql} AS {alias}" for sql, alias in aliases.items())
    )
    records = [
        {label_col: literal(subject)}
        | {name: aliases[sql] for name, sql in agg_exprs.items()}
        for subject, agg_exprs in metrics.items()
    ]
    return wide_df.selectExpr(*map(quote, by), explode_records(records))


def summarize_columns(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Sql]]
) -> DataFrame:
    """Run ``summarize`` for per-column metrics that include the min or max of strings.

    These disable code generation for the whole aggregation, so string columns are aggregated separately.
    """
    metric_groups = defaultdict(dict)
    for field in get_fields(df, metrics):
        metric_groups[is_text(field)][field.name] = metrics[field.name]
    return stack(summarize(df, group) for group in metric_groups.values())


def compute_partial_sketches(
    df: DataFrame,
    inputs: Mapping[str, Sql],
    metrics: Mapping[str, Mapping[str, Sql]],
    label_col: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``summarize`` for sketches over the named ``inputs``, returning partial results for the caller to merge.

    Each row covers one bucket of partitions, so no task receives every sketch. An empty table returns no rows.
    Sketch functions evaluate their arguments in interpreted mode, so those are projected first, in generated code.
    """
    projected_df = df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in inputs.items())
    )
    bucketed_df = limit_partitions(projected_df).selectExpr(
        "*", f"spark_partition_id() % {_SKETCH_GROUPS} AS _lot"
    )
    return summarize(bucketed_df, metrics, label_col, [*by, "_lot"]).drop("_lot")


def melt(
    df: DataFrame,
    value_exprs: Mapping[str, Sql],
    id_cols: Sequence[str] = (),
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot named expressions of the same type into rows of ``id_cols``, ``column_name`` and ``value``."""
    if not value_exprs:
        raise ValueError("at least one column is needed")
    value_cols = [expr(f"{sql} AS {quote(name)}") for name, sql in value_exprs.items()]
    long_df = df.unpivot(
        [quote(name) for name in id_cols], value_cols, "column_name", "value"
    )
    return long_df if keep_nulls else long_df.where("value IS NOT NULL")


def unpivot_records(
    df: DataFrame, records: Iterable[Mapping[str, Sql]], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per record, with ``id_cols`` first. All records must have the same field names.

    Unlike exploding an array, unpivoting generates a method per record, so it stays fast regardless of the
    number of records.
    """
    struct_cols = [
        expr(f"{struct(record)} AS _record{index}")
        for index, record in enumerate(records)
    ]
    quoted_id_cols = [quote(name) for name in id_cols]
    return df.unpivot(
        quoted_id_cols, struct_cols, "_record_name", "_record"
    ).selectExpr(*quoted_id_cols, "_record.*")


def pad_column_report(
    report_df: DataFrame, columns: Iterable[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Ensure a per-column report has a row for each of ``columns``, filling nulls in ``zero_fill_cols`` with 0."""
    names_df = create_local_dataframe(
        report_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    padded_df = names_df.join(report_df, "column_name", "left")
    return padded_df.fillna(0, list(zero_fill_cols)) if zero_fill_cols else padded_df


def count_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per value of several single-column or composite keys.

    Returns ``key_no`` (the index into ``keys``), ``n``, the key value in the columns named by ``key_column_names``,
    and the count of true values for each boolean column in ``flag_cols``. Rows with an incomplete key are
    excluded from that key's counts. Values keep their type, so they compare exactly, and all keys of the same
    types share one scan and one shuffle of only the required columns.
    """
    records_by_layout = defaultdict(list)
    for index, key in enumerate(keys):
        key_exprs = dict(
            sorted(zip(key_column_names(df, key), map(quote, key), strict=True))
        )
        records_by_layout[tuple(key_exprs)].append(
            {"key_no": f"IF({none_missing(get_fields(df, key))}, {index}, NULL)"}
            | key_exprs
        )
    count_exprs = [
        "count(*) AS n",
        *(f"{count_where(flag)} AS {flag}" for flag in map(quote, flag_cols)),
    ]
    return stack(
        aggregate(
            unpivot_records(df, records, flag_cols).where("key_no IS NOT NULL"),
            ["key_no", *key_cols],
            *count_exprs,
        )
        for key_cols, records in records_by_layout.items()
    )


def key_column_names(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the names of the ``count_keys`` output columns that hold the components of ``key``."""
    type_families = list(dict.fromkeys(map(_type_family, df.schema)))
    family_counts: Counter[int] = Counter()
    names = []
    for field in get_fields(df, key):
        family_index = type_families.index(_type_family(field))
        names.append(f"_slot{family_index}_{family_counts[family_index]}")
        family_counts[family_index] += 1
    return names


def _type_family(field: StructField) -> str:
    return "bigint" if is_integer(field) else field.dataType.simpleString()
