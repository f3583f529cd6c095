"""Correlations and functional dependencies between columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_fields, create_local_dataframe
from tablewash.functions.sql import Sql, quote, explode_records
from tablewash.functions.values import finite_double, none_missing
from tablewash.operators.reshape import count_keys, unpivot_records, key_column_names


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``pearson`` for each pair of numeric columns, over the rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    fields = get_fields(df, sorted(columns))
    pairs = list(combinations(range(len(fields)), 2))
    if not pairs:
        raise ValueError("correlations need at least two columns")
    values_df = df.selectExpr(
        *(f"{finite_double(field)} AS v{index}" for index, field in enumerate(fields))
    )
    points_df = values_df.selectExpr(
        explode_records(
            {"pair": str(pair_id), "x": f"v{a}", "y": f"v{b}"}
            for pair_id, (a, b) in enumerate(pairs)
        )
    )
    # Merging partial moments can give a constant column a tiny positive variance, so detect constants with min and max.
    pearson_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    metrics_df = aggregate(
        points_df.where("x IS NOT NULL AND y IS NOT NULL"),
        ["pair"],
        "count(*) AS n",
        f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL) AS r",
    )
    pair_rows = [
        (pair_id, fields[a].name, fields[b].name)
        for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, col_a string, col_b string"
    )
    return pairs_df.join(metrics_df, "pair", "left").selectExpr(
        "col_a",
        "col_b",
        "coalesce(n, 0) AS n",
        "IF(abs(r) > 1, signum(r), r) AS pearson",
    )


def functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how strongly ``lhs`` determines ``rhs`` for each ordered pair, over rows where neither is missing.

    ``strength`` is the share of those ``n`` rows that have the most frequent ``rhs`` for their ``lhs`` value.
    ``n_groups`` counts distinct ``lhs`` values. Each unordered pair is counted once and reused for both directions.
    """
    keys = list(combinations(columns, 2))
    if not keys:
        raise ValueError("dependencies need at least two columns")
    pair_ids = {pair: pair_id for pair_id, pair in enumerate(permutations(columns, 2))}

    def build_case_expr(values: Sequence[object]) -> Sql:
        return f"CASE key_no {' '.join(f'WHEN {key_no} THEN {value}' for key_no, value in enumerate(values))} END"

    # Move the lhs value to the column it would use as a single-column key, which preserves its type.
    key_columns = {name: key_column_names(df, [name])[0] for name in columns}
    directions = [
        {"pair": build_case_expr([pair_ids[key[side], key[1 - side]] for key in keys])}
        | {
            col: build_case_expr(
                [
                    (
                        key_column_names(df, key)[side]
                        if key_columns[key[side]] == col
                        else "NULL"
                    )
                    for key in keys
                ]
            )
            for col in key_columns.values()
        }
        for side in (0, 1)
    ]
    pair_counts_df = unpivot_records(count_keys(df, keys), directions, ["n"])
    groups_df = aggregate(
        pair_counts_df, list(directions[0]), "sum(n) AS n", "max(n) AS n_usual"
    )
    metrics_df = aggregate(
        groups_df,
        ["pair"],
        "sum(n) AS n",
        "count(*) AS n_groups",
        "sum(n_usual) / sum(n) AS strength",
    )
    pair_rows = [(pair_id, *pair) for pair, pair_id in pair_ids.items()]
    pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, lhs string, rhs string"
    )
    return (
        pairs_df.join(metrics_df, "pair", "left")
        .drop("pair")
        .fillna(0, ["n", "n_groups"])
    )


def get_group_modes(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Return the ``rhs`` mode per ``lhs`` value as ``expected``, with its ``support``. Ties use the smallest value."""
    non_missing_df = df.where(none_missing(get_fields(df, [lhs, rhs])))
    return aggregate(
        aggregate(non_missing_df, [lhs, rhs], "count(*) AS _n"),
        [lhs],
        f"min_by({quote(rhs)}, struct(-_n, {quote(rhs)})) AS expected",
        "max(_n) / sum(_n) AS support",
    )
