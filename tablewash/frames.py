"""DataFrame helpers. All transfers of small tables between Spark and the Python driver go through this module."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablewash.functions.sql import Sql, pushdown_barrier, quote

# Rule sets and per-column reports are far below this limit; anything larger should not be collected to the driver.
MAX_LOCAL_ROWS = 200_000
_MAX_MERGED_TASKS = 16_384


def get_fields(
    table: DataFrame, columns: Iterable[str] | None = None
) -> list[StructField]:
    """Return the schema fields with exactly these names, or all fields if ``columns`` is ``None``."""
    if columns is None:
        return list(table.schema)
    columns = list(columns)
    if unknown_columns := [name for name in columns if name not in table.columns]:
        raise ValueError(
            f"unknown columns {unknown_columns}; the table has {table.columns}"
        )
    return [table.schema[name] for name in columns]


def select_columns(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their unquoted names, which may contain dots or spaces."""
    return table.selectExpr(*map(quote, columns))


def with_columns(table: DataFrame, column_exprs: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input table."""
    return table.withColumns({name: expr(sql) for name, sql in column_exprs.items()})


def filter_without_pushdown(table: DataFrame, condition: Sql) -> DataFrame:
    """Filter on derived columns without predicate pushdown, which would recompute them."""
    return (
        with_columns(table, {"_wanted": pushdown_barrier(condition)})
        .where("_wanted")
        .drop("_wanted")
    )


def aggregate(
    table: DataFrame, group_columns: Sequence[str], *agg_exprs: Sql
) -> DataFrame:
    """Group by the named columns and compute aggregates written as ``"sum(x) AS name"``."""
    return table.groupBy(*map(quote, group_columns)).agg(*map(expr, agg_exprs))


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def limit_partitions(table: DataFrame) -> DataFrame:
    """Coalesce a very large table to cap its partition count, without a shuffle.

    Use this before sketch and top-k aggregations: each task sends a partial result to a single node for
    merging, and one task per file split would send hundreds of gigabytes.
    """
    return table.coalesce(_MAX_MERGED_TASKS)


def observe_metrics(table: DataFrame, *metrics: Sql) -> tuple[DataFrame, Observation]:
    """Compute ``metrics`` during the next action on the returned table, without an extra scan."""
    observation = Observation()
    return table.observe(observation, *map(expr, metrics)), observation


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows.

    Converting through Arrow yields a local relation, whose size is known to the planner and which starts no
    Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_single_row(table: DataFrame) -> Row:
    """Return the single row of a global aggregation."""
    (row,) = table.collect()
    return row


def collect_small(table: DataFrame, limit: int = MAX_LOCAL_ROWS) -> list[Row]:
    """Collect a small table, such as a rule set or report. Raise rather than truncate if it exceeds ``limit`` rows."""
    return [Row(**record) for record in _collect_as_arrow(table, limit).to_pylist()]


def materialize_locally(table: DataFrame, limit: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize a small table on the driver so that reusing it does not rescan the source."""
    return table.sparkSession.createDataFrame(
        _collect_as_arrow(table, limit), table.schema
    )


def _collect_as_arrow(table: DataFrame, limit: int) -> pa.Table:
    arrow_table = table.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(
            f"expected a table of at most {limit} rows with columns {table.columns}"
        )
    return arrow_table
