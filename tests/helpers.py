"""Test helpers for overriding Spark configuration and for collecting and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.skew import BROADCAST_BYTES_CONF, MIN_PARTITION_ROWS_CONF

NAN = math.nan
INF = math.inf

# Forces the large-table code paths on small inputs: no broadcasts, salted joins and split groups.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    MIN_PARTITION_ROWS_CONF: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect records into a dict keyed by one column, or by a tuple of several."""
    records = collect_records(df)
    indexed = {
        record[key[0]] if len(key) == 1 else tuple(record[name] for name in key): record
        for record in records
    }
    assert len(indexed) == len(records), f"{key} is not a key"
    return indexed


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data contains none.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection.sql(query)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values before floats, so that rounding errors cannot pair up the wrong rows."""
    exact_keys = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return float_mask, exact_keys, float_keys


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
