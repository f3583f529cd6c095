"""Shared DataFrame fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import create_local_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Documents with nulls, empty and very long texts, duplicates, and column names that collide with internal ones."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_ROWS, "doc_id long, text string"
    ).repartition(2)
    metadata_exprs = [
        "IF(doc_id % 2 = 0, 'en', NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return docs.selectExpr(
        "*",
        *metadata_exprs,
        *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return create_local_dataframe(odd_docs.sparkSession, [], odd_docs.schema)


@pytest.fixture(scope="session")
def odd_labels(spark: SparkSession) -> DataFrame:
    """Duplicate, conflicting, null, out-of-range and unmatched labels."""
    rows = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (7, 9),
        (None, 1),
        (404, 1),
    ]
    return create_local_dataframe(spark, rows, "doc_id long, label int")
