"""Jobs that validate a dataset against a built-in or custom template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources import files
from tablewash.sources.parquet import export_parquet
from tablewash.templates import engine
from tablewash.templates.engine import Binding, Template


def resolve_template(spark: SparkSession, name_or_path: str) -> Template:
    """Load a built-in template by name, or a custom template from a YAML file."""
    if name_or_path in engine.BUILT_IN_TEMPLATES:
        return engine.load_built_in_template(name_or_path)
    return engine.parse_template(files.read_text(spark, name_or_path))


def check_with_template(
    table: DataFrame,
    template: Template,
    binding: Binding,
    output: str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Write the violation count for each check to ``report/`` and return the written report."""
    files.require_empty_folder(table.sparkSession, output)
    return export_parquet(
        engine.run_template(template, binding, table, lookup), f"{output}/report"
    )


def split_with_template(
    table: DataFrame,
    template: Template,
    binding: Binding,
    output: str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Split a dataset in one pass into ``rows/checked=passing/`` and ``rows/checked=quarantine/``; return the latter.

    Rows stay whole and gain the names and number of the checks that they fail.
    """
    files.require_empty_folder(table.sparkSession, output)
    validated_df = engine.with_failed_checks(template, binding, table, lookup)
    labeled_df = validated_df.selectExpr(
        "*", "IF(n_failed = 0, 'passing', 'quarantine') AS checked"
    )
    return (
        export_parquet(labeled_df, f"{output}/rows", ["checked"])
        .where("checked = 'quarantine'")
        .drop("checked")
    )
