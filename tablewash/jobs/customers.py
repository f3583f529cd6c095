"""Jobs that standardize and deduplicate a customer table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewash.frames import observe_metrics, select_columns
from tablewash.functions.sql import count_where, quote
from tablewash.operators.duplicates.records import (
    NearMatch,
    merge_groups,
    near_duplicate_groups,
    with_groups,
)
from tablewash.operators.fixes.formats import (
    standardization_exprs,
    convert_with_loss_flags,
)
from tablewash.overlap import run_concurrently
from tablewash.sources import files
from tablewash.sources.parquet import export_parquet

_log = logging.getLogger(__name__)


def standardize(
    table: DataFrame, column_formats: Mapping[str, str], output: str
) -> DataFrame:
    """Convert columns to their standard formats (see ``STANDARD_FORMS``) and return the written table.

    Writes ``standardized/``, and ``report.json`` with the number of values per column that became null.
    """
    spark = table.sparkSession
    files.require_empty_folder(spark, output)
    converted_df, loss_conditions = convert_with_loss_flags(
        table, standardization_exprs(column_formats)
    )
    observed_df, observation = observe_metrics(
        converted_df,
        *(
            f"{count_where(condition)} AS {quote(name)}"
            for name, condition in loss_conditions.items()
        ),
    )
    standardized_df = export_parquet(
        select_columns(observed_df, table.columns), f"{output}/standardized"
    )
    new_null_counts = observation.get
    files.write_json(spark, f"{output}/report.json", {"became_null": new_null_counts})
    _log.info("values that became null: %s", new_null_counts)
    return standardized_df


def merge_duplicates(
    table: DataFrame, match: NearMatch, recency_column: str, output: str
) -> DataFrame:
    """Merge each group of near duplicates into one surviving record and return the written table.

    Writes ``merged/`` and ``id_map/``, which maps every original key to its ``surviving_id`` so that
    foreign keys in other tables can be updated.
    """
    files.require_empty_folder(table.sparkSession, output)
    groups = near_duplicate_groups(table, match)
    id_map_df = with_groups(select_columns(table, [match.key]), match.key, groups)
    merged_df, _ = run_concurrently(
        table.sparkSession,
        lambda: export_parquet(
            merge_groups(table, match.key, groups, recency_column), f"{output}/merged"
        ),
        lambda: export_parquet(
            id_map_df.selectExpr(quote(match.key), "cluster_id AS surviving_id"),
            f"{output}/id_map",
        ),
    )
    return merged_df
