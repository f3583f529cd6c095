"""Incremental weekly refinement of stored range rules from incoming batches."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from tablewash.frames import (
    collect_small,
    create_local_dataframe,
    get_single_row,
    select_columns,
)
from tablewash.functions.sql import count_where, quote, typed_literal
from tablewash.functions.times import truncate_to_week
from tablewash.operators.discovery.refinement import (
    WEEKLY_RULE_STATS_SCHEMA,
    WeeklyRuleStats,
    refine_ranges,
)
from tablewash.overlap import run_concurrently
from tablewash.plans.rules import make_rule
from tablewash.sources import files
from tablewash.sources.parquet import PartitionedTable, export_parquet, scan_parquet
from tablewash.sources.rule_store import save_rules


def refine_stored_ranges(
    table: DataFrame,
    columns: Sequence[str],
    time_column: str,
    store_path: str,
    delivery: str,
) -> DataFrame:
    """Update the stored weekly rule statistics with a batch and return the full history; see ``refine_ranges``.

    The latest week stays open: its values are retained and its statistics are recomputed as more rows arrive.
    Only statistics are retained for earlier weeks, so a batch with late rows for those weeks is rejected entirely.
    Replaying a ``delivery`` name is a no-op. Each new delivery commits ``version=<n>/`` with ``evidence/``,
    ``open_week/`` and ``rules.yaml``.
    """
    spark = table.sparkSession
    week_expr = truncate_to_week(quote(time_column))
    versions = PartitionedTable(spark, store_path, "version")
    input_df, finalized_stats = (
        select_columns(table, dict.fromkeys([time_column, *columns])),
        [],
    )
    state = {"deliveries": [], "open_week": None}
    if version_numbers := versions.parts():
        latest_path = versions.folder(version_numbers[-1])
        state = json.loads(files.read_text(spark, f"{latest_path}/state.json"))
        stored_stats_df = scan_parquet(spark, f"{latest_path}/evidence")
        if delivery in state["deliveries"]:
            return stored_stats_df
        open_week = typed_literal(state["open_week"], DateType())
        if n_late := get_single_row(
            input_df.selectExpr(count_where(f"{week_expr} < {open_week}"))
        )[0]:
            raise ValueError(
                f"{n_late} rows of {delivery!r} lie before the open week of {state['open_week']}"
            )
        finalized_stats = sorted(
            WeeklyRuleStats(*row)
            for row in collect_small(stored_stats_df.where(f"week_start < {open_week}"))
        )
        input_df = input_df.unionByName(scan_parquet(spark, f"{latest_path}/open_week"))

    new_stats, (latest_week,) = run_concurrently(
        spark,
        lambda: refine_ranges(
            input_df,
            columns,
            time_column,
            {stats.column_name: stats for stats in finalized_stats},
        ),
        lambda: get_single_row(input_df.selectExpr(f"string(max({week_expr}))")),
    )
    all_stats = finalized_stats + new_stats
    staging_path = versions.new_stage()
    export_parquet(
        input_df.where(f"{week_expr} = {typed_literal(latest_week, DateType())}"),
        f"{staging_path}/open_week",
    )
    export_parquet(
        create_local_dataframe(spark, all_stats, WEEKLY_RULE_STATS_SCHEMA).coalesce(1),
        f"{staging_path}/evidence",
    )
    rules = {
        stats.column_name: make_rule(
            "range", stats.column_name, lo=stats.lo, hi=stats.hi
        )
        for stats in all_stats
    }
    save_rules(spark, rules.values(), f"{staging_path}/rules.yaml")
    state = {"deliveries": [*state["deliveries"], delivery], "open_week": latest_week}
    files.write_json(spark, f"{staging_path}/state.json", state)
    versions.publish(len(state["deliveries"]), staging_path)
    return scan_parquet(spark, f"{versions.folder(len(state['deliveries']))}/evidence")
