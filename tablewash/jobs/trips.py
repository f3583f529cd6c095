"""ETL job that cleans raw ride records into an analysis-ready trip table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from tablewash.frames import observe_metrics, with_columns
from tablewash.functions.spelling import spelled, parse_date
from tablewash.functions.text import trim_and_lower
from tablewash.functions.times import truncate_to_day, format_year_month
from tablewash.operators.audit import parse_run_metrics, build_run_metrics
from tablewash.operators.duplicates.exact import keep_latest
from tablewash.operators.skew import lookup_join, measure_size
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule
from tablewash.sources import files
from tablewash.sources.parquet import export_parquet

_log = logging.getLogger(__name__)


def prepare_trips(
    trips: DataFrame, zones: DataFrame, rules: Sequence[Rule], output_dir: str
) -> DataFrame:
    """Deduplicate and normalise trips, repair zone names, apply the accepted rules and cast string columns.

    Deduplication runs first, so an older version of a trip never replaces one that a rule drops. Writes
    ``trips/``, partitioned by the month of ``trip_date`` (``unknown`` if null), and ``log.json`` with the
    row count after each stage. Returns the written rows.
    """
    spark = trips.sparkSession
    files.require_empty_folder(spark, output_dir)
    latest = keep_latest(trips, ["trip_id"], ["received_at", "row_id"])
    enriched = lookup_join(
        latest,
        measure_size(zones.selectExpr("zone_id", "zone_name AS _listed_name")),
        ["zone_id"],
    )
    cleanup_exprs = {
        "payment_type": trim_and_lower("payment_type"),
        "zone_name": "_listed_name",
    }
    date_expr = f"coalesce({parse_date('trip_date')}, {truncate_to_day('start_time')})"
    # Rebalance by month to write fewer, larger files. This must precede observe_metrics, because Spark
    # loses an observation upstream of a shuffle that produces no rows.
    rebalanced = with_columns(
        enriched, cleanup_exprs | {"_month": format_year_month(date_expr)}
    ).hint("rebalance", "_month")
    plan = CleaningPlan(rebalanced.drop("_listed_name", "_month"), rules)

    trace, observation = observe_metrics(plan.trace, *build_run_metrics(plan))
    typed = with_columns(
        plan.cleaned(trace),
        {"trip_date": date_expr, "rating": spelled("rating", IntegerType())},
    )
    with_month = with_columns(
        typed, {"trip_month": f"coalesce({format_year_month('trip_date')}, 'unknown')"}
    )
    written = export_parquet(with_month, f"{output_dir}/trips", ["trip_month"])

    metrics = parse_run_metrics(plan, observation.get)
    stage_counts = {
        "read": trips.count(),
        **dict.fromkeys(
            ("deduplicated", "formatted", "zone_names_repaired"), metrics.rows_in
        ),
        **dict.fromkeys(("rules_applied", "typed_and_exported"), metrics.rows_out),
    }
    steps = [step._asdict() for step in metrics.steps]
    files.write_json(
        spark,
        f"{output_dir}/log.json",
        {"rows_after": stage_counts, "steps": steps, "skipped": plan.skipped},
    )
    _log.info("rows after each stage: %s", stage_counts)
    return written.drop("trip_month")
