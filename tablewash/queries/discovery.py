"""Rule discovery and scoring for the ride service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.values import is_text
from tablewash.jobs.refinement import refine_stored_ranges
from tablewash.jobs.rules import discover_dataset, record_decisions
from tablewash.operators.discovery import proposals, scoring, structure, trimming
from tablewash.operators.discovery.prompts import build_column_prompts
from tablewash.operators.discovery.suggestions import Suggestions
from tablewash.operators.sampling import sample_fraction
from tablewash.plans.rules import filter_by_status
from tablewash.queries.tables import (
    MEASURES,
    ROW_KEY,
    union_table_reports,
    load_table,
    load_stored_rules,
    table_path,
)
from tablewash.workspace import new_folder


def discover_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge heuristic rules and recorded model suggestions for trips, evaluate them and save them as proposals."""
    return discover_dataset(
        spark,
        table_path(data_dir, "trips"),
        new_folder(spark, "discovery"),
        replies_path=table_path(data_dir, "model_replies"),
        measures=MEASURES,
        history=("vehicle_id", "start_time"),
        row_key=ROW_KEY,
    )


def discover_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run generic checks (nulls, negatives, date order) on tables from three domains and report which mostly pass."""
    table_names = ["admissions", "ledger_entries", "trips_v2"]
    return union_table_reports(
        {
            name: proposals.discover_sanity(load_table(spark, data_dir, name))
            for name in table_names
        }
    )


def discover_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount columns in the trip and ledger tables that nearly always equal the sum of two others."""
    table_names = ["trips", "ledger_entries"]
    return union_table_reports(
        {
            name: proposals.discover_sums(load_table(spark, data_dir, name))
            for name in table_names
        }
    )


def discover_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose and evaluate a range for each measure, extending three interquartile ranges beyond its quartiles."""
    return proposals.discover_ranges(load_table(spark, data_dir, "trips"), MEASURES)


def discover_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose and evaluate an allowed-values or pattern rule for each string column in trips, where one applies."""
    trips = load_table(spark, data_dir, "trips")
    return proposals.discover_text_rules(
        trips, [field.name for field in trips.schema if is_text(field)]
    )


def discover_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal candidate keys of up to three trip columns that are at least 95% unique."""
    columns = ["trip_id", "rider_id", "vehicle_id", "start_time", "fare", "zone_id"]
    return structure.discover_keys(load_table(spark, data_dir, "trips"), columns)


def discover_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that increase or decrease monotonically over time for each vehicle."""
    columns = ["odometer_km", "end_time", "received_at", "trip_id", "fare"]
    return structure.discover_monotonic(
        load_table(spark, data_dir, "trips"),
        columns,
        ["vehicle_id"],
        ["start_time", ROW_KEY],
    )


def discover_ranges_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose ranges for distance, fare and tip that are robust to outliers."""
    return trimming.discover_trimmed_ranges(
        load_table(spark, data_dir, "trips"), ["distance_km", "fare", "tip"]
    )


def rule_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short prompt for each trip column, tailored to its type, asking a model to suggest rules."""
    return build_column_prompts(load_table(spark, data_dir, "trips"))


def rule_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recorded model responses for hallucinations and evaluate the valid suggestions on all trips."""
    trips, suggestions = _load_trips_and_suggestions(spark, data_dir)
    return suggestions.measured(trips, ROW_KEY)


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competing rules suggested by the models and count the trips on which they disagree."""
    trips, suggestions = _load_trips_and_suggestions(spark, data_dir)
    return scoring.measure_agreement(trips, suggestions.rules, ROW_KEY)


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each suggested rule by coverage, consistency and agreement between models."""
    trips, suggestions = _load_trips_and_suggestions(spark, data_dir)
    return scoring.confidence(
        trips, suggestions.rules, suggestions.count_models(), ROW_KEY
    )


def rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the proposed rules on a 10% sample. A rule fails if it would affect over 10% of the sampled rows."""
    sample = sample_fraction(load_table(spark, data_dir, "trips"), ROW_KEY, 0.1)
    return scoring.trial(
        sample, filter_by_status(load_stored_rules(spark, data_dir), "proposed")
    )


def rule_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of accepted rules that each proposed repair would fix and introduce."""
    rules = load_stored_rules(spark, data_dir)
    proposed_rules = filter_by_status(rules, "proposed")
    accepted_rules = filter_by_status(rules, "accepted")
    return scoring.measure_side_effects(
        load_table(spark, data_dir, "trips"), proposed_rules, accepted_rules
    )


def rule_generalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with no violations in a 200-trip sample and check whether they generalize to all trips."""
    return scoring.measure_generalization(
        load_table(spark, data_dir, "trips"), ROW_KEY, MEASURES
    )


def rule_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refine fare, tip and distance ranges by arrival week and save them with supporting statistics."""
    trips = load_table(spark, data_dir, "trips")
    store_path = new_folder(spark, "ranges")
    return refine_stored_ranges(
        trips,
        ["fare", "tip", "distance_km"],
        "received_at",
        store_path,
        delivery="trips",
    )


def save_reviewed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest accept, edit and reject decisions, save the accepted rules and return the updated rule table."""
    rule_table = load_table(spark, data_dir, "quality_rules")
    decisions = load_table(spark, data_dir, "rule_decisions")
    reviewed_rules = record_decisions(
        rule_table, decisions, new_folder(spark, "decided-rules")
    )
    return reviewed_rules.select(
        "rule_id",
        "kind",
        "action",
        "priority",
        "status",
        "lo",
        "hi",
        "fill_value",
        "decision_id",
    )


def _load_trips_and_suggestions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Suggestions]:
    trips = load_table(spark, data_dir, "trips")
    return trips, Suggestions(
        load_table(spark, data_dir, "model_replies"), trips.schema
    )
