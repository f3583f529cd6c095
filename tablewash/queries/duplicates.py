"""Deduplication queries for trips, hospital admissions and rider accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.contacts import email_key, standard_phone
from tablewash.jobs.customers import merge_duplicates
from tablewash.operators.duplicates.exact import deduplicate_rows, keep_latest
from tablewash.operators.duplicates.records import (
    NearMatch,
    find_matching_pairs,
    shared_value_groups,
    with_groups,
)
from tablewash.queries.tables import ROW_KEY, load_table
from tablewash.workspace import new_folder

RIDER_MATCH = NearMatch(
    key="rider_id", block="postcode", text="full_name", max_distance=2
)


def fix_dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate admissions and count the occurrences of each distinct row."""
    return deduplicate_rows(load_table(spark, data_dir, "admissions"))


def fix_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received record for each trip."""
    return keep_latest(
        load_table(spark, data_dir, "trips"), ["trip_id"], ["received_at", ROW_KEY]
    )


def match_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same postcode and names within an edit distance of two."""
    return find_matching_pairs(load_table(spark, data_dir, "riders"), RIDER_MATCH)


def merge_duplicate_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each connected component of fuzzy-matched accounts into one golden record."""
    return merge_duplicates(
        load_table(spark, data_dir, "riders"),
        RIDER_MATCH,
        "updated_at",
        new_folder(spark, "riders"),
    )


def cluster_shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively by shared email or phone number, as duplicate candidates for review."""
    riders = load_table(spark, data_dir, "riders")
    clusters = shared_value_groups(
        riders,
        "rider_id",
        {"email": email_key("email"), "phone": standard_phone("phone")},
    )
    return with_groups(riders.select("rider_id"), "rider_id", clusters)
