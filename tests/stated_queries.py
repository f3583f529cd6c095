"""Reference SQL for every query whose full result is specified in SQL."""

from tablewash.queries import (
    change,
    change_sql,
    checks,
    checks_sql,
    cleaning,
    cleaning_sql,
    discovery,
    discovery_sql,
    duplicates,
    duplicates_sql,
    fixes,
    fixes_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    repairs,
    repairs_sql,
    sampling,
    sampling_sql,
    templates,
    templates_sql,
)

REFERENCE_SQL_BY_QUERY = {
    loading.scan_csv: loading_sql.CSV_RECORDS_AS_TEXT,
    loading.scan_parquet: loading_sql.BILLING_COLUMNS,
    loading.csv_rejects: loading_sql.CSV_REJECTS,
    loading.export_parquet: loading_sql.TRIPS_BY_MONTH,
    profiling.profile_row_count: profiling_sql.ROW_COUNT,
    profiling.profile_missing: profiling_sql.MISSING_VALUES,
    profiling.profile_min_max: profiling_sql.ADMISSION_EXTREMES,
    profiling.profile_types: profiling_sql.NEW_FEED_TYPES,
    profiling.profile_histogram: profiling_sql.HISTOGRAM,
    profiling.profile_time_histogram: profiling_sql.TIME_HISTOGRAM,
    profiling.profile_top_values: profiling_sql.TOP_VALUES,
    profiling.profile_stats: profiling_sql.STATISTICS,
    profiling.profile_distinct: profiling_sql.DISTINCT_COUNTS,
    profiling.profile_column_kind: profiling_sql.COLUMN_KINDS,
    profiling.profile_type_conflicts: profiling_sql.TYPE_CONFLICTS,
    profiling.profile_patterns: profiling_sql.VALUE_PATTERNS,
    profiling.profile_date_formats: profiling_sql.DATE_FORMATS,
    profiling.profile_missing_patterns: profiling_sql.MISSING_PATTERNS,
    profiling.profile_correlation: profiling_sql.CORRELATIONS,
    profiling.profile_dependencies: profiling_sql.DEPENDENCIES,
    profiling.profile_outliers: profiling_sql.OUTLIER_COUNTS,
    profiling.profile_outliers_by_zone: profiling_sql.ZONE_OUTLIERS,
    sampling.sample_rows: sampling_sql.RANDOM_SAMPLE,
    sampling.sample_stratified: sampling_sql.STRATIFIED_SAMPLE,
    sampling.sample_rare: sampling_sql.RARE_CASE_SAMPLE,
    sampling.sample_fidelity: sampling_sql.SAMPLE_FIDELITY,
    sampling.chunk_by_group: sampling_sql.RIDER_CHUNKS,
    discovery.discover_sanity: discovery_sql.SANITY_CHECKS,
    discovery.discover_sums: discovery_sql.SUM_CHECKS,
    discovery.discover_ranges: discovery_sql.QUARTILE_RANGES,
    discovery.discover_unique: discovery_sql.MINIMAL_KEYS,
    discovery.discover_monotonic: discovery_sql.VEHICLE_TRENDS,
    discovery.discover_ranges_trimmed: discovery_sql.TRIMMED_RANGES,
    discovery.rule_trial: discovery_sql.RULE_DRY_RUN,
    discovery.rule_side_effects: discovery_sql.SIDE_EFFECTS,
    discovery.rule_generalization: discovery_sql.GENERALIZATION,
    discovery.rule_refine: discovery_sql.REFINED_RANGES,
    discovery.save_reviewed_rules: discovery_sql.DECIDED_RULES,
    checks.validate_rules: checks_sql.RULE_VIOLATIONS,
    checks.quarantine_violations: checks_sql.QUARANTINED_TRIPS,
    checks.check_not_null: checks_sql.MISSING_DISTANCES,
    checks.check_non_negative: checks_sql.NEGATIVE_FARES,
    checks.check_range: checks_sql.INVALID_PASSENGER_COUNTS,
    checks.check_column_order: checks_sql.TIME_ORDER_VIOLATIONS,
    checks.check_pattern: checks_sql.MALFORMED_RATINGS,
    checks.check_unique: checks_sql.DUPLICATE_TRIPS,
    checks.check_monotonic: checks_sql.ODOMETER_DECREASES,
    checks.check_monotonic_global: checks_sql.END_TIME_DECREASES,
    checks.check_expression: checks_sql.FAILED_CONDITIONS,
    checks.check_allowed_values: checks_sql.UNKNOWN_VALUES,
    checks.check_dependency: checks_sql.INCONSISTENT_ZONE_NAMES,
    checks.check_type: checks_sql.TYPE_MISMATCHES,
    templates.template_financial: templates_sql.FINANCIAL_CHECKS,
    templates.template_healthcare: templates_sql.HEALTHCARE_CHECKS,
    templates.template_geographic: templates_sql.GEOGRAPHIC_CHECKS,
    templates.template_ecommerce: templates_sql.ECOMMERCE_CHECKS,
    templates.template_compliance: templates_sql.PERSONAL_IDENTIFIERS,
    templates.template_custom: templates_sql.PRICED_EVENT_CHECKS,
    fixes.fix_clip: fixes_sql.CLIPPED_DISTANCES,
    fixes.fix_fill: fixes_sql.FILLED_TIPS,
    fixes.fix_abs: fixes_sql.ABSOLUTE_FARES,
    fixes.fix_column_order: fixes_sql.ORDERED_TIMES,
    fixes.fix_drop_nulls: fixes_sql.COMPLETE_ADMISSIONS,
    fixes.fix_amounts: fixes_sql.PAID_AMOUNTS,
    fixes.fix_dates: fixes_sql.PARSED_DATES,
    fixes.fix_text_format: fixes_sql.NORMALIZED_PAYMENT_TYPES,
    fixes.fix_label_typos: fixes_sql.CORRECTED_PAYMENT_TYPES,
    fixes.fix_dependency: fixes_sql.REPAIRED_ZONE_NAMES,
    fixes.fix_from_sum: fixes_sql.COMPLETED_AMOUNTS,
    fixes.fix_interpolate: fixes_sql.INTERPOLATED_ODOMETERS,
    fixes.fix_units: fixes_sql.CONVERTED_UNITS,
    fixes.fix_types: fixes_sql.CONVERTED_NUMBERS,
    fixes.standardize_riders: fixes_sql.NORMALIZED_RIDERS,
    fixes.fix_fill_statistic: fixes_sql.ZONE_STATISTIC_FILLS,
    fixes.fix_fill_mode: fixes_sql.PAYMENT_MODE_FILLS,
    fixes.fix_fill_forward: fixes_sql.FORWARD_FILLED_LOCATIONS,
    duplicates.fix_dedupe_exact: duplicates_sql.DISTINCT_ADMISSIONS,
    duplicates.fix_dedupe_latest: duplicates_sql.LATEST_TRIPS,
    duplicates.match_duplicates: duplicates_sql.NEAR_MATCHES,
    duplicates.merge_duplicate_riders: duplicates_sql.MERGED_RIDERS,
    duplicates.cluster_shared_contacts: duplicates_sql.CONTACT_CLUSTERS,
    cleaning.clean_trips: cleaning_sql.CLEAN_TRIPS,
    cleaning.clean_reviewed: cleaning_sql.TRIPS_CLEANED_BY_APPROVED_RULES,
    cleaning.clean_trips_thoroughly: cleaning_sql.PREPARED_TRIPS,
    cleaning.preview_cleaning: cleaning_sql.PREVIEW,
    cleaning.rule_impact: cleaning_sql.PROPOSAL_IMPACT,
    cleaning.change_log: cleaning_sql.CHANGE_LOG,
    cleaning.cell_lineage: cleaning_sql.CELL_LINEAGE,
    cleaning.anomalies_removed: cleaning_sql.ANOMALIES_REMOVED,
    cleaning.reprofile_diff: cleaning_sql.PROFILE_DIFFERENCES,
    cleaning.rollback_run: cleaning_sql.RESTORED_TRIPS,
    cleaning.rollback_rules: cleaning_sql.TRIPS_AFTER_RULE_ROLLBACK,
    learning.learned_row_anomalies: learning_sql.OUTLIER_RIDES,
    change.quality_forecast: change_sql.RATE_FORECAST,
    change.violation_hotspots: change_sql.VIOLATION_HOTSPOTS,
    change.schema_evolve: change_sql.REVALIDATED_RULES,
    change.merge_new_feed: change_sql.MERGED_TRIPS,
    change.profile_feed_drift: change_sql.FEED_DRIFT,
    change.reconcile_feeds: change_sql.FEED_DIFFERENCES,
    checks.check_overlapping_rides: checks_sql.OVERLAPPING_RIDES,
    templates.template_quarantine: templates_sql.QUARANTINED_BY_TEMPLATES,
    repairs.clean_formats_reversibly: repairs_sql.RESTORED_WITH_NORMALIZED_FORMATS,
    repairs.repair_locations: repairs_sql.REPAIRED_LOCATIONS,
    repairs.mask_personal_data: repairs_sql.MASKED_TRIPS,
}
