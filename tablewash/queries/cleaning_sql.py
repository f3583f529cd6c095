"""DuckDB reference queries for the ``cleaning`` module."""

from tablewash.queries.common_sql import (
    ACCEPTED_RULES,
    APPROVED_RULES,
    CLEANING_CTES,
    PROPOSED_RULES,
    SURGE_RANGE,
    TRIP_COLUMNS,
    build_cleaning_ctes,
    count_where,
    finite_values,
    is_missing,
    rows_differ,
    strict_cast_sql,
    union_all,
)
from tablewash.queries.duplicates_sql import LATEST_TRIPS
from tablewash.queries.tables import MEASURES

CLEAN_TRIPS = f"WITH {CLEANING_CTES} SELECT * FROM clean"

TRIPS_CLEANED_BY_APPROVED_RULES = (
    f"WITH {build_cleaning_ctes(APPROVED_RULES)} SELECT * FROM clean"
)

PREPARED_TRIPS = f"""
WITH tidy AS (
    SELECT t.* REPLACE (
        lower(trim(payment_type, ' ' || chr(9) || chr(160))) AS payment_type, z.zone_name AS zone_name
    ) FROM ({LATEST_TRIPS}) t LEFT JOIN zones z ON t.zone_id = z.zone_id
),
{build_cleaning_ctes(list(ACCEPTED_RULES.values()), "tidy")}
SELECT * REPLACE (
    coalesce({strict_cast_sql("trip_date", "date")}, start_time::DATE) AS trip_date, {strict_cast_sql("rating", "int")} AS rating
) FROM clean
"""

_CHANGED_COLUMNS = ", ".join(
    f"IF({rows_differ('t', 'c', [column])}, '{column}', NULL)"
    for column in TRIP_COLUMNS
)

PREVIEW = f"""
WITH {CLEANING_CTES}
SELECT t.row_id, c.row_id IS NULL AS dropped, IF(dropped, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns,
    t.passenger_count AS passenger_count_before, c.passenger_count AS passenger_count_after,
    t.fare AS fare_before, c.fare AS fare_after,
    t.payment_type AS payment_type_before, c.payment_type AS payment_type_after
FROM trips t LEFT JOIN clean c ON t.row_id = c.row_id WHERE {rows_differ("t", "c")} ORDER BY t.row_id LIMIT 20
"""

PROPOSAL_IMPACT = union_all(
    f"SELECT '{rule_id}' AS rule_id, row_id, trip_id, IF({rule.drops}, 'drop', 'change') AS effect "
    f"FROM trips WHERE {rule.drops} OR {rule.alters}"
    for rule_id, rule in PROPOSED_RULES.items()
)

_STEPS = [
    (step, f"s{step - 1}", *rule_item)
    for step, rule_item in enumerate(ACCEPTED_RULES.items(), start=1)
]

# The audit log, excluding the run ID because it differs between runs.
STEP_COUNTS = f"WITH {CLEANING_CTES}\n" + union_all(
    f"""SELECT {step} AS step, '{rule_id}' AS rule_id, '{rule.action}' AS action, count(*) AS rows_in,
        {rule.violations(input_cte)} AS rows_broken, {count_where(rule.alters)} AS rows_changed,
        {count_where(rule.drops)} AS rows_dropped FROM {input_cte}"""
    for step, input_cte, rule_id, rule in _STEPS
)


def _change_values_sql(column: str) -> str:
    if TRIP_COLUMNS[column] == "string":
        return f"NULL, NULL, o.{column}, n.{column}"
    return f"o.{column}::DOUBLE, n.{column}::DOUBLE, NULL, NULL"


_CHANGE_LOG_ENTRIES = union_all(
    [
        *(
            f"SELECT {step}, '{rule_id}', row_id, '{column}', 'update', {_change_values_sql(column)} "
            f"FROM {input_cte} o JOIN s{step} n USING (row_id) WHERE {rows_differ('o', 'n', [column])}"
            for step, input_cte, rule_id, rule in _STEPS
            for column in rule.writes
        ),
        *(
            f"SELECT {step}, '{rule_id}', row_id, '*', 'delete', NULL, NULL, NULL, NULL "
            f"FROM {input_cte} ANTI JOIN s{step} USING (row_id)"
            for step, input_cte, rule_id, _ in _STEPS
        ),
    ]
)
_CHANGE_LOG_CTES = f"""{CLEANING_CTES},
changes (step, rule_id, row_id, column_name, op, old_number, new_number, old_text, new_text) AS ({_CHANGE_LOG_ENTRIES})"""

CHANGE_LOG = f"WITH {_CHANGE_LOG_CTES} SELECT * FROM changes"

CELL_LINEAGE = f"""
WITH {_CHANGE_LOG_CTES}
SELECT row_id, column_name, count(*)::INT AS n_changes, string_agg(rule_id, '>' ORDER BY step) AS rule_ids,
    string_agg(coalesce(rationale, ''), '|' ORDER BY step) AS rationales
FROM changes JOIN quality_rules USING (rule_id) SEMI JOIN clean USING (row_id) GROUP BY row_id, column_name
"""

_VIOLATIONS_BEFORE_AND_AFTER = union_all(
    f"SELECT '{rule_id}' AS id, {rule.violations()} AS b, {rule.violations('clean')} AS a"
    for rule_id, rule in ACCEPTED_RULES.items()
)

ANOMALIES_REMOVED = f"""
WITH {CLEANING_CTES}
SELECT coalesce(id, '(all)') AS rule_id, sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after,
    100 * (n_before - n_after) / nullif(n_before, 0) AS pct_removed
FROM ({_VIOLATIONS_BEFORE_AND_AFTER}) GROUP BY ROLLUP (id)
"""


def _profile_metrics_sql(table: str) -> str:
    selects = []
    for column in TRIP_COLUMNS:
        metrics = {
            "n_rows": "count(*)",
            "n_missing": count_where(is_missing(column)),
            "n_distinct": f"count(DISTINCT {column}) FILTER (NOT {is_missing(column)})",
        }
        selects.append((column, metrics, table))
    for column in MEASURES:
        low, high = (
            f"(SELECT {agg}(x) FROM ({finite_values([column])}))"
            for agg in ("min", "max")
        )
        bin_index = f"IF({low} < {high}, least(greatest(floor(10 * (x - {low}) / ({high} - {low})), 0), 9), 0)"
        metrics = {"min": "min(x)", "max": "max(x)", "mean": "avg(x)"}
        metrics |= {f"bin_{k}": count_where(f"bin = {k}") for k in range(10)}
        selects.append(
            (
                column,
                metrics,
                f"(SELECT x, {bin_index} AS bin FROM ({finite_values([column], table)}))",
            )
        )
    return union_all(
        f"SELECT '{column}' AS column_name, unnest({list(metrics)}) AS metric, "
        f"unnest([{', '.join(metrics.values())}]::DOUBLE[]) AS value FROM {source}"
        for column, metrics, source in selects
    )


PROFILE_DIFFERENCES = f"""
WITH {CLEANING_CTES}
SELECT column_name, metric, b.value AS before_value, a.value AS after_value
FROM ({_profile_metrics_sql("trips")}) b JOIN ({_profile_metrics_sql("clean")}) a USING (column_name, metric)
"""

_NEW_FEED_RULES = [
    rule
    for rule in ACCEPTED_RULES.values()
    if not {"tip", "passenger_count"} & set(rule.needs.split())
]

# The run metrics, excluding file size and duration because they differ between runs.
RUN_COUNTS = union_all(
    f"""WITH {build_cleaning_ctes(rules, table)}
    SELECT '{table}' AS table_name, {len(rules)} AS n_rules, (SELECT count(*) FROM s0) AS rows_in,
        count(*) AS rows_out, (SELECT count(*) FROM (FROM clean EXCEPT FROM s0)) AS rows_changed FROM clean"""
    for table, rules in {
        "trips": list(ACCEPTED_RULES.values()),
        "trips_v2": [*_NEW_FEED_RULES, SURGE_RANGE],
    }.items()
)

RESTORED_TRIPS = f"""
WITH {CLEANING_CTES}
SELECT t.*, CASE WHEN c.row_id IS NULL THEN 'reinserted' WHEN {rows_differ("t", "c")} THEN 'reverted'
    ELSE 'untouched' END AS restored
FROM trips t LEFT JOIN clean c ON t.row_id = c.row_id
"""

_REMAINING_RULES = [
    rule
    for rule_id, rule in ACCEPTED_RULES.items()
    if rule_id not in ("time_order", "fare_sign")
]

TRIPS_AFTER_RULE_ROLLBACK = f"""
SELECT r.*, CASE WHEN c.row_id IS NULL THEN 'returned' WHEN {rows_differ("r", "c")} THEN 'revised'
    ELSE 'same' END AS effect
FROM (WITH {build_cleaning_ctes(_REMAINING_RULES)} SELECT * FROM clean) r
LEFT JOIN ({CLEAN_TRIPS}) c ON r.row_id = c.row_id
"""
