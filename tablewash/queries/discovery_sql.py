"""DuckDB reference queries for ``discovery``. Results that depend on model responses are tested in Python."""

from itertools import combinations, permutations

from tablewash.queries.common_sql import (
    ACCEPTED_ROW_RULES,
    SAMPLING_HASH,
    PROPOSED_RULES,
    TRIP_COLUMNS,
    SqlRule,
    quantile_sql,
    build_cleaning_ctes,
    count_where,
    finite_values,
    is_missing,
    has_duplicate_key,
    union_all,
)
from tablewash.queries.tables import MEASURES

_MEETS_PROPOSAL_THRESHOLD = "n_applicable > 0 AND 20 * n_violations <= n_applicable"


def _sanity_checks_sql(
    table: str, numeric_cols: str, time_cols: str, string_cols: str, disorder: str
) -> str:
    checks = [
        *(
            ("not_null", name, SqlRule("", is_missing(name)))
            for name in f"{numeric_cols} {time_cols} {string_cols}".split()
        ),
        *(
            ("non_negative", name, SqlRule(name, f"{name} < 0"))
            for name in numeric_cols.split()
        ),
        *(
            ("column_order", f"{a},{b}", SqlRule(f"{a} {b}", f"{a} {disorder} {b}"))
            for a, b in permutations(time_cols.split(), 2)
        ),
    ]
    return union_all(
        f"""SELECT '{table}' AS table_name, '{kind}' AS kind, '{columns}' AS column_names, *,
            {_MEETS_PROPOSAL_THRESHOLD} AS proposed FROM {rule.counts(table)}"""
        for kind, columns, rule in checks
    )


SANITY_CHECKS = union_all(
    [
        _sanity_checks_sql(
            "admissions",
            "admission_id patient_id heart_rate temperature_c",
            "birth_date admit_date discharge_date",
            "diagnosis_code",
            disorder=">",
        ),
        _sanity_checks_sql(
            "ledger_entries",
            "entry_id account_id net tax gross",
            "posted_at",
            "paid_text",
            disorder=">=",
        ),
        _sanity_checks_sql(
            "trips_v2",
            "row_id trip_id rider_id vehicle_id distance_km odometer_km fare total zone_id "
            "pickup_lat pickup_lon surge",
            "start_time end_time received_at",
            "passenger_count payment_type zone_name note trip_date rating",
            disorder=">=",
        ),
    ]
)

SUM_CHECKS = union_all(
    f"""SELECT '{table}' AS table_name, 'sum' AS kind, '{a},{b},{c}' AS column_names, *, {_MEETS_PROPOSAL_THRESHOLD} AS proposed
        FROM {SqlRule(f"{a} {b} {c}", f"{a} != {b} + {c}").counts(table)}"""
    for table, (x, y, z) in {
        "trips": ("fare", "tip", "total"),
        "ledger_entries": ("net", "tax", "gross"),
    }.items()
    for a, b, c in ((x, y, z), (y, x, z), (z, x, y))
)

_MEASURED_RANGES = union_all(f"""SELECT '{name}' AS column_name, lo, hi,
        (SELECT count(*) FROM trips WHERE NOT {is_missing(name)}) AS n_applicable,
        (SELECT count(*) FROM trips WHERE NOT {is_missing(name)} AND {name} NOT BETWEEN lo AND hi) AS n_violations
    FROM (
        SELECT {quantile_sql(1, 4)} AS q1, {quantile_sql(3, 4)} AS q3,
            floor(q1 - 3 * (q3 - q1)) AS lo, ceil(q3 + 3 * (q3 - q1)) AS hi
        FROM ({finite_values([name])})
    ) WHERE q1 < q3""" for name in MEASURES)

QUARTILE_RANGES = (
    f"SELECT *, {_MEETS_PROPOSAL_THRESHOLD} AS proposed FROM ({_MEASURED_RANGES})"
)

_KEY_CANDIDATES = union_all(
    f"""SELECT {list(columns)} AS names, count(*) AS n_applicable, count(DISTINCT ({", ".join(columns)})) AS n_distinct
    FROM trips WHERE {" AND ".join(f"{name} IS NOT NULL" for name in columns)}"""
    for key_size in (1, 2, 3)
    for columns in combinations(
        ["fare", "rider_id", "start_time", "trip_id", "vehicle_id", "zone_id"], key_size
    )
)

MINIMAL_KEYS = f"""
WITH qualifying AS MATERIALIZED (
    SELECT * FROM ({_KEY_CANDIDATES}) WHERE n_applicable > 0 AND 20 * n_distinct >= 19 * n_applicable
)
SELECT array_to_string(names, ',') AS column_names, n_applicable, n_distinct, n_distinct / n_applicable AS support
FROM qualifying k
WHERE NOT EXISTS (SELECT 1 FROM qualifying s WHERE s.names != k.names AND list_has_all(k.names, s.names))
"""

VEHICLE_TRENDS = union_all(
    f"""SELECT '{name}' AS column_name, count(earlier) AS n_steps,
        {count_where("x > earlier")} AS n_up, {count_where("x < earlier")} AS n_down,
        CASE WHEN n_steps = 0 THEN 'none' WHEN 20 * n_down <= n_steps THEN 'rising'
            WHEN 20 * n_up <= n_steps THEN 'falling' ELSE 'none' END AS direction
    FROM (
        SELECT {name} AS x, lag({name}) OVER (PARTITION BY vehicle_id ORDER BY start_time, row_id) AS earlier
        FROM trips WHERE vehicle_id IS NOT NULL AND start_time IS NOT NULL AND NOT {is_missing(name)}
    )""" for name in ("odometer_km", "end_time", "received_at", "trip_id", "fare")
)

_VALUE_LISTS = union_all(
    f"SELECT '{name}' AS column_name, coalesce(list(x), []) AS kept FROM ({finite_values([name])})"
    for name in ("distance_km", "fare", "tip")
)

TRIMMED_RANGES = f"""
WITH RECURSIVE trimming AS (
    SELECT column_name, 0 AS n_rounds, len(kept) AS n, kept FROM ({_VALUE_LISTS})
    UNION ALL
    SELECT column_name, n_rounds + 1, n, list_filter(kept, lambda x: abs(x - mean) <= 4 * spread) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM trimming)
    WHERE spread > 0 AND len(remaining) < len(kept)
)
SELECT column_name, list_avg(kept) - 4 * list_stddev_samp(kept) AS lo,
    list_avg(kept) + 4 * list_stddev_samp(kept) AS hi, n_rounds, len(kept) AS n_kept, n - len(kept) AS n_removed
FROM trimming QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY column_name)
"""

RULE_DRY_RUN = union_all(
    f"""SELECT '{rule_id}' AS rule_id, count(*) AS n_sampled,
        {count_where(rule.drops)} AS n_dropped, {count_where(rule.alters)} AS n_changed,
        (n_dropped + n_changed) / nullif(n_sampled, 0) AS share_affected,
        n_sampled > 0 AND 10 * (n_dropped + n_changed) <= n_sampled AS passed
    FROM trips WHERE {SAMPLING_HASH} < 0.1"""
    for rule_id, rule in PROPOSED_RULES.items()
)

SIDE_EFFECTS = union_all(
    f"""WITH {build_cleaning_ctes([rule])}
    SELECT '{rule_id}' AS rule_id, '{accepted_rule_id}' AS affected_rule_id,
        {count_where("was AND NOT will")} AS n_cured, {count_where("will AND NOT was")} AS n_caused
    FROM (SELECT row_id, {accepted_rule.breaks} AS was FROM trips)
    JOIN (SELECT row_id, {accepted_rule.breaks} AS will FROM clean) USING (row_id)"""
    for rule_id, rule in PROPOSED_RULES.items()
    for accepted_rule_id, accepted_rule in ACCEPTED_ROW_RULES.items()
    if any(name in accepted_rule.broken for name in rule.writes)
)


def _generalization_sql(
    kind: str, name: str, rule: SqlRule, lo: str = "NULL", hi: str = "NULL"
) -> str:
    return f"""SELECT '{kind}' AS kind, '{name}' AS column_name, {lo}::DOUBLE AS lo, {hi}::DOUBLE AS hi, *,
        20 * n_violations <= n_applicable AS holds
    FROM {rule.counts()} WHERE (SELECT n_applicable > 0 AND n_violations = 0 FROM {rule.counts("few")})"""


def _range_generalization_sql(name: str) -> str:
    lo, hi = (
        f"(SELECT {agg_func}({name}) FROM few WHERE isfinite({name}::DOUBLE))"
        for agg_func in ("min", "max")
    )
    return _generalization_sql(
        "range", name, SqlRule(name, f"{name} < {lo} OR {name} > {hi}"), lo, hi
    )


GENERALIZATION = (
    f"WITH few AS MATERIALIZED (SELECT * FROM trips ORDER BY {SAMPLING_HASH}, row_id LIMIT 200)\n"
    + union_all(
        [
            *(
                _generalization_sql("not_null", name, SqlRule("", is_missing(name)))
                for name in TRIP_COLUMNS
            ),
            *(
                _generalization_sql(
                    "unique", name, SqlRule(name, has_duplicate_key(name))
                )
                for name in TRIP_COLUMNS
            ),
            *map(_range_generalization_sql, MEASURES),
        ]
    )
)

_WEEKLY_VALUES = finite_values(
    ["fare", "tip", "distance_km"],
    keep="date_trunc('week', received_at)::DATE AS week_start,",
)

REFINED_RANGES = f"""
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT column_name, week_start, list(x) AS xs, count(*) AS n,
        {quantile_sql(1, 50)} AS own_lo, {quantile_sql(49, 50)} AS own_hi,
        row_number() OVER (PARTITION BY column_name ORDER BY week_start) AS place
    FROM ({_WEEKLY_VALUES}) GROUP BY column_name, week_start
),
refined AS (
    SELECT column_name, week_start, place, n, 0::BIGINT AS n_violations, true AS widened, own_lo AS lo, own_hi AS hi
    FROM weeks WHERE place = 1
    UNION ALL
    SELECT column_name, week_start, place, n, outside, 25 * outside > n,
        IF(25 * outside > n, least(lo, own_lo), lo), IF(25 * outside > n, greatest(hi, own_hi), hi)
    FROM (
        SELECT w.*, lo, hi, len(list_filter(xs, lambda x: x < lo OR x > hi)) AS outside
        FROM refined r JOIN weeks w ON w.column_name = r.column_name AND w.place = r.place + 1
    )
)
SELECT column_name, week_start, n, n_violations, IF(widened, 'proposed', 'kept') AS status, lo, hi,
    (sum(n) OVER so_far)::BIGINT AS total_n, (sum(n_violations) OVER so_far)::BIGINT AS total_violations
FROM refined WINDOW so_far AS (PARTITION BY column_name ORDER BY week_start)
"""

DECIDED_RULES = """
SELECT rule_id, kind, action, priority,
    CASE WHEN decision IS NULL THEN status WHEN decision = 'reject' THEN 'rejected' ELSE 'accepted' END AS status,
    coalesce(IF(decision = 'edit', d.lo, NULL), r.lo) AS lo,
    coalesce(IF(decision = 'edit', d.hi, NULL), r.hi) AS hi,
    coalesce(IF(decision = 'edit', d.fill_value, NULL), r.fill_value) AS fill_value, decision_id
FROM quality_rules r LEFT JOIN (
    SELECT * FROM rule_decisions WHERE decision IN ('accept', 'edit', 'reject')
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY decided_at DESC, decision_id DESC) = 1
) d USING (rule_id)
"""
