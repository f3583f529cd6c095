"""DuckDB reference queries for the ``change`` module."""

from tablewash.queries.common_sql import (
    ACCEPTED_RULES,
    ACCEPTED_ROW_RULES,
    IS_INVALID_TRIP,
    SURGE_RANGE,
    TRIP_COLUMNS,
    SqlRule,
    is_missing,
    strict_cast_sql,
    union_all,
)

_DAILY_RATES = union_all(
    f"SELECT '{rule_id}' AS rule_id, received_at::DATE AS day, avg({rule.breaks}::INT) AS rate FROM trips GROUP BY day"
    for rule_id, rule in ACCEPTED_ROW_RULES.items()
)

RATE_FORECAST = f"""
WITH rates AS MATERIALIZED ({_DAILY_RATES}),
trends AS (
    SELECT rule_id, day + 1 AS forecast_date, list(rate) OVER week AS r,
        (-2 * r[1] - r[2] + r[4] + 2 * r[5] + 3 * r[6] + 4 * r[7]) / 7 AS trend
    FROM rates WINDOW week AS (PARTITION BY rule_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT t.rule_id, forecast_date, round(least(greatest(trend, 0), 1), 9) AS expected, rate AS actual,
    expected > 0.03::DOUBLE AS alert
FROM trends t LEFT JOIN rates ON rates.rule_id = t.rule_id AND day = forecast_date WHERE len(r) = 7
"""

_PASSENGER_COUNT_AS_INT = strict_cast_sql("passenger_count", "int")
_ALIGNED_TRIPS_V2 = (
    f"SELECT * REPLACE ({_PASSENGER_COUNT_AS_INT} AS passenger_count) FROM trips_v2"
)


def _revalidation_sql(rule_id: str, rule: SqlRule) -> str:
    if "tip" in rule.needs.split():
        return f"SELECT '{rule_id}', 'removed', {rule.violations()}, NULL, 0"
    violation_counts = f"{rule.violations()}, {rule.violations('aligned')}"
    if rule.needs == "passenger_count":
        return f"SELECT '{rule_id}', 'retyped', {violation_counts}, count(passenger_count) - count({_PASSENGER_COUNT_AS_INT}) FROM trips_v2"
    return f"SELECT '{rule_id}', 'unchanged', {violation_counts}, 0"


REVALIDATED_RULES = f"""
WITH aligned AS ({_ALIGNED_TRIPS_V2})
SELECT 'surge_range' AS rule_id, 'added' AS change, NULL AS n_violations_old,
    {SURGE_RANGE.violations("aligned")} AS n_violations_new, 0 AS n_unconverted
UNION ALL
{union_all(_revalidation_sql(rule_id, rule) for rule_id, rule in ACCEPTED_RULES.items())}
"""

MERGED_TRIPS = f"""
SELECT * EXCLUDE (row_id) REPLACE (
    first(tip) OVER (PARTITION BY trip_id ORDER BY source_table, received_at DESC, row_id DESC) AS tip
)
FROM (
    SELECT *, NULL::DOUBLE AS surge, 'trips' AS source_table FROM trips
    UNION ALL BY NAME
    SELECT *, 'trips_v2' AS source_table FROM ({_ALIGNED_TRIPS_V2})
)
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, source_table DESC, row_id DESC) = 1
"""

VIOLATION_HOTSPOTS = f"""
WITH marked AS (SELECT *, {IS_INVALID_TRIP}::INT AS faulty, avg({IS_INVALID_TRIP}::INT) OVER () AS rate FROM trips)
SELECT segment, value, count(*) AS n_rows, sum(faulty)::BIGINT AS n_faulty,
    (n_faulty - n_rows * rate) / nullif(sqrt(n_rows * rate * (1 - rate)), 0) AS z_score
FROM (
    SELECT faulty, rate, unnest(['vehicle', 'zone', 'day']) AS segment,
        unnest([vehicle_id::VARCHAR, zone_id::VARCHAR, received_at::DATE::VARCHAR]) AS value
    FROM marked
)
WHERE value IS NOT NULL GROUP BY segment, value, rate HAVING n_rows >= 20 AND z_score >= 4
"""


def _drift_sql(column: str) -> str:
    if TRIP_COLUMNS[column] in ("bigint", "string"):
        distance = """SELECT sum(gap) / 2 FROM (
            SELECT abs(sum(a / n_old - b / n_new)) AS gap FROM counts, totals
            GROUP BY CASE WHEN 1000 * a >= n_old OR 1000 * b >= n_new THEN v END)"""
    else:
        distance = """SELECT max(gap) FROM (
            SELECT abs(sum(a / n_old - b / n_new) OVER (ORDER BY v)) AS gap FROM counts, totals)"""
    return f"""WITH cells AS (
        SELECT {column} AS v, false AS is_new FROM trips UNION ALL SELECT {column}, true FROM ({_ALIGNED_TRIPS_V2})
    ),
    counts AS (
        SELECT v, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
        FROM cells WHERE NOT {is_missing("v")} GROUP BY v
    ),
    totals AS (SELECT coalesce(sum(a), 0)::BIGINT AS n_old, coalesce(sum(b), 0)::BIGINT AS n_new FROM counts)
    SELECT '{column}' AS column_name, n_old, n_new,
        1 - n_old / (SELECT nullif(count(*), 0) FROM trips) AS missing_old,
        1 - n_new / (SELECT nullif(count(*), 0) FROM trips_v2) AS missing_new,
        CASE WHEN n_old > 0 AND n_new > 0 THEN ({distance}) END AS distance
    FROM totals"""


FEED_DRIFT = f"""
SELECT *, coalesce(distance > 0.1 OR abs(missing_old - missing_new) > 0.1, false) AS drifted
FROM ({union_all(_drift_sql(column) for column in TRIP_COLUMNS if column != "tip")})
"""


def _reconciliation_sql(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, count(*) AS n_compared,
        count(*) FILTER (a = b OR no_a AND no_b) AS n_equal,
        count(*) FILTER (a != b AND NOT no_a AND NOT no_b) AS n_changed,
        count(*) FILTER (no_a AND NOT no_b) AS n_filled, count(*) FILTER (no_b AND NOT no_a) AS n_cleared
    FROM (
        SELECT o.{column} AS a, n.{column} AS b, {is_missing("a")} AS no_a, {is_missing("b")} AS no_b
        FROM originals o JOIN corrections n USING (trip_id)
    )"""


_IS_LATEST = "row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, row_id DESC) = 1"

FEED_DIFFERENCES = f"""
WITH originals AS (SELECT * FROM trips QUALIFY {_IS_LATEST}), corrections AS ({_ALIGNED_TRIPS_V2} QUALIFY {_IS_LATEST})
{union_all(_reconciliation_sql(column) for column in TRIP_COLUMNS if column not in ("row_id", "trip_id", "received_at", "tip"))}
"""
