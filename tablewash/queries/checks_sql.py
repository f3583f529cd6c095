"""DuckDB reference queries for the ``checks`` module."""

from tablewash.queries.common_sql import (
    ACCEPTED_RULES,
    ACCEPTED_ROW_RULES,
    PROPOSED_RULES,
    REJECTED_RULES,
    strict_cast_sql,
    union_all,
)
from tablewash.queries.tables import FLEET_CSV_COLUMNS

_RULE_COUNTS = union_all(
    f"SELECT '{rule_id}' AS rule_id, * FROM {rule.counts()}"
    for rule_id, rule in (ACCEPTED_RULES | PROPOSED_RULES | REJECTED_RULES).items()
)

RULE_VIOLATIONS = f"""
SELECT rule_id, n_applicable IS NOT NULL AS usable, (SELECT count(*) FROM trips) AS n_rows,
    n_applicable, n_violations
FROM quality_rules LEFT JOIN ({_RULE_COUNTS}) USING (rule_id)
"""

_VIOLATED_RULE_IDS = ", ".join(
    f"IF({rule.breaks}, '{rule_id}', NULL)"
    for rule_id, rule in ACCEPTED_ROW_RULES.items()
)

QUARANTINED_TRIPS = f"""
SELECT * EXCLUDE (ids), array_to_string(list_sort(ids), ',') AS broken_rules, len(ids)::INT AS n_broken
FROM (SELECT *, list_filter([{_VIOLATED_RULE_IDS}], lambda id: id IS NOT NULL) AS ids FROM trips) WHERE len(ids) > 0
"""

MISSING_DISTANCES = (
    "SELECT * FROM trips WHERE distance_km IS NULL OR isnan(distance_km)"
)

NEGATIVE_FARES = "SELECT * FROM trips WHERE fare < 0"

INVALID_PASSENGER_COUNTS = (
    "SELECT * FROM trips WHERE passenger_count NOT BETWEEN 1 AND 6"
)

TIME_ORDER_VIOLATIONS = "SELECT * FROM trips WHERE start_time >= end_time"

MALFORMED_RATINGS = "SELECT * FROM trips WHERE rating NOT IN ('1', '2', '3', '4', '5')"

DUPLICATE_TRIPS = f"""
SELECT row_id, trip_id, n_copies, n_versions FROM trips JOIN (
    SELECT trip_id, count(*) AS n_copies, count(DISTINCT ({", ".join(FLEET_CSV_COLUMNS)})) AS n_versions
    FROM trips GROUP BY trip_id HAVING n_copies > 1
) USING (trip_id)
"""

ODOMETER_DECREASES = """
SELECT row_id, vehicle_id, odometer_km,
    lag(row_id) OVER w AS previous_row_id, lag(odometer_km) OVER w AS previous_km
FROM trips WHERE vehicle_id IS NOT NULL AND start_time IS NOT NULL AND NOT isnan(odometer_km)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY start_time, row_id) QUALIFY odometer_km < previous_km
"""

END_TIME_DECREASES = """
SELECT row_id, end_time, lag(row_id) OVER w AS previous_row_id, lag(end_time) OVER w AS previous_time
FROM trips WHERE end_time IS NOT NULL WINDOW w AS (ORDER BY row_id) QUALIFY end_time < previous_time
"""

FAILED_CONDITIONS = """
SELECT row_id, 'total_adds_up' AS condition_name, trip_id FROM trips WHERE total != fare + tip
UNION ALL
SELECT row_id, 'received_after_end', trip_id FROM trips WHERE received_at < end_time
UNION ALL
SELECT row_id, 'plausible_speed', trip_id FROM trips
WHERE end_time > start_time AND NOT isnan(distance_km) AND distance_km > epoch(end_time - start_time) / 20
"""

UNKNOWN_VALUES = union_all(
    f"SELECT row_id, '{column}' AS column_name, {column}::VARCHAR AS value FROM trips "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed_values})"
    for column, allowed_values in {
        "zone_id": "SELECT zone_id FROM zones",
        "rider_id": "SELECT rider_id FROM riders",
        "payment_type": "'card', 'cash', 'wallet', 'voucher', 'invoice'",
    }.items()
)

INCONSISTENT_ZONE_NAMES = """
SELECT row_id, zone_id, zone_name, expected_name, support FROM trips JOIN (
    SELECT zone_id, zone_name AS expected_name, count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS support
    FROM trips WHERE zone_name IS NOT NULL GROUP BY zone_id, zone_name
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, zone_name) = 1
) USING (zone_id) WHERE zone_name != expected_name
"""

TYPE_MISMATCHES = union_all(
    f"""SELECT row_id, '{column}' AS column_name, '{data_type}' AS expected_type, {column} AS value
    FROM trips_v2 WHERE {column} IS NOT NULL AND {strict_cast_sql(column, data_type)} IS NULL"""
    for column, data_type in {
        "passenger_count": "int",
        "rating": "int",
        "trip_date": "date",
    }.items()
)

OVERLAPPING_RIDES = """
WITH latest AS (
    SELECT row_id, trip_id, vehicle_id, start_time, end_time FROM trips
    QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, row_id DESC) = 1
),
rides AS MATERIALIZED (SELECT * FROM latest WHERE start_time < end_time)
SELECT a.*, count(*) AS n_overlaps, first(b.row_id ORDER BY b.start_time, b.row_id) AS other_row_id
FROM rides a JOIN rides b ON a.vehicle_id = b.vehicle_id AND a.row_id != b.row_id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""
