"""DuckDB reference queries for the exact results in ``profiling``."""

from itertools import combinations, permutations

from tablewash.queries.common_sql import (
    CSV_FIELD_CTES,
    TRIP_COLUMNS,
    quantile_sql,
    count_where,
    parse_date_sql,
    finite_values,
    inferred_types,
    is_missing,
    value_pattern_sql,
    strict_cast_sql,
    union_all,
)
from tablewash.queries.tables import FLEET_CSV_COLUMNS, MEASURES

ROW_COUNT = "SELECT count(*) AS n_rows FROM trips"

MISSING_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, {count_where(is_missing(name))} AS n_missing,
        100 * n_missing / nullif(count(*), 0) AS pct_missing FROM trips"""
    for name in TRIP_COLUMNS
)

ADMISSION_EXTREMES = union_all(
    f"""SELECT '{name}' AS column_name,
        min({number_expr})::DOUBLE AS min_number, max({number_expr})::DOUBLE AS max_number,
        min({time_expr})::TIMESTAMP AS min_time, max({time_expr})::TIMESTAMP AS max_time,
        min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text FROM admissions"""
    for name, number_expr, time_expr, text_expr in [
        *(
            (name, name, "NULL::DATE", "NULL")
            for name in ("admission_id", "patient_id", "heart_rate")
        ),
        (
            "temperature_c",
            "CASE WHEN isfinite(temperature_c) THEN temperature_c END",
            "NULL::DATE",
            "NULL",
        ),
        *(
            (name, "NULL", name, "NULL")
            for name in ("birth_date", "admit_date", "discharge_date")
        ),
        ("diagnosis_code", "NULL", "NULL::DATE", "diagnosis_code"),
    ]
)

_TEXT_COLUMNS = ("payment_type", "zone_name", "note", "trip_date", "rating")

NEW_FEED_TYPES = f"""
SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS declared,
    coalesce(inferred_type, declared) AS inferred, share
FROM (DESCRIBE trips_v2)
LEFT JOIN {inferred_types("trips_v2", ["passenger_count", *_TEXT_COLUMNS])} USING (column_name)
"""

HISTOGRAM = f"""
WITH v AS ({finite_values(MEASURES)}),
spans AS (SELECT column_name, min(x) AS low, max(x) AS high FROM v GROUP BY ALL),
counts AS (
    SELECT column_name, count(*) AS n,
        CASE WHEN low = high THEN 0 ELSE least(floor(10 * (x - low) / (high - low)), 9) END AS bin
    FROM v JOIN spans USING (column_name) GROUP BY ALL
),
bins AS (SELECT *, unnest(range(CASE WHEN low = high THEN 1 ELSE 10 END))::INT AS bin FROM spans)
SELECT column_name, bin, low + bin * (high - low) / 10 AS lo, low + (bin + 1) * (high - low) / 10 AS hi,
    coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, bin)
"""

TIME_HISTOGRAM = union_all(
    f"""SELECT '{name}' AS column_name, bin_date, count({name}) AS n
    FROM (
        SELECT unnest(generate_series(min({name})::DATE, max({name})::DATE, INTERVAL 1 DAY))::DATE AS bin_date
        FROM trips
    ) LEFT JOIN trips ON {name}::DATE = bin_date GROUP BY bin_date"""
    for name in ("start_time", "end_time", "received_at")
)

TOP_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY n DESC, value))::INT AS position,
        value, n, n / sum(n) OVER () AS share
    FROM (SELECT {name}::VARCHAR AS value, count(*) AS n FROM trips WHERE {name} IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10"""
    for name in (
        "payment_type",
        "zone_name",
        "rating",
        "passenger_count",
        "rider_id",
        "vehicle_id",
    )
)

STATISTICS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM (SELECT {name if name in MEASURES else f"length({name})"}::DOUBLE AS x FROM trips) WHERE isfinite(x)"""
    for name in (*MEASURES, *_TEXT_COLUMNS)
)

DISTINCT_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_present, count(*) AS n_distinct,
        {count_where("n = 1")} AS n_single, count(*) / sum(n) AS ratio
    FROM (SELECT count(*) AS n FROM trips WHERE NOT {is_missing(name)} GROUP BY {name})"""
    for name in TRIP_COLUMNS
)

COLUMN_KINDS = union_all(
    f"""SELECT '{table}' AS table_name, column_name,
        CASE WHEN column_type IN ('DATE', 'TIMESTAMP') OR (column_type = 'VARCHAR' AND n_times >= 0.95 * n)
                THEN 'temporal'
            WHEN column_type IN ('VARCHAR', 'INTEGER', 'BIGINT') AND coalesce(n_distinct, 0) <= 50
                THEN 'categorical'
            WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') OR column_type LIKE 'DECIMAL%' THEN 'numerical'
            WHEN column_type = 'VARCHAR' THEN 'textual' ELSE 'other' END AS kind,
        (SELECT count(*) FROM {table}) - coalesce(n - IF(column_type = 'DOUBLE', n_nan, 0), 0) AS n_missing
    FROM (DESCRIBE {table}) LEFT JOIN (
        SELECT column_name, count(*) AS n, count(DISTINCT v) AS n_distinct, {count_where("v LIKE '%nan'")} AS n_nan,
            count(coalesce({strict_cast_sql("v", "date")}, {strict_cast_sql("v", "timestamp_ntz")})) AS n_times
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v)
        GROUP BY column_name
    ) USING (column_name)"""
    for table in (
        "trips",
        "riders",
        "admissions",
        "ledger_entries",
        "lineitem",
        "embeddings",
    )
)

TYPE_CONFLICTS = f"""
WITH {CSV_FIELD_CTES}
SELECT column_name,
    CASE WHEN v IS NULL THEN 'missing'
        WHEN {strict_cast_sql("v", "bigint")} IS NOT NULL THEN 'bigint'
        WHEN {strict_cast_sql("v", "double")} IS NOT NULL THEN 'double'
        WHEN {strict_cast_sql("v", "boolean")} IS NOT NULL THEN 'boolean'
        WHEN {strict_cast_sql("v", "date")} IS NOT NULL THEN 'date'
        WHEN {strict_cast_sql("v", "timestamp_ntz")} IS NOT NULL THEN 'timestamp'
        ELSE 'string' END AS value_type,
    count(*) AS n, min(v) AS example
FROM ({union_all(f"SELECT '{name}' AS column_name, {name} AS v FROM fields" for name in FLEET_CSV_COLUMNS)})
GROUP BY ALL
"""

VALUE_PATTERNS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {value_pattern_sql(name)} AS pattern, count(*) AS n,
        100 * count(*) < sum(count(*)) OVER () AS is_rare, min({name}) AS example
    FROM {table} WHERE {name} IS NOT NULL GROUP BY pattern"""
    for table, names in {
        "trips": "trip_date rating payment_type",
        "riders": "phone postcode birth_date",
    }.items()
    for name in names.split()
)

DATE_FORMATS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        CASE WHEN v IS NULL THEN 'missing'
            WHEN {parse_date_sql("v", "yyyy-MM-dd")} IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN slashed IS NOT NULL THEN 'MM/dd/yyyy'
            WHEN {parse_date_sql("v", "dd-MMM-yyyy")} IS NOT NULL THEN 'dd-MMM-yyyy'
            ELSE 'unparsed' END AS date_format,
        count(*) AS n, {count_where("day(slashed) <= 12 AND day(slashed) != month(slashed)")} AS n_ambiguous
    FROM (SELECT trim({name}, ' ') AS v, {parse_date_sql("v", "MM/dd/yyyy")} AS slashed FROM {table})
    GROUP BY date_format"""
    for table, name in (("trips", "trip_date"), ("riders", "birth_date"))
)

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {", ".join(f"IF({is_missing(name)}, '{name}', NULL)" for name in TRIP_COLUMNS)})
        AS missing_columns,
    {" + ".join(f"{is_missing(name)}::INT" for name in TRIP_COLUMNS)} AS n_columns,
    count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY missing_columns, n_columns
"""

CORRELATIONS = union_all(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson
    FROM trips WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in combinations(sorted(MEASURES), 2)
)

DEPENDENCIES = union_all(
    f"""SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, coalesce(sum(size), 0)::BIGINT AS n, count(*) AS n_groups,
        sum(usual) / sum(size) AS strength
    FROM (
        SELECT sum(k) AS size, max(k) AS usual
        FROM (SELECT {lhs}, {rhs}, count(*) AS k FROM trips WHERE {lhs} IS NOT NULL AND {rhs} IS NOT NULL GROUP BY ALL)
        GROUP BY {lhs}
    )"""
    for lhs, rhs in permutations(
        [
            "zone_id",
            "zone_name",
            "rider_id",
            "vehicle_id",
            "payment_type",
            "passenger_count",
        ],
        2,
    )
)

OUTLIER_COUNTS = union_all(f"""SELECT '{name}' AS column_name, n, lo, hi,
        (SELECT count(*) FROM trips WHERE {name}::DOUBLE < lo) AS n_low,
        (SELECT count(*) FROM trips WHERE {name}::DOUBLE > hi AND NOT {is_missing(name)}) AS n_high
    FROM (
        SELECT count(*) AS n, {quantile_sql(1, 4)} AS q1, {quantile_sql(3, 4)} AS q3,
            q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
        FROM ({finite_values([name])})
    )""" for name in MEASURES)

ZONE_OUTLIERS = f"""
SELECT row_id, column_name, zone_id, x AS value, (x - avg(x) OVER w) / stddev_samp(x) OVER w AS z_score
FROM ({finite_values(["fare", "distance_km"], keep="row_id, zone_id,")}) WHERE zone_id IS NOT NULL
WINDOW w AS (PARTITION BY column_name, zone_id)
QUALIFY abs(z_score) > 3 AND min(x) OVER w < max(x) OVER w
"""
