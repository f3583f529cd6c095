"""DuckDB reference queries for ``fixes``."""

from tablewash.queries.common_sql import (
    quantile_sql,
    finite_values,
    is_missing,
    strict_cast_sql,
    normalize_spaces_sql,
)

CLIPPED_DISTANCES = """
SELECT * REPLACE (
    CASE WHEN isnan(distance_km) THEN distance_km WHEN distance_km < 0 THEN 0 WHEN distance_km > 200 THEN 200
        ELSE distance_km END AS distance_km
) FROM trips
"""

FILLED_TIPS = "SELECT * REPLACE (coalesce(tip, 0) AS tip) FROM trips"

ABSOLUTE_FARES = "SELECT * REPLACE (abs(fare) AS fare) FROM trips"

ORDERED_TIMES = """
SELECT * REPLACE (
    IF(start_time > end_time, end_time, start_time) AS start_time,
    IF(start_time > end_time, start_time, end_time) AS end_time
) FROM trips
"""

COMPLETE_ADMISSIONS = """
SELECT * FROM admissions
WHERE patient_id IS NOT NULL AND birth_date IS NOT NULL AND admit_date IS NOT NULL
    AND (heart_rate IS NOT NULL OR NOT isnan(temperature_c))
"""

PAID_AMOUNTS = """
SELECT entry_id,
    CASE WHEN regexp_full_match(body, '[$]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})?')
        THEN try_cast(IF(body = v, '', '-') || regexp_replace(body, '[$,]', '', 'g') AS DECIMAL(14, 2)) END AS paid,
    v IS NOT NULL AND paid IS NULL AS unparsed
FROM (
    SELECT DISTINCT entry_id, trim(paid_text, ' ') AS v,
        CASE WHEN v LIKE '-%' THEN v[2:] WHEN v LIKE '(%)' THEN v[2:-2] ELSE v END AS body
    FROM ledger_entries
)
"""

PARSED_DATES = f"""
SELECT row_id, {strict_cast_sql("trim(trip_date, ' ')", "date")} AS parsed_date,
    trip_date IS NOT NULL AND parsed_date IS NULL AS unparsed
FROM trips
"""

NORMALIZED_PAYMENT_TYPES = r"""
SELECT row_id,
    CASE WHEN v IN ('', 'n/a', 'null', '-') THEN NULL WHEN v IN ('credit card', 'cc') THEN 'card'
        WHEN v = 'e-wallet' THEN 'wallet' ELSE v END AS payment_type,
    payment_type IS DISTINCT FROM as_typed AS changed
FROM (
    SELECT row_id, payment_type AS as_typed,
        lower(trim(regexp_replace(payment_type, '[ \t\n\r\xA0]+', ' ', 'g'), ' ')) AS v
    FROM trips
)
"""

CONVERTED_NUMBERS = f"""
SELECT row_id, passengers AS passenger_count, stars AS rating, n_lost
FROM (
    SELECT row_id, {strict_cast_sql("trim(passenger_count, ' ')", "int")} AS passengers,
        {strict_cast_sql("trim(rating, ' ')", "double")} AS stars,
        (passenger_count IS NOT NULL AND passengers IS NULL)::INT
            + (rating IS NOT NULL AND stars IS NULL)::INT AS n_lost
    FROM trips_v2
)
"""

NORMALIZED_RIDERS = f"""
SELECT rider_id, {normalize_spaces_sql("full_name")} AS full_name,
    CASE WHEN address LIKE '_%@%.%' AND address NOT LIKE '%@%@%' AND address NOT LIKE '% %'
        THEN address END AS email,
    CASE WHEN length(digits) BETWEEN 10 AND 15 THEN digits END AS phone,
    {strict_cast_sql(normalize_spaces_sql("birth_date"), "date")} AS birth_date,
    {normalize_spaces_sql("street")} AS street, upper({normalize_spaces_sql("postcode")}) AS postcode, updated_at
FROM (SELECT *, lower({normalize_spaces_sql("email")}) AS address, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM riders)
"""

ZONE_STATISTIC_FILLS = f"""
WITH fares AS ({finite_values(["fare"], keep="zone_id, fare,")}),
distances AS ({finite_values(["distance_km"], keep="zone_id,")}),
filled AS (
    SELECT row_id, zone_id, fare IS NULL AS no_fare, {is_missing("distance_km")} AS no_distance,
        coalesce(fare, usual_fare, (SELECT {quantile_sql(1, 2, "fare")} FROM fares)) AS new_fare,
        IF(no_distance, coalesce(usual_distance, (SELECT avg(x) FROM distances)), distance_km) AS new_distance
    FROM trips
    LEFT JOIN (SELECT zone_id, {quantile_sql(1, 2, "fare")} AS usual_fare FROM fares GROUP BY zone_id) USING (zone_id)
    LEFT JOIN (SELECT zone_id, avg(x) AS usual_distance FROM distances GROUP BY zone_id) USING (zone_id)
)
SELECT row_id, zone_id, new_fare AS fare, new_distance AS distance_km,
    no_fare AND new_fare IS NOT NULL AS fare_filled, no_distance AND new_distance IS NOT NULL AS distance_filled
FROM filled
"""

PAYMENT_MODE_FILLS = """
WITH paid AS (SELECT rider_id, payment_type FROM trips WHERE payment_type IS NOT NULL),
offered AS (
    SELECT *, (SELECT payment_type FROM paid GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS overall
    FROM trips LEFT JOIN (
        SELECT rider_id, payment_type AS usual FROM paid GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY count(*) DESC, payment_type) = 1
    ) USING (rider_id)
)
SELECT row_id, rider_id, coalesce(o.payment_type, usual, overall) AS payment_type,
    CASE WHEN o.payment_type IS NOT NULL THEN 'given' WHEN usual IS NOT NULL THEN 'rider'
        WHEN overall IS NOT NULL THEN 'table' ELSE 'none' END AS origin
FROM offered o
"""

FORWARD_FILLED_LOCATIONS = """
WITH points AS (SELECT *, coalesce(NOT isnan(pickup_lat) AND NOT isnan(pickup_lon), false) AS known FROM trips),
givers AS (
    SELECT row_id, last_value(IF(known, row_id, NULL) IGNORE NULLS)
        OVER (PARTITION BY rider_id ORDER BY start_time, row_id) AS source_row_id
    FROM points WHERE rider_id IS NOT NULL AND start_time IS NOT NULL QUALIFY NOT known
)
SELECT t.row_id, t.rider_id, s.pickup_lat, s.pickup_lon, source_row_id
FROM trips t LEFT JOIN givers USING (row_id) JOIN trips s ON s.row_id = coalesce(source_row_id, t.row_id)
"""

# DuckDB's levenshtein counts bytes. The frequent labels are ASCII, so other characters can be replaced with ``?``.
CORRECTED_PAYMENT_TYPES = """
WITH counts AS (
    SELECT payment_type AS label, count(*) AS n, 100 * count(*) >= sum(count(*)) OVER () AS common
    FROM trips WHERE payment_type IS NOT NULL GROUP BY 1
),
nearest AS (
    SELECT r.label AS typed, c.label AS meant,
        levenshtein(regexp_replace(r.label, '[^ -~]', '?', 'g'), c.label) AS edits,
        c.n >= r.n * 20 ** edits AS outnumbered
    FROM counts r JOIN counts c ON c.common AND NOT r.common
    WHERE edits <= least(2, length(c.label) // 2) QUALIFY edits = min(edits) OVER (PARTITION BY typed)
)
SELECT row_id, coalesce(meant, payment_type) AS payment_type, meant IS NOT NULL AS changed
FROM trips LEFT JOIN (
    SELECT typed, min(meant) AS meant FROM nearest GROUP BY typed HAVING count(*) = 1 AND bool_and(outnumbered)
) ON typed = payment_type
"""

REPAIRED_ZONE_NAMES = """
SELECT row_id, zone_id, coalesce(usual, t.zone_name) AS zone_name,
    usual IS NOT NULL AND usual IS DISTINCT FROM t.zone_name AS changed
FROM trips t LEFT JOIN (
    SELECT zone_id, zone_name AS usual FROM trips WHERE zone_name IS NOT NULL GROUP BY zone_id, zone_name
    QUALIFY 5 * count(*) >= 4 * sum(count(*)) OVER (PARTITION BY zone_id)
) USING (zone_id)
"""

CONVERTED_UNITS = """
WITH readings AS (
    SELECT 'trips' AS table_name, row_id AS record_id, distance_km AS given, given / 1000 AS converted,
        'metres' AS unit, 0 AS lo, CASE WHEN seconds BETWEEN 4800 AND 86400 THEN seconds / 24 ELSE 200 END AS hi
    FROM (SELECT *, date_sub('second', start_time, end_time) AS seconds FROM trips)
    UNION ALL
    SELECT 'admissions', admission_id, temperature_c, (temperature_c - 32) / 1.8, 'fahrenheit', 30, 45 FROM admissions
),
judged AS (
    SELECT *, CASE WHEN given IS NULL OR isnan(given) THEN 'missing' WHEN given BETWEEN lo AND hi THEN 'kept'
        WHEN converted BETWEEN lo AND hi THEN unit ELSE 'unexplained' END AS unit_fix
    FROM readings
)
SELECT table_name, record_id, given, IF(unit_fix = unit, converted, given) AS value, unit_fix FROM judged
"""

COMPLETED_AMOUNTS = """
SELECT row_id, IF(restored = 'fare', t.total - t.tip, t.fare) AS fare,
    IF(restored = 'tip', t.total - t.fare, t.tip) AS tip, IF(restored = 'total', t.fare + t.tip, t.total) AS total,
    restored
FROM (
    SELECT *, CASE WHEN fare IS NULL AND tip BETWEEN 0 AND total THEN 'fare'
        WHEN tip IS NULL AND fare BETWEEN 0 AND total THEN 'tip'
        WHEN total IS NULL AND fare >= 0 AND tip >= 0 AND fare + tip < 10000000000 THEN 'total' END AS restored
    FROM trips
) t
"""

INTERPOLATED_ODOMETERS = """
WITH readings AS (
    SELECT vehicle_id, start_time AS moment, odometer_km AS km FROM trips WHERE isfinite(odometer_km)
),
neighbours AS (
    SELECT row_id, epoch(start_time) AS own,
        max({'t': epoch(moment), 'km': km}) FILTER (moment <= start_time) AS a,
        min({'t': epoch(moment), 'km': km}) FILTER (moment >= start_time) AS b
    FROM trips JOIN readings USING (vehicle_id) WHERE odometer_km IS NULL OR isnan(odometer_km) GROUP BY ALL
),
fills AS (
    SELECT row_id, IF(a.t = b.t, a.km, a.km + (own - a.t) / (b.t - a.t) * (b.km - a.km)) AS fill
    FROM neighbours WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT row_id, vehicle_id, start_time, coalesce(fill, odometer_km) AS odometer_km, fill IS NOT NULL AS interpolated
FROM trips LEFT JOIN fills USING (row_id)
"""
