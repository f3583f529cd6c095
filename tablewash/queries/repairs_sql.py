"""DuckDB reference queries for the results in ``repairs``."""

from tablewash.queries.common_sql import TRIP_SELECT_LIST, strict_cast_sql

_WHITESPACE_CHARS = "' ' || chr(9) || chr(160)"

RESTORED_WITH_NORMALIZED_FORMATS = f"""
WITH latest AS (
    SELECT * FROM trips
    QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, row_id DESC) = 1
),
medians AS (
    SELECT zone_id, list_sort(list(fare))[(count(*) + 1) // 2] AS median FROM latest WHERE fare IS NOT NULL GROUP BY 1
),
clean AS (
    SELECT row_id, lower(trim(payment_type, {_WHITESPACE_CHARS})) AS clean_payment_type,
        {strict_cast_sql("trip_date", "date")} AS clean_trip_date, {strict_cast_sql("rating", "int")} AS clean_rating,
        coalesce(fare, median) AS clean_fare,
        coalesce(last_value(
            CASE WHEN NOT isnan(odometer_km) AND vehicle_id IS NOT NULL AND start_time IS NOT NULL THEN odometer_km END
            IGNORE NULLS
        ) OVER (PARTITION BY vehicle_id ORDER BY start_time NULLS FIRST, row_id), odometer_km) AS clean_odometer_km
    FROM latest LEFT JOIN medians USING (zone_id)
)
SELECT trips.*, clean.row_id IS NULL AS dropped, clean.* EXCLUDE (row_id)
FROM trips LEFT JOIN clean ON trips.row_id = clean.row_id
"""


def _containing_zone_sql(lat: str, lon: str) -> str:
    in_bounds = f"t.{lat} BETWEEN z.min_lat AND z.max_lat AND t.{lon} BETWEEN z.min_lon AND z.max_lon"
    return f"(SELECT min(z.zone_id) FROM zones z WHERE {in_bounds})"


REPAIRED_LOCATIONS = f"""
WITH judged AS (
    SELECT row_id, pickup_lat AS lat, pickup_lon AS lon,
        {_containing_zone_sql("pickup_lat", "pickup_lon")} AS as_given, {_containing_zone_sql("pickup_lon", "pickup_lat")} AS exchanged,
        (SELECT z.zone_id FROM zones z WHERE z.zone_id = t.zone_id) AS listed
    FROM trips t
),
fixed AS (
    SELECT *, CASE WHEN as_given IS NOT NULL THEN 'kept' WHEN exchanged IS NOT NULL THEN 'swapped'
        WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) THEN 'off_map' ELSE 'cleared' END AS fix
    FROM judged
)
SELECT row_id,
    CASE WHEN fix = 'swapped' THEN lon WHEN fix != 'cleared' THEN lat END AS pickup_lat,
    CASE WHEN fix = 'swapped' THEN lat WHEN fix != 'cleared' THEN lon END AS pickup_lon,
    zone_id, zone_name, fix AS point_fix,
    CASE WHEN listed IS NOT NULL THEN 'kept' WHEN zone_id IS NOT NULL THEN 'located' ELSE 'unknown' END AS zone_fix
FROM fixed LEFT JOIN zones ON zone_id = coalesce(listed, as_given, exchanged)
"""

_EMAIL_PATTERN = "'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'"
_IS_PHONE = "length(regexp_replace(piece, '[^0-9]', '', 'g')) BETWEEN 10 AND 15"


def _split_digit_runs_sql(column: str) -> str:
    """Build SQL that masks email addresses, then splits the text into maximal digit runs and the text between them."""
    emails_masked = f"regexp_replace({column}, {_EMAIL_PATTERN}, '[EMAIL]', 'g')"
    return f"regexp_extract_all({emails_masked}, '[+(]?[0-9]([ )-]{{0,2}}[0-9])*|[+(]|[^0-9+(]+')"


def _mask_pii_sql(column: str) -> str:
    masked_tokens = f"list_transform({_split_digit_runs_sql(column)}, lambda piece: IF({_IS_PHONE}, '[PHONE]', piece))"
    return f"IF({column} = '', '', array_to_string({masked_tokens}, '')) AS {column}"


def _count_matches_sql(match_template: str) -> str:
    columns = ("t.note", "t.zone_name")
    return " + ".join(
        f"coalesce(len({match_template.replace('$pieces', _split_digit_runs_sql(c)).replace('$text', c)}), 0)"
        for c in columns
    )


MASKED_TRIPS = f"""
SELECT * REPLACE ({_mask_pii_sql("note")}, {_mask_pii_sql("zone_name")}),
    ({_count_matches_sql(f"regexp_extract_all($text, {_EMAIL_PATTERN})")})::INT AS n_emails,
    ({_count_matches_sql(f"list_filter($pieces, lambda piece: {_IS_PHONE})")})::INT AS n_phones
FROM (SELECT {TRIP_SELECT_LIST} FROM trips) t
"""
