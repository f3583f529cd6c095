"""DuckDB reference queries for ``duplicates``. They compare all pairs, so they only suit small tables."""

from tablewash.queries.common_sql import normalize_spaces_sql

DISTINCT_ADMISSIONS = "SELECT *, count(*) AS n_copies FROM admissions GROUP BY ALL"

LATEST_TRIPS = """
SELECT * FROM trips
QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, row_id DESC) = 1
"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single-byte characters.
NEAR_MATCHES = f"""
WITH names AS (
    SELECT rider_id, lower({normalize_spaces_sql("postcode")}) AS block, string_split(lower({normalize_spaces_sql("full_name")}), '') AS letters
    FROM riders
),
pairs AS (
    SELECT a.rider_id AS id_a, b.rider_id AS id_b, a.letters AS x, b.letters AS y, a.letters || b.letters AS alphabet
    FROM names a JOIN names b ON a.block = b.block AND a.rider_id < b.rider_id
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT id_a, id_b, levenshtein(
    array_to_string(list_transform(x, lambda c: chr(list_position(alphabet, c))), ''),
    array_to_string(list_transform(y, lambda c: chr(list_position(alphabet, c))), ''))::INT AS distance
FROM pairs WHERE distance <= 2
"""


def _connected_components_sql(edges_sql: str) -> str:
    return f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT unnest([id_a, id_b]) AS a, unnest([id_b, id_a]) AS b FROM ({edges_sql})),
    reach AS (
        SELECT rider_id, rider_id AS other FROM riders
        UNION
        SELECT rider_id, b FROM reach JOIN links ON other = a
    )
    SELECT rider_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY rider_id"""


_LATEST_NON_NULL_VALUES = ", ".join(
    f"first({name} ORDER BY updated_at DESC NULLS LAST, rider_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in (
        "full_name",
        "email",
        "phone",
        "birth_date",
        "street",
        "postcode",
        "updated_at",
    )
)

MERGED_RIDERS = f"""
SELECT cluster_id AS rider_id, count(*) AS n_records, {_LATEST_NON_NULL_VALUES}
FROM riders JOIN ({_connected_components_sql(NEAR_MATCHES)}) USING (rider_id) GROUP BY cluster_id
"""

CONTACT_CLUSTERS = _connected_components_sql("""
    WITH contacts AS (
        SELECT rider_id, lower(trim(email, ' ')) AS contact FROM riders WHERE email LIKE '%@%'
        UNION ALL
        SELECT rider_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM riders
        WHERE length(digits) BETWEEN 10 AND 15
    )
    SELECT a.rider_id AS id_a, b.rider_id AS id_b FROM contacts a JOIN contacts b USING (contact)
""")
