"""DuckDB reference queries for ``loading``."""

from tablewash.queries.common_sql import CSV_FIELD_CTES, CSV_TYPE_MISMATCH_COLUMN

CSV_RECORDS_AS_TEXT = (
    f"WITH {CSV_FIELD_CTES} SELECT * EXCLUDE (file_id, line) FROM fields"
)

BILLING_COLUMNS = "SELECT row_id, trip_id, fare, tip, total FROM trips"

CSV_REJECTS = f"""
WITH {CSV_FIELD_CTES}
SELECT file_id, line, 'type' AS fault, {CSV_TYPE_MISMATCH_COLUMN} AS column_name FROM fields WHERE column_name IS NOT NULL
UNION ALL
SELECT file_id, line, 'structure', NULL FROM records WHERE NOT well_formed
"""

TRIPS_BY_MONTH = "SELECT *, strftime(received_at, '%Y-%m') AS received_month FROM trips"
