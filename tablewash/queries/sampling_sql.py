"""DuckDB reference queries for the results in ``sampling``."""

from tablewash.queries.common_sql import (
    SAMPLING_HASH,
    TRIP_COLUMNS,
    TRIP_SELECT_LIST,
    quantile_sql,
    count_where,
    finite_values,
    is_missing,
    value_pattern_sql,
    union_all,
)

RANDOM_SAMPLE = f"SELECT * FROM trips ORDER BY {SAMPLING_HASH}, row_id LIMIT 500"

STRATIFIED_SAMPLE = f"""
SELECT {TRIP_SELECT_LIST}, size / count(*) OVER (PARTITION BY zone_id) AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY zone_id) AS size FROM trips
    QUALIFY {SAMPLING_HASH} < 0.02 OR row_number() OVER (PARTITION BY zone_id ORDER BY {SAMPLING_HASH}, row_id) <= 3
)
"""


def _sample_rank_sql(partition_key: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_key} ORDER BY draw, row_id)"


RARE_CASE_SAMPLE = f"""
WITH quartiles AS (SELECT {quantile_sql(1, 4)} AS q1, {quantile_sql(3, 4)} AS q3 FROM ({finite_values(["fare"])})),
marked AS (
    SELECT *, {SAMPLING_HASH} AS draw, {value_pattern_sql("trip_date")} AS shape,
        [{", ".join(map(is_missing, TRIP_COLUMNS))}] AS gaps,
        fare::DOUBLE < (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
            OR fare::DOUBLE > (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles) AS beyond
    FROM trips
)
SELECT {TRIP_SELECT_LIST}, concat_ws(',',
    CASE WHEN fare IN (min(fare) OVER (), max(fare) OVER ()) AND {_sample_rank_sql("fare")} = 1 THEN 'extreme' END,
    CASE WHEN list_contains(gaps, true) AND {_sample_rank_sql("gaps")} = 1 THEN 'missing' END,
    CASE WHEN beyond AND {_sample_rank_sql("beyond")} <= 5 THEN 'outlier' END,
    CASE WHEN draw < 0.01 THEN 'random' END,
    CASE WHEN shape IS NOT NULL AND 100 * count(*) OVER (PARTITION BY shape) < count(shape) OVER ()
        AND {_sample_rank_sql("shape")} <= 5 THEN 'shape' END,
    CASE WHEN {_sample_rank_sql("zone_id")} = 1 THEN 'stratum' END) AS reasons
FROM marked QUALIFY reasons != ''
"""


def _decile_bucket_sql(column: str) -> str:
    deciles = f"(SELECT [{', '.join(quantile_sql(k, 10) for k in range(1, 10))}] FROM ({finite_values([column])}))"
    bucket_index = f"len(list_filter({deciles}, lambda d: d < {column}::DOUBLE))"
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {bucket_index} END"


SAMPLE_FIDELITY = union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(k), 0)::BIGINT AS n_sampled, sum(gap) / 2 AS distance
    FROM (
        SELECT n, k, abs(n / sum(n) OVER () - k / nullif(sum(k) OVER (), 0)) AS gap
        FROM (
            SELECT count(*) AS n, {count_where(f"{SAMPLING_HASH} < 0.05")} AS k
            FROM (SELECT row_id, {_decile_bucket_sql(name) if name in ("fare", "distance_km") else name} AS c FROM trips)
            GROUP BY c
        )
    )"""
    for name in ("payment_type", "zone_id", "passenger_count", "fare", "distance_km")
)

RIDER_CHUNKS = """
SELECT row_id, rider_id, row_size,
    ((sum(row_size) OVER (PARTITION BY rider_id ORDER BY start_time NULLS LAST, row_id) - row_size)
        // 8000)::BIGINT AS chunk_no
FROM (SELECT *, 200 + coalesce(length(note), 0) AS row_size FROM trips)
"""
