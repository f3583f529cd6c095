"""DuckDB reference query for the only ``learning`` result with an exact definition."""

# The squared Mahalanobis distance is the sum of the squared, standardized residuals of successive regressions.
OUTLIER_RIDES = """
WITH points AS (
    SELECT row_id, trip_id, ln(distance_km) AS x, ln(epoch(end_time - start_time)) AS y, ln(fare::DOUBLE) AS z
    FROM trips WHERE isfinite(distance_km) AND distance_km > 0 AND fare > 0 AND end_time > start_time
),
centred AS (SELECT * REPLACE (x - avg(x) OVER () AS x, y - avg(y) OVER () AS y, z - avg(z) OVER () AS z) FROM points),
given_x AS (
    SELECT * REPLACE (y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z) FROM centred
),
given_y AS (SELECT * REPLACE (z - y * regr_slope(z, y) OVER () AS z) FROM given_x)
SELECT row_id, trip_id,
    x * x / var_samp(x) OVER () + y * y / var_samp(y) OVER () + z * z / var_samp(z) OVER () AS score
FROM given_y QUALIFY score > 16.27 AND isfinite(score)
"""
