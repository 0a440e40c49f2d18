"""Reference SQL (DuckDB dialect) stating what the pickup jobs with a fixed answer return."""

CLEAN_PICKUP_POINTS = """
SELECT point_id, pickup_ts, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY received_at) AS rn FROM pickup_points)
WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL
"""

PICKUP_POINTS_QUALITY = f"""
SELECT 're_sent' AS check_name, count(*) - count(DISTINCT point_id) AS n_rows FROM pickup_points
UNION ALL SELECT 'null_coordinate', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) FROM pickup_points
UNION ALL SELECT 'zero_point', count(*) FILTER (WHERE lat = 0 AND lon = 0) FROM pickup_points
UNION ALL SELECT 'clean', (SELECT count(*) FROM ({CLEAN_PICKUP_POINTS}))
"""

# Distances to the reference centers, rank 0 to 4, as [lat, lon].
_DISTANCES = f"""
WITH c AS ({CLEAN_PICKUP_POINTS}),
d AS (SELECT point_id, lat, lon, list_value(
        sqrt((lat - 47.30) * (lat - 47.30) + (lon - 8.40) * (lon - 8.40)),
        sqrt((lat - 47.36) * (lat - 47.36) + (lon - 8.55) * (lon - 8.55)),
        sqrt((lat - 47.40) * (lat - 47.40) + (lon - 8.51) * (lon - 8.51)),
        sqrt((lat - 47.45) * (lat - 47.45) + (lon - 8.65) * (lon - 8.65)),
        sqrt((lat - 47.52) * (lat - 47.52) + (lon - 8.45) * (lon - 8.45))) AS ds FROM c),
n AS (SELECT point_id, lat, lon, ds, list_min(ds) AS distance FROM d)
"""

NEAREST_CENTER = _DISTANCES + """
SELECT point_id, CAST(list_position(ds, distance) - 1 AS INTEGER) AS center_rank, distance FROM n
"""

UNCOVERED_POINTS = _DISTANCES + "SELECT point_id, lat, lon FROM n WHERE distance > 0.02"

KCENTER_OBJECTIVE = _DISTANCES + """
SELECT (SELECT count(*) FROM n) AS n,
       (SELECT distance FROM n ORDER BY distance DESC LIMIT 1 OFFSET 100) AS objective
"""

KCENTER_OBJECTIVE_DROP_TIES = _DISTANCES + """
, t AS (SELECT distance AS t FROM n ORDER BY distance DESC LIMIT 1 OFFSET 99)
SELECT (SELECT count(*) FROM n) AS n,
       (SELECT max(distance) FROM n WHERE distance < (SELECT t FROM t)) AS objective
"""
