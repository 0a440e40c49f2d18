"""Reference SQL (DuckDB dialect) stating what the vector-set jobs with a fixed answer return.

Distances add the squared coordinate differences from the first coordinate upwards
and take the root last, as the library does.
"""

_DIM = """
WITH lens AS (SELECT set_name, len(coords) AS n, count(*) AS cnt FROM vector_points
              WHERE coords IS NOT NULL GROUP BY 1, 2),
dims AS (SELECT set_name, CAST(arg_max(n, cnt * 1000000 - n) AS INTEGER) AS dim FROM lens GROUP BY 1),
flags AS (
  SELECT v.*, d.dim,
         coords IS NULL AS null_coords,
         coalesce(list_bool_or(list_transform(coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false) AS bad_element,
         coords IS NOT NULL AND len(coords) <> d.dim AS wrong_dimension,
         weight IS NULL OR weight < 0 AS bad_weight
  FROM vector_points v LEFT JOIN dims d USING (set_name)),
valid AS (SELECT set_name, point_id, coords, weight FROM flags
          WHERE NOT (null_coords OR bad_element OR wrong_dimension OR bad_weight))
"""


def _dist(a: str, b: str) -> str:
    return (f"sqrt(list_reduce(list_transform(range(1, len({a}) + 1), "
            f"lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])), lambda s, v: s + v))")


VECTOR_POINTS_QUALITY = _DIM + """
SELECT set_name, check_name, n_rows, dim FROM (
  SELECT set_name, any_value(dim) AS dim,
         count(*) FILTER (WHERE null_coords) AS null_coords,
         count(*) FILTER (WHERE bad_element) AS bad_element,
         count(*) FILTER (WHERE wrong_dimension) AS wrong_dimension,
         count(*) FILTER (WHERE bad_weight) AS bad_weight,
         count(*) FILTER (WHERE NOT (null_coords OR bad_element OR wrong_dimension OR bad_weight)) AS valid
  FROM flags GROUP BY set_name)
UNPIVOT (n_rows FOR check_name IN (null_coords, bad_element, wrong_dimension, bad_weight, valid))
"""

BUCKET_POINTS = _DIM + "SELECT set_name, point_id, CAST(((point_id % 8) + 8) % 8 AS INTEGER) AS bucket FROM valid"

COLLAPSE_DUPLICATE_POINTS = _DIM + """
SELECT set_name, min(point_id) AS point_id, list_transform(coords, lambda x: x + 0.0) AS coords,
       count(*) AS n_points, sum(weight) AS total_weight
FROM valid GROUP BY set_name, list_transform(coords, lambda x: x + 0.0)
"""

EUCLIDEAN_DISTANCE = _DIM + f"""
, anchor AS (SELECT set_name, arg_min(coords, point_id) AS a FROM valid GROUP BY set_name)
SELECT v.set_name, v.point_id, {_dist("v.coords", "anchor.a")} AS distance
FROM valid v JOIN anchor USING (set_name)
"""

INITIAL_RADIUS = _DIM + f"""
, head AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY point_id) AS rn FROM valid)
           WHERE rn <= 16)
SELECT a.set_name, coalesce(min(CASE WHEN b.rn IS NOT NULL THEN {_dist("a.coords", "b.coords")} END), 0) / 2
       AS initial_radius
FROM head a LEFT JOIN head b ON a.set_name = b.set_name AND a.rn < b.rn
GROUP BY a.set_name
"""

PAIRWISE_DISTANCES_WITHIN_RADIUS = _DIM + f"""
SELECT * FROM (
  SELECT a.set_name, a.point_id AS id_a, b.point_id AS id_b, {_dist("a.coords", "b.coords")} AS distance
  FROM valid a JOIN valid b ON a.set_name = b.set_name
  WHERE abs(a.coords[1] - b.coords[1]) <= 0.011)
WHERE distance <= 0.01
"""

BALL_WEIGHTS = _DIM + f"""
SELECT a.set_name, a.point_id,
       CAST(coalesce(sum(b.weight) FILTER (WHERE {_dist("a.coords", "b.coords")} <= 0.05), 0) AS BIGINT)
       AS ball_weight
FROM valid a JOIN valid b ON a.set_name = b.set_name AND abs(a.coords[1] - b.coords[1]) <= 0.051
GROUP BY a.set_name, a.point_id
"""

HEAVIEST_BALL = f"""
WITH bw AS ({BALL_WEIGHTS})
SELECT set_name, point_id, ball_weight FROM (
  SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY ball_weight DESC, point_id) AS rn FROM bw)
WHERE rn = 1
"""
