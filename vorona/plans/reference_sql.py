"""Independent SQL statements of what some jobs return, for testing.

Each constant is plain SQL (DuckDB dialect) over the tables registered as
views under their own names.  Tests run the job and the SQL on the same
tables and compare the results; the SQL is written from the rules of each
job, not from its Spark code.
"""

from __future__ import annotations

import math

FEATURES = ["danceability", "energy", "key", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo", "duration_ms"]

_typed = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)

CLEAN_POINTS_SQL = """
SELECT id, x, y, z FROM points
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
"""

TYPED_TRACK_FEATURES_SQL = f"SELECT track_id, {_typed} FROM tracks"

TRACKS_WITHOUT_MISSING_SQL = f"""
SELECT * FROM ({TYPED_TRACK_FEATURES_SQL})
WHERE {" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)}
"""

TRACKS_WITHOUT_INFINITE_SQL = f"""
SELECT * FROM ({TYPED_TRACK_FEATURES_SQL})
WHERE {" AND ".join(f"NOT coalesce(isinf({f}), false)" for f in FEATURES)}
"""

_clean_tracks = f"""
SELECT track_id, loaded_at, artist_id, {_typed} FROM tracks
WHERE {" AND ".join(f"isfinite(CAST({f} AS DOUBLE))" for f in FEATURES)}
"""

INVALID_FEATURE_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{f}' AS feature,
       count(*) FILTER (WHERE {f} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST({f} AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST({f} AS DOUBLE))) AS n_inf,
       CAST(NULL AS BIGINT) AS n_kept
FROM tracks""" for f in FEATURES]
    + [f"""SELECT '*' AS feature,
       count(*) FILTER (WHERE {" OR ".join(f"{f} IS NULL" for f in FEATURES)}) AS n_null,
       count(*) FILTER (WHERE {" OR ".join(f"coalesce(isnan(CAST({f} AS DOUBLE)), false)" for f in FEATURES)}) AS n_nan,
       count(*) FILTER (WHERE {" OR ".join(f"coalesce(isinf(CAST({f} AS DOUBLE)), false)" for f in FEATURES)}) AS n_inf,
       count(*) FILTER (WHERE {" AND ".join(f"isfinite(CAST({f} AS DOUBLE))" for f in FEATURES)}) AS n_kept
FROM tracks"""])

FEATURE_SCALER_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, {i} AS position, count(*) AS n, avg({f}) AS mean,
       stddev_pop({f}) AS std,
       CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale
FROM ({_clean_tracks})""" for i, f in enumerate(FEATURES))

REJECTED_TRACK_ROWS_SQL = f"""
SELECT track_id, loaded_at,
       list_filter([{", ".join(f"CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN '{f}' END" for f in FEATURES)}], lambda x: x IS NOT NULL) AS missing,
       list_filter([{", ".join(f"CASE WHEN isinf(CAST({f} AS DOUBLE)) THEN '{f}' END" for f in FEATURES)}], lambda x: x IS NOT NULL) AS infinite
FROM tracks
WHERE NOT ({" AND ".join(f"coalesce(isfinite(CAST({f} AS DOUBLE)), false)" for f in FEATURES)})
"""

TRACK_ROW_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY track_id, loaded_at, {", ".join(FEATURES)}) - 1 AS pos,
       track_id, loaded_at
FROM ({_clean_tracks})
"""

_near9 = "SELECT cluster, x AS cx, y AS cy, z AS cz FROM start_centroids WHERE start_set = 'near9'"

POINT_CENTROID_DISTANCES_SQL = f"""
SELECT p.id, c.cluster,
       (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) + (p.z - c.cz) * (p.z - c.cz) AS d2
FROM ({CLEAN_POINTS_SQL}) p CROSS JOIN ({_near9}) c
"""

NEAREST_CENTROID_SQL = f"""
SELECT id, cluster, d2 AS min_d2 FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY d2, cluster) AS rn
  FROM ({POINT_CENTROID_DISTANCES_SQL}))
WHERE rn = 1
"""

NEAREST_LABEL_SQL = f"SELECT id, cluster FROM ({NEAREST_CENTROID_SQL})"

CLUSTER_SUMS_ONCE_SQL = f"""
SELECT k.cluster, count(p.id) AS n,
       coalesce(sum(p.x), 0.0) AS sx, coalesce(sum(p.y), 0.0) AS sy, coalesce(sum(p.z), 0.0) AS sz
FROM ({_near9}) k
LEFT JOIN ({NEAREST_CENTROID_SQL}) a ON a.cluster = k.cluster
LEFT JOIN points p ON p.id = a.id
GROUP BY k.cluster
"""

LABELLED_POINTS_SQL = """
SELECT p.id, p.x, p.y, p.z, l.cluster
FROM points p
JOIN (SELECT DISTINCT id, cluster FROM label_runs WHERE run = 'gpu_block512') l ON l.id = p.id
"""

EVEN_START_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY id) - 1 AS pos, id, x, y, z FROM ({CLEAN_POINTS_SQL})),
n AS (SELECT count(*) AS n FROM ranked),
slots AS (SELECT CAST(j AS INTEGER) AS cluster, j * (n // 9) AS pos FROM n, range(9) t(j))
SELECT s.cluster, r.pos, r.id, r.x, r.y, r.z FROM slots s JOIN ranked r ON r.pos = s.pos
"""

_pairs = "SELECT DISTINCT run, id, cluster FROM label_runs"

RUN_CLUSTER_SIZES_SQL = f"SELECT run, cluster, count(*) AS n FROM ({_pairs}) GROUP BY run, cluster"

LABEL_RUN_CONTINGENCY_SQL = f"""
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS n
FROM ({_pairs}) a JOIN ({_pairs}) b ON a.id = b.id
WHERE a.run = 'serial_rand42' AND b.run = 'gpu_block128'
GROUP BY a.cluster, b.cluster
"""

IDENTICAL_LABELINGS_SQL = f"""
WITH labeling AS (
  SELECT run, list(struct_pack(id := id, cluster := cluster) ORDER BY id, cluster) AS pairs,
         count(*) AS n
  FROM ({_pairs}) GROUP BY run)
SELECT list(run ORDER BY run) AS runs, count(*) AS n_runs, any_value(n) AS n_labels
FROM labeling GROUP BY pairs
"""

LABEL_RUN_DISAGREEMENTS_SQL = f"""
WITH sets AS (
  SELECT run, id, list(cluster ORDER BY cluster) AS labels FROM ({_pairs}) GROUP BY run, id),
runs AS (SELECT DISTINCT run FROM label_runs),
pairs AS (SELECT a.run AS run_a, b.run AS run_b FROM runs a JOIN runs b ON a.run < b.run),
both_ AS (
  SELECT p.run_a, p.run_b, count(*) AS n_common,
         count(*) FILTER (WHERE sa.labels <> sb.labels) AS n_differ
  FROM pairs p JOIN sets sa ON sa.run = p.run_a JOIN sets sb ON sb.run = p.run_b AND sb.id = sa.id
  GROUP BY p.run_a, p.run_b),
ids AS (SELECT DISTINCT run, id FROM sets),
only_ AS (
  SELECT p.run_a, p.run_b,
         count(*) FILTER (WHERE (ia.id IS NULL) <> (ib.id IS NULL)) AS n_only
  FROM pairs p
  CROSS JOIN (SELECT DISTINCT id FROM ids) u
  LEFT JOIN ids ia ON ia.run = p.run_a AND ia.id = u.id
  LEFT JOIN ids ib ON ib.run = p.run_b AND ib.id = u.id
  GROUP BY p.run_a, p.run_b)
SELECT p.run_a, p.run_b, coalesce(b.n_common, 0) AS n_common,
       coalesce(b.n_differ, 0) AS n_differ, coalesce(o.n_only, 0) AS n_only
FROM pairs p
LEFT JOIN both_ b USING (run_a, run_b)
LEFT JOIN only_ o USING (run_a, run_b)
"""

_lines = "SELECT file, line_no, regexp_replace(line, '\\r$', '') AS text FROM track_lines"
_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"


def _is_number(expr: str) -> str:
    return f"regexp_matches(trim({expr}, ' ' || chr(9)), '{_NUMBER}')"


_numeric = _is_number("f")

_split = f"""
WITH l AS ({_lines}),
h AS (SELECT file, list_transform(string_split(text, ','), lambda f: trim(f, ' ' || chr(9))) AS names
      FROM l WHERE line_no = 1),
d AS (SELECT l.file, l.line_no, l.text, string_split(l.text, ',') AS fields, h.names,
             len(h.names) AS width
      FROM l JOIN h USING (file) WHERE l.line_no > 1)
"""

POINT_FILE_SUMMARY_SQL = f"""{_split}
SELECT h.file, CAST(len(h.names) AS INTEGER) AS width,
       (SELECT count(*) FROM l WHERE l.file = h.file) - 1 AS data_lines,
       (SELECT count(*) FROM d WHERE d.file = h.file AND len(d.fields) >= d.width
          AND list_bool_and(list_transform(d.fields[1:d.width], lambda f: {_numeric}))) AS accepted,
       (SELECT count(*) FROM l WHERE l.file = h.file) - 1
       - (SELECT count(*) FROM d WHERE d.file = h.file AND len(d.fields) >= d.width
          AND list_bool_and(list_transform(d.fields[1:d.width], lambda f: {_numeric}))) AS refused
FROM h
"""

POINT_FILE_REJECTS_SQL = f"""{_split},
short AS (SELECT file, line_no, '*' AS "column", text AS value, 'short' AS reason
          FROM d WHERE len(fields) < width),
cells AS (SELECT file, line_no, unnest(fields[1:width]) AS value, unnest(names) AS "column"
          FROM d WHERE len(fields) >= width)
SELECT * FROM short
UNION ALL
SELECT file, line_no, "column", value,
       CASE WHEN trim(value, ' ' || chr(9)) = '' THEN 'empty' ELSE 'not_numeric' END AS reason
FROM cells WHERE NOT {_is_number("value")}
"""

POINTS_BY_POSITION_SQL = f"""
WITH l AS ({_lines}),
d AS (SELECT file, line_no, string_split(text, ',') AS fields FROM l WHERE line_no > 1),
kept AS (SELECT file, line_no, fields FROM d
         WHERE len(fields) >= 3 AND list_bool_and(list_transform(fields[1:3], lambda f: {_numeric})))
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS id,
       CAST(trim(fields[1], ' ' || chr(9)) AS DOUBLE) AS x,
       CAST(trim(fields[2], ' ' || chr(9)) AS DOUBLE) AS y,
       CAST(trim(fields[3], ' ' || chr(9)) AS DOUBLE) AS z
FROM kept
"""


_scale = ", ".join(f"avg({f}) AS m_{f}, "
                   f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s_{f}"
                   for f in FEATURES)

STANDARDIZED_FEATURES_SQL = f"""
WITH c AS ({_clean_tracks}),
s AS (SELECT {_scale} FROM c)
SELECT track_id, [{", ".join(f"({f} - m_{f}) / s_{f}" for f in FEATURES)}] AS features
FROM c, s
"""

FEATURE_COVARIANCE_SQL = f"""
WITH z AS ({STANDARDIZED_FEATURES_SQL})
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j,
       sum(z.features[a.i + 1] * z.features[b.j + 1]) / count(*) AS cov
FROM z, range({len(FEATURES)}) a(i), range({len(FEATURES)}) b(j)
GROUP BY a.i, b.j
"""

# The four viewing angles of the scatter job (name, elevation, azimuth in
# degrees) with their sines and cosines as Python computes them.
_VIEW_ANGLES = [("v0", 20.0, 30.0), ("v1", 20.0, 120.0), ("v2", 20.0, 210.0), ("v3", 90.0, 0.0)]
_views = ", ".join(
    f"('{name}', {math.sin(math.radians(e))!r}, {math.cos(math.radians(e))!r}, "
    f"{math.sin(math.radians(a))!r}, {math.cos(math.radians(a))!r})"
    for name, e, a in _VIEW_ANGLES)

SCATTER_DENSITY_SQL = f"""
WITH p AS ({CLEAN_POINTS_SQL}),
l AS (SELECT DISTINCT id, cluster FROM label_runs WHERE run = 'serial_rand42'),
v AS (SELECT * FROM (VALUES {_views}) t(view, se, ce, sa, ca)),
pr AS (SELECT v.view, l.cluster,
              -p.x * v.sa + p.y * v.ca AS u,
              -v.se * (p.x * v.ca + p.y * v.sa) + p.z * v.ce AS w
       FROM p JOIN l USING (id) CROSS JOIN v),
b AS (SELECT view, min(u) AS u0, max(u) AS u1, min(w) AS w0, max(w) AS w1 FROM pr GROUP BY view)
SELECT view,
       CAST(CASE WHEN u1 = u0 THEN 0 ELSE least(floor(50.0 * (u - u0) / (u1 - u0)), 49) END
            AS INTEGER) AS bx,
       CAST(CASE WHEN w1 = w0 THEN 0 ELSE least(floor(50.0 * (w - w0) / (w1 - w0)), 49) END
            AS INTEGER) AS by,
       cluster, count(*) AS n
FROM pr JOIN b USING (view)
GROUP BY ALL
"""


def reference_queries() -> dict[str, str]:
    """Query name -> SQL, for the queries whose result SQL states exactly."""
    return {
        "drop_invalid_points": CLEAN_POINTS_SQL,
        "select_track_features": TYPED_TRACK_FEATURES_SQL,
        "read_tracks_typed": TYPED_TRACK_FEATURES_SQL,
        "drop_missing_features": TRACKS_WITHOUT_MISSING_SQL,
        "drop_infinite_features": TRACKS_WITHOUT_INFINITE_SQL,
        "invalid_feature_counts": INVALID_FEATURE_COUNTS_SQL,
        "feature_scaler_fit": FEATURE_SCALER_SQL,
        "rejected_track_rows": REJECTED_TRACK_ROWS_SQL,
        "track_row_positions": TRACK_ROW_POSITIONS_SQL,
        "point_centroid_distances": POINT_CENTROID_DISTANCES_SQL,
        "assign_nearest_centroid": NEAREST_LABEL_SQL,
        "assign_with_distance": NEAREST_CENTROID_SQL,
        "cluster_sums_once": CLUSTER_SUMS_ONCE_SQL,
        "labelled_points": LABELLED_POINTS_SQL,
        "init_even_centroids": EVEN_START_SQL,
        "run_cluster_sizes": RUN_CLUSTER_SIZES_SQL,
        "label_run_contingency": LABEL_RUN_CONTINGENCY_SQL,
        "compare_label_runs": IDENTICAL_LABELINGS_SQL,
        "label_run_disagreements": LABEL_RUN_DISAGREEMENTS_SQL,
        "standardize_features": STANDARDIZED_FEATURES_SQL,
        "feature_covariance": FEATURE_COVARIANCE_SQL,
        "cluster_scatter_density": SCATTER_DENSITY_SQL,
    }
