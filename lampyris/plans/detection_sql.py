"""DuckDB statements for the deterministic detection jobs, used as independent tests.

They rebuild the feature table in SQL, standardise it with population
deviations and compare every pair of PODs with ``list_distance``.
"""

from lampyris.plans.readings_sql import JOINED

_MONTHS = range(1, 13)
_COLS = [f"TotalActiveEnergy_sum_{m}" for m in _MONTHS] + [f"TotalActiveEnergy_mean_{m}" for m in _MONTHS]

_FEATURES = f"""{JOINED},
monthly AS (
  SELECT "PODID", month, sum(energy) AS energy_sum, avg(energy) AS energy_mean
  FROM joined WHERE month IS NOT NULL GROUP BY "PODID", month
),
features AS (
  SELECT "PODID",
    {", ".join(f'max(energy_sum) FILTER (WHERE month = {m}) AS "TotalActiveEnergy_sum_{m}"' for m in _MONTHS)},
    {", ".join(f'max(energy_mean) FILTER (WHERE month = {m}) AS "TotalActiveEnergy_mean_{m}"' for m in _MONTHS)}
  FROM monthly g
  WHERE "PODID" IS NOT NULL
    AND (SELECT count(*) FROM monthly WHERE "PODID" = g."PODID") = (SELECT count(DISTINCT month) FROM monthly)
  GROUP BY "PODID"
)"""

_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in _COLS)

_Z = f"""{_FEATURES},
complete AS (SELECT * FROM features WHERE {_COMPLETE}),
stats AS (SELECT {", ".join(f'avg("{c}") AS m{i}, stddev_pop("{c}") AS s{i}' for i, c in enumerate(_COLS))}
          FROM complete),
z AS (
  SELECT "PODID", [{", ".join(
      f'("{c}" - m{i}) / CASE WHEN s{i} <= 1e-12 * greatest(abs(m{i}), 1e-300) OR s{i} = 0 THEN 1 ELSE s{i} END'
      for i, c in enumerate(_COLS))}] AS features
  FROM complete, stats
)"""

STANDARDIZED_FEATURES = f"WITH {_Z}\nSELECT \"PODID\", features FROM z"

_PAIRS = f"""{_Z},
n AS (SELECT count(*) AS n FROM z),
pairs AS (
  SELECT a."PODID", b."PODID" AS neighbor, list_distance(a.features, b.features) AS distance
  FROM z a JOIN z b ON a."PODID" <> b."PODID"
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "PODID" ORDER BY distance, neighbor) AS rank FROM pairs
)"""

KNN_GRAPH = f"""WITH {_PAIRS}
SELECT "PODID", CAST(rank AS INTEGER) AS rank, neighbor, distance
FROM ranked WHERE rank <= least(30, (SELECT n FROM n) - 1)"""

_LOF = f"""{_PAIRS},
sizes AS (SELECT unnest([10, 20, 30]) AS m),
g AS (
  SELECT r."PODID", r.neighbor, r.distance, r.rank, s.m
  FROM ranked r JOIN sizes s ON r.rank <= least(s.m, (SELECT n FROM n) - 1)
),
kd AS (SELECT "PODID", m, max(distance) AS kdist FROM g GROUP BY "PODID", m),
lrd AS (
  SELECT g."PODID", g.m, 1.0 / (avg(greatest(kd.kdist, g.distance)) + 1e-10) AS lrd
  FROM g JOIN kd ON kd."PODID" = g.neighbor AND kd.m = g.m GROUP BY g."PODID", g.m
),
lof AS (
  SELECT g."PODID", g.m, avg(o.lrd) / any_value(p.lrd) AS lof
  FROM g JOIN lrd o ON o."PODID" = g.neighbor AND o.m = g.m
         JOIN lrd p ON p."PODID" = g."PODID" AND p.m = g.m
  GROUP BY g."PODID", g.m
)"""

LOF_SCORES = f"""WITH {_LOF}
SELECT "PODID", CAST(m AS INTEGER) AS n_neighbors, lof FROM lof"""

FEATURE_NULL_PROFILE = f"""WITH {_FEATURES}
SELECT 'PODID' AS column_name, count(*) FILTER (WHERE "PODID" IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans
FROM features
UNION ALL
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}', count(*) FILTER (WHERE "{c}" IS NULL), count(*) FILTER (WHERE isnan("{c}")) FROM features"""
    for c in _COLS)

LOAD_STATISTICS = f"""WITH {_FEATURES}
SELECT (SELECT count(*) FROM readings) AS readings,
       (SELECT count(*) FROM joined) AS joined_rows,
       (SELECT count(DISTINCT "PODID") + max(CASE WHEN "PODID" IS NULL THEN 1 ELSE 0 END) FROM joined) AS joined_pods,
       (SELECT count(DISTINCT month) FROM joined) AS months,
       (SELECT count(*) FROM features) AS feature_rows,
       (SELECT count(*) FROM features WHERE {_COMPLETE}) AS complete_rows"""

_TUNE = f"""{_LOF},
cands AS (
  SELECT * FROM (VALUES (1, 0.01, 10), (2, 0.01, 20), (3, 0.01, 30),
                        (4, 0.05, 10), (5, 0.05, 20), (6, 0.05, 30)) t(candidate_no, contamination, n_neighbors)
),
q AS (
  SELECT m, 0.01 AS contamination, quantile_cont(lof, 0.99) AS threshold FROM lof GROUP BY m
  UNION ALL
  SELECT m, 0.05, quantile_cont(lof, 0.95) FROM lof GROUP BY m
),
thr AS (
  SELECT c.candidate_no, c.contamination, c.n_neighbors, q.threshold
  FROM cands c JOIN q ON q.m = c.n_neighbors AND q.contamination = c.contamination
),
labels AS (
  SELECT t.candidate_no, l."PODID", l.lof, t.threshold, CAST(l.lof > t.threshold AS INTEGER) AS label
  FROM thr t JOIN lof l ON l.m = t.n_neighbors
),
counts AS (SELECT candidate_no, label, count(*) AS cnt FROM labels GROUP BY ALL),
sums AS (
  SELECT a.candidate_no, a."PODID", a.label,
         coalesce(sum(p.distance) FILTER (WHERE b.label = a.label), 0) AS same_sum,
         coalesce(sum(p.distance) FILTER (WHERE b.label <> a.label), 0) AS other_sum
  FROM labels a JOIN pairs p ON p."PODID" = a."PODID"
       JOIN labels b ON b.candidate_no = a.candidate_no AND b."PODID" = p.neighbor
  GROUP BY ALL
),
per_row AS (
  SELECT s.candidate_no,
         CASE WHEN cs.cnt <= 1 THEN 0.0
              WHEN greatest(s.same_sum / (cs.cnt - 1), s.other_sum / co.cnt) = 0 THEN 0.0
              ELSE (s.other_sum / co.cnt - s.same_sum / (cs.cnt - 1))
                   / greatest(s.same_sum / (cs.cnt - 1), s.other_sum / co.cnt) END AS s
  FROM sums s JOIN counts cs ON cs.candidate_no = s.candidate_no AND cs.label = s.label
              JOIN counts co ON co.candidate_no = s.candidate_no AND co.label <> s.label
),
sil AS (SELECT candidate_no, avg(s) AS silhouette FROM per_row GROUP BY candidate_no),
flags AS (SELECT candidate_no, count(*) FILTER (WHERE label = 1) AS flags FROM labels GROUP BY candidate_no),
tuned AS (
  SELECT t.candidate_no, t.contamination, t.n_neighbors, f.flags, sil.silhouette,
         row_number() OVER (ORDER BY CASE WHEN sil.silhouette > -1 THEN round(sil.silhouette, 10) END DESC NULLS LAST,
                            t.candidate_no) = 1 AND sil.silhouette IS NOT NULL AS best
  FROM thr t JOIN flags f USING (candidate_no) LEFT JOIN sil USING (candidate_no)
)"""

TUNE_LOF = f"""WITH {_TUNE}
SELECT CAST(candidate_no AS INTEGER) AS candidate_no, CAST(contamination AS DOUBLE) AS contamination,
       CAST(n_neighbors AS INTEGER) AS n_neighbors, flags, silhouette, best
FROM tuned"""

LOF_ANOMALIES = f"""WITH {_TUNE}
SELECT l."PODID", l.lof, l.threshold, l.label AS anomaly_lof_label
FROM labels l JOIN tuned t ON t.candidate_no = l.candidate_no AND t.best"""
