"""DuckDB statements for the flag-history reports, used as independent tests."""

DEDUPE_FLAG_HISTORY = """
SELECT "PODID", insertion_time, min(id) AS first_id, count(*) AS copies,
       arg_min(anomaly_pca_label, id) AS anomaly_pca_label, arg_min(anomaly_iso_label, id) AS anomaly_iso_label,
       arg_min(anomaly_lof_label, id) AS anomaly_lof_label, arg_min(anomaly_ensemble, id) AS anomaly_ensemble
FROM flag_history GROUP BY "PODID", insertion_time"""

POD_FLAG_SUMMARY = """
SELECT "PODID", count(DISTINCT insertion_time) AS runs, min(insertion_time) AS first_flagged,
       max(insertion_time) AS last_flagged,
       count(DISTINCT insertion_time) FILTER (WHERE anomaly_pca_label = 1) AS pca_runs,
       count(DISTINCT insertion_time) FILTER (WHERE anomaly_iso_label = 1) AS iso_runs,
       count(DISTINCT insertion_time) FILTER (WHERE anomaly_lof_label = 1) AS lof_runs
FROM flag_history GROUP BY "PODID" """

RUN_SUMMARY = """
SELECT insertion_time, count(*) AS rows, count(DISTINCT "PODID") AS pods,
       count(*) - count(DISTINCT "PODID") AS extra_rows, min(id) AS min_id, max(id) AS max_id
FROM flag_history GROUP BY insertion_time"""

LATEST_RUN_FLAGS = """
SELECT "PODID", arg_min(anomaly_pca_label, id) AS anomaly_pca_label,
       arg_min(anomaly_iso_label, id) AS anomaly_iso_label, arg_min(anomaly_lof_label, id) AS anomaly_lof_label,
       insertion_time
FROM flag_history WHERE insertion_time = (SELECT max(insertion_time) FROM flag_history)
GROUP BY "PODID", insertion_time"""

FLAG_STATE_UPSERT = """
WITH last AS (SELECT "PODID", max(insertion_time) AS last_flagged, count(DISTINCT insertion_time) AS times_flagged
              FROM flag_history GROUP BY "PODID")
SELECT l."PODID", l.last_flagged, arg_min(h.anomaly_pca_label, h.id) AS anomaly_pca_label,
       arg_min(h.anomaly_iso_label, h.id) AS anomaly_iso_label, arg_min(h.anomaly_lof_label, h.id) AS anomaly_lof_label,
       l.times_flagged
FROM last l JOIN flag_history h ON h."PODID" = l."PODID" AND h.insertion_time = l.last_flagged
GROUP BY l."PODID", l.last_flagged, l.times_flagged"""

NEW_AND_CLEARED_FLAGS = """
WITH runs AS (SELECT insertion_time, lag(insertion_time) OVER (ORDER BY insertion_time) AS prev
              FROM (SELECT DISTINCT insertion_time FROM flag_history)),
pods AS (SELECT DISTINCT "PODID", insertion_time FROM flag_history)
SELECT r.insertion_time,
       (SELECT count(*) FROM pods c WHERE c.insertion_time = r.insertion_time
          AND NOT EXISTS (SELECT 1 FROM pods p WHERE p.insertion_time = r.prev AND p."PODID" = c."PODID")) AS new_pods,
       (SELECT count(*) FROM pods p WHERE p.insertion_time = r.prev
          AND NOT EXISTS (SELECT 1 FROM pods c WHERE c.insertion_time = r.insertion_time AND p."PODID" = c."PODID")) AS cleared_pods,
       (SELECT count(*) FROM pods c WHERE c.insertion_time = r.insertion_time
          AND EXISTS (SELECT 1 FROM pods p WHERE p.insertion_time = r.prev AND p."PODID" = c."PODID")) AS kept_pods
FROM runs r ORDER BY r.insertion_time"""

DETECTOR_DRIFT_BY_RUN = """
WITH per_pod AS (
  SELECT "PODID", insertion_time, arg_min(anomaly_pca_label, id) AS pca, arg_min(anomaly_iso_label, id) AS iso,
         arg_min(anomaly_lof_label, id) AS lof, arg_min(anomaly_ensemble, id) AS ens
  FROM flag_history GROUP BY "PODID", insertion_time),
runs AS (
  SELECT insertion_time, count(*) AS pods, count(*) FILTER (WHERE pca = 1) AS pca_pods,
         count(*) FILTER (WHERE iso = 1) AS iso_pods, count(*) FILTER (WHERE lof = 1) AS lof_pods,
         count(*) FILTER (WHERE ens = 1) AS ensemble_pods
  FROM per_pod GROUP BY insertion_time)
SELECT insertion_time, pods, pca_pods, iso_pods, lof_pods, ensemble_pods,
       pca_pods / pods AS pca_share, iso_pods / pods AS iso_share, lof_pods / pods AS lof_share,
       ensemble_pods / pods AS ensemble_share,
       pca_pods / pods - lag(pca_pods / pods) OVER (ORDER BY insertion_time) AS pca_share_change,
       iso_pods / pods - lag(iso_pods / pods) OVER (ORDER BY insertion_time) AS iso_share_change,
       lof_pods / pods - lag(lof_pods / pods) OVER (ORDER BY insertion_time) AS lof_share_change
FROM runs"""

LOF_SCORE_HISTORY = """
WITH runs AS (SELECT "PODID", insertion_time, arg_min(lof, id) AS lof, arg_min(coalesce(lof_threshold, 'nan'), id) AS t
              FROM score_history WHERE isfinite(lof) GROUP BY "PODID", insertion_time),
timed AS (SELECT *, row_number() OVER w AS nth, lag(lof) OVER w AS before,
                 (epoch_us(insertion_time) - min(epoch_us(insertion_time)) OVER (PARTITION BY "PODID")) / 6.048e11 AS week
          FROM runs WINDOW w AS (PARTITION BY "PODID" ORDER BY insertion_time)),
sloped AS (SELECT *, CASE WHEN nth > 1 THEN regr_slope(lof, week) OVER (PARTITION BY "PODID" ORDER BY insertion_time) END AS slope
           FROM timed)
SELECT "PODID", insertion_time, lof, CASE WHEN NOT isnan(t) THEN t END AS lof_threshold,
       lof > CASE WHEN NOT isnan(t) THEN t END AS above,
       CASE WHEN abs(lof - before) < 1e-12 THEN 0 ELSE lof - before END AS change,
       CASE WHEN abs(slope) < 1e-12 THEN 0 ELSE slope END AS trend
FROM sloped"""
