"""Jobs over the append-only results table (earlier runs' flagged PODs).

A run is one distinct ``insertion_time``.  Reruns may have appended the same
rows twice under new ids, so most reports first collapse a POD's rows within
a run, keeping the smallest id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.plans.readings import readings
from lampyris.sources.results import read_history, read_scores
from lampyris.streaming.tablelog import committed_versions, version_path
from lampyris.workspace import new_location, write_table

LABELS3 = ("anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label")
LABELS4 = LABELS3 + ("anomaly_ensemble",)


def _first_rows(history: DataFrame) -> DataFrame:
    """One row per (POD, run): the labels of its smallest-id row and the number of copies."""
    first = F.min_by(F.struct(*[F.col(c) for c in LABELS4]), F.col("id"))
    return (history.groupBy(ENTITY, "insertion_time")
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 first.alias("r"))
            .select(ENTITY, "insertion_time", "first_id", "copies",
                    *[F.col(f"r.{c}").alias(c) for c in LABELS4]))


def dedupe_flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per POD per run, with the first id and how many copies were appended."""
    return _first_rows(read_history(spark, tables_dir))


def pod_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per POD: runs flagged, first and last run, and runs flagged by each detector."""
    h = read_history(spark, tables_dir)
    runs_with = lambda c: F.count_distinct(F.when(F.col(c) == 1, F.col("insertion_time")))
    return h.groupBy(ENTITY).agg(
        F.count_distinct("insertion_time").alias("runs"),
        F.min("insertion_time").alias("first_flagged"),
        F.max("insertion_time").alias("last_flagged"),
        runs_with("anomaly_pca_label").alias("pca_runs"),
        runs_with("anomaly_iso_label").alias("iso_runs"),
        runs_with("anomaly_lof_label").alias("lof_runs"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, distinct PODs, extra rows from repeated appends and the id range."""
    h = read_history(spark, tables_dir)
    return (h.groupBy("insertion_time")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ENTITY).alias("pods"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .select("insertion_time", "rows", "pods", (F.col("rows") - F.col("pods")).alias("extra_rows"),
                    "min_id", "max_id"))


def latest_run_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODs flagged by the most recent run, with the labels of their smallest-id row."""
    h = read_history(spark, tables_dir)
    latest = h.agg(F.max("insertion_time").alias("insertion_time"))
    rows = _first_rows(h.join(F.broadcast(latest), "insertion_time", "left_semi"))
    return rows.select(ENTITY, *LABELS3, "insertion_time")


def new_and_cleared_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run in order: PODs newly flagged, no longer flagged and still flagged."""
    h = read_history(spark, tables_dir)
    runs = h.select("insertion_time").distinct()
    order = Window.orderBy("insertion_time")
    runs = runs.withColumn("prev_time", F.lag("insertion_time").over(order))
    pods = h.select(ENTITY, "insertion_time").distinct()
    cur = pods.join(runs, "insertion_time").select(ENTITY, "insertion_time", "prev_time")
    prev = pods.select(ENTITY, F.col("insertion_time").alias("prev_time"))
    marked = (cur.join(prev.withColumn("_in_prev", F.lit(True)), [ENTITY, "prev_time"], "left")
              .groupBy("insertion_time")
              .agg(F.count_if(F.col("_in_prev").isNull()).alias("new_pods"),
                   F.count_if(F.col("_in_prev")).alias("kept_pods")))
    # PODs of the previous run absent from this one.
    nxt = runs.select(F.col("prev_time").alias("insertion_time_prev"),
                      F.col("insertion_time").alias("next_time")).where("insertion_time_prev IS NOT NULL")
    prev_pods = pods.join(nxt, pods["insertion_time"] == nxt["insertion_time_prev"]) \
        .select(ENTITY, F.col("next_time").alias("insertion_time"))
    cleared = (prev_pods.join(pods, [ENTITY, "insertion_time"], "left_anti")
               .groupBy("insertion_time").agg(F.count(F.lit(1)).alias("cleared_pods")))
    return (runs.select("insertion_time").join(marked, "insertion_time", "left")
            .join(cleared, "insertion_time", "left")
            .select("insertion_time",
                    F.coalesce("new_pods", F.lit(0)).cast("bigint").alias("new_pods"),
                    F.coalesce("cleared_pods", F.lit(0)).cast("bigint").alias("cleared_pods"),
                    F.coalesce("kept_pods", F.lit(0)).cast("bigint").alias("kept_pods"))
            .orderBy("insertion_time"))


def detector_drift_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run in order: PODs published, how many of them each detector flagged, the
    shares, and each detector's share change from the previous run.

    A detector whose share creeps up or down run after run is drifting even when the
    ensemble count stays level.  Copies appended by reruns count once.
    """
    per_run = _first_rows(read_history(spark, tables_dir))
    shorts = {"anomaly_pca_label": "pca", "anomaly_iso_label": "iso",
              "anomaly_lof_label": "lof", "anomaly_ensemble": "ensemble"}
    runs = per_run.groupBy("insertion_time").agg(
        F.count(F.lit(1)).alias("pods"),
        *[F.count_if(F.col(c) == 1).alias(f"{s}_pods") for c, s in shorts.items()])
    # One row per run: runs are few, so ordering them in one partition is cheap.
    order = Window.orderBy("insertion_time")
    shares = [(F.col(f"{s}_pods") / F.col("pods")).alias(f"{s}_share") for s in shorts.values()]
    changes = [(F.col(f"{s}_share") - F.lag(f"{s}_share").over(order)).alias(f"{s}_share_change")
               for s in ("pca", "iso", "lof")]
    return (runs.select("insertion_time", "pods", *[f"{s}_pods" for s in shorts.values()], *shares)
            .select("*", *changes)
            .orderBy("insertion_time"))


def merge_run(state: DataFrame | None, run_rows: DataFrame) -> DataFrame:
    """Upsert one run's rows (one per POD) into the POD-keyed state; PODs of the run take its labels."""
    new = run_rows.select(ENTITY, F.col("insertion_time").alias("last_flagged"), *LABELS3,
                          F.lit(1).cast("bigint").alias("times_flagged"))
    both = new if state is None else state.unionByName(new)
    newest = F.max_by(F.struct(*LABELS3), "last_flagged")
    return (both.groupBy(ENTITY)
            .agg(F.max("last_flagged").alias("last_flagged"), newest.alias("r"),
                 F.sum("times_flagged").alias("times_flagged"))
            .select(ENTITY, "last_flagged", *[F.col(f"r.{c}").alias(c) for c in LABELS3], "times_flagged"))


def merge_history(history: DataFrame, state_table: str) -> DataFrame:
    """Merge every run of ``history`` not merged yet into ``state_table``, one merge per run in run order.

    Each merge writes a new version of the table named by its run, so the
    newest complete version says where a restart goes on, and a merge that
    stopped half-way is written again.
    """
    spark = history.sparkSession
    versions = committed_versions(spark, state_table)
    done, path = versions[-1] if versions else (None, None)
    # One row per run: run times are few (one per detection run), unlike rows.
    runs = sorted(r[0] for r in history.select("insertion_time").distinct().collect())
    pending = [t for t in runs if done is None or _run_version(t) > done]
    rows = write_table(_first_rows(history.where(F.col("insertion_time").isin(pending))),
                       new_location(spark, "pending-runs")) if pending else None
    state = spark.read.parquet(path) if path else None
    for run_time in pending:
        run_rows = rows.where(F.col("insertion_time") == F.lit(run_time).cast("timestamp_ntz"))
        # The state holds one small row per POD ever flagged.
        state = write_table(merge_run(state, run_rows), version_path(state_table, _run_version(run_time)))
    if state is None:
        raise ValueError("the history holds no run to merge")
    return state


def _run_version(run_time: dt.datetime) -> int:
    """Version id of a run: its time in microseconds since 1970."""
    return (run_time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def flag_state_upsert(spark: SparkSession, tables_dir: str, state_table: str | None = None) -> DataFrame:
    """Current flag state per POD after merging every recorded run in order."""
    return merge_history(read_history(spark, tables_dir), state_table or new_location(spark, "flag-state"))


def lof_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per POD and run: the LOF score, whether it is above the run's threshold, its change and trend.

    ``trend`` is the least-squares slope in LOF per week over the POD's runs
    up to this one, so a score creeping up shows before it crosses the
    threshold.  Runs that lost the POD's score are skipped; copies appended by
    a rerun count once.
    """
    kept = read_scores(spark, tables_dir).where(
        F.col("lof").isNotNull() & ~F.isnan("lof") & (F.abs("lof") < F.lit(float("inf"))))
    runs = (kept.groupBy(ENTITY, "insertion_time")
            .agg(F.min_by(F.struct("lof", "lof_threshold"), "id").alias("r"))
            .select(ENTITY, "insertion_time", "r.lof", "r.lof_threshold"))
    order = Window.partitionBy(ENTITY).orderBy("insertion_time")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Weeks since the POD's first run: small numbers keep the slope precise.
    weeks = F.timestamp_diff("MICROSECOND", F.first("insertion_time").over(so_far), F.col("insertion_time")) / F.lit(6.048e11)
    tidy = lambda v: F.when(F.abs(v) < 1e-12, F.lit(0.0)).otherwise(v)
    timed = runs.withColumn("_weeks", weeks)
    slope = F.when(F.row_number().over(order) > 1, F.regr_slope("lof", "_weeks").over(so_far))
    return timed.select(ENTITY, "insertion_time", "lof", "lof_threshold",
                        (F.col("lof") > F.col("lof_threshold")).alias("above"),
                        tidy(F.col("lof") - F.lag("lof").over(order)).alias("change"), tidy(slope).alias("trend"))


def flag_streaks(history: DataFrame) -> DataFrame:
    """PODs flagged in the latest run, with how many runs in a row flag them and since when."""
    flagged = history.select(ENTITY, "insertion_time").distinct()
    # One row per run: numbering them back from the latest in one partition is cheap.
    runs = (history.select("insertion_time").distinct()
            .withColumn("runs_back", F.row_number().over(Window.orderBy(F.desc("insertion_time")))))
    back = Window.partitionBy(ENTITY).orderBy("runs_back")
    return (flagged.join(runs, "insertion_time").withColumn("nth", F.row_number().over(back))
            .where("nth = runs_back").groupBy(ENTITY)
            .agg(F.min("insertion_time").alias("flagged_since"), F.count(F.lit(1)).alias("runs_in_row")))


def inspection_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work list for field crews: where each POD of the latest run is, its panels and how long it is flagged.

    The position is that of the POD's newest reading with usable coordinates.
    PODs without readings stay, with no panels and null elsewhere.
    """
    streaks = flag_streaks(read_history(spark, tables_dir))
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = F.col("start_ts").isNotNull() & lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
    newest = F.when(usable, F.struct("start_ts", "doc_id", -F.col("line_no")))
    seen = (readings(spark, tables_dir).join(streaks.select(ENTITY), ENTITY, "left_semi").groupBy(ENTITY)
            .agg(F.array_sort(F.collect_set("ElectricPanelID")).alias("panels"),
                 F.max("start_ts").alias("last_reading"),
                 F.max_by(F.struct("latitude", "longitude"), newest).alias("place")))
    return (streaks.join(seen, ENTITY, "left")
            .select(ENTITY, "flagged_since", "runs_in_row",
                    F.coalesce("panels", F.array().cast("array<string>")).alias("panels"), "last_reading",
                    F.col("place.latitude").alias("latitude"), F.col("place.longitude").alias("longitude")))
