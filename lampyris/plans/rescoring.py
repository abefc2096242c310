"""Rescore PODs as new months arrive: kept fits against a refit.

Fits (scaler, PCA basis, isolation forest, neighbour graph and their thresholds) are learned on
the feature table of readings before a cut-off month and kept; when the
readings grow - later uploads plus live-feed readings not already uploaded -
the grown feature table is scored twice: with the kept fits and with fits
learned afresh on it.  Comparing the two shows whether old fits still hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import config as C
from lampyris.functions.quantiles import exact_percentiles
from lampyris.operators import features as feat
from lampyris.operators import iforest, pca
from lampyris.operators.lof import lof_against
from lampyris.operators.neighbors import knn_graph, neighbors_among
from lampyris.operators.scaling import apply_scaler, fit_scaler
from lampyris.plans.feed import body_key
from lampyris.plans.readings import readings as document_readings
from lampyris.sources.feed import classify, feed_readings, read_feed
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table

KEY = C.ENTITY
FIT_COLUMNS = ("reconstruction_error", "anomaly_pca_label", "iso_score", "anomaly_iso_label", "lof", "anomaly_lof_label",
               "anomaly_ensemble")


def grown_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded readings plus first deliveries of live readings whose period was not uploaded."""
    docs = document_readings(spark, tables_dir).select(KEY, "TownCode", "start_ts", "end_ts", "month", C.ENERGY)
    feed = read_feed(spark, tables_dir)
    first = (feed.where(F.col("body").isNotNull()).withColumn("key", body_key())
             .groupBy("key").agg(F.min(F.struct("arrived_at", "msg_seq")).alias("f"))
             .select(F.col("f.msg_seq").alias("msg_seq")))
    live = feed_readings(classify(feed.join(first, "msg_seq", "left_semi")))
    live = live.select(KEY, "TownCode", "start_ts", "end_ts", "month", C.ENERGY)
    periods = [KEY, "start_ts", "end_ts"]
    new_live = live.join(docs.select(*periods).where(F.col(KEY).isNotNull()), periods, "left_anti")
    return docs.unionByName(new_live)


def _features(readings: DataFrame, towns: DataFrame, months) -> DataFrame:
    monthly = feat.monthly_energy(feat.joined_energy(readings, towns))
    return feat.pivot_features(monthly, months, required=months)


def fit(features: DataFrame, columns, n_trees: int = 100, q: float = C.PCA_QUANTILE,
        contamination: float = 0.05, n_neighbors: int = 20) -> dict:
    """Scaler, PCA spectrum, forest, neighbour graph and the three thresholds learned on complete rows, and their scores."""
    rows = feat.complete_rows(features, columns)
    means, sds, n = fit_scaler(rows, columns)
    home = new_location(features.sparkSession, "kept-fit")
    z = write_table(apply_scaler(rows, columns, means, sds), f"{home}/rows")
    nodes = iforest.fit_forest(z, n, n_trees, 1.0, C.IFOREST_MAX_SAMPLES, C.IFOREST_SEED, KEY, d=len(columns))
    model = {"means": means, "sds": sds, "spectrum": pca.fit_pca(z, d=len(columns)),
             "forest": (nodes, n_trees, min(C.IFOREST_MAX_SAMPLES, n)),
             "neighbors": (z, write_table(knn_graph(z, n_neighbors, n), f"{home}/graph"), n_neighbors, n)}
    scored = model["scores"] = write_table(score(z, model, model["neighbors"][1]), f"{home}/scores")
    model["thresholds"] = exact_percentiles(scored, [("reconstruction_error", q), ("iso_score", 1 - contamination),
                                                     ("lof", 1 - contamination)])
    return model


def score(z: DataFrame, model: dict, near: DataFrame | None = None) -> DataFrame:
    """Reconstruction error, isolation score and outlier factor of standardized rows under a fitted model.

    ``near`` are the rows' neighbours among those of the fit, if they are known.
    """
    reference, graph, size, n = model["neighbors"]
    near = near if near is not None else neighbors_among(z, reference, size)
    return (pca.reconstruction_error(z, model["spectrum"])
            .join(iforest.score_forests(z, {"iso_score": model["forest"]}, KEY), KEY)
            .join(lof_against(near, graph, size, n), KEY))


def label(scored: DataFrame, model: dict) -> DataFrame:
    """Scores with the labels that the model's thresholds give, and the detectors' vote."""
    flags = {name: (F.col(c) > F.lit(t)).cast("int")
             for name, c, t in zip(C.LABELS, ("reconstruction_error", "iso_score", "lof"), model["thresholds"])}
    votes = sum((F.col(name) for name in C.LABELS), F.lit(0))
    return scored.withColumns(flags).withColumn("anomaly_ensemble", (votes >= C.MIN_VOTES).cast("int"))


def rescore(earlier: DataFrame, grown: DataFrame, towns: DataFrame) -> DataFrame:
    """Score the grown feature table with fits kept from ``earlier`` and with a refit."""
    monthly_months = sorted(r[0] for r in earlier.select("month").where(F.col("month").isNotNull())
                            .distinct().collect())
    home = new_location(earlier.sparkSession, "rescoring")
    before = write_table(_features(earlier, towns, monthly_months), f"{home}/before")
    after = write_table(_features(grown, towns, monthly_months), f"{home}/after")
    columns = feat.feature_columns(monthly_months)
    kept = fit(before, columns)
    rows = feat.complete_rows(after, columns)
    z_kept = apply_scaler(rows, columns, kept["means"], kept["sds"])
    refit = fit(after, columns)
    a = label(score(z_kept, kept), kept).select(KEY, *[F.col(c).alias(f"kept_{c}") for c in FIT_COLUMNS])
    b = label(refit["scores"], refit).select(KEY, *[F.col(c).alias(f"refit_{c}") for c in FIT_COLUMNS])
    return write_table(a.join(b, KEY), f"{home}/scores")


def latest_month_start(readings: DataFrame) -> dt.datetime:
    """First instant (UTC) of the newest calendar month with readings."""
    from lampyris.functions.columns import utc_date
    newest = readings.agg(F.max(utc_date("start_ts"))).first()[0]
    return dt.datetime(newest.year, newest.month, 1, tzinfo=dt.timezone.utc)


def detect_on_new_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits from readings before the newest month, rescoring the grown readings kept and refit."""
    # Six columns of the readings, written once and shared by both fits.
    grown = write_table(grown_readings(spark, tables_dir), new_location(spark, "grown-readings"))
    cut = latest_month_start(grown)
    earlier = grown.where(F.col("start_ts") < F.lit(cut))
    return rescore(earlier, grown, read_towns(spark, tables_dir))
