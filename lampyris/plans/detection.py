"""Detection jobs: standardise the complete feature rows once, then label PODs.

The standardized matrix is checkpointed once and shared by every detector.
Fitting returns only small state to the driver (d means and deviations, the
d × d PCA basis, tree node tables, thresholds and one silhouette per
candidate); scoring and labelling stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import config as C
from lampyris.operators import features as feat
from lampyris.operators import iforest, lof, neighbors, pca, silhouette
from lampyris.operators.scaling import apply_scaler, fit_scaler
from lampyris.functions.quantiles import exact_percentiles
from lampyris.plans.features import all_measure_features, build_feature_table, feature_names, features_from
from lampyris.sources.towns import read_towns
from lampyris.workspace import materialize, new_location, write_table

KEY = C.ENTITY


@dataclass
class Matrix:
    """The standardized rows every detector reads."""
    spark: SparkSession
    z: DataFrame
    n: int
    d: int
    features: DataFrame | None = None
    cache: dict = field(default_factory=dict)

    def hold(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table that is read several times, in as few parts as its size needs."""
        return write_table(df, new_location(self.spark, name))

    def finish(self, result: DataFrame, name: str) -> DataFrame:
        """Write the job's result, forget the tables it was made from and return the written one."""
        written = write_table(result, new_location(self.spark, name))
        self.cache.clear()
        return written


class NoSplitError(ValueError):
    """No candidate of a detector's grid separates the rows into two labels."""


def standardized_matrix(features: DataFrame, columns=None) -> Matrix:
    """Standardize the complete rows of a feature table and checkpoint the result."""
    columns = columns or feature_names(features)
    complete = feat.complete_rows(features, columns)
    means, sds, n = fit_scaler(complete, columns)
    z = materialize(apply_scaler(complete, columns, means, sds))
    m = Matrix(features.sparkSession, z, n, len(columns), features)
    m.cache["scaler"] = (columns, means, sds)
    return m


def matrix_for(spark: SparkSession, tables_dir: str) -> Matrix:
    return standardized_matrix(build_feature_table(spark, tables_dir))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODID and the array of 24 z-scores of each complete feature row."""
    return matrix_for(spark, tables_dir).z


# --- PCA -------------------------------------------------------------------

def spectrum(m: Matrix) -> pca.Spectrum:
    if "spectrum" not in m.cache:
        m.cache["spectrum"] = pca.fit_pca(m.z, d=m.d)
    return m.cache["spectrum"]


def pca_labels(m: Matrix, q: float = C.PCA_QUANTILE) -> DataFrame:
    """PODID, reconstruction_error, threshold and anomaly_pca_label."""
    if "pca" not in m.cache:
        err = m.hold(pca.reconstruction_error(m.z, spectrum(m)), "pca-errors")
        t = exact_percentiles(err, [("reconstruction_error", q)])[0]
        m.cache["pca"] = err.select(
            KEY, "reconstruction_error", F.lit(t).cast("double").alias("threshold"),
            (F.col("reconstruction_error") > F.lit(t)).cast("int").alias("anomaly_pca_label"))
    return m.cache["pca"]


def pca_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share of each principal component and whether it is kept."""
    m = matrix_for(spark, tables_dir)
    return pca.spectrum_table(spark, spectrum(m))


def pca_reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared residual of each POD's profile after the kept components."""
    m = matrix_for(spark, tables_dir)
    return pca.reconstruction_error(m.z, spectrum(m))


def pca_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODs whose reconstruction error is above the 95th percentile of all errors."""
    m = matrix_for(spark, tables_dir)
    return m.finish(pca_labels(m), "pca-labels")


def explain_pca_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flagged POD and month: its share of the reconstruction error and how high its energy was.

    ``error_share`` adds up to 1 over a POD's months; ``sum_z`` and ``mean_z``
    are above 0 where its per-capita energy is above the average POD's.
    """
    m = matrix_for(spark, tables_dir)
    names = m.cache["scaler"][0]
    flagged = pca_labels(m).where("anomaly_pca_label = 1").select(KEY)
    rows = pca.residuals(m.z.join(flagged, KEY, "left_semi"), spectrum(m))
    total = F.aggregate("residuals", F.lit(0.0), lambda acc, x: acc + x * x)
    at = {name: i for i, name in enumerate(names)}
    months = sorted(int(name.rsplit("_", 1)[1]) for name in names if "_sum_" in name)
    tidy = lambda v: F.when(F.abs(v) < C.ZERO_ERROR, F.lit(0.0)).otherwise(v)
    cells = []
    for month in months:
        s, a = at[f"{C.ENERGY}_sum_{month}"], at[f"{C.ENERGY}_mean_{month}"]
        r = F.col("residuals")
        cells.append(F.struct(F.lit(month).alias("month"),
                              tidy((r[s] * r[s] + r[a] * r[a]) / F.col("total")).alias("error_share"),
                              tidy(F.col("features")[s]).alias("sum_z"), tidy(F.col("features")[a]).alias("mean_z")))
    explained = rows.withColumn("total", total).select(KEY, F.explode(F.array(*cells)).alias("c")).select(KEY, "c.*")
    return m.finish(explained, "pca-explained")


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each POD on the kept principal components."""
    m = matrix_for(spark, tables_dir)
    return pca.projection(m.z, spectrum(m))


def approx_error_threshold(spark: SparkSession, tables_dir: str,
                           q: float = C.PCA_QUANTILE, rank_error: float = 0.001) -> DataFrame:
    """Error threshold from a quantile sketch, with the exact count of errors above it."""
    m = matrix_for(spark, tables_dir)
    err = pca.reconstruction_error(m.z, spectrum(m))
    at = q * (m.n - 1)
    below, above = err.approxQuantile("reconstruction_error", [(int(at) + 0.5) / m.n, min(1.0, (int(at) + 1.5) / m.n)], rank_error / 2)
    t = below + (above - below) * (at - int(at))
    return err.agg(F.lit(t).cast("double").alias("threshold"),
                   F.count_if(F.col("reconstruction_error") > F.lit(t)).alias("flags"))


# --- neighbours and LOF ------------------------------------------------------

MAX_NEIGHBORS = max(C.LOF_GRID["n_neighbors"])


def _hash_sample(z: DataFrame, rows: int, seed: int = 3) -> DataFrame:
    """About ``rows`` rows chosen by a seeded hash of the key (same for any partitioning)."""
    n = z.count()
    frac = min(1.0, rows / max(n, 1))
    if frac >= 1.0:
        return z
    u = (F.xxhash64(F.lit(seed), F.col(KEY)).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return z.where(u < F.lit(frac))


def graph(m: Matrix, k: int = MAX_NEIGHBORS) -> DataFrame:
    if "graph" not in m.cache:
        m.cache["graph"] = m.hold(neighbors.knn_graph(m.z, k, m.n), "neighbours")
    return m.cache["graph"]


def lof_table(m: Matrix, sizes=C.LOF_GRID["n_neighbors"]) -> DataFrame:
    if "lof" not in m.cache:
        m.cache["lof"] = m.hold(lof.lof_scores(graph(m, max(sizes)), sizes, m.n), "lof")
    return m.cache["lof"]


def knn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 nearest other PODs of every POD in standardized feature space."""
    m = matrix_for(spark, tables_dir)
    return m.finish(graph(m), "knn-graph")


def approx_knn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 30 near neighbours per POD from random-projection buckets (exact distances)."""
    m = matrix_for(spark, tables_dir)
    return neighbors.approx_knn_graph(m.z, MAX_NEIGHBORS, m.n)


def lof_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local Outlier Factor of every POD for 10, 20 and 30 neighbours."""
    m = matrix_for(spark, tables_dir)
    return m.finish(lof_table(m), "lof-scores")


def approx_lof_scores(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """LOF with 20 neighbours from the approximate neighbour graph."""
    m = matrix_for(spark, tables_dir)
    g = neighbors.approx_knn_graph(m.z, k, m.n)
    return lof.lof_scores(g, [k], m.n).select(KEY, "lof")


def _lof_candidates():
    grid = C.LOF_GRID
    return [(c, k) for c in grid["contamination"] for k in grid["n_neighbors"]]


def _iforest_candidates():
    grid = C.IFOREST_GRID
    return [(c, mf, t) for c in grid["contamination"] for mf in grid["max_features"]
            for t in grid["n_estimators"]]


def lof_candidate_labels(m: Matrix):
    """Wide LOF scores with one label per grid candidate, and the thresholds."""
    if "lof_labels" in m.cache:
        return m.cache["lof_labels"]
    sizes = C.LOF_GRID["n_neighbors"]
    wide = (lof_table(m).groupBy(KEY).pivot("n_neighbors", list(sizes)).agg(F.first("lof"))
            .select(KEY, *[F.col(str(k)).alias(f"lof_{k}") for k in sizes]))
    wide = m.hold(wide, "lof-by-size")
    cands = _lof_candidates()
    ts = exact_percentiles(wide, [(f"lof_{k}", 1 - c) for c, k in cands])
    labels = F.array(*[(F.col(f"lof_{k}") > F.lit(t)).cast("int") for (c, k), t in zip(cands, ts)])
    m.cache["lof_labels"] = (wide.withColumn("lof_labels", labels), cands, ts)
    return m.cache["lof_labels"]


def forests(m: Matrix):
    """Node tables of the two 100-tree forests (max_features 0.5 and 1.0)."""
    if "forests" not in m.cache:
        trees = max(C.IFOREST_GRID["n_estimators"])
        m.cache["forests"] = iforest.fit_forests(m.z, m.n, m.d, trees, C.IFOREST_GRID["max_features"],
                                                 C.IFOREST_MAX_SAMPLES, C.IFOREST_SEED, KEY)
    return m.cache["forests"]


def _forest_name(mf, t):
    return f"iso_{str(mf).replace('.', '_')}_{t}"


def iforest_candidate_labels(m: Matrix):
    if "iso_labels" in m.cache:
        return m.cache["iso_labels"]
    fs = forests(m)
    psi = min(C.IFOREST_MAX_SAMPLES, m.n)
    spec = {_forest_name(mf, t): (fs[mf], t, psi)
            for mf in C.IFOREST_GRID["max_features"] for t in C.IFOREST_GRID["n_estimators"]}
    scores = m.hold(iforest.score_forests(m.z, spec, KEY), "forest-scores")
    cands = _iforest_candidates()
    ts = exact_percentiles(scores, [(_forest_name(mf, t), 1 - c) for c, mf, t in cands])
    labels = F.array(*[(F.col(_forest_name(mf, t)) > F.lit(th)).cast("int")
                       for (c, mf, t), th in zip(cands, ts)])
    m.cache["iso_labels"] = (scores.withColumn("iso_labels", labels), cands, ts)
    return m.cache["iso_labels"]


def candidate_silhouettes(m: Matrix, which=("lof", "iso", "pca")) -> dict:
    """Silhouettes of every candidate split of the requested detectors, in one pass."""
    key = tuple(which)
    if ("sil", key) in m.cache:
        return m.cache[("sil", key)]
    z = m.z
    arrays, names = [], []
    if "lof" in which:
        lw, lc, _ = lof_candidate_labels(m)
        z = z.join(lw.select(KEY, "lof_labels"), KEY)
        arrays.append(F.col("lof_labels"))
        names += [("lof", i) for i in range(len(lc))]
    if "iso" in which:
        iw, ic, _ = iforest_candidate_labels(m)
        z = z.join(iw.select(KEY, "iso_labels"), KEY)
        arrays.append(F.col("iso_labels"))
        names += [("iso", i) for i in range(len(ic))]
    if "pca" in which:
        z = z.join(pca_labels(m).select(KEY, "anomaly_pca_label"), KEY)
        arrays.append(F.array(F.col("anomaly_pca_label")))
        names.append(("pca", 0))
    z = m.hold(z.select(KEY, "features", F.concat(*arrays).alias("labels")), "candidate-labels")
    scores = silhouette.silhouettes(z, len(names), KEY, m.n)
    out = {}
    for (model, i), s in zip(names, scores):
        out.setdefault(model, []).append(s)
    m.cache[("sil", key)] = out
    return out


def best_candidate(scores) -> int:
    """Index of the highest silhouette (rounded to 10 decimals) above −1; earliest wins ties."""
    best, best_i = -1.0, None
    for i, s in enumerate(scores):
        if s is None:
            continue
        r = round(s, 10)
        if r > best:
            best, best_i = r, i
    if best_i is None:
        raise NoSplitError("no candidate produced a silhouette: every split had a single label")
    return best_i


def _flag_counts(df: DataFrame, col: str, k: int) -> list[int]:
    row = df.agg(*[F.sum(F.col(col)[j]).alias(f"f{j}") for j in range(k)]).first()
    return [int(row[f"f{j}"] or 0) for j in range(k)]


def tune_lof_table(m: Matrix, which=("lof",)) -> tuple[DataFrame, int]:
    lw, cands, _ = lof_candidate_labels(m)
    sil = candidate_silhouettes(m, which)["lof"]
    best = best_candidate(sil)
    flags = _flag_counts(lw, "lof_labels", len(cands))
    rows = [(i + 1, float(c), int(k), flags[i], sil[i], i == best)
            for i, (c, k) in enumerate(cands)]
    table = m.spark.createDataFrame(rows, "candidate_no int, contamination double, n_neighbors int, "
                                          "flags bigint, silhouette double, best boolean")
    return table, best


def tune_iforest_table(m: Matrix, which=("iso",)) -> tuple[DataFrame, int]:
    iw, cands, _ = iforest_candidate_labels(m)
    sil = candidate_silhouettes(m, which)["iso"]
    best = best_candidate(sil)
    flags = _flag_counts(iw, "iso_labels", len(cands))
    rows = [(i + 1, float(c), float(mf), int(t), flags[i], sil[i], i == best)
            for i, (c, mf, t) in enumerate(cands)]
    table = m.spark.createDataFrame(
        rows, "candidate_no int, contamination double, max_features double, n_estimators int, "
              "flags bigint, silhouette double, best boolean")
    return table, best


def lof_final(m: Matrix, best: int) -> DataFrame:
    lw, cands, ts = lof_candidate_labels(m)
    c, k = cands[best]
    return lw.select(KEY, F.col(f"lof_{k}").alias("lof"), F.lit(ts[best]).cast("double").alias("threshold"),
                     F.col("lof_labels")[best].alias("anomaly_lof_label"))


def iso_final(m: Matrix, best: int) -> DataFrame:
    iw, cands, ts = iforest_candidate_labels(m)
    c, mf, t = cands[best]
    return iw.select(KEY, F.col(_forest_name(mf, t)).alias("iso_score"),
                     F.lit(ts[best]).cast("double").alias("threshold"),
                     F.col("iso_labels")[best].alias("anomaly_iso_label"))


def tune_lof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOF grid (contamination × neighbours) scored by silhouette; ``best`` marks the winner."""
    m = matrix_for(spark, tables_dir)
    return m.finish(tune_lof_table(m)[0], "lof-tuning")


def lof_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every POD labelled by the tuned LOF detector."""
    m = matrix_for(spark, tables_dir)
    _, best = tune_lof_table(m)
    return m.finish(lof_final(m, best), "lof-labels")


def tune_iforest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest grid (contamination × feature share × trees) scored by silhouette."""
    m = matrix_for(spark, tables_dir)
    return m.finish(tune_iforest_table(m)[0], "forest-tuning")


def iforest_anomalies(spark: SparkSession, tables_dir: str, trees: int = 100,
                      contamination: float = 0.05) -> DataFrame:
    """Isolation score of every POD from 100 trees on all features; top 5% flagged."""
    m = matrix_for(spark, tables_dir)
    nodes = iforest.fit_forest(m.z, m.n, trees, 1.0, C.IFOREST_MAX_SAMPLES, C.IFOREST_SEED, KEY, d=m.d)
    psi = min(C.IFOREST_MAX_SAMPLES, m.n)
    scores = m.hold(iforest.score_forests(m.z, {"iso_score": (nodes, trees, psi)}, KEY), "forest-scores")
    t = exact_percentiles(scores, [("iso_score", 1 - contamination)])[0]
    return m.finish(scores.select(KEY, "iso_score", (F.col("iso_score") > F.lit(t)).cast("int")
                                  .alias("anomaly_iso_label")), "forest-labels")


def iforest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned isolation forest's node table (tree, node, split, children, leaf size).

    Written as a table so later runs can score new PODs with ``score_forests``.
    """
    m = matrix_for(spark, tables_dir)
    _, best = tune_iforest_table(m)
    c, mf, t = _iforest_candidates()[best]
    nodes = forests(m)[mf]
    nodes = nodes[nodes["tree"] < t].copy()
    nodes["max_features"] = float(mf)
    nodes["contamination"] = float(c)
    nodes["threshold_score"] = float(iforest_candidate_labels(m)[2][best])
    return m.finish(spark.createDataFrame(nodes), "forest-model")


# --- the ensemble --------------------------------------------------------------

def labelled(m: Matrix) -> DataFrame:
    """All three labels and the two-of-three vote for every standardized POD."""
    if "labelled" in m.cache:
        return m.cache["labelled"]
    candidate_silhouettes(m, ("lof", "iso", "pca"))
    _, lof_best = tune_lof_table(m, ("lof", "iso", "pca"))
    _, iso_best = tune_iforest_table(m, ("lof", "iso", "pca"))
    out = (pca_labels(m).select(KEY, "anomaly_pca_label")
           .join(iso_final(m, iso_best).select(KEY, "anomaly_iso_label"), KEY)
           .join(lof_final(m, lof_best).select(KEY, "anomaly_lof_label"), KEY))
    votes = F.col("anomaly_pca_label") + F.col("anomaly_iso_label") + F.col("anomaly_lof_label")
    out = out.withColumn("anomaly_ensemble", (votes >= C.MIN_VOTES).cast("int"))
    m.cache["labelled"] = m.hold(out, "votes")
    m.cache["best"] = (lof_best, iso_best)
    return m.cache["labelled"]


def detect(features: DataFrame, columns=None) -> DataFrame:
    """Label the complete rows of any feature table with the three detectors and their vote."""
    m = standardized_matrix(features, columns)
    return m.finish(labelled(m), "labels")


def detect_in_readings(readings: DataFrame, towns: DataFrame) -> DataFrame:
    """As ``detect_anomalies`` for readings and coded towns from any source."""
    return detect(features_from(readings, towns))


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA, isolation-forest and LOF labels of every complete POD and their vote."""
    return detect(build_feature_table(spark, tables_dir))


def feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three detectors and their vote over profiles built from the live feed alone.

    Scores the months the feed covers before their documents are uploaded.
    These are few, and PCA needs more features than it keeps components, so a
    profile has the monthly sum and mean of all 23 measures; the detectors tune
    and fit on these rows as on the document features.  PODs that never report
    one of the measures are not scored.
    """
    from lampyris.plans.feed import live_readings
    return detect(*all_measure_features(live_readings(spark, tables_dir), read_towns(spark, tables_dir), feat.months_covered))


def detector_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags and silhouette of each detector's final split."""
    m = matrix_for(spark, tables_dir)
    lab = labelled(m)
    lof_best, iso_best = m.cache["best"]
    sil = candidate_silhouettes(m, ("lof", "iso", "pca"))
    flags = lab.agg(*[F.sum(c).alias(c) for c in C.LABELS]).first()
    rows = [("pca", int(flags["anomaly_pca_label"]), sil["pca"][0]),
            ("iso", int(flags["anomaly_iso_label"]), sil["iso"][iso_best]),
            ("lof", int(flags["anomaly_lof_label"]), sil["lof"][lof_best])]
    return m.finish(spark.createDataFrame(rows, "model string, flags bigint, silhouette double"), "silhouettes")


def sampled_silhouette(spark: SparkSession, tables_dir: str, sample_rows: int = 4000,
                       seed: int = 3) -> DataFrame:
    """Silhouette of the PCA split estimated from a hashed sample of PODs scored against all."""
    m = matrix_for(spark, tables_dir)
    z = m.z.join(pca_labels(m).select(KEY, F.array("anomaly_pca_label").alias("labels")), KEY)
    z = z.select(KEY, "features", "labels")
    sample = _hash_sample(z, sample_rows, seed)
    scores, scored = silhouette.silhouettes(z, 1, KEY, m.n, sample=sample)
    return m.finish(spark.createDataFrame([(scores[0], scored)], "silhouette double, sample_rows bigint"),
                    "sampled-silhouette")
