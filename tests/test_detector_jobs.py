"""Detector jobs on made-up feature rows with known outliers, and reports on made-up labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY, IFOREST_MAX_SAMPLES, MEASURES
from lampyris.operators import iforest
from lampyris.operators.lof import lof_against, lof_scores
from lampyris.operators.neighbors import knn_graph, neighbors_among
from lampyris.plans import detection, recall, reports, rescoring
from lampyris.plans import features as feature_jobs
from lampyris.sources.towns import TOWNS, with_town_code
from tests.test_models import brute_lof

MONTHS = range(1, 13)
NAMES = [f"{ENERGY}_{kind}_{m}" for kind in ("sum", "mean") for m in MONTHS]
LABELS = ("anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label")


def profiles(n=200, outliers=4):
    """Seasonal profiles that differ in size, and a few whose months don't fit the season."""
    rng = np.random.default_rng(5)
    season = np.tile(2 + np.cos(np.arange(12) / 6 * np.pi), 2)
    rows = season * rng.uniform(0.8, 1.2, (n, 1)) + rng.normal(0, 0.02, (n, 24))
    rows[:outliers] += rng.normal(0, 3, (outliers, 24))
    return rows


@pytest.fixture(scope="module")
def features(spark):
    rows = [(f"P{i:03d}", *map(float, r)) for i, r in enumerate(profiles())] + [("P-incomplete", None, *[1.0] * 23)]
    return spark.createDataFrame(rows, f"{ENTITY} string, " + ", ".join(f"{c} double" for c in NAMES)).persist()


@pytest.fixture
def jobs(monkeypatch, features):
    """The detector jobs, reading the made-up rows whatever folder is named."""
    monkeypatch.setattr(detection, "build_feature_table", lambda spark, folder: features)
    return detection


def standardized():
    x = profiles()
    return (x - x.mean(axis=0)) / x.std(axis=0)


def components():
    z = standardized()
    _, s, axes = np.linalg.svd(z, full_matrices=False)
    return z, axes[:int(np.searchsorted(np.cumsum(s**2) / (s**2).sum(), 0.95)) + 1]


def errors():
    z, axes = components()
    return ((z - z @ axes.T @ axes) ** 2).mean(axis=1)


def number(row):
    return int(row[ENTITY][1:])


def test_pca_flags_errors_above_the_exact_percentile(spark, jobs):
    rows = jobs.pca_anomalies(spark, "").collect()
    want = errors()
    assert len(rows) == 200
    for r in rows:
        assert r["reconstruction_error"] == pytest.approx(want[number(r)], rel=1e-6)
        assert r["threshold"] == pytest.approx(np.percentile(want, 95)) and r["anomaly_pca_label"] == (want[number(r)] > np.percentile(want, 95))


def test_all_measures_go_through_the_same_detector(spark, monkeypatch, features):
    for name in ("readings", "read_towns"):
        monkeypatch.setattr(reports, name, lambda *_: None)
    monkeypatch.setattr(reports, "all_measure_features", lambda *_: (features, NAMES))
    flagged = {number(r) for r in reports.pca_anomalies_all_measures(spark, "").collect() if r["anomaly_pca_label"] == 1}
    assert flagged == set(np.flatnonzero(errors() > np.percentile(errors(), 95)))


def test_flags_are_counted_in_every_town_of_a_pod(spark, monkeypatch, features):
    codes = [(i, c) for i in range(200) for c in ([1] if i % 2 else [2, 1] if i < 4 else [2])]
    rows = [(f"P{i:03d}", 1, f"00{c}", 1.0) for i, c in codes] * 2 + [("P000", 1, "77", 1.0), ("P001", 1, None, 1.0), ("P-incomplete", 1, "001", 1.0)]
    monkeypatch.setattr(reports, "readings", lambda *_: spark.createDataFrame(rows, f"{ENTITY} string, month int, TownCode string, {ENERGY} double"))
    monkeypatch.setattr(reports, "read_towns", lambda *_: with_town_code(spark.createDataFrame([(c, c, "P", 10, 1.0) for c in ("1", "02", "3")], TOWNS)))
    monkeypatch.setattr(reports, "features_from", lambda *_: features)
    flags = errors() > np.percentile(errors(), 95)
    want = {name: [flags[i] for i, c in codes if c == code] for name, code in (("1", 1), ("02", 2))}
    got = {r["istat"]: (r["pods"], r["flagged"], r["share"]) for r in reports.pca_anomalies_by_town(spark, "").collect()}
    assert got == {t: (len(f), sum(f), pytest.approx(np.mean(f))) for t, f in want.items()}


def test_approximate_factors_of_few_pods_are_exact(spark, jobs):
    want = brute_lof(standardized(), 20)
    got = jobs.approx_lof_scores(spark, "").collect()
    assert len(got) == 200 and all(r["lof"] == pytest.approx(want[number(r)], rel=1e-6) for r in got)


def test_profile_of_every_measure_per_month(spark, monkeypatch):
    other = next(m for m in MEASURES if m != ENERGY)
    rows = [("A", 1, "1", 10.0, 4.0), ("A", 1, "1", 20.0, None), ("A", 2, "1", None, None), ("B", 1, "2", 5.0, 5.0), (None, 1, "1", 5.0, 5.0), ("A", None, "1", 5.0, 5.0)]
    made = spark.createDataFrame(rows, f"{ENTITY} string, month int, TownCode string, {ENERGY} double, {other} double")
    made = made.select("*", *[F.lit(None).cast("double").alias(m) for m in MEASURES if m not in (ENERGY, other)])
    monkeypatch.setattr(feature_jobs, "readings", lambda *_: made)
    monkeypatch.setattr(feature_jobs, "read_towns", lambda *_: with_town_code(spark.createDataFrame([("1", "T", "P", 10, 1.0)], TOWNS)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in feature_jobs.monthly_measure_profile(spark, "").collect()}
    assert len(got) == 2 * len(MEASURES)  # months in which the POD has readings of a known town
    assert got[("A", 1, ENERGY)] == (3.0, 1.5, 2) and got[("A", 1, other)] == (0.4, 0.4, 1) and got[("A", 2, ENERGY)] == (None, None, 0)


def test_approximate_threshold_is_near_the_exact_one(spark, jobs):
    got = jobs.approx_error_threshold(spark, "").first()
    assert got["threshold"] == pytest.approx(np.percentile(errors(), 95), rel=0.05)
    assert got["flags"] == (errors() > got["threshold"]).sum()


def test_projection_gives_coordinates_on_the_kept_components(spark, jobs):
    z, axes = components()
    got = jobs.pca_projection(spark, "").toPandas()
    values = np.stack(got.iloc[:, 1]) if got.shape[1] == 2 else got.pivot(index=ENTITY, columns=got.columns[1], values=got.columns[2]).to_numpy()
    order = np.argsort([int(p[1:]) for p in (got[ENTITY] if got.shape[1] == 2 else sorted(set(got[ENTITY])))])
    assert np.allclose(np.abs(values[order]), np.abs(z @ axes.T), atol=1e-6)


def test_forest_flags_the_most_isolated(spark, jobs):
    rows = jobs.iforest_anomalies(spark, "").collect()
    scores = np.array([r["iso_score"] for r in sorted(rows, key=number)])
    assert all(r["anomaly_iso_label"] == (r["iso_score"] > np.percentile(scores, 95)) for r in rows)
    assert set(np.argsort(-scores)[:4]) == {0, 1, 2, 3}
    again = {r[ENTITY]: r["iso_score"] for r in jobs.iforest_anomalies(spark, "").collect()}
    assert again == {r[ENTITY]: r["iso_score"] for r in rows}


def silhouette(z, labels):
    away = np.sqrt(((z[:, None] - z[None]) ** 2).sum(-1))
    same = labels[:, None] == labels[None]
    own, other = same.sum(1), (~same).sum(1)
    a, b = (away * same).sum(1) / np.maximum(own - 1, 1), (away * ~same).sum(1) / other
    return np.where(own > 1, (b - a) / np.maximum(a, b), 0).mean()


def test_tuning_and_final_labels_agree(spark, jobs, features):
    tuned = jobs.tune_iforest(spark, "").collect()
    best = next(r for r in tuned if r["best"])
    assert len(tuned) == 8 and sum(r["best"] for r in tuned) == 1
    assert best["silhouette"] == max(r["silhouette"] for r in tuned)
    assert all(0 < r["flags"] <= 200 * r["contamination"] for r in tuned)  # fewer where scores tie

    labels = {number(r): r for r in jobs.detect(features).collect()}
    split = np.array([[labels[i][c] for c in LABELS] for i in range(200)])
    assert split[:, 1].sum() == best["flags"] and all(r["anomaly_ensemble"] == (sum(r[c] for c in LABELS) > 1) for r in labels.values())
    got = {r["model"]: r for r in jobs.detector_silhouettes(spark, "").collect()}
    for k, model in enumerate(("pca", "iso", "lof")):
        assert got[model]["flags"] == split[:, k].sum()
        assert got[model]["silhouette"] == pytest.approx(silhouette(standardized(), split[:, k]), abs=1e-9)

    kept = jobs.iforest_model(spark, "").toPandas()
    assert kept["tree"].nunique() == best["n_estimators"] and set(kept["contamination"]) == {best["contamination"]}
    rows = spark.createDataFrame([(f"P{i:03d}", list(map(float, z))) for i, z in enumerate(standardized())], f"{ENTITY} string, features array<double>")
    scored = iforest.score_forests(rows, {"s": (kept, best["n_estimators"], min(IFOREST_MAX_SAMPLES, 200))}, ENTITY).collect()
    assert {number(r) for r in scored if r["s"] > kept["threshold_score"].iloc[0]} == set(np.flatnonzero(split[:, 1]))


@pytest.fixture
def labelled(spark, monkeypatch):
    combos = [(0, 0, 0)] * 5 + [(1, 1, 0)] * 3 + [(1, 0, 0)] * 2 + [(1, 1, 1)] * 25
    rows = [(f"P{i:02d}", *c, int(sum(c) > 1)) for i, c in enumerate(combos)]
    frame = spark.createDataFrame(rows, f"{ENTITY} string, " + ", ".join(f"{c} int" for c in (*LABELS, "anomaly_ensemble")))
    monkeypatch.setattr(reports.D, "detect_anomalies", lambda spark, folder: frame)
    return rows


def test_reports_count_labels(spark, labelled):
    assert {tuple(r) for r in reports.label_distribution(spark, "").collect()} == {
        ("pca", 0, 5), ("pca", 1, 30), ("iso", 0, 7), ("iso", 1, 28), ("lof", 0, 10), ("lof", 1, 25), ("ensemble", 0, 7), ("ensemble", 1, 28)}
    assert {(r[0], r[1], r[2], round(r[3] * 35)) for r in reports.model_agreement(spark, "").collect()} == {
        ("pca", "iso", 28, 33), ("pca", "lof", 25, 30), ("iso", "lof", 25, 32)}
    assert {tuple(r) for r in reports.label_overlap(spark, "").collect()} == {(0, 0, 0, 5), (1, 1, 0, 3), (1, 0, 0, 2), (1, 1, 1, 25)}
    assert [tuple(r) for r in reports.anomaly_preview(spark, "").collect()] == [r for r in labelled if r[4]][:20]


def test_kept_neighbour_graph_scores_its_own_rows_alike(spark):
    z = standardized()[:90]
    rows = spark.createDataFrame([(f"P{i:03d}", list(map(float, r))) for i, r in enumerate(z)], f"{ENTITY} string, features array<double>")
    graph = knn_graph(rows, 10)
    near = neighbors_among(rows, rows, 10, block_size=25)
    want = {r[ENTITY]: r["lof"] for r in lof_scores(graph, [10], 90).collect()}
    got = {r[ENTITY]: r["lof"] for r in lof_against(near, graph, 10, 90).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    new = spark.createDataFrame([("new", [9.0] * 24)], rows.schema)
    assert lof_against(neighbors_among(new, rows, 10), graph, 10, 90).first()["lof"] > 2


def test_kept_fits_find_new_outliers(spark, features):
    kept = rescoring.fit(features.where(f"{ENTITY} >= 'P004'"), NAMES)
    rows = rescoring.apply_scaler(rescoring.feat.complete_rows(features, NAMES), NAMES, kept["means"], kept["sds"])
    got = {number(r): r for r in rescoring.label(rescoring.score(rows, kept), kept).collect()}
    assert len(got) == 200 and all(got[i][c] == 1 for i in range(4) for c in (*LABELS, "anomaly_ensemble"))
    for c in LABELS:
        assert sum(got[i][c] for i in range(4, 200)) == 10  # the 5% above the kept threshold


def test_planted_faults_change_the_second_half_year(spark, features):
    got = {r[ENTITY]: r for r in recall.plant_faults(features).collect()}
    assert len(got) == 200
    for i, (pod, r) in enumerate(sorted(got.items())):
        assert r["factor"] == recall.FAULTS.get(i % 100, 1.0)
        for c, value in zip(NAMES, profiles()[i], strict=True):
            assert r[c] == pytest.approx(value * (r["factor"] if int(c.rsplit("_", 1)[1]) > 6 else 1))


def test_recall_has_a_row_for_each_fault(spark, jobs, monkeypatch, features):
    monkeypatch.setattr(recall, "build_feature_table", lambda spark, folder: features.limit(60))
    got = {r["factor"]: r for r in recall.planted_fault_recall(spark, "").collect()}
    assert {f: r["pods"] for f, r in got.items()} == {0.0: 1, 0.5: 0, 1.0: 58, 3.0: 1}
    for r in got.values():
        found = [r["pca_found"], r["iso_found"], r["lof_found"]]
        assert max(found) <= r["pods"] and r["ensemble_found"] <= sum(found) - max(found)


def test_scores_are_computed_once_for_all_thresholds(jobs, spark, capsys):
    m = jobs.matrix_for(spark, "made-up")
    for labels in (jobs.lof_candidate_labels(m)[0], jobs.iforest_candidate_labels(m)[0], jobs.pca_labels(m)):
        labels.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan and "Exchange" not in plan and "InMemoryTableScan" not in plan
