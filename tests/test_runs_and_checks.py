"""Readings checked and scored one by one, detection from files, and runs as of a past month."""

import datetime as dt
import os
import tempfile

import numpy as np

from lampyris.config import ENTITY, MEASURES
from lampyris.functions.quantiles import exact_percentiles
from lampyris.operators import features as feat
from lampyris.operators import pca
from lampyris.plans import detection, validation
from lampyris.plans.readings import readings
from lampyris.streaming.reading_scores import ReadingModel, fit_readings, score_readings
from lampyris.workspace import write_table
from tests.conftest import data_dir


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="lampyris-"), name)


def test_each_reading_is_either_trusted_or_quarantined(spark):
    start = dt.datetime(2024, 1, 1)
    phases = {f"Phase{p}{m}": v for p in (1, 2, 3) for m, v in (("ActivePower", 2.0), ("PowerFactor", 0.5), ("ApparentPower", 4.0))}
    good = {"doc_id": 1, "start_ts": start, "end_ts": start + dt.timedelta(minutes=30),
            "TotalActiveEnergy": 3.0, "TotalActivePower": 6.0, **phases}
    made = [good, good | {"doc_id": 2, "TotalActiveEnergy": 300.0}, good | {"doc_id": 3, "TotalActivePower": None},
            good | {"doc_id": 4, "Phase1PowerFactor": float("nan"), "Phase2PowerFactor": 0.9}]
    schema = "doc_id int, start_ts timestamp, end_ts timestamp, " + ", ".join(f"{c} double" for c in list(good)[3:])
    rows = spark.createDataFrame([tuple(r.values()) for r in made], schema)
    path = _new("checked")
    got = {r["doc_id"]: r for r in validation.write_checked(validation.check_readings(rows), path).collect()}
    assert [got[i]["trusted"] for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert got[2]["failed_checks"] == ["energy_ok"] and got[4]["failed_checks"] == ["factor_ok"]
    assert got[3]["energy_ok"] is None and got[3]["power_ok"] is None
    assert {r["doc_id"] for r in spark.read.parquet(f"{path}/trusted=true").collect()} == {1, 3}
    assert {r["doc_id"] for r in spark.read.parquet(f"{path}/trusted=false").collect()} == {2, 4}


def test_residuals_are_what_the_kept_components_leave(spark):
    x = np.random.default_rng(1).normal(size=(40, 4)) @ np.diag([5.0, 3.0, 1.0, 0.5])
    x -= x.mean(axis=0)
    z = spark.createDataFrame([(str(i), [float(v) for v in r]) for i, r in enumerate(x)], f"{ENTITY} string, features array<double>")
    s = pca.fit_pca(z)
    _, _, axes = np.linalg.svd(x, full_matrices=False)
    want = x - x @ axes[:s.k].T @ axes[:s.k]
    assert 0 < s.k < 4
    for r in pca.residuals(z, s).collect():
        assert np.allclose(r["residuals"], want[int(r[ENTITY])], atol=1e-9)


def test_saved_model_scores_readings_one_by_one(spark, capsys):
    uploaded = readings(spark, data_dir("sf0.001"))
    model = fit_readings(uploaded)
    path = _new("model")
    model.save(spark, path)
    live = uploaded.withColumnRenamed("doc_id", "msg_seq")
    score = lambda rows: {(r["msg_seq"], r["line_no"]): r for r in score_readings(rows, ReadingModel.load(spark, path)).collect()}
    every = score(live)
    # Repeated uploads count as often as they were sent.
    x = [((r["msg_seq"], r["line_no"]), [r[m] for m in MEASURES]) for r in live.collect()]
    whole = [(k, v) for k, v in x if all(a is not None and np.isfinite(a) for a in v)]
    assert every.keys() == {k for k, _ in x}
    assert {k for k, r in every.items() if r["anomaly_pca_label"] is not None} == {k for k, _ in whole}
    a = np.array([v for _, v in whole])
    sd = a.std(axis=0)
    z = (a - a.mean(axis=0)) / np.where(sd > 1e-12, sd, 1)
    _, _, axes = np.linalg.svd(z, full_matrices=False)
    kept = axes[:model.spectrum.k]
    errors = ((z - z @ kept.T @ kept) ** 2).mean(axis=1)
    assert np.allclose([every[k]["reconstruction_error"] for k, _ in whole], errors, atol=1e-9)
    assert np.isclose(model.threshold, np.percentile(errors, 95))
    capsys.readouterr()
    score_readings(write_table(live, _new("live")), model).explain()
    assert capsys.readouterr().out.count("FileScan") == 1  # readings with and without every measure come from one scan


def test_percentiles_narrow_until_few_rows_are_left(spark):
    values = np.random.default_rng(2).normal(size=30_000).round(3)
    values[:12_000] = 0.25  # one value that many rows share
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs = (0.0, 0.3, 0.5, 0.77, 0.95, 1.0)
    got = exact_percentiles(df, [("v", q) for q in qs], accuracy=50, rows_collected=20)
    assert np.allclose(got, [np.percentile(values, 100 * q) for q in qs])
