"""Feature rows built from the live feed, checked against a plain-Python recomputation."""

import datetime as dt
import json

import pytest
from lampyris.plans import detection, feed
from lampyris.plans.features import all_measure_features
from lampyris.sources.towns import read_towns
from tests.conftest import data_dir


def _add(acc, v):
    """Sum that stays None when every value is None and turns NaN when any is NaN."""
    return v if acc is None else (acc if v is None else acc + v)


def test_feed_anomalies_label_every_complete_feed_row_once(spark):
    folder = data_dir("sf0.01")
    rows, _ = all_measure_features(feed.live_readings(spark, folder), read_towns(spark, folder))
    complete = rows.dropna().select("PODID")
    out = detection.feed_anomalies(spark, folder)
    labels = ["anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label"]
    assert out.columns == ["PODID", *labels, "anomaly_ensemble"]
    got = {r.PODID: r for r in out.collect()}
    assert len(got) == out.count()
    assert set(got) == {r.PODID for r in complete.collect()}
    assert all(any(r[c] for r in got.values()) for c in labels)  # two features a POD would leave PCA nothing to flag
    for r in got.values():
        assert r.anomaly_ensemble == int(sum(r[c] for c in labels) >= 2)


def _body(lines):
    """A feed body in the document layout; readings are made up for the test."""
    return json.dumps({"UrbanDataset": {"values": {"line": [
        {"coordinates": {"latitude": 41.9, "longitude": 12.5, "height": 20.0},
         "period": {"start_ts": start, "end_ts": end},
         "property": [{"name": "PODID", "val": pod}, {"name": "TownCode", "val": "067305"},
                      {"name": "TotalActiveEnergy", "val": energy}]}
        for pod, start, end, energy in lines]}}})
