"""Feed parsing, restartable streams and increments, and idempotent result appends."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lampyris.plans.history import merge_history
from lampyris.sources.documents import DOCUMENT_TABLE
from lampyris.sources.results import HISTORY, ParquetResults
from lampyris.sources.towns import TOWNS, with_town_code
from lampyris.streaming import feed_stream as S
from lampyris.streaming import incremental as I


def body(pod, start, energy, as_number=False, top="UrbanDataset"):
    val = energy if as_number else str(energy)
    doc = {top: {"values": {"line": [{
        "coordinates": {"latitude": 45.0, "longitude": 9.0, "height": 5.0},
        "period": {"start_ts": start, "end_ts": start[:-5] + "15:00"},
        "property": [{"name": "PODID", "val": pod}, {"name": "TownCode", "val": "001272"},
                     {"name": "TotalActiveEnergy", "val": val}]}]}}}
    return json.dumps(doc)


def feed_rows():
    # Messages invented for the test, including broken and repeated ones.
    t = dt.datetime(2025, 1, 3, 12, 0)
    good = body("A", "2025-01-01T20:00:00", 1.5)
    return [
        (1, 0, t, good),
        (2, 1, t + dt.timedelta(hours=1), body("B", "2025-01-01T20:00:00", 2.25, as_number=True)),
        (3, 2, t + dt.timedelta(hours=2), good),                       # redelivered
        (4, 3, t + dt.timedelta(hours=3), None),
        (5, 4, t + dt.timedelta(hours=4), good[:40]),                  # cut off
        (6, 5, t + dt.timedelta(hours=5), body("C", "2025-01-01T20:00:00", 1, top="urbanDataset")),
        (7, 6, t + dt.timedelta(hours=6), '{"UrbanDataset":{"values":{"line":[]}}}'),
        (8, 7, t + dt.timedelta(hours=7), '{"UrbanDataset":{"values":{"line":[{"property":[]}]}}}'),
        (9, 0, t + dt.timedelta(days=3), body("D", "2025-01-01T20:00:00", "1e-3", as_number=False)),
    ]


def test_periods_of_feed_and_documents_are_compared(spark):
    def readings(*periods):
        rows = [(pod, start and dt.datetime.fromisoformat(start), start and dt.datetime.fromisoformat(start) + dt.timedelta(minutes=15)) for pod, start in periods]
        return spark.createDataFrame(rows, "PODID string, start_ts timestamp, end_ts timestamp")

    live = readings(("A", "2025-01-03T10:00"), ("A", "2025-01-03T10:00"), ("A", "2025-01-04T10:00"), ("B", "2025-02-03T10:00"), (None, "2025-01-03T10:00"))
    uploaded = readings(("A", "2025-01-04T10:00"), ("C", "2025-01-05T10:00"), ("C", "2025-01-06T10:00"), ("C", "2024-01-06T10:00"), ("C", None))
    assert {tuple(r) for r in S.reconcile(live, uploaded).collect()} == {("A", 1, 0, 1), ("C", 0, 2, 0)}


def docs_frame(spark, n_docs):
    # Documents invented for the test: one line each, received an hour apart.
    rows = []
    for i in range(n_docs):
        line = {"coordinates": None, "period": {"start_ts": f"2024-0{1 + i % 3}-10T00:00:00", "end_ts": None},
                "property": [{"name": "PODID", "val": f"P{i % 4}"}, {"name": "TownCode", "val": "1"},
                             {"name": "TotalActiveEnergy", "val": str(i)}]}
        rows.append((i, dt.datetime(2024, 5, 1) + dt.timedelta(hours=i), "x", {"values": {"line": [line]}}))
    rows.append(rows[3])  # a row stored twice
    return spark.createDataFrame(rows, DOCUMENT_TABLE)


def test_increments_with_a_stop_match_one_load(spark):
    d = docs_frame(spark, 12)
    table = tempfile.mkdtemp(prefix="inc-") + "/readings"
    base = dt.datetime(2024, 5, 1)
    I.ingest_increment(d, table, base + dt.timedelta(hours=3))
    I.ingest_increment(d, table, base + dt.timedelta(hours=6), stop_before_mark=True)
    I.ingest_increment(d, table, base + dt.timedelta(hours=8))
    I.ingest_increment(d, table, base + dt.timedelta(hours=20))
    got = sorted(r["doc_id"] for r in I.readings_table(spark, table).collect())
    assert got == sorted(list(range(12)) + [3])


def test_monthly_increments_match_one_pass(spark):
    from lampyris.operators.features import joined_energy, monthly_energy
    from lampyris.operators.ingest import flatten_documents
    from lampyris.sources.towns import TOWNS, with_town_code
    d = docs_frame(spark, 12)
    towns = with_town_code(spark.createDataFrame([("000001", "T", "TT", 10, None)], TOWNS))
    table = tempfile.mkdtemp(prefix="inc-") + "/monthly"
    base = dt.datetime(2024, 5, 1)
    for h, stop in ((2, False), (5, True), (7, False), (30, False)):
        I.merge_monthly_increment(d, towns, table, base + dt.timedelta(hours=h), stop)
    got = {(r["PODID"], r["month"]): (r["energy_sum"], r["readings"]) for r in I.monthly_state(spark, table).collect()}
    want = {(r["PODID"], r["month"]): (r["energy_sum"], r["readings"])
            for r in monthly_energy(joined_energy(flatten_documents(d), towns)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1] == want[k][1]


def test_results_append_is_idempotent(spark):
    store = ParquetResults(tempfile.mkdtemp(prefix="results-") + "/store")
    run = dt.datetime(2025, 2, 3, 3, 0, 0)
    rows = spark.createDataFrame(
        [(f"P{i}", 1, 1, 0, 1, run) for i in range(6)],
        "PODID string, anomaly_pca_label int, anomaly_iso_label int, anomaly_lof_label int, "
        "anomaly_ensemble int, insertion_time timestamp_ntz")
    store.append(rows.where("PODID < 'P3'"))
    store.append_run(rows, run)
    store.append_run(rows, run)
    got = store.read(spark)
    assert got.count() == 6
    assert got.select("id").distinct().count() == 6


def test_flag_state_is_the_same_after_a_restart(spark):
    t0 = dt.datetime(2024, 2, 5)
    hist = spark.createDataFrame(
        [(1, "A", 1, 0, 1, 1, t0), (2, "B", 0, 1, 1, 1, t0), (3, "A", 0, 1, 1, 1, t0),
         (4, "A", 1, 1, 0, 1, t0 + dt.timedelta(days=7)), (5, "C", 1, 1, 1, 1, t0 + dt.timedelta(days=14))],
        HISTORY)
    one = merge_history(hist, tempfile.mkdtemp(prefix="state-") + "/s")
    each = tempfile.mkdtemp(prefix="state-") + "/s"
    merge_history(hist.where(F.col("insertion_time") == F.lit(t0)), each)
    resumed = merge_history(hist, each)   # goes on after the merged run
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in resumed.collect())
    assert a == b
    assert {r["PODID"]: r["times_flagged"] for r in one.collect()} == {"A": 2, "B": 1, "C": 1}
