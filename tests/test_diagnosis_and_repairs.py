"""Diagnosis, power levels and repaired energy on readings made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.plans import diagnosis, quality, repairs, reports
from lampyris.plans.readings import readings
from tests.conftest import data_dir

NIGHT, NOON = dt.time(23, 30), dt.time(12, 0)
MEASURED = ["TotalActivePower", "TotalApparentPower", "TotalActiveEnergy",
            *(f"Phase{p}{m}" for p in (1, 2, 3) for m in ("ActivePower", "PowerFactor", "ApparentPower"))]


def reading(pod, day, clock, power, apparent=None, energy=None):
    start = dt.datetime.combine(day, clock)
    return (pod, start, start + dt.timedelta(hours=1), power, apparent, energy, *[None] * 9)


def frame(spark, rows):
    return spark.createDataFrame(rows, f"{ENTITY} string, start_ts timestamp, end_ts timestamp, " + ", ".join(f"{m} double" for m in MEASURED))


def test_diagnosis_tells_dark_nights_peaks_and_doubt(spark):
    jan, feb, mar = (dt.date(2024, m, 10) for m in (1, 2, 3))
    rows = [reading("A", jan, NIGHT, 2.0, 4.0), reading("A", feb, NIGHT, 6.0, 8.0), reading("A", mar, NIGHT, 6.0), reading("A", mar, NOON, 3.0),
            reading("A", mar, dt.time(5, 0), 9.0, float("nan")), reading("A", jan, dt.time(2, 59), 0.0, 0.0), reading("A", jan, NIGHT, 5.0, 1.0, 99.0),
            reading("B", jan, NOON, None), reading("C", jan, NIGHT, 0.0), reading("D", jan, NIGHT, float("inf")), reading("X", jan, NIGHT, 1.0)]
    pods = spark.createDataFrame([(p,) for p in "ABCDE"], f"{ENTITY} string")
    got = {r[ENTITY]: tuple(r)[1:] for r in diagnosis.diagnose(pods, frame(spark, rows)).collect()}
    readings_, doubtful, dark, day_ratio, factor, month, peak = got["A"]
    assert (readings_, doubtful, dark) == (7, pytest.approx(1 / 7), 0.25)
    assert day_ratio == pytest.approx(3 / 3.5) and factor == pytest.approx(8 / 12)
    assert month == dt.date(2024, 2, 1) and peak == pytest.approx(6 / (8 / 3))
    assert got["B"] == (1, 0.0, None, None, None, None, None) and got["E"] == (0, *[None] * 6)
    assert got["C"] == (1, 0.0, 1.0, None, None, dt.date(2024, 1, 1), None) and got["D"][:3] == (1, 0.0, None)


def plain_split(values):
    """The cheapest split of (start, power) pairs, by trying all."""
    best = None
    for at in sorted({t for t, _ in values}):
        sides = [p for t, p in values if t < at], [p for t, p in values if t >= at]
        if min(map(len, sides)) >= 5:
            cost = sum(sum((p - sum(s) / len(s)) ** 2 for p in s) for s in sides)
            if best is None or cost < best[0] - 1e-9:
                best = cost, at, *(sum(s) / len(s) for s in sides)
    return best


def test_power_levels_equal_trying_all_splits(spark):
    day = dt.date(2024, 1, 1)
    powers = {"step": [5.0] * 9 + [3.0] * 8, "flat": [2.0] * 20, "short": [1.0, 2.0] * 4, "noise": [((i * 7) % 5) / 3 for i in range(30)]}
    rows = [reading(pod, day + dt.timedelta(days=i // 2), NIGHT, p) for pod, own in powers.items() for i, p in enumerate(own)]
    got = {r[ENTITY]: r for r in diagnosis.level_changes(frame(spark, rows)).collect()}
    assert got.keys() == {"step", "noise"}
    for pod, r in got.items():
        values = [(x[1], x[3]) for x in rows if x[0] == pod]
        cost, at, before, after = plain_split(values)
        mean = sum(p for _, p in values) / len(values)
        assert r["changed_at"] == at and r["readings"] == len(values)
        assert (r["power_before"], r["power_after"]) == (pytest.approx(before), pytest.approx(after))
        assert r["explained"] == pytest.approx(1 - cost / sum((p - mean) ** 2 for _, p in values))


def test_energy_is_repaired_only_where_needed(spark):
    day = dt.date(2024, 1, 1)
    cases = [(3.0, 3.0, "3.0", 3.0, "written"), (300.0, 3.0, "300.0", 3.0, "power"), (None, 1.5, "1,5", 1.5, "written"), (None, None, "-1,5", -1.5, "written"),
             (None, 2.0, "1,5", 2.0, "power"), (None, None, "1,5,0", None, "none"), (None, None, None, None, "none"), (float("nan"), 2.0, "NaN", 2.0, "power"),
             (7.0, None, "7.0", 7.0, "written"), (7.0, float("nan"), "7.0", 7.0, "written")]
    rows = frame(spark, [reading(str(i), day, NIGHT, power, None, energy) for i, (energy, power, *_) in enumerate(cases)])
    texts = spark.createDataFrame([(str(i), c[2]) for i, c in enumerate(cases)], f"{ENTITY} string, text string")
    got = {int(r[ENTITY]): (r["energy"], r["source"]) for r in repairs.repaired(rows.join(texts, ENTITY), "text").collect()}
    assert got == {i: c[3:] for i, c in enumerate(cases)}


def test_repair_keeps_every_reading(spark):
    folder = data_dir("sf0.001")
    kept = readings(spark, folder)
    got = repairs.repair_energy(spark, folder)
    assert got.select("doc_id", "line_no", "start_ts", "TotalActiveEnergy").exceptAll(kept.select("doc_id", "line_no", "start_ts", "TotalActiveEnergy")).count() == 0
    assert got.count() == kept.count() and got.where("source = 'written' and TotalActiveEnergy != energy").count() == 0
    assert got.where("TotalActiveEnergy is null and source = 'written'").count() > 0


def test_town_and_month_estimates_are_near_the_exact_values(spark):
    folder = data_dir("sf0.01")
    rows = readings(spark, folder).select(ENTITY, "month", "TotalActiveEnergy", F.regexp_extract("TownCode", "^0*([0-9]+)$", 1).alias("code")).toPandas()
    pods = rows.dropna(subset=[ENTITY, "month"]).groupby("month")[ENTITY].nunique()
    for r in quality.approx_distinct_pods_by_month(spark, folder).collect():
        assert abs(r["pods"] - pods[r["month"]]) <= 0.03 * pods[r["month"]] + 1
    energy = rows.dropna(subset=["TotalActiveEnergy"]).groupby("code")["TotalActiveEnergy"]
    towns = quality.energy_quantiles_by_town(spark, folder).collect()
    assert len(towns) > 20
    for r in towns:
        own = energy.get_group(r["istat"].lstrip("0"))
        assert r["readings"] == len(own) and (own <= r["p50"]).mean() >= 0.499 and (own < r["p95"]).mean() <= 0.951


def test_comparison_with_the_last_run_covers_both(spark, monkeypatch):
    folder = data_dir("sf0.001")
    history = spark.read.parquet(f"{folder}/flag_history.parquet")
    last = history.where(F.col("insertion_time") == history.agg(F.max("insertion_time")).first()[0])
    then = {r[ENTITY] for r in last.where("anomaly_pca_label = 1").collect()}
    old = min(then)
    now = spark.createDataFrame([(old, 1), ("new", 1), ("unflagged", 0)], f"{ENTITY} string, anomaly_pca_label int")
    monkeypatch.setattr(reports.D, "pca_anomalies", lambda spark, folder: now)
    got = {r[ENTITY]: (r["in_current"], r["in_last_run"]) for r in reports.compare_with_last_run(spark, folder).collect()}
    assert got == {p: (False, True) for p in then} | {old: (True, True), "new": (True, False)}
