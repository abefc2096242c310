"""Flattening hand-built documents: property picks, cleaning, casts and times."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lampyris.operators.features import joined_energy, monthly_energy, months_present, pivot_features
from lampyris.operators.ingest import flatten_documents, flatten_period_mode
from lampyris.sources.documents import DOCUMENT_TABLE
from lampyris.sources.towns import TOWNS, with_town_code


def line(props, start="2024-01-10T00:00:00", end="2024-01-10T00:15:00", coords=(45.0, 9.0, 6.0)):
    c = None if coords is None else {"latitude": coords[0], "longitude": coords[1], "height": coords[2]}
    return {"coordinates": c, "period": {"start_ts": start, "end_ts": end},
            "property": None if props is None else [{"name": n, "val": v} for n, v in props]}


def docs(spark, rows):
    data = [(i + 1, dt.datetime(2024, 2, 1), f"gw/{i}.json",
             None if lines is None else {"values": {"line": lines}}) for i, lines in enumerate(rows)]
    return spark.createDataFrame(data, DOCUMENT_TABLE)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_lines_and_properties(spark, ansi):
    d = docs(spark, [
        [line([("PODID", "A"), ("TownCode", "001272"), ("TotalActiveEnergy", "10")]),
         line([]),                                     # empty bag: no reading
         line(None),                                   # null bag: no reading
         line([("PODID", "B"), ("TotalActiveEnergy", None), ("TotalActiveEnergy", "null"),
               ("TotalActiveEnergy", "7")])],          # first non-null copy is the token "null"
        [],                                            # empty line array
        None,                                          # no dataset at all
        [line([("PODID", ""), ("Phase1Voltage", "1,5"), ("Line1Current", "NaN"),
               ("Phase2Voltage", "NULL"), ("Phase3Voltage", "-"), ("TotalActiveEnergy", ".5"),
               ("FirmwareRev", "V3.2.0 ")], start="2024-03-01 23:30:00+01:00", end="junk",
              coords=None)],
    ])
    got = {(r["doc_id"], r["line_no"]): r for r in flatten_documents(d).collect()}
    assert set(got) == {(1, 0), (1, 3), (4, 0)}
    a, b, c = got[(1, 0)], got[(1, 3)], got[(4, 0)]
    assert a["PODID"] == "A" and a["TownCode"] == "001272" and a["TotalActiveEnergy"] == 10.0
    assert a["start_ts"] == dt.datetime(2024, 1, 10) and a["month"] == 1
    assert b["PODID"] == "B" and b["TotalActiveEnergy"] is None
    assert c["PODID"] is None
    assert c["Phase1Voltage"] is None and math.isnan(c["Line1Current"])
    assert c["Phase2Voltage"] is None and c["Phase3Voltage"] is None
    assert c["TotalActiveEnergy"] == 0.5
    assert c["FirmwareRev"] == "V3.2.0 "
    assert c["latitude"] is None and c["height"] is None
    # 23:30 at +01:00 is 22:30 UTC, still in March; the end text does not parse.
    assert c["start_ts"] == dt.datetime(2024, 3, 1, 22, 30) and c["month"] == 3
    assert c["end_ts"] is None


@pytest.mark.parametrize("text,expected", [
    ("2024-03-12T20:15:00", dt.datetime(2024, 3, 12, 20, 15)),
    ("2024-03-12 20:15:00", dt.datetime(2024, 3, 12, 20, 15)),
    ("2024-03-12T20:15:00.25", dt.datetime(2024, 3, 12, 20, 15, 0, 250000)),
    ("2024-03-12T20:15:00Z", dt.datetime(2024, 3, 12, 20, 15)),
    ("2024-03-12T00:15:00+02:00", dt.datetime(2024, 3, 11, 22, 15)),
    ("2024-02-01T00:30:00+01:00", dt.datetime(2024, 1, 31, 23, 30)),
    ("2024-02-30T20:15:00", None),
    ("31/02/2024 25:00", None),
    ("not-a-time", None),
    ("", None),
    ("null", None),
])
def test_period_text_parses_as_utc(spark, text, expected):
    d = docs(spark, [[line([("PODID", "A")], start=text)]])
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = flatten_documents(d).select(F.unix_micros("start_ts").alias("u"), "month").first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        if expected is None:
            assert r["u"] is None and r["month"] is None
        else:
            want = int((expected - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
            assert r["u"] == want and r["month"] == expected.month


def test_period_mode_merges_lines_of_one_period(spark):
    same = dict(start="2024-01-10T00:00:00", end="2024-01-10T00:15:00")
    d = docs(spark, [[line([("PODID", "A"), ("TotalActiveEnergy", "1")], coords=(1.0, 1.0, 1.0), **same),
                      line([("PODID", "B"), ("TotalActiveEnergy", "2")], coords=(2.0, 2.0, 2.0), **same)]])
    rows = flatten_period_mode(d).collect()
    assert len(rows) == 2
    assert {r["PODID"] for r in rows} == {"A"}
    assert {r["TotalActiveEnergy"] for r in rows} == {1.0}
    assert len(flatten_documents(d).collect()) == 2


def test_features_follow_the_worked_example(spark, ansi):
    # Readings and towns invented for the test.
    spec = [("POD1", "001272", "2024-01-10", "10"), ("POD1", "001272", "2025-01-11", "30"),
            ("POD1", "001272", "2024-02-10", "50"), ("POD2", "002001", "2024-01-12", "40"),
            ("POD2", "002001", "2024-01-13", "null"), ("POD2", "002001", "2024-02-12", "80"),
            ("POD3", "001272", "2024-01-14", "5"), ("POD4", "001272", "2024-01-15", "7"),
            ("POD4", "001272", "2024-02-15", ""), ("POD5", "999999", "2024-03-01", "9"),
            ("POD6", "003001", "2024-01-16", "1"), ("POD6", "003001", "2024-02-16", "1,5")]
    d = docs(spark, [[line([("PODID", p), ("TownCode", t), ("TotalActiveEnergy", e)],
                           start=f"{day}T00:00:00", end=f"{day}T00:15:00")] for p, t, day, e in spec])
    towns = with_town_code(spark.createDataFrame(
        [("001272", "A", "AA", 100, None), ("002001", "B", "BB", 200, None), ("003001", "C", "CC", 0, None)],
        TOWNS))
    readings = flatten_documents(d)
    assert readings.count() == 12
    joined = joined_energy(readings, towns)
    assert joined.count() == 11
    monthly = monthly_energy(joined)
    assert months_present(monthly) == [1, 2]
    assert monthly.count() == 9
    wide = {r["PODID"]: r for r in pivot_features(monthly, [1, 2]).collect()}
    assert set(wide) == {"POD1", "POD2", "POD4", "POD6"}
    assert wide["POD1"]["TotalActiveEnergy_sum_1"] == pytest.approx(0.4)
    assert wide["POD1"]["TotalActiveEnergy_mean_1"] == pytest.approx(0.2)
    assert wide["POD2"]["TotalActiveEnergy_mean_1"] == pytest.approx(0.2)
    assert wide["POD4"]["TotalActiveEnergy_sum_2"] is None
    assert wide["POD6"]["TotalActiveEnergy_sum_1"] is None


def test_period_mode_groups_lines_and_not_their_properties(spark):
    same = dict(start="2024-01-10T00:00:00", end="2024-01-10T00:15:00")
    d = docs(spark, [[line([("PODID", "A"), ("TotalActiveEnergy", "1")], coords=(1.0, 1.0, 1.0), **same),
                      line([("PODID", "B"), ("TotalActiveEnergy", "2")], coords=(2.0, 2.0, 2.0), **same)]])
    plan = flatten_period_mode(d)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 2
