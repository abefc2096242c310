"""Areas of flagged PODs and recovered town codes on positions made up here."""

import datetime as dt
import math
import random

from lampyris.config import ENTITY
from lampyris.operators.nearby import pairs_within
from lampyris.plans import places

KM = 1 / 111.195  # degrees of latitude


def plain_km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in v] for v in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_pairs_equal_all_distances(spark):
    rng = random.Random(3)
    points = [(rng.gauss(lat, 0.05), rng.gauss(lon, 0.05)) for lat, lon in ((45, 9), (0.01, 180), (0.01, -180), (89.97, 30), (89.97, -150), (-33, 0)) for _ in range(25)]
    points = [(min(lat, 90.0), lon) for lat, lon in points]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double")
    got = {(r["row"]["id"], r["other"]["id"]) for r in pairs_within(rows, rows, 5.0).collect()}
    assert got == {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if plain_km(a, b) <= 5}


def test_areas_link_flagged_pods_only(spark):
    at = {"A": 0, "B": 4, "C": 8, "D": 20, "E": 11, "x": 2, "y": 15.5}
    positions = spark.createDataFrame([(p, 45 + km * KM, 9.0) for p, km in at.items()], f"{ENTITY} string, latitude double, longitude double")
    flagged = spark.createDataFrame([(p,) for p in "ABCDEF"], f"{ENTITY} string")
    got = {r[ENTITY]: tuple(r)[3:] for r in places.areas(flagged, positions).collect()}
    assert got == {"A": ("A", 4, 2, 1), "B": ("A", 4, 3, 2), "C": ("A", 4, 2, 2), "E": ("A", 4, 2, 1), "D": ("D", 1, 1, 0), "F": ("F", 1, 0, 0)}


def test_towns_come_from_own_readings_or_the_nearest_pod(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("A", "0012", 0), ("A", "12", 0), ("A", "7", 0), ("A", None, 0), ("B", "7", 1.5), ("B", "999", 1.5), (None, "", 0.9), (None, None, 1.0),
            (None, None, 5), ("C", "12x", None), ("E", "12", 9), ("E", "7", 9), ("E", None, 9), ("a", None, 9.2)]
    made = [(i, 0, pod, code, start, None if km is None else 45 + km * KM, None if km is None else 9.0) for i, (pod, code, km) in enumerate(rows)]
    frame = spark.createDataFrame(made, f"doc_id int, line_no int, {ENTITY} string, TownCode string, start_ts timestamp, latitude double, longitude double")
    known = spark.createDataFrame([(12,), (7,), (7,), (None,)], "istat_code long")
    got = {r["doc_id"]: (r["istat_code"], r["source"]) for r in places.find_towns(frame, known).collect()}
    assert got == {3: (12, "own readings"), 5: (7, "own readings"), 6: (7, "nearest POD"), 7: (7, "nearest POD"), 8: (None, "none"), 9: (None, "none"),
                   12: (7, "own readings"), 13: (7, "nearest POD")}
