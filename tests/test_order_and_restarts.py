"""Results that must not depend on row order, on a restart, or on white space around a value."""

import datetime as dt

import numpy as np
import pandas as pd

from lampyris.functions.columns import digit_code, measure_value
from lampyris.operators import blocks, neighbors


def _matrix(spark, x):
    return spark.createDataFrame([(f"p{i:05d}", row) for i, row in enumerate(x.tolist())], "PODID string, features array<double>")


def test_no_row_is_its_own_neighbour_in_any_order():
    x = np.random.default_rng(1).normal(size=(40, 3))
    left = pd.DataFrame({"id": [f"p{i}" for i in range(40)], "features": list(x), "lo": 0, "hi": 0})
    search = blocks.knn_candidates("id", 5)
    found = search(left, left.sample(frac=1, random_state=2).reset_index(drop=True))
    assert (found.id != found.neighbor).all() and len(found) == 200
    same = search(left, left)
    key = ["id", "distance", "neighbor"]
    assert found.sort_values(key).to_numpy().tolist() == same.sort_values(key).to_numpy().tolist()


def test_approximate_neighbours_find_nine_in_ten_over_many_cells(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 12))[rng.integers(0, 60, 3000)] * 4 + rng.normal(size=(3000, 12))
    z = _matrix(spark, x).persist()
    got = neighbors.approx_knn_graph(z, 10, 3000, cell_size=60).toPandas()  # 64 cells
    distance = ((x[:, None] - x[None]) ** 2).sum(-1)
    np.fill_diagonal(distance, np.inf)
    exact = {(f"p{i:05d}", f"p{j:05d}") for i, row in enumerate(np.argsort(distance, 1)[:, :10]) for j in row}
    assert len(exact & set(zip(got.PODID, got.neighbor))) >= 0.9 * len(exact)
    z.unpersist()


def test_equal_profiles_do_not_crowd_a_cell(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.repeat(rng.normal(size=(2, 3)), [300, 4], axis=0), rng.normal(size=(200, 3))])
    x = x[rng.permutation(len(x))]

    def watched(key, k):
        search = blocks.knn_candidates(key, k)

        def run(left, right):
            assert len(left) <= 80
            return search(left, right)

        return run

    monkeypatch.setattr(neighbors, "knn_candidates", watched)
    got = neighbors.approx_knn_graph(_matrix(spark, x), 6, cell_size=50).toPandas()
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(distance, np.inf)
    exact = {(f"p{i:05d}", f"p{j:05d}") for i, row in enumerate(np.argsort(distance, 1, kind="stable")[:, :6]) for j in row}
    assert len(got) == 6 * len(x) and got.groupby("PODID")["rank"].agg(list).map(sorted).map(lambda r: r == [*range(1, 7)]).all()
    assert len(exact & set(zip(got.PODID, got.neighbor))) >= 0.9 * len(exact)
    for row in got.itertuples():
        assert abs(row.distance - distance[int(row.PODID[1:]), int(row.neighbor[1:])]) < 1e-9


def test_rows_of_one_profile_are_neighbours(spark):
    got = neighbors.approx_knn_graph(_matrix(spark, np.ones((5, 2))), 2).collect()
    assert sorted((r["PODID"], r["rank"], r["neighbor"], r["distance"]) for r in got)[:4] == [
        ("p00000", 1, "p00001", 0.0), ("p00000", 2, "p00002", 0.0), ("p00001", 1, "p00000", 0.0), ("p00001", 2, "p00002", 0.0)]


def test_text_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("001272\n",), ("001272",)], "t string")
    assert [tuple(r) for r in df.select(digit_code("t"), measure_value("t")).collect()] == [(None, None), (1272, 1272.0)]
