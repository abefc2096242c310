"""Model operators against known answers and brute-force NumPy versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lampyris.functions.quantiles import exact_percentile, exact_percentiles
from lampyris.operators import blocks, iforest, lof, neighbors, pca, silhouette
from lampyris.operators.scaling import standardize


def vectors(spark, rows, key="PODID"):
    data = [(f"P{i:03d}", [float(x) for x in np.atleast_1d(r)]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"{key} string, features array<double>")


def as_dict(df, col, key="PODID"):
    return {r[key]: r[col] for r in df.collect()}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "PODID string, x double, c double")
    z = as_dict(standardize(df, ["x", "c"]), "features")
    assert z["a"][0] == pytest.approx(-1.224745, abs=1e-6)
    assert z["b"][0] == pytest.approx(0.0, abs=1e-12)
    assert z["c"][0] == pytest.approx(1.224745, abs=1e-6)
    # A constant column becomes 0 rather than NaN.
    assert all(v[1] == 0.0 for v in z.values())


def test_exact_percentile_interpolates(spark):
    df = spark.range(1, 21).select(F.col("id").cast("double").alias("v"))
    assert exact_percentile(df, "v", 0.95) == pytest.approx(19.05)


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 25000])
def test_exact_percentiles_match_numpy_with_ties(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(size=n), 1)  # many ties
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(4)
    qs = [0.0, 0.01, 0.5, 0.95, 0.99, 1.0]
    got = exact_percentiles(df, [("v", q) for q in qs], accuracy=1000)
    for q, g in zip(qs, got):
        assert g == pytest.approx(np.percentile(values, q * 100, method="linear"), abs=1e-12)


def test_pca_error_on_a_line_with_one_outlier(spark):
    pts = [(i, i) for i in range(1, 10)] + [(4, 6)]
    df = spark.createDataFrame([(f"P{i}", float(a), float(b)) for i, (a, b) in enumerate(pts)],
                               "PODID string, a double, b double")
    z = standardize(df, ["a", "b"])
    s = pca.fit_pca(z)
    assert s.k == 1
    assert s.ratios[0] == pytest.approx(0.985222, abs=1e-6)
    assert s.ratios[1] == pytest.approx(0.014778, abs=1e-6)
    err = as_dict(pca.reconstruction_error(z, s), "reconstruction_error")
    assert err["P9"] == pytest.approx(0.133005, abs=1e-6)
    assert err["P0"] == pytest.approx(0.001642, abs=1e-6)
    errs = pca.reconstruction_error(z, s)
    assert exact_percentile(errs, "reconstruction_error", 0.95) == pytest.approx(0.073892, abs=1e-6)


def test_pca_keeping_every_component_flags_nothing(spark):
    z = vectors(spark, [(1, 1), (1, -1), (-1, 1), (-1, -1)])
    s = pca.fit_pca(z)
    assert s.k == 2
    errs = pca.reconstruction_error(z, s)
    assert {r[0] for r in errs.select("reconstruction_error").collect()} == {0.0}


def test_pca_matches_numpy_eigen(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    x = (x - x.mean(0)) / x.std(0)
    z = vectors(spark, x)
    s = pca.fit_pca(z)
    w, v = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    assert np.allclose(s.ratios, w / w.sum(), atol=1e-9)
    rest = x @ v[:, s.k:]
    want = (rest ** 2).sum(1) / x.shape[1]
    got = as_dict(pca.reconstruction_error(z, s), "reconstruction_error")
    assert np.allclose([got[f"P{i:03d}"] for i in range(200)], want, atol=1e-9)


def test_average_path_and_scores():
    assert np.allclose(iforest.average_path([1, 2, 3, 4, 256]),
                       [0, 1, 1.207392, 1.851656, 10.244771], atol=1e-6)
    c4 = iforest.average_path([4])[0]
    assert np.allclose(2.0 ** (-np.array([1, 2, 3]) / c4), [0.687744, 0.472991, 0.325297], atol=1e-6)


def brute_knn(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        order = sorted((d[i, j], j) for j in range(len(x)) if j != i)[:k]
        out.append(order)
    return d, out


@pytest.mark.parametrize("block_size", [2, 3, 2048])
def test_knn_small_line(spark, block_size):
    z = vectors(spark, [0, 1, 3, 7, 20])
    g = neighbors.knn_graph(z, 2, block_size=block_size).collect()
    nb = {}
    for r in g:
        nb.setdefault(r["PODID"], {})[r["rank"]] = (r["neighbor"], r["distance"])
    want = {0: [1, 2], 1: [0, 2], 2: [1, 0], 3: [2, 1], 4: [3, 2]}
    kdist = {0: 3, 1: 2, 2: 3, 3: 6, 4: 17}
    for i, ids in want.items():
        assert [nb[f"P{i:03d}"][r][0] for r in (1, 2)] == [f"P{j:03d}" for j in ids]
        assert nb[f"P{i:03d}"][2][1] == pytest.approx(kdist[i])


def test_lof_small_line(spark):
    z = vectors(spark, [0, 1, 3, 7, 20])
    g = neighbors.knn_graph(z, 2)
    got = as_dict(lof.lof_scores(g, [2], 5), "lof")
    want = [0.916667, 1.2, 0.916667, 1.833333, 4.5]
    for i, w in enumerate(want):
        assert got[f"P{i:03d}"] == pytest.approx(w, abs=1e-6)


def brute_lof(x, k):
    d, nbrs = brute_knn(x, k)
    kd = np.array([nb[-1][0] for nb in nbrs])
    lrd = np.array([1.0 / (np.mean([max(kd[j], dist) for dist, j in nb]) + 1e-10) for nb in nbrs])
    return np.array([np.mean([lrd[j] for _, j in nb]) / lrd[i] for i, nb in enumerate(nbrs)])


@pytest.mark.parametrize("block_size", [7, 64])
def test_knn_and_lof_match_brute_force(spark, block_size):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 3))
    x[5] = x[6]  # identical profiles are neighbours at distance 0
    x[40] += 8.0  # an outlier
    z = vectors(spark, x)
    g = neighbors.knn_graph(z, 10, block_size=block_size)
    _, nbrs = brute_knn(x, 10)
    got = {(r["PODID"], r["rank"]): (r["neighbor"], r["distance"]) for r in g.collect()}
    for i, nb in enumerate(nbrs):
        for rank, (dist, j) in enumerate(nb, start=1):
            assert got[(f"P{i:03d}", rank)][0] == f"P{j:03d}"
            assert got[(f"P{i:03d}", rank)][1] == pytest.approx(dist, abs=1e-12)
    scores = lof.lof_scores(g, [5, 10], 60)
    for k in (5, 10):
        want = brute_lof(x, k)
        got_k = {r["PODID"]: r["lof"] for r in scores.where(F.col("n_neighbors") == k).collect()}
        assert np.allclose([got_k[f"P{i:03d}"] for i in range(60)], want, rtol=1e-9)


def test_knn_candidates_stay_within_reach():
    x = np.arange(40.0).reshape(-1, 1) ** 1.5
    ids = np.array([f"P{i:03d}" for i in range(40)])
    rows = pd.DataFrame({"PODID": ids, "features": list(x), "reach": np.where(np.arange(40) < 20, np.inf, 20.0)})
    even, odd = rows[::2].assign(lo=0, hi=1), rows[1::2].assign(lo=0, hi=1)
    got = blocks.knn_candidates("PODID", 5)(even, odd)
    want = {(i, j) for i in range(40) for j in sorted(range(1 - i % 2, 40, 2), key=lambda j: abs(x[i, 0] - x[j, 0]))[:5]
            if i < 20 or abs(x[i, 0] - x[j, 0]) <= 20}
    assert {(int(a[1:]), int(b[1:])) for a, b in zip(got["id"], got["neighbor"])} == want


def test_search_within_reach_loses_no_pair_to_rounding():
    rng = np.random.default_rng(8)
    # Tight clusters far from each other, some of them copies of one row, and one row far from all.
    x = np.repeat(rng.normal(size=(20, 6)) * 50, 30, axis=0) + rng.normal(size=(600, 6)) * np.repeat([1e-3, 0.0], 300)[:, None]
    x[0] *= 1e6
    keys = np.array([f"P{i:03d}" for i in rng.permutation(600)], object)
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    reach = np.sort(distance, axis=1)[:, 7]
    for side, rows in ((0, slice(0, 600, 2)), (1, slice(1, 600, 2))):
        found = blocks._within_reach(x[::2], x[1::2], keys[::2], keys[1::2], 5, reach[::2], reach[1::2])[side]
        got = {(r.id, r.neighbor): r.distance for r in found.itertuples()}
        others = np.arange(1 - side, 600, 2)
        want = {(keys[i], keys[j]): distance[i, j] for i in range(600)[rows]
                for j in sorted(others, key=lambda j: (distance[i, j], keys[j]))[:5] if distance[i, j] <= reach[i]}
        assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_block_comparison_reuses_its_memory():
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 1500, 4))
    places = {tile.__array_interface__["data"][0] for _, _, tile in blocks.distance_tiles(a, b)}
    assert len(places) == 1  # new memory for each tile takes longer than its distances
    total = blocks._sums(a, b, np.zeros((1500, 1)), np.zeros((1500, 1)))[0][:, 0]
    assert total == pytest.approx(np.sqrt(((a[:, None] - b[None]) ** 2).sum(-1)).sum(1))


def test_approx_knn_recall_and_exact_distances(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4))
    z = vectors(spark, x)
    approx = neighbors.approx_knn_graph(z, 10, cell_size=100).collect()
    _, nbrs = brute_knn(x, 10)
    exact = {(f"P{i:03d}", f"P{j:03d}") for i, nb in enumerate(nbrs) for _, j in nb}
    got = {(r["PODID"], r["neighbor"]) for r in approx}
    assert len(exact & got) / len(exact) >= 0.9
    for r in approx:
        i, j = int(r["PODID"][1:]), int(r["neighbor"][1:])
        assert r["distance"] == pytest.approx(np.linalg.norm(x[i] - x[j]), abs=1e-9)


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = labels == labels[i]
        n_same = same.sum()
        if n_same <= 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (n_same - 1)
        b = d[i, ~same].mean()
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def labelled(spark, x, labels):
    data = [(f"P{i:03d}", [float(v) for v in np.atleast_1d(r)], [int(l) for l in np.atleast_1d(lab)])
            for i, (r, lab) in enumerate(zip(x, labels))]
    return spark.createDataFrame(data, "PODID string, features array<double>, labels array<int>")


def test_silhouette_known_values(spark):
    z = labelled(spark, [0, 1, 4, 5], [0, 0, 1, 1])
    assert silhouette.silhouettes(z, 1)[0] == pytest.approx(0.746032, abs=1e-6)
    z = labelled(spark, [0, 1, 3, 7, 20], [0, 0, 0, 0, 1])
    assert silhouette.silhouettes(z, 1)[0] == pytest.approx(0.609281, abs=1e-6)
    z = labelled(spark, [0, 1, 3], [0, 0, 0])
    assert silhouette.silhouettes(z, 1)[0] is None


@pytest.mark.parametrize("block_size", [9, 1000])
def test_silhouette_many_splits_match_brute_force(spark, block_size):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3))
    labels = (rng.random(size=(50, 3)) < [0.1, 0.5, 0.02]).astype(int)
    labels[0, 2] = 1  # a split with a single flagged row
    z = labelled(spark, x, labels)
    got = silhouette.silhouettes(z, 3, block_size=block_size)
    for j in range(3):
        assert got[j] == pytest.approx(brute_silhouette(x, labels[:, j]), abs=1e-12)


def test_sampled_silhouette_scores_sample_against_all(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 2))
    labels = (x[:, 0] > 1.0).astype(int)
    z = labelled(spark, x, labels[:, None])
    sample = z.where(F.col("PODID") < "P040")
    (est,), rows = silhouette.silhouettes(z, 1, sample=sample, block_size=16)
    assert rows == 40
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(40):
        same = labels == labels[i]
        a = d[i, same].sum() / (same.sum() - 1)
        b = d[i, ~same].mean()
        s.append((b - a) / max(a, b))
    assert est == pytest.approx(np.mean(s), abs=1e-12)


def test_forest_same_for_any_partitioning_and_finds_outlier(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x[17] = [9, 9, 9, 9]
    z = vectors(spark, x)
    a = iforest.fit_forest(z.repartition(1), 300, trees=20, max_features=1.0, max_samples=64, seed=42)
    b = iforest.fit_forest(z.repartition(7), 300, trees=20, max_features=1.0, max_samples=64, seed=42)
    assert a.equals(b)
    scores = as_dict(iforest.score_forests(z, {"s": (a, 20, 64)}), "s")
    top = max(scores, key=scores.get)
    assert top == "P017"
    assert all(0 < v < 1 for v in scores.values())
    assert a.groupby("tree").size().max() <= 2 * 64 - 1


def test_prefiltered_tree_sample_equals_full_ranking(spark):
    rng = np.random.default_rng(9)
    z = vectors(spark, rng.normal(size=(2000, 2)))
    fast = iforest.sample_rows(z, "PODID", 10, 32, 42, n=2000).select("tree", "PODID")
    full = iforest.sample_rows(z, "PODID", 10, 32, 42).select("tree", "PODID")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))
    assert fast.count() == 10 * 32


def test_blocks_grow_so_that_rows_are_copied_to_few():
    assert blocks.block_count(2000) == 1 and blocks.block_count(100_000) == 16
    assert blocks.block_count(800_000) < 50  # blocks of one size would be 391, each a copy of all rows


def test_reach_holds_enough_other_rows():
    x = np.random.default_rng(8).normal(size=(300, 3))
    copies = np.where(np.arange(300) % 50 == 0, 7, 1)
    got = blocks.reach_of(x, copies, 5)
    for row, reach in zip(x, got):
        d = np.repeat(np.sqrt(((x - row) ** 2).sum(axis=1)), copies)
        assert reach == pytest.approx(np.sort(d)[5], abs=1e-12)
    assert np.isinf(blocks.reach_of(x[:3], copies[1:4], 5)).all()


def test_neighbours_of_many_blocks_with_copies_equal_brute_force(spark):
    x = (10 * np.random.default_rng(9).normal(size=(120, 2))).round()
    x[:30] = x[0]
    got = {}
    for r in neighbors.knn_graph(vectors(spark, x), 4, block_size=10).collect():
        got.setdefault(int(r["PODID"][1:]), {})[r["rank"]] = (r["distance"], int(r["neighbor"][1:]))
    d, _ = brute_knn(x, 4)
    for i in range(len(x)):
        want = sorted((round(d[i, j], 9), j) for j in range(len(x)) if j != i)[:4]
        assert [(round(got[i][k][0], 9), got[i][k][1]) for k in range(1, 5)] == want
