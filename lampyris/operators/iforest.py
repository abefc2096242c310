"""Isolation forest grown and scored on Spark.

Each tree trains on the ψ = min(max_samples, n) rows with the smallest
seeded hash of (tree, key), so the sample is the same for any partitioning.
Sampling ranks row keys per tree without carrying vectors; only the chosen
rows (at most trees × ψ, a fixed bound) are joined back to their vectors.
Trees grow in parallel, one group per tree, from a generator seeded by
(seed, tree).  Scoring broadcasts the node tables - at most 2ψ − 1 nodes per
tree - and walks all trees over Arrow batches of rows with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampyris.operators.shipping import ship_by_value

ship_by_value(__name__)

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left_child int, "
               "right_child int, size long, depth int, psi int")


def average_path(m):
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, features: np.ndarray, max_depth: int):
    """Grow one isolation tree; returns node rows (node, feature, threshold, left, right, size, depth)."""
    nodes = []
    stack = [(np.arange(x.shape[0]), 0, 0)]
    nodes.append(None)
    while stack:
        idx, node, depth = stack.pop()
        leaf = (node, -1, 0.0, -1, -1, len(idx), depth)
        if depth >= max_depth or len(idx) <= 1:
            nodes[node] = leaf
            continue
        sub = x[idx][:, features]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            nodes[node] = leaf
            continue
        j = usable[rng.integers(len(usable))]
        cut = rng.uniform(lo[j], hi[j])
        go_left = sub[:, j] < cut
        if go_left.all() or not go_left.any():
            nodes[node] = leaf
            continue
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes += [None, None]
        nodes[node] = (node, int(features[j]), float(cut), left_id, right_id, len(idx), depth)
        stack.append((idx[~go_left], right_id, depth + 1))
        stack.append((idx[go_left], left_id, depth + 1))
    return nodes


def tree_grower(seed: int, d: int, psi: int):
    """applyInPandas function: one group of sampled rows per (forest, tree) → its node table."""
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        max_features = float(pdf["max_features"].iloc[0])
        n_feat = max(1, int(max_features * d))
        pdf = pdf.sort_values("h", kind="stable")
        x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        rng = np.random.default_rng([seed, tree])
        features = np.sort(rng.choice(d, size=n_feat, replace=False))
        nodes = grow_tree(x, rng, features, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left_child",
                                           "right_child", "size", "depth"])
        out.insert(0, "tree", tree)
        out.insert(0, "max_features", max_features)
        out["psi"] = psi
        return out

    return run


def sample_rows(z: DataFrame, key: str, trees: int, psi: int, seed: int, n: int | None = None) -> DataFrame:
    """(tree, h, key, features) for the ψ rows with the smallest hash per tree.

    Hashes are uniform over the 64-bit range, so the ψ smallest of n lie
    below about ψ/n of it.  Only keys under four times that share pass to the
    per-tree ranking; if some tree keeps fewer than ψ, the ranking runs over
    every key instead, so the sample is always exactly the ψ smallest.
    """
    keys = z.select(key, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    keys = keys.withColumn("h", F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)))
    w = Window.partitionBy("tree").orderBy("h", key)
    candidates = keys
    if n is not None and 4 * psi < n:
        bound = -(2.0 ** 63) + (4.0 * psi / n) * (2.0 ** 64)
        filtered = keys.where(F.col("h") < F.lit(int(bound)))
        short = (filtered.groupBy("tree").count().where(F.col("count") >= psi).count() < trees)
        if not short:
            candidates = filtered
    chosen = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
    # At most trees × ψ rows: a bound that does not grow with the data.
    return F.broadcast(chosen).join(z.select(key, "features"), key)


def fit_forests(z: DataFrame, n: int, d: int, trees: int = 100, max_features=(1.0,),
                max_samples: int = 256, seed: int = 42, key: str = "PODID") -> dict:
    """Grow forests of ``trees`` trees for each feature share, in one grouped pass.

    All forests share each tree's sample and seed; they differ in the
    features a tree may split on.  Returns {max_features: node table}.
    """
    psi = min(max_samples, n)
    sampled = sample_rows(z, key, trees, psi, seed, n)
    shares = F.array(*[F.lit(float(mf)) for mf in max_features])
    sampled = sampled.withColumn("max_features", F.explode(shares))
    nodes = (sampled.groupBy("max_features", "tree")
             .applyInPandas(tree_grower(seed, d, psi), "max_features double, " + NODE_SCHEMA))
    table = nodes.toPandas()
    out = {}
    for mf in max_features:
        part = table[table["max_features"] == float(mf)].drop(columns="max_features")
        out[mf] = part.sort_values(["tree", "node"]).reset_index(drop=True)
    return out


def fit_forest(z: DataFrame, n: int, trees: int = 100, max_features: float = 1.0,
               max_samples: int = 256, seed: int = 42, key: str = "PODID", d: int | None = None) -> pd.DataFrame:
    """Grow one forest; returns its node table (small, gathered to the driver)."""
    d = d or len(z.select("features").first()["features"])
    return fit_forests(z, n, d, trees, (max_features,), max_samples, seed, key)[max_features]


def _pack(nodes: pd.DataFrame):
    trees = sorted(nodes["tree"].unique())
    packed = []
    for t in trees:
        g = nodes[nodes["tree"] == t].sort_values("node")
        packed.append((g["feature"].to_numpy(np.int64), g["threshold"].to_numpy(np.float64),
                       g["left_child"].to_numpy(np.int64), g["right_child"].to_numpy(np.int64),
                       g["size"].to_numpy(np.float64), g["depth"].to_numpy(np.float64)))
    return packed


def path_lengths(x: np.ndarray, packed) -> np.ndarray:
    """Path length h of every row in every tree: rows × trees."""
    out = np.empty((x.shape[0], len(packed)))
    rows = np.arange(x.shape[0])
    for t, (feat, thr, left, right, size, depth) in enumerate(packed):
        node = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            inner = feat[node] >= 0
            if not inner.any():
                break
            f = np.where(inner, feat[node], 0)
            go_left = x[rows, f] < thr[node]
            nxt = np.where(go_left, left[node], right[node])
            node = np.where(inner, nxt, node)
        out[:, t] = depth[node] + average_path(size[node])
    return out


def forest_scorer(forests: dict, key: str):
    """mapInPandas function: one score column per named (nodes, n_trees, psi) forest."""
    packed = {name: (_pack(nodes), n_trees, psi) for name, (nodes, n_trees, psi) in forests.items()}

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            out = pd.DataFrame({key: pdf[key].to_numpy()})
            for name, (trees, n_trees, psi) in packed.items():
                h = path_lengths(x, trees[:n_trees])
                denom = average_path([psi])[0] or 1.0
                out[name] = np.power(2.0, -h.mean(axis=1) / denom)
            yield out

    return run


def score_forests(z: DataFrame, forests: dict, key: str = "PODID") -> DataFrame:
    """``key`` plus one isolation score per forest; ``forests`` maps name → (nodes, n_trees, psi)."""
    key_type = z.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}" + "".join(f", {name} double" for name in forests)
    return z.select(key, "features").mapInPandas(forest_scorer(forests, key), schema)
