"""Nearest-neighbour graphs: exact by block pairs, approximate by trees of random splits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.operators.blocks import (BLOCK_SIZE, block_count, compare_blocks, knn_candidates,
                                       nearest_others, paired_sides, reach_of)
from lampyris.workspace import new_location, write_table

#: Up to this many blocks, the candidates of all of them are ranked.
FEW_BLOCKS = 8
#: Profiles from which the splits of a tree are taken.
SPLIT_SAMPLE = 50_000


def _rank_top(cand: DataFrame, key: str, kk: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy("distance", "neighbor")
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= kk)
            .select(F.col("id").alias(key), "rank", "neighbor", "distance"))


def knn_graph(z: DataFrame, k: int, n: int | None = None, key: str = ENTITY,
              block_size: int | None = None) -> DataFrame:
    """For every row its min(k, n−1) nearest other rows: ``key, rank, neighbor, distance``.

    Ties in distance go to the smaller neighbour key.  Exact: every block pair
    is compared once, but each task keeps only k candidates per row.  With many
    blocks even these would grow with the square of the rows, so a search within
    cells of near rows first tells how far the k-th neighbour of a row can be at
    most, and nothing farther is compared closely or leaves a task.
    """
    n = n if n is not None else z.count()
    kk = min(k, n - 1)
    if kk <= 0:
        return _empty(z, key)
    key_type = z.schema[key].dataType.simpleString()
    rows, blocks = z.select(key, "features"), block_count(n, block_size)
    if blocks > FEW_BLOCKS:
        rows = _with_reach(rows, kk, key, block_size or BLOCK_SIZE)
    left, right = paired_sides(rows, key, blocks)
    cand = compare_blocks(left, right, knn_candidates(key, kk), key, f"id {key_type}, neighbor {key_type}, distance double")
    return _rank_top(cand, key, kk)


def neighbors_among(rows: DataFrame, reference: DataFrame, k: int, key: str = ENTITY,
                    block_size: int | None = None) -> DataFrame:
    """For every one of ``rows`` its k nearest rows of ``reference`` with another key, ranked as in ``knn_graph``."""
    key_type = rows.schema[key].dataType.simpleString()
    down, across = (block_count(side.count(), block_size) for side in (rows, reference))

    def own(count):
        return F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int")

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.select(key, "features", own(down).alias("lo"), every(across).alias("hi"))
    right = reference.select(key, "features", every(down).alias("lo"), own(across).alias("hi"))
    cand = compare_blocks(left, right, nearest_others(key, k), key, f"id {key_type}, neighbor {key_type}, distance double")
    return _rank_top(cand, key, k)


def _profiles(z: DataFrame, key: str, home: str) -> tuple[DataFrame, DataFrame]:
    """The rows with the name of their profile, and each distinct profile with its features and number of copies."""
    rows = z.select(key, F.md5(F.col("features").cast("string")).alias("profile"), "features")
    distinct = rows.groupBy("profile").agg(F.first("features").alias("features"), F.count(F.lit(1)).alias("copies"))
    return rows, write_table(distinct, f"{home}/profiles")


def _with_reach(z: DataFrame, k: int, key: str, cell_size: int, trees: int = 4, seed: int = 7) -> DataFrame:
    """``key, features, reach``: each row with a distance within which k other rows are for certain."""
    home = new_location(z.sparkSession, "neighbour-reach")
    rows, profiles = _profiles(z, key, home)

    def reach(cell: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(cell["features"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"profile": cell["profile"], "reach": reach_of(x, cell["copies"].to_numpy(), k)})

    near = (_cells(profiles, cell_size, trees, seed).join(profiles, "profile").groupBy("cell")
            .applyInPandas(reach, "profile string, reach double").groupBy("profile").agg(F.min("reach").alias("reach")))
    return write_table(rows.join(near, "profile").select(key, "features", "reach"), f"{home}/rows")


def approx_knn_graph(z: DataFrame, k: int, n: int | None = None, key: str = ENTITY,
                     cell_size: int = BLOCK_SIZE, trees: int = 16, seed: int = 7) -> DataFrame:
    """Approximate k-nearest-neighbour graph, ranked as in ``knn_graph``; returned distances are exact.

    Rows with equal features, such as those of dead meters, are one profile.
    Near profiles are searched once, whatever the number of rows that share
    them.  Each profile then lists the k + 1 nearest rows, its own included,
    and every row takes the first k others from the list of its profile.
    """
    n = n if n is not None else z.count()
    kk = min(k, n - 1)
    if kk <= 0:
        return _empty(z, key)
    home = new_location(z.sparkSession, "neighbour-cells")
    rows, profiles = _profiles(z, key, home)
    near = _near_profiles(profiles, kk, cell_size, trees, seed)
    around = near.union(profiles.select("profile", F.col("profile").alias("neighbor"), F.lit(0.0).alias("distance")))

    def first(group: str, *order: str):
        return F.row_number().over(Window.partitionBy(group).orderBy(*order)) <= kk + 1

    members = (rows.select(F.col("profile").alias("neighbor"), F.col(key).alias("member"))
               .withColumn("first", first("neighbor", "member")).where("first").drop("first"))
    nearest = (around.join(members, "neighbor").withColumn("first", first("profile", "distance", "member")).where("first")
               .groupBy("profile").agg(F.sort_array(F.collect_list(F.struct("distance", "member"))).alias("nearest")))
    others = F.slice(F.filter("nearest", lambda x: x["member"] != F.col(key)), 1, kk)
    return (rows.select(key, "profile").join(nearest, "profile").select(key, F.posexplode(others).alias("at", "other"))
            .select(key, (F.col("at") + 1).alias("rank"), F.col("other.member").alias("neighbor"), "other.distance"))


def _near_profiles(profiles: DataFrame, k: int, cell_size: int, trees: int, seed: int) -> DataFrame:
    """``profile, neighbor, distance``: about the k nearest other profiles, searched exactly within the cells of all trees."""
    search = knn_candidates("profile", k)
    cell = F.col("cell").alias("lo")
    cand = (_cells(profiles, cell_size, trees, seed).select("profile", cell, cell.alias("hi")).join(profiles, "profile").groupBy("lo")
            .applyInPandas(lambda rows: search(rows, rows), "id string, neighbor string, distance double"))
    return _rank_top(cand.dropDuplicates(["id", "neighbor"]), "profile", k).drop("rank")


def _cells(profiles: DataFrame, cell_size: int, trees: int, seed: int) -> DataFrame:
    """``profile, cell``: each profile's cell in each of some trees of random splits.

    Each tree halves the profiles again and again at the median of their
    projection on a random direction, until cells hold about ``cell_size``.
    The medians come from ``SPLIT_SAMPLE`` profiles, chosen by hash; all
    profiles are then placed in one pass.  Profiles that fit into one cell need
    no second tree.
    """
    n, d = profiles.count(), len(profiles.first()["features"])
    levels = max(0, int(np.ceil(np.log2(n / cell_size))))
    trees = trees if levels else 1
    directions = np.random.default_rng(seed).normal(size=(trees, levels, d))
    middles = np.zeros((trees, levels, 1 << levels))
    if levels:
        part = F.pmod(F.xxhash64(F.lit(seed), "profile"), F.lit(1_000_000)) < F.lit(1_000_000 * SPLIT_SAMPLE / n)
        sample = np.array([r[0] for r in profiles.where(part).select("features").collect()])
        for t in range(trees):
            cell = np.zeros(len(sample), np.int64)
            for level, along in enumerate(directions[t] @ sample.T):
                for c, values in pd.Series(along).groupby(cell):
                    middles[t, level, c] = values.median()
                cell = cell * 2 + (along > middles[t, level, cell])

    def place(frames):
        for frame in frames:
            x = np.stack(frame["features"].to_numpy()).astype(np.float64)
            for t in range(trees):
                cell = np.zeros(len(x), np.int64)
                for level, along in enumerate(directions[t] @ x.T):
                    cell = cell * 2 + (along > middles[t, level, cell])
                yield pd.DataFrame({"profile": frame["profile"], "cell": t + cell * trees})

    return profiles.mapInPandas(place, "profile string, cell int")


def _empty(z: DataFrame, key: str) -> DataFrame:
    key_type = z.schema[key].dataType.simpleString()
    return z.sparkSession.createDataFrame([], f"{key} {key_type}, rank int, neighbor {key_type}, distance double")
