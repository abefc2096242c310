"""All-pairs work over hashed blocks of rows.

Rows are hashed into B blocks of about ``block_size`` rows.  Each unordered
block pair (i ≤ j) becomes one cogroup task that sees the two blocks and
computes their distance matrix in NumPy.  A task returns only small
summaries - the k nearest rows or per-label distance sums - so pairs are never
materialised or shuffled.  Each row is copied to B tasks, and work per task is
bounded by ``block_size``², whatever the skew of the data.  Blocks grow with the
rows up to a bound, since every further block is one more copy of all rows.
Within a task distances are computed in tiles that fit the processor's cache.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.operators.shipping import ship_by_value

ship_by_value(__name__)

BLOCK_SIZE = 2048
#: Blocks grow from ``BLOCK_SIZE`` rows to this many before there are more than ``MANY_BLOCKS``.
LARGEST_BLOCK, MANY_BLOCKS = 16384, 16
# Tasks for each core over which pairs of blocks are spread.
PAIRS_SPREAD = 8
# Rows of both sides whose distances are computed at once.
_TILE = (128, 512)
# Pairs whose differences are held at once.
_CHUNK = 1 << 17
# Pairs of near rows found before only the nearest of each row are kept.
_WAITING = 1 << 20
# Share of the rows' squares below which a squared distance is computed from differences.
_NEAR = 1e-5
# Bound on the rounding error of a product, as a share of the rows' squares.
_ROUNDING = 1e-12


def block_count(n: int, block_size: int | None = None) -> int:
    """Blocks for ``n`` rows, of a given size or of one that suits their number."""
    size = block_size or min(max(BLOCK_SIZE, math.ceil(n / MANY_BLOCKS)), LARGEST_BLOCK)
    return max(1, math.ceil(n / size))


def paired_sides(z: DataFrame, key: str, blocks: int, seed: int = 17):
    """Left and right copies of ``z`` keyed by block pair (lo, hi) with lo ≤ hi."""
    blk = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).cast("int")
    zb = z.withColumn("_blk", blk)
    left = zb.select(F.col("_blk").alias("lo"),
                     F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1))).alias("hi"),
                     *[F.col(c).alias(c) for c in z.columns])
    right = zb.select(F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("lo"),
                      F.col("_blk").alias("hi"), *[F.col(c).alias(c) for c in z.columns])
    return left, right


def compare_blocks(left: DataFrame, right: DataFrame, fn, key: str, schema: str) -> DataFrame:
    """``fn`` over the rows of both sides with the same ``lo`` and ``hi``, given as pandas frames.

    Rows travel as Arrow tables, since those with arrays take long to become
    Spark's own pandas frames.  Comparing takes much longer than reading, so
    pairs of blocks are spread over as many tasks, however few bytes they have.
    """
    pairs = left.sparkSession.sparkContext.defaultParallelism * PAIRS_SPREAD

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        found = fn(a.to_pandas(), b.to_pandas())
        ids = a.schema.field(key).type
        return pa.table({c: pa.array(found[c], ids if c in ("id", "neighbor") else pa.float64()) for c in found.columns})

    left, right = (side.repartition(pairs, "lo", "hi").groupBy("lo", "hi") for side in (left, right))
    return left.cogroup(right).applyInArrow(run, schema)


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack(series.to_numpy()).astype(np.float64)


def _factors(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two matrices whose product is the squared distances, and the squares of both sides' rows, which bound its errors."""
    middle = np.median(b, axis=0)
    a, b = a - middle, b - middle
    of_a, of_b = (np.einsum("ij,ij->i", x, x) for x in (a, b))
    left = np.column_stack([-2.0 * a, of_a, np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), of_b])
    return left, np.ascontiguousarray(right.T), of_a, of_b


def _pair_distances(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The distance of each pair of rows ``a[i], b[j]``, computed from their difference."""
    out = np.empty(len(i))
    for s in range(0, len(i), _CHUNK):
        diff = a[i[s:s + _CHUNK]] - b[j[s:s + _CHUNK]]
        out[s:s + _CHUNK] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.nonzero`` of a matrix, but much faster where little is set."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def distance_tiles(a: np.ndarray, b: np.ndarray):
    """``(rows of a, rows of b, their distances)`` by matrix products; those of near rows, where these round too much, from differences.

    Most tiles have no near rows if both sides are ordered by their distance from one point.
    All tiles use the same memory, so each must be read before the next.
    """
    left, right, of_a, of_b = _factors(a, b)
    high, wide = _TILE
    space = np.empty(_TILE)
    for j in range(0, len(b), wide):
        columns = np.ascontiguousarray(right[:, j:j + wide])
        for i in range(0, len(a), high):
            tile = space[:len(left) - i, :columns.shape[1]]
            np.matmul(left[i:i + high], columns, out=tile)
            if tile.min() > _NEAR * (of_a[i:i + high].max() + of_b[j:j + wide].max()):
                np.sqrt(tile, out=tile)
            else:
                near, other = _places(tile <= (_NEAR * of_a[i:i + high])[:, None] + _NEAR * of_b[j:j + wide])
                np.sqrt(np.abs(tile, out=tile), out=tile)
                tile[near, other] = _pair_distances(a, b, i + near, j + other)
            yield slice(i, i + high), slice(j, j + wide), tile


def _first(i, j, dist, place, k: int):
    """The k nearest pairs of each ``i``; equal distances go by the ``place`` of ``j``."""
    order = np.lexsort((place[j], dist, i))
    i, j, dist = i[order], j[order], dist[order]
    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[keep], j[keep], dist[keep]


def _top_k(a, b, square, error, place, k: int):
    """``(i, j, distance)`` of the k nearest b-rows of each a-row.

    The products leave few pairs that may be among the k nearest; these are
    ranked by distances computed from differences, then by the b-row's
    ``place``.  Pairs with an infinite product are left out.
    """
    k = min(k, len(b))
    most = np.minimum(np.partition(square, k - 1, axis=1)[:, k - 1] + 2 * error, np.finfo(np.float64).max)
    i, j = _places(square <= most[:, None])
    return _first(i, j, _pair_distances(a, b, i, j), place, k)


def _order(ids: np.ndarray) -> np.ndarray:
    """The place of each key among all of them."""
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    return place


def _nearest(a, b, ids_a, ids_b, k: int) -> pd.DataFrame:
    """The k nearest b-rows of each a-row, leaving out those of its own key."""
    left, right, of_a, of_b = _factors(a, b)
    column = pd.Series(np.arange(len(b)), ids_b)
    place = _order(ids_b)
    own = column.index.get_indexer_for(ids_a) if column.index.is_unique else None
    found = []
    for s in range(0, len(a), _TILE[0]):
        rows = slice(s, s + _TILE[0])
        square = left[rows] @ right
        if own is None:
            square[ids_a[rows][:, None] == ids_b[None]] = np.inf
        else:
            mine = np.flatnonzero(own[rows] >= 0)
            square[mine, own[rows][mine]] = np.inf
        i, j, dist = _top_k(a[rows], b, square, _ROUNDING * (of_a[rows] + of_b.max()), place, k)
        found.append((s + i, j, dist))
    i, j, dist = (np.concatenate([f[c] for f in found]) for c in range(3))
    return pd.DataFrame({"id": ids_a[i], "neighbor": ids_b[j], "distance": dist})


def _pairs_within(a, b, reach_a, reach_b):
    """``(i, j)``, in parts, of all rows ``a[i], b[j]`` no farther apart than the reach of one of them, and few others.

    Products of single precision find them, lowered by more than they can be
    wrong.  Rows whose distances from one point differ by more than both
    reaches are not multiplied.
    """
    middle = np.median(b, axis=0)
    a, b = a - middle, b - middle
    largest = max(np.abs(a).max(), np.abs(b).max())
    scale = 1.0 / largest if 0 < largest < np.inf else 1.0
    a, b, reach_a, reach_b = a * scale, b * scale, reach_a * scale, reach_b * scale
    of_a, of_b = (np.einsum("ij,ij->i", x, x) for x in (a, b))
    by_a = np.argsort(of_a)
    lowered = 1.0 - 2.0 * (a.shape[1] + 8) * np.finfo(np.float32).eps
    left = np.column_stack([-2.0 * a, lowered * of_a, np.ones(len(a))]).astype(np.float32)[by_a]
    right = np.column_stack([b, np.ones(len(b)), lowered * of_b]).astype(np.float32).T
    most_a, most_b = ((np.square(reach) * (1 + 1e-6) + 1e-30).astype(np.float32) for reach in (reach_a[by_a], reach_b))
    from_a, from_b, reach_a = np.sqrt(of_a[by_a]), np.sqrt(of_b), reach_a[by_a]
    # Every tile uses the same memory: new memory for each takes longer than the products.
    space = np.empty(_TILE, np.float32), np.empty(_TILE, bool), np.empty(_TILE, bool)
    for s in range(0, len(a), _TILE[0]):
        rows = slice(s, s + _TILE[0])
        gap = np.maximum(from_a[rows][0] - from_b, from_b - from_a[rows][-1]) - 1e-6 * from_b
        columns = np.flatnonzero(gap <= np.maximum(reach_b, reach_a[rows].max()) * (1 + 1e-6))
        for t in range(0, len(columns), _TILE[1]):
            some = columns[t:t + _TILE[1]]
            square, near, near_b = (part[:len(a) - s, :len(some)] for part in space)
            np.matmul(left[rows], right[:, some], out=square)
            np.less_equal(square, most_a[rows, None], out=near)
            near |= np.less_equal(square, most_b[some], out=near_b)
            i, j = _places(near)
            yield by_a[s + i], some[j]


def _within_reach(a, b, ids_a, ids_b, k: int, reach_a, reach_b) -> list[pd.DataFrame]:
    """For the rows of each side, the k nearest of the other, leaving out those of the same key and those beyond a row's reach."""
    code = pd.factorize(np.concatenate([ids_a, ids_b]), sort=True)[0]
    codes, ids, reach = (code[:len(a)], code[len(a):]), (ids_a, ids_b), (reach_a, reach_b)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    found, waiting, rows = [none, none], [none], 0

    def settle():
        i, j, dist = (np.concatenate(part) for part in zip(*waiting))
        for side, (own, other) in enumerate(((i, j), (j, i))):
            near = dist <= reach[side][own] * (1 + _ROUNDING)
            pairs = (np.concatenate(part) for part in zip(found[side], (own[near], other[near], dist[near])))
            found[side] = _first(*pairs, codes[1 - side], k)

    for i, j in _pairs_within(a, b, reach_a, reach_b):
        others = codes[0][i] != codes[1][j]
        i, j = i[others], j[others]
        waiting.append((i, j, _pair_distances(a, b, i, j)))
        rows += len(i)
        if rows > _WAITING:
            settle()
            waiting, rows = [none], 0
    settle()
    return [pd.DataFrame({"id": ids[side][i], "neighbor": ids[1 - side][j], "distance": dist})
            for side, (i, j, dist) in enumerate(found)]


def reach_of(x: np.ndarray, copies: np.ndarray, k: int) -> np.ndarray:
    """For each distinct row of ``x``, a distance within which k other rows are, counting copies; infinite if there are fewer."""
    left, right, _, _ = _factors(x, x)
    near = min(k + 1, len(x))
    out = np.empty(len(x))
    for s in range(0, len(x), _TILE[0]):
        square = left[s:s + _TILE[0]] @ right
        rows = len(square)
        square[np.arange(rows), s + np.arange(rows)] = -np.inf
        j = np.argpartition(square, near - 1, axis=1)[:, :near]
        dist = _pair_distances(x, x, np.repeat(np.arange(s, s + rows), near), j.ravel()).reshape(rows, near)
        order = np.argsort(dist, axis=1)
        enough = np.cumsum(np.take_along_axis(copies[j], order, 1), axis=1) > k
        at = np.take_along_axis(dist, order, 1)[np.arange(rows), np.argmax(enough, axis=1)]
        out[s:s + rows] = np.where(enough[:, -1], at, np.inf)
    return out


def _no_candidates() -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series([], dtype=object), "neighbor": pd.Series([], dtype=object),
                         "distance": pd.Series([], dtype=np.float64)})


def _no_sums(cols) -> pd.DataFrame:
    frame = {"id": pd.Series([], dtype=object), "total": pd.Series([], dtype=np.float64)}
    frame.update({c: pd.Series([], dtype=np.float64) for c in cols})
    return pd.DataFrame(frame)


def knn_candidates(key: str, k: int):
    """Cogroup function: the k nearest rows of each row within one block pair.

    With a column ``reach``, only neighbours within that distance of a row are
    returned for it.
    """

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _no_candidates()
        a, b = _matrix(left["features"]), _matrix(right["features"])
        ia = left[key].to_numpy().astype(object)
        ib = right[key].to_numpy().astype(object)
        same = int(left["lo"].iloc[0]) == int(left["hi"].iloc[0])
        if "reach" in left:
            found = _within_reach(a, b, ia, ib, k, *(side["reach"].to_numpy(np.float64) for side in (left, right)))
            return found[0] if same else pd.concat(found, ignore_index=True)
        found = _nearest(a, b, ia, ib, k)
        return found if same else pd.concat([found, _nearest(b, a, ib, ia, k)], ignore_index=True)

    return run


def nearest_others(key: str, k: int):
    """Cogroup function: the k nearest right rows of each left row, leaving out those of the same key."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _no_candidates()
        ours, theirs = (side[key].to_numpy().astype(object) for side in (left, right))
        return _nearest(_matrix(left["features"]), _matrix(right["features"]), ours, theirs, k)

    return run


def _sums(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance sums of the rows of both sides to all rows of the other, then to those with each label.

    Few rows have any label; these come first, so that most tiles are only summed.
    """
    middle = np.median(b, axis=0)
    by_a, by_b = (np.lexsort((np.square(x - middle).sum(axis=1), ~labels.any(axis=1))) for x, labels in ((a, of_a), (b, of_b)))
    a, b, of_a, of_b = a[by_a], b[by_b], of_a[by_a], of_b[by_b]
    any_a, any_b = (np.count_nonzero(labels.any(axis=1)) for labels in (of_a, of_b))
    one_a, one_b = np.ones(len(a)), np.ones(len(b))
    to_b, to_a = np.zeros((len(a), 1 + of_b.shape[1])), np.zeros((len(b), 1 + of_a.shape[1]))
    for i, j, dist in distance_tiles(a, b):
        to_b[i, 0] += dist @ one_b[j]
        to_a[j, 0] += one_a[i] @ dist
        if j.start < any_b:
            to_b[i, 1:] += dist @ of_b[j]
        if i.start < any_a:
            to_a[j, 1:] += dist.T @ of_a[i]
    return to_b[np.argsort(by_a)], to_a[np.argsort(by_b)]


def label_sums(key: str, n_labels: int):
    """Cogroup function: per row, distance sums to all rows and to rows labelled 1.

    Labels arrive as an int array column ``labels`` (one entry per candidate).
    """
    cols = [f"s{j}" for j in range(n_labels)]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _no_sums(cols)
        a, b = _matrix(left["features"]), _matrix(right["features"])
        la = _matrix(left["labels"]) if n_labels else np.zeros((len(left), 0))
        lb = _matrix(right["labels"]) if n_labels else np.zeros((len(right), 0))
        same = int(left["lo"].iloc[0]) == int(left["hi"].iloc[0])
        to_right, to_left = _sums(a, b, la, lb)
        ids, sums = left[key].to_numpy(), to_right
        if not same:
            ids, sums = np.concatenate([ids, right[key].to_numpy()]), np.vstack([to_right, to_left])
        return pd.DataFrame({"id": ids, "total": sums[:, 0]} | {c: sums[:, 1 + j] for j, c in enumerate(cols)})

    return run


def label_sums_one_sided(key: str, n_labels: int):
    """Cogroup function: distance sums of the left rows only (sampled scoring)."""
    cols = [f"s{j}" for j in range(n_labels)]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _no_sums(cols)
        labels = [_matrix(side["labels"]) for side in (left, right)]
        sums, _ = _sums(_matrix(left["features"]), _matrix(right["features"]), *labels)
        return pd.DataFrame({"id": left[key].to_numpy(), "total": sums[:, 0]} | {c: sums[:, 1 + j] for j, c in enumerate(cols)})

    return run
