"""Compress vectors to short codes by a codebook for each part, learnt with metric trees.

Vectors become whole numbers and are cut into equal parts.  The parts at one
position share a codebook; a vector's code names the nearest entry for each of
its parts.  Codebooks are learnt by assigning all parts and moving every entry
to the mean of its own, and all of it is exact in integers.

To assign parts without comparing each with every entry, tasks build trees of
balls over their own vectors, once: from the middle out, starting with about
the square root of ``n`` anchors that take over the points nearest to them,
which are then joined upwards and split further down.  A ball caches the sum
and count of its points.  Entries are tested from the top of a tree down; an
entry that another one beats everywhere in a ball is tested no more inside it,
and a ball left with one entry goes to it as a whole.  Only the entries' sums
leave the tasks.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.workspace import new_location, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors, and components, in one set of trees; points that a ball holds undivided.
TREE_VECTORS, TREE_VALUES, LEAF = 4096, 1 << 20, 128
#: Components are held between these bounds, so that distances are exact in 64 bits.
LARGEST = 2**24


def whole_components(vector: Column) -> Column:
    """The vector's components as whole numbers; null if one is null, NaN or infinite."""
    number = vector.cast("array<double>")
    usable = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    floor = F.transform(number, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * SCALE))).cast("int"))
    return F.when(usable, floor)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def _anchor_groups(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Split points among up to ``most`` anchors; each new anchor is the point furthest from its own."""
    anchors, owner, away = [0], np.zeros(len(points), np.int64), _distances(points, points[0])
    while len(anchors) < most:
        new = int(away.argmax())
        if away[new] == 0:
            break
        gaps = _distances(points[anchors], points[new])
        near = np.flatnonzero(away > gaps[owner] / 2)  # others are nearer to their own anchor for sure
        reach = _distances(points[near], points[new])
        won = reach < away[near]
        owner[near[won]], away[near[won]] = len(anchors), reach[won]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors))))


def _middle_out(points: np.ndarray, members: np.ndarray):
    """A tree over ``members``: an array of points, or a pair of trees."""
    own = points[members]
    if len(members) <= LEAF or (own == own[0]).all():
        return members
    groups = _anchor_groups(own, isqrt(len(members)))
    trees = [_middle_out(points, members[g]) for g in groups]
    centre = np.array([own[g].mean(axis=0) for g in groups])
    radius = np.array([_distances(own[g], c).max() for g, c in zip(groups, centre, strict=True)])
    size = np.array([len(g) for g in groups], float)
    around = _distances(centre[:, None], centre[None]) + radius[:, None] + radius[None]
    np.fill_diagonal(around, np.inf)
    for _ in range(len(groups) - 1):  # join the two that fit the smallest ball
        i, j = sorted(divmod(int(around.argmin()), len(groups)))
        trees[i] = (trees[i], trees[j])
        both = (size[i] * centre[i] + size[j] * centre[j]) / (size[i] + size[j])
        radius[i] = max(_distances(centre[k], both) + radius[k] for k in (i, j))
        centre[i], size[i] = both, size[i] + size[j]
        around[j] = around[:, j] = np.inf
        live = np.isfinite(around[i])
        around[i, live] = around[live, i] = _distances(centre[live], both) + radius[live] + radius[i]
    return trees[0]


def _ball_type(width: int) -> np.dtype:
    return np.dtype([("begin", "i4"), ("end", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("sum", "i8", (width,))])


def ball_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that lays every ball's points side by side, and the balls; the first is the root, -1 is no child."""
    order, balls, waiting = [], [], [(_middle_out(points.astype(float), np.arange(len(points))), -1, "left")]
    placed = 0
    while waiting:  # depth first, left before right
        tree, parent, side = waiting.pop()
        if parent >= 0:
            balls[parent][side] = len(balls)
        ball = {"begin": placed, "left": -1, "right": -1}
        balls.append(ball)
        if isinstance(tree, tuple):
            waiting += [(tree[1], len(balls) - 1, "right"), (tree[0], len(balls) - 1, "left")]
        else:
            order.append(tree)
            placed += len(tree)
            ball["end"] = placed
    for ball in reversed(balls):
        if ball["right"] >= 0:
            ball["end"] = balls[ball["right"]]["end"]
    order = np.concatenate(order)
    laid, out = points[order].astype(np.int64), np.zeros(len(balls), _ball_type(points.shape[1]))
    for i, ball in enumerate(balls):
        inside = laid[ball["begin"]:ball["end"]]
        total = inside.sum(axis=0)
        out[i] = (ball["begin"], ball["end"], ball["left"], ball["right"], _distances(inside, total / len(inside)).max(), total)
    return order.astype(np.int32), out


def nearest_entries(laid: np.ndarray, balls: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For points in tree order: the nearest entry of each (ties to the first), and every entry's sum and count."""
    codes = np.zeros(len(laid), np.int64)
    sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
    squares, gaps = (book.astype(float) ** 2).sum(axis=1), _distances(book[:, None].astype(float), book[None])
    slack = 1e-9 * (1 + squares.max() + (np.abs(laid).max() ** 2.0) * laid.shape[1])  # far above rounding errors
    first = ~np.triu(gaps == 0, 1).any(axis=0)  # the later of two equal entries never wins
    level, open_entries = np.zeros(1, np.int64), first[None]
    while len(level):
        ball = balls[level]
        size = ball["end"] - ball["begin"]
        away = np.where(open_entries, squares - 2 * (ball["sum"] / size[:, None]) @ book.T.astype(float), np.inf)
        best = away.argmin(axis=1)
        lead = away - away[np.arange(len(level)), best][:, None]
        open_entries = open_entries & (lead <= 2 * ball["radius"][:, None] * gaps[best] + slack)
        owned = open_entries.sum(axis=1) == 1
        np.add.at(sums, best[owned], ball["sum"][owned])
        np.add.at(counts, best[owned], size[owned])
        for b, e in zip(ball[owned], best[owned], strict=True):
            codes[b["begin"]:b["end"]] = e
        for i in np.flatnonzero(~owned & (ball["left"] < 0)):
            inside, entries = laid[ball["begin"][i]:ball["end"][i]], np.flatnonzero(open_entries[i])
            mine = entries[((inside[:, None] - book[entries]) ** 2).sum(axis=-1).argmin(axis=1)]
            codes[ball["begin"][i]:ball["end"][i]] = mine
            np.add.at(sums, mine, inside)
            np.add.at(counts, mine, 1)
        inner = ~owned & (ball["left"] >= 0)
        level = np.concatenate([ball["left"][inner], ball["right"][inner]])
        open_entries = np.concatenate([open_entries[inner]] * 2)
    return codes, sums, counts


def _plant(parts: int):
    def plant(batches):
        for batch in batches:
            lists = batch.column("vector")
            width = len(lists[0])
            step = max(1, min(TREE_VECTORS, TREE_VALUES // width))
            for i in range(0, len(batch), step):
                some = lists.slice(i, step)
                values = some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), parts, -1)
                orders, balls = zip(*(ball_tree(values[:, p]) for p in range(parts)), strict=True)
                rows = batch.column("row").slice(i, step)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([values.astype(np.int32).tobytes()]),
                     pa.array([[o.tobytes() for o in orders]], pa.list_(pa.binary())), pa.array([[b.tobytes() for b in balls]], pa.list_(pa.binary()))],
                    names=["rows", "vectors", "orders", "balls"])
    return plant


def _parts(batch: pa.RecordBatch, books: np.ndarray):
    """Per set of trees: its number in the batch, and each part's order, points in that order and balls."""
    count, _, width = books.shape
    for i in range(len(batch)):
        vectors = np.frombuffer(batch.column("vectors")[i].as_buffer(), np.int32).reshape(-1, count, width).astype(np.int64)
        orders, balls = ([v.as_py() for v in batch.column(c)[i]] for c in ("orders", "balls"))
        yield i, [(order := np.frombuffer(o, np.int32), vectors[order, p], np.frombuffer(b, _ball_type(width)))
                  for p, (o, b) in enumerate(zip(orders, balls, strict=True))]


def _entry_sums(books: np.ndarray):
    """One row per codebook cell with a share: entries' sums by component, then their counts."""
    def add(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for _, parts in _parts(batch, books):
                for p, (_, laid, balls) in enumerate(parts):
                    _, more, times = nearest_entries(laid, balls, books[p])
                    sums[p] += more
                    counts[p] += times
        totals = np.concatenate([sums.ravel(), counts.ravel()])
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["cell", "total"])
    return add


def _encode(books: np.ndarray):
    digits = max(2, len(f"{books.shape[1] - 1:x}"))
    names = np.array([f"{e:0{digits}x}" for e in range(books.shape[1])])

    def encode(batches):
        for batch in batches:
            for i, parts in _parts(batch, books):
                codes, errors = [], np.zeros(len(parts[0][0]), np.int64)
                for p, (order, laid, balls) in enumerate(parts):
                    own = nearest_entries(laid, balls, books[p])[0]
                    errors[order] += ((laid - books[p][own]) ** 2).sum(axis=1)
                    codes.append(np.empty_like(own))
                    codes[p][order] = own
                text = ["".join(c) for c in names[np.stack(codes, axis=1)].tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, pa.array(text, pa.string()), pa.array(errors)],
                                                 names=["row", "code", "error"])
    return encode


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    ``code`` has two hex digits (more for over 256 entries) per part, ``error``
    is the squared distance between the vector's whole numbers and the entries.
    Codebooks are ``parts`` × entries × components and start from the vectors
    of the smallest ids; with fewer vectors than ``entries`` they are shorter.
    Rows go if their vector is null, empty, has a null, NaN or infinite
    component, or differs in length from that of the smallest id.  Rows
    without an id are coded but never start a codebook.  Components beyond
    65,536 count as that much.  Equal vectors get equal codes.  Columns named
    ``code`` or ``error`` are replaced; all others stay.  Without any usable
    vector the result is empty.
    """
    home = new_location(vectors.sparkSession, "vector-codes")
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    usable = vectors.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), whole_components(F.col(f"`{vector}`")).alias("vector")).where(F.size("vector") > 0)
    start = usable.where(F.col("row").getField(vec_id).isNotNull()).orderBy(F.col("row").getField(vec_id), "vector").limit(entries)
    first = [r["vector"] for r in start.select("vector").collect()]
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    first = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts)
    books = np.ascontiguousarray(first.transpose(1, 0, 2))
    row_type = T.StructType([vectors.schema[c] for c in others])
    coded = T.StructType([T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not len(first):
        return vectors.sparkSession.createDataFrame([], coded).select("row.*", "code", "error"), books
    planted = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("vectors", T.BinaryType()),
                            T.StructField("orders", T.ArrayType(T.BinaryType())), T.StructField("balls", T.ArrayType(T.BinaryType()))])
    trees = write_table(usable.where(F.size("vector") == width).mapInArrow(_plant(parts), planted), f"{home}/trees")
    for _ in range(rounds):
        totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for r in trees.select("vectors", "orders", "balls").mapInArrow(_entry_sums(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            totals[r["cell"]] = r["total"]
        sums, counts = totals[:books.size].reshape(books.shape), totals[books.size:].reshape(books.shape[:2])[..., None]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return trees.mapInArrow(_encode(books), coded).select("row.*", "code", "error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def add_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows of the same label together (nulls are one label)."""
    totals = coded.groupBy(F.col(label).alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.drop("label_error").join(totals, F.col(label).eqNullSafe(F.col("of_label")), "left").drop("of_label")
