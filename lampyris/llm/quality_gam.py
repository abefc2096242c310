"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and boosting visits the features in
turn, fitting a tree of a few leaves to what the model still gets wrong and
adding it to that feature's lookup table.  Afterwards the pairs of features
that explain most of the rest get tables of their own.  A score is a sum of
table entries, one per feature and pair, so it can be read and is fast.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks

#: The model is fitted on this many labelled texts at most, drawn by a hash of the id.
TRAINING_ROWS = 20_000

FEATURES = ("words", "word_length", "distinct_words", "repeated_words", "upper_case", "digits",
            "stops", "exclamations", "symbols", "beyond_ascii", "white_space")
_KINDS = np.zeros(256, np.int64)
for _kind, _chars in enumerate((bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-", b"!?",
                                b" \t\n\r\x0b\x0c", bytes(range(128, 256)))):
    _KINDS[list(_chars)] = _kind + 1


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has all zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, j in chunks(texts):
        parts = [t.encode("utf-8", "replace") for t in texts[i:j]]
        sizes = np.array([len(p) for p in parts])
        kinds = _KINDS[np.frombuffer(b"".join(parts), np.uint8)]
        kinds += 8 * np.repeat(np.arange(j - i), sizes)
        n = np.bincount(kinds, minlength=8 * (j - i)).reshape(-1, 8)
        size = np.maximum(1, sizes)
        for k, text in enumerate(texts[i:j]):
            words = text.split()
            if words:
                following = iter(words)
                next(following)
                out[i + k, :4] = (np.log1p(len(words)), len(text) / len(words), len(set(words)) / len(words),
                                  sum(map(eq, words, following)) / len(words))
        out[i:j, 4] = n[:, 2] / np.maximum(1, n[:, 1] + n[:, 2])
        for column, kind in enumerate((3, 4, 5, 0, 7, 6), start=5):
            out[i:j, column] = n[:, kind] / size
    return out


def _gain(grad, hess):
    return grad**2 / (hess + 1.0)


def _steps(grad: np.ndarray, hess: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf value for each of the ordered bins of a tree grown by its best splits."""
    g, h = np.append(0, np.cumsum(grad)), np.append(0, np.cumsum(hess))
    cuts = [0, len(grad)]
    for _ in range(leaves - 1):
        found = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1:
                at = np.arange(a + 1, b)
                better = (_gain(g[at] - g[a], h[at] - h[a]) + _gain(g[b] - g[at], h[b] - h[at])
                          - _gain(g[b] - g[a], h[b] - h[a]))
                found.append((better.max(), int(at[better.argmax()])))
        if not found or max(found)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(found)[1]])
    out = np.empty(len(grad))
    for a, b in zip(cuts, cuts[1:], strict=False):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def _blocks(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over a grid: one split along the rows, then one along the columns on each side."""
    best, out = -1.0, np.zeros_like(grad)
    for cut in range(1, grad.shape[0]):
        grid, total = np.empty_like(grad), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            g, h = grad[side].sum(0), hess[side].sum(0)
            values = _steps(g, h, 2)
            grid[side] = values
            total += float((values * g).sum())
        if total > best:
            best, out = total, grid
    return out, best


@dataclass
class Model:
    """Bin edges and lookup tables; ``pairs`` has (feature, feature, table over coarse bins)."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], "right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, bins: int = 32, pairs: int = 6) -> Model:
    """Boost the tables of all features in turn, then those of the best pairs.

    Without labelled rows, or with one label only, every text gets that
    label's share (one half without rows), smoothed.
    """
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    edges, coarse = ([np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
                     for n in (bins, 8))
    model = Model(float(np.log(share / (1 - share))), edges, coarse, [np.zeros(len(e) + 1) for e in edges], [])
    if len(np.unique(y)) < 2:
        return model
    total = np.full(len(y), model.base)
    fine = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T, strict=True)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, x.T, strict=True)]

    def sums(cell, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for f, cell in enumerate(fine):
            step = rate * _steps(*sums(cell, len(model.tables[f])), 4)
            model.tables[f] += step
            total += step[cell]
    grids = []
    for a, b in combinations(range(x.shape[1]), 2):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cell = rough[a] * shape[1] + rough[b]
        grad, hess = sums(cell, shape[0] * shape[1])
        grids.append((_blocks(grad.reshape(shape), hess.reshape(shape))[1], a, b, cell, np.zeros(shape)))
    grids = sorted(grids, key=lambda g: -g[0])[:pairs]
    for _ in range(rounds // 4):
        for _, _, _, cell, table in grids:
            grad, hess = sums(cell, table.size)
            step = rate * _blocks(grad.reshape(table.shape), hess.reshape(table.shape))[0]
            table += step
            total += step.ravel()[cell]
    model.pairs = [(a, b, table) for _, a, b, _, table in grids]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Fit on the texts of ``docs`` that ``labels (doc_id, label)`` marks 0 or 1.

    At most ``TRAINING_ROWS`` labelled ids are drawn; only their features come
    to the driver.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(TRAINING_ROWS))

    def features(batches):
        for batch in batches:
            x = text_features([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("y"), pa.array(list(x), pa.list_(pa.float64()))],
                                             names=["doc_id", "y", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("y").cast("int").alias("y"))
            .mapInArrow(features, "doc_id long, y int, x array<double>").toPandas().sort_values(["doc_id", "y"]))
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["y"].to_numpy(float))


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``; null counts as empty."""

    def score(batches):
        for batch in batches:
            x = text_features([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(model.score(text_features([t or "" for t in texts])))

    return docs.where(score("text") >= least)
