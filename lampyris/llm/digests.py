"""Similarity digests of documents from their most improbable byte windows.

Every window of 16 bytes has an entropy, and entropy values that are rare in
the corpus mark windows that tell texts apart.  The windows that are rarest in
enough of the neighbourhoods around them become features.  Features set five
bits each in a Bloom filter; when it is full, the next one of the chain begins.
The likeness of two digests is the overlap of their filters' bits beyond what
chance gives, from 0 to 1.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks, run_hashes

WINDOW, NEIGHBOURS = 16, 16
#: Neighbourhoods, of the 16 a window is in, that it must be the rarest of.
LEAST_WINS = 4
FILTER_BITS, FILTER_FEATURES = 2048, 128
#: Most ranges of ids that documents are dealt into.
MOST_RANGES = 20_000
_SHIFT = 12
#: c·log2(c), scaled to whole numbers so that sums are exact.
_TERMS = np.array([round(c * np.log2(max(1, c)) * 2**16) for c in range(WINDOW + 1)])
_STEPS = np.diff(_TERMS)
CLASSES = (int(_TERMS[-1]) >> _SHIFT) + 1


def _lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, with marks that are no bytes between them, and where each begins and its size."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = WINDOW + np.cumsum(sizes + WINDOW) - sizes - WINDOW
    out = np.resize(np.arange(256, 256 + WINDOW, dtype=np.uint16), int(sizes.sum()) + WINDOW * (len(texts) + 1))
    for start, text in zip(starts, texts, strict=True):
        out[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return out, starts, sizes


def _entropy_classes(data: np.ndarray) -> np.ndarray:
    """A class for each window by its start; equal windows have equal classes."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    total = np.cumsum(_STEPS[before])
    total[WINDOW:] -= np.cumsum(_STEPS[after])[:-WINDOW]
    return total[WINDOW - 1:] >> _SHIFT


def _inside(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """Whether the window at each place lies within one text."""
    change = np.zeros(n + 1, np.int32)
    held = sizes >= WINDOW
    np.add.at(change, starts[held], 1)
    np.add.at(change, starts[held] + sizes[held] - WINDOW + 1, -1)
    return np.cumsum(change[:n]).astype(bool)


def class_counts(texts: list[bytes]) -> np.ndarray:
    """How many windows of the texts have each entropy class."""
    data, starts, sizes = _lay_out(texts)
    classes = _entropy_classes(data)
    return np.bincount(np.clip(classes[_inside(starts, sizes, len(classes))], 0, CLASSES - 1), minlength=CLASSES)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, as rows of bits packed to uint64; an empty text has none.

    ``ranks`` orders the entropy classes, rarest first.  A text shorter than a
    window is one feature.
    """
    data, starts, sizes = _lay_out(texts)
    classes = _entropy_classes(data)
    place = np.arange(len(classes))
    key = np.where(_inside(starts, sizes, len(classes)), ranks[np.clip(classes, 0, CLASSES - 1)], CLASSES) << 40 | place
    key = np.concatenate([np.full(NEIGHBOURS - 1, 1 << 60), key, np.full(NEIGHBOURS - 1, 1 << 60)])
    step = 1
    while step < NEIGHBOURS:
        key = np.minimum(key[:-step], key[step:])
        step *= 2
    key = key[key < CLASSES << 40]
    wins = np.bincount(key & (1 << 40) - 1, minlength=len(classes))
    chosen = np.flatnonzero(wins >= LEAST_WINS)
    features = run_hashes(data, chosen, chosen + WINDOW)
    cuts = np.searchsorted(chosen, np.append(starts, len(data)))
    out = []
    for i, text in enumerate(texts):
        own = features[cuts[i]:cuts[i + 1]]
        if not len(own) and text:
            own = run_hashes(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
        _, first = np.unique(own, return_index=True)
        own = own[np.sort(first)]
        filters = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), bool)
        row = np.arange(len(own)) // FILTER_FEATURES
        for k in range(5):
            filters[row, (own >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        out.append(np.packbits(filters, axis=1).view(np.uint64))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bit overlap of two chains, 0 at chance level and 1 for equal ones."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    a, b = sorted((a, b), key=len)
    bits_a, bits_b = (np.bitwise_count(x).sum(1).astype(float) for x in (a, b))
    best = np.zeros(len(a))
    for i, row in enumerate(a):
        common = np.bitwise_count(row & b).sum(1)
        chance = bits_a[i] * bits_b / FILTER_BITS
        best[i] = np.max((common - chance) / np.maximum(1.0, np.minimum(bits_a[i], bits_b) - chance))
    return float(np.clip((best * bits_a).sum() / bits_a.sum(), 0, 1))


def as_text(filters: np.ndarray) -> str:
    """A digest as base64; empty for an empty text."""
    return base64.b64encode(filters.tobytes()).decode()


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class over all texts of ``docs``, rarest first."""

    def count(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for i, j in chunks(texts):
                total += class_counts(texts[i:j])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["class", "n"])

    counts = np.zeros(CLASSES, np.int64)
    for r in docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[r["class"]] = r["n"]
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.lexsort((np.arange(CLASSES), counts))] = np.arange(CLASSES)
    return ranks


def with_next(docs: DataFrame, work, schema: str, rows_per_task: int = 5_000) -> DataFrame:
    """Apply ``work(rows, next_texts)`` to the rows of ``docs (doc_id, text)`` in id order.

    Documents are dealt out by ranges of ids.  The first document of each range
    is sent to the range before it too, and the first of all to the last range,
    so every document meets the one that follows it and no range is bound to
    another.  A task reads its range as a stream, so ``MOST_RANGES``, which bounds
    the list of first ids that every task gets, bounds no task's rows.  ``work``
    gets lists of ``(doc_id, text)`` and returns a record batch.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("place")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key)
    ranges = min(MOST_RANGES, max(1, docs.count() // rows_per_task))
    firsts = np.array(sorted(r["first"] for r in docs.select("place").repartitionByRange(ranges, "place")
                             .groupBy(F.spark_partition_id()).agg(F.min("place").alias("first")).collect()), np.int64)

    def homes(places):
        import pandas as pd
        at = np.searchsorted(firsts, places.to_numpy(), "right") - 1
        lead = firsts[at] == places.to_numpy()
        return pd.Series([[a, (a - 1) % len(firsts) - len(firsts)] if x else [a] for a, x in zip(at.tolist(), lead.tolist(), strict=True)])

    def walk(batches):
        waiting = None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("home", "follows", "doc_id", "text")), strict=True))
            rows = [waiting, *rows] if waiting else rows
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[1]]
            waiting = rows[-1]
            for i, j in chunks([a[3] for a, _ in pairs], 1 << 19):
                yield work([a[2:] for a, _ in pairs[i:j]], [b[3] for _, b in pairs[i:j]])

    home = F.explode(F.pandas_udf(homes, "array<int>")("place")).alias("home")
    placed = docs.select("doc_id", "text", "place", home).select(
        "doc_id", "text", "place", F.pmod("home", F.lit(max(1, len(firsts)))).alias("home"), (F.col("home") < 0).alias("follows"))
    return (placed.repartitionById(max(1, len(firsts)), "home").sortWithinPartitions("home", "follows", "place", "text")
            .select("home", "follows", "doc_id", "text").mapInArrow(walk, schema))
