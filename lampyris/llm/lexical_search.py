"""Rank documents for many queries at once, by inner products of long-first impact vectors.

A document is a vector with one impact per term that any query uses: how much
the term's occurrences count, given the document's length.  A query is a vector
of term weights, and the score is their inner product in whole numbers.

Documents are dealt to tasks by the length (norm) of their vectors and put into
buckets, longest first.  A query keeps the score that its best ``k`` documents
reach so far.  By the Cauchy-Schwarz inequality no document of a bucket can
score more than the query's norm times the longest norm in the bucket, so most
buckets of short vectors are never opened.  In an open bucket the query's
largest coordinates are summed first, and the rest is bounded by the norms of
what remains of both vectors.  Only documents that can still get in are scored
exactly, in 64-bit integers.

The bar that a document has to clear is first raised by a search among one in
``PROBE`` documents, so that tasks start with a high bar and return few rows.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampyris.workspace import new_location, write_table

TOP = 20
#: Text of the queries searched for in one pass over the documents' vectors, in bytes.
BLOCK_BYTES = 16 << 20
#: Vectors in a bucket; share of the documents searched first; terms of a query summed before the bound is tested.
BUCKET, PROBE, LEADING = 2048, 16, 6
#: Terms in a bucket at most, but for a single longer vector.
BUCKET_TERMS = 1 << 21
#: Share of the length normalisation, in hundredths, that is the same for all documents and that follows their length.
FLAT, SLOPE = 75, 25

#: ASCII letters (as lower case), digits and all bytes of other characters make terms; the rest separates them.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _texts(column) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _count_terms(numbers: dict[bytes, int]):
    """Per document: its length in terms, and number and occurrences of those that queries use."""
    def count(batches):
        for batch in batches:
            lengths, own, times = [], [], []
            for text in _texts(batch.column("text")):
                found = terms(text)
                counts = Counter(map(numbers.get, found))
                counts.pop(None, None)
                lengths.append(len(found))
                own.append(np.fromiter(counts.keys(), np.int32, len(counts)).tobytes())
                times.append(np.fromiter(counts.values(), np.int32, len(counts)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(own, pa.binary()), pa.array(times, pa.binary())],
                                             names=["doc_id", "length", "terms", "times"])
    return count


def _document_counts(size: int):
    def count(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            for own in batch.column("terms"):
                held[np.frombuffer(own.as_buffer(), np.int32)] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(held[used])], names=["term", "docs"])
    return count


def _impacts(length: np.ndarray, times: np.ndarray, documents: int, total: int) -> np.ndarray:
    norm = FLAT + SLOPE * length * documents // total
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def _norms(documents: int, total: int):
    def measure(batches):
        for batch in batches:
            times = [np.frombuffer(t.as_buffer(), np.int32).astype(np.int64) for t in batch.column("times")]
            found = [_impacts(n, t, documents, total) for n, t in zip(batch.column("length").to_pylist(), times, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("terms"), pa.array([v.astype(np.int32).tobytes() for v in found], pa.binary()),
                 pa.array([float(np.sqrt((v.astype(float) ** 2).sum())) for v in found], pa.float64())],
                names=["doc_id", "terms", "impacts", "norm"])
    return measure


class _Bucket:
    """The vectors of a bucket by term: which documents hold it and with what impact."""

    def __init__(self, docs: list[int], own: list[np.ndarray], impacts: list[np.ndarray], norms: list[float]):
        self.docs, self.norms = np.array(docs, np.int64), np.array(norms)
        row = np.repeat(np.arange(len(docs)), [len(o) for o in own])
        term, impact = np.concatenate(own), np.concatenate(impacts).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.row, self.impact, term = row[order], impact[order], term[order]
        self.terms, begin = np.unique(term, return_index=True)
        self.cuts = np.append(begin, len(term))

    def search(self, query: tuple[np.ndarray, np.ndarray], bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that reach ``bar`` and their scores; the query's terms come by falling weight."""
        term, weight = query
        rest = np.sqrt(np.append(np.cumsum(weight[::-1].astype(float) ** 2)[::-1], 0))
        at = np.searchsorted(self.terms, term)
        held = [(int(a), int(w), i) for i, (a, w) in enumerate(zip(at, weight, strict=True)) if a < len(self.terms) and self.terms[a] == term[i]]
        score, seen = np.zeros(len(self.docs), np.int64), np.zeros(len(self.docs))
        for a, w, _ in held[:LEADING]:
            rows, impact = self.row[self.cuts[a]:self.cuts[a + 1]], self.impact[self.cuts[a]:self.cuts[a + 1]]
            score[rows] += w * impact
            seen[rows] += impact.astype(float) ** 2
        left = rest[held[LEADING][2]] if len(held) > LEADING else 0.0
        most = score + left * np.sqrt(np.maximum(self.norms**2 * (1 + 1e-9) - seen, 0)) * (1 + 1e-9)
        alive = most >= bar
        if left and alive.any():
            for a, w, _ in held[LEADING:]:
                rows = self.row[self.cuts[a]:self.cuts[a + 1]]
                score[rows] += w * self.impact[self.cuts[a]:self.cuts[a + 1]] * alive[rows]
        good = np.flatnonzero(alive & (score >= bar))
        return self.docs[good], score[good]


def _search(queries: list[tuple[np.ndarray, np.ndarray]], bars: np.ndarray, top: int):
    """The task's ``top`` documents of every query among vectors that come longest first."""
    lengths = np.array([np.sqrt((w.astype(float) ** 2).sum()) for _, w in queries])

    def search(batches):
        best, bar = [[] for _ in queries], np.maximum(bars, 1)

        def close(rows):
            bucket = _Bucket(*zip(*rows, strict=True))
            for q in np.flatnonzero(lengths * bucket.norms.max() * (1 + 1e-9) >= bar):
                for doc, score in zip(*(x.tolist() for x in bucket.search(queries[q], int(bar[q]))), strict=True):
                    if len(best[q]) < top:
                        heapq.heappush(best[q], (score, -doc))
                    else:
                        heapq.heappushpop(best[q], (score, -doc))
                if len(best[q]) == top:
                    bar[q] = max(bar[q], best[q][0][0])

        rows, size = [], 0
        for batch in batches:
            for doc, own, impact, norm in zip(*(batch.column(c) for c in ("doc_id", "terms", "impacts", "norm")), strict=True):
                rows.append((doc.as_py(), np.frombuffer(own.as_buffer(), np.int32), np.frombuffer(impact.as_buffer(), np.int32), norm.as_py()))
                size += len(rows[-1][1])
                if len(rows) == BUCKET or size >= BUCKET_TERMS:
                    close(rows)
                    rows, size = [], 0
        if rows:
            close(rows)
        found = [(q, -doc, score) for q, own in enumerate(best) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["query", "doc_id", "score"])
    return search


def _query_blocks(items: DataFrame):
    """Queries as ``(item_id, counts of terms)``, in blocks of bounded text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], Counter(t for text in row["texts"] for t in terms(text.encode("utf-8", "replace")))))
        size += sum(map(len, row["texts"]))
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs (doc_id, text)`` for every item.

    ``items (item_id, text)`` are the queries.  Terms are runs of letters,
    digits and non-ASCII characters; only A-Z are lower-cased.  A term weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for the ``N`` documents that have
    any term.  Equal scores are ranked by ascending ``doc_id``; documents that
    score 0 are left out.  Null and empty texts have no terms: as documents
    they are in no result, as items they have no rows.  Items without an id
    are left out, several texts of one id are searched as one, repeated ones
    once.  Documents without an id count in the statistics but aren't ranked;
    rows that repeat an id are ranked one by one.
    """
    spark = docs.sparkSession
    home = new_location(spark, "lexical-search")
    asked = (items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")))
    found = None
    kind = items.schema["item_id"].dataType.simpleString()
    for number, block in enumerate(_query_blocks(write_table(asked, f"{home}/items"))):
        part = _search_block(docs.select(F.col("doc_id").cast("long"), "text"), block, kind, top, f"{home}/{number}")
        found = part if found is None else found.unionAll(part)
    return found if found is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _search_block(docs: DataFrame, block: list, kind: str, top: int, home: str) -> DataFrame:
    spark = docs.sparkSession
    words = sorted({t for _, counts in block for t in counts})
    numbers = {t: i for i, t in enumerate(words)}
    counted = write_table(docs.mapInArrow(_count_terms(numbers), "doc_id long, length long, terms binary, times binary"), f"{home}/counts")
    documents, total = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(words), np.int64)
    for r in counted.select("terms").mapInArrow(_document_counts(len(words)), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        held[r["term"]] = r["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    queries = []
    for _, counts in block:
        term = np.array([numbers[t] for t in counts], np.int64)
        weight = weights[term] * np.array(list(counts.values()), np.int64)
        order = np.argsort(-weight, kind="stable")
        queries.append((term[order], weight[order]))

    hits = "query long, doc_id long, score long"
    vectors = write_table(counted.where("doc_id is not null and length(terms) > 0")
                          .mapInArrow(_norms(documents, max(1, total)), "doc_id long, terms binary, impacts binary, norm double")
                          .repartitionByRange(F.desc("norm"), "doc_id").sortWithinPartitions(F.desc("norm")), f"{home}/vectors")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def ranked(rows: DataFrame, bars: np.ndarray) -> DataFrame:
        return rows.mapInArrow(_search(queries, bars, top), hits).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)

    bars = np.zeros(len(queries), np.int64)
    probe = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(PROBE)) == 0)
    for r in ranked(probe, bars).where(F.col("rank") == top).select("query", "score").collect():
        bars[r["query"]] = r["score"]
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], f"query long, item_id {kind}")
    return write_table(ranked(vectors, bars).join(names, "query").select("item_id", "rank", "doc_id", "score"), f"{home}/found")
