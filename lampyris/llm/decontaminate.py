"""Find benchmark items inside training texts: BM25 over an inverted index of the items, walked by block-max WAND.

Every passage of every text is a query.  Terms are pairs of neighbouring words
(of an item of one word: the word), because single words of a benchmark stand in
nearly every text.  The index holds the BM25 weight of each term in each item,
divided by the item's score against itself, so an item that stands whole in a
passage scores 1.  Statistics are those of all items.

A term's posting list keeps its largest weight, and that of each block of
postings.  The lists of a passage are walked side by side: the pivot is the
first item at which the largest weights of the lists that may hold it reach the
threshold, and items before it are skipped.  If the blocks around the pivot
promise less, they are skipped too.  Every item above the threshold is
retrieved, then compared word by word.  Long items are indexed in parts; a
part's hit says where to compare the whole item.

Texts are read once for an index of up to ``SEGMENT`` postings.  A larger one
is shipped in segments of that size, each of which is held against every text;
where it is cut changes no result.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks, window_hashes, word_hashes

K1, B = 1.2, 0.75
#: Least BM25 score of an item in a passage, as a share of its score against itself.
THRESHOLD = 0.5
#: What upper bounds must reach: they are added up in another order than scores are.
_ENOUGH = THRESHOLD - 1e-9
#: Least share of the item's runs of three words that the passage has, for the question and the answer.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.7, 0.5
#: Half a passage, in words.  Longer items are indexed in parts of this length, of which the last two may overlap.
HALF = 64
#: Postings in a block of a list, and in what a task holds at once.
BLOCK, SEGMENT = 32, 4_000_000


class PostingLists:
    """The postings of some item parts: for each term its parts in order, with weights."""

    def __init__(self, parts: list[tuple], terms: np.ndarray, weights: np.ndarray, counts: np.ndarray):
        """``terms`` and ``weights`` are those of all parts one after another, ``counts`` says how many each part has."""
        self.parts = parts
        order = np.argsort(terms, kind="stable")
        self.part, self.weight = np.repeat(np.arange(len(parts)), counts)[order], weights[order]
        self.terms, begin = np.unique(terms[order], return_index=True)
        self.begin = np.append(begin, len(order))
        #: The largest weight of each list, the first block of each, and the last part and largest weight of each block.
        self.most = np.maximum.reduceat(self.weight, begin)
        blocks = -(-np.diff(self.begin) // BLOCK)
        self.first_block = np.append(0, np.cumsum(blocks))
        starts = np.repeat(begin - self.first_block[:-1] * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
        self.block_last = self.part[np.append(starts[1:], len(order)) - 1]
        self.block_most = np.maximum.reduceat(self.weight, starts)

    def above(self, terms: list[int]):
        """``(part, score)`` of every part that reaches the threshold for a passage with these terms (by position)."""
        lists = [(int(self.part[self.begin[t]]), int(self.begin[t]), t) for t in terms]
        while lists:
            lists.sort()
            bound = 0.0
            for reach, (pivot, _, term) in enumerate(lists, 1):
                bound += self.most[term]
                if bound >= _ENOUGH:
                    break
            else:
                return
            while reach < len(lists) and lists[reach][0] == pivot:
                reach += 1
            near, rest = lists[:reach], lists[reach:]
            blocks = [bisect_left(self.block_last, pivot, self.first_block[t], self.first_block[t + 1]) for _, _, t in near]
            blocks = [b for b, (_, _, t) in zip(blocks, near, strict=True) if b < self.first_block[t + 1]]
            if sum(self.block_most[b] for b in blocks) < _ENOUGH:
                goal = min([int(self.block_last[b]) + 1 for b in blocks] + [r[0] for r in rest[:1]])
            elif near[0][0] == pivot:
                score = fsum(self.weight[at] for _, at, _ in near)
                if score >= THRESHOLD:
                    yield pivot, score
                goal = pivot + 1
            else:
                goal = pivot
            lists = rest
            for part, at, term in near:
                if part < goal:
                    at = bisect_left(self.part, goal, at, self.begin[term + 1])
                if at < self.begin[term + 1]:
                    lists.append((int(self.part[at]), at, term))

    def search(self, words: np.ndarray, counts: np.ndarray):
        """``(text, part, score, first word, last word)`` of every item part above the threshold in a passage.

        The words are those of the passage and, on either side, of twice what the item has there beyond the part.
        """
        if not len(words):
            return
        halves = -(-counts // HALF)
        first_half = np.cumsum(halves) - halves
        starts = np.cumsum(counts) - counts
        text = np.repeat(np.arange(len(counts)), counts)
        half = first_half[text] + (np.arange(len(words)) - starts[text]) // HALF
        together = np.flatnonzero(text[1:] == text[:-1])
        hashes, half = np.concatenate([window_hashes(words, 2)[together], words]), np.concatenate([half[together], half])
        term = np.searchsorted(self.terms, hashes)
        term[term == len(self.terms)] = 0
        known = self.terms[term] == hashes
        half, term = np.divmod(np.unique(half[known] * len(self.terms) + term[known]), len(self.terms))
        n = int(halves.sum())
        owner = np.repeat(np.arange(len(counts)), halves)
        goes_on = np.append(owner[1:] == owner[:-1], False)  # a passage is a half and the next one of the same text
        cuts = np.searchsorted(half, np.arange(n + 1))
        # without this much there is no pivot at all
        bound = np.bincount(half, self.most[term], n)
        bound[:-1] += np.where(goes_on[:-1], bound[1:], 0)
        for h in np.flatnonzero(bound >= _ENOUGH).tolist():
            at = int(owner[h])
            begin = int(starts[at] + (h - first_half[at]) * HALF)
            for part, score in self.above(np.unique(term[cuts[h]:cuts[h + 1 + goes_on[h]]]).tolist()):
                before, after = self.parts[part][3:]
                yield (at, part, score, int(max(begin - 2 * before, starts[at])),
                       int(min(begin + 2 * HALF + 2 * after, starts[at] + counts[at])))


def index_items(ids: list[int], questions: list[str], answers: list[str]):
    """The index of all items as ``PostingLists`` of bounded size, weighted by the statistics of all; none if all are empty."""
    parts, held = [], []
    for item, question, answer in zip(ids, questions, answers, strict=True):
        asked, said = (word_hashes([t])[0] for t in (question, answer))
        both = np.concatenate([asked, said])
        last = max(0, len(both) - HALF)
        for i in [*range(0, last, HALF), last] if len(both) else []:
            # item, its question and answer, and how many words of the item lie before and after the part
            parts.append((item, asked, said, i, last - i))
            held.append(np.unique(window_hashes(both[i:i + HALF], 2) if len(both) > 1 else both, return_counts=True))
    if not parts:
        return
    terms, times = (np.concatenate(x) for x in zip(*held, strict=True))
    counts = np.array([len(t) for t, _ in held])
    part = np.repeat(np.arange(len(parts)), counts)
    length = np.bincount(part, times)
    _, place, holding = np.unique(terms, return_inverse=True, return_counts=True)
    rarity = np.log1p((len(parts) - holding + 0.5) / (holding + 0.5))[place]
    weights = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * length[part] / length.mean()))
    weights /= np.bincount(part, weights)[part]
    ends = np.cumsum(counts)
    first = 0
    while first < len(parts):
        begin = int(ends[first] - counts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + SEGMENT, "right")))
        own = slice(begin, int(ends[last - 1]))
        yield PostingLists(parts[first:last], terms[own], weights[own], counts[first:last])
        first = last


def _runs(words: np.ndarray) -> set:
    values = words.tolist()
    return set(zip(values, values[1:], values[2:], strict=False)) or set(values)


def _overlap(wanted: np.ndarray, passage: set, words: set) -> float:
    runs = _runs(wanted)
    return len(runs & (passage if len(wanted) >= 3 else words)) / len(runs) if runs else 1.0


def benchmark_hits(docs: DataFrame, items: DataFrame, question: str = "text", answer: str | None = None) -> DataFrame:
    """``(doc_id, item_id, score, overlap)`` for every item that stands in a text, best passage each.

    ``docs (doc_id, text)`` are the training texts, ``items`` has ``item_id``
    and the columns named by ``question`` and ``answer``.  Null texts count as
    empty; empty items match nothing; rows without an id are neither searched
    nor found.  Case and punctuation don't matter.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null").select(
        "item_id", F.coalesce(F.col(question), F.lit("")).alias("question"),
        F.coalesce(F.col(answer) if answer else F.lit(""), F.lit("")).alias("answer"))
    rows = sorted(items.collect(), key=lambda r: (r["item_id"], r["question"], r["answer"]))
    hits = "doc_id long, item_id long, score double, overlap double"
    found = [spark.createDataFrame([], hits)]
    for segment in index_items(*([r[c] for r in rows] for c in ("item_id", "question", "answer"))):
        index = spark.sparkContext.broadcast(segment)

        def search(batches, index=index):
            held = index.value
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
                hits = []
                for i, j in chunks(texts):
                    words, counts = word_hashes(texts[i:j])
                    for at, part, score, begin, end in held.search(words, counts):
                        item, asked, said = held.parts[part][:3]
                        runs, single = _runs(words[begin:end]), set(words[begin:end].tolist())
                        overlap = _overlap(asked if len(asked) else said, runs, single)
                        if overlap >= QUESTION_OVERLAP and _overlap(said, runs, single) >= ANSWER_OVERLAP:
                            hits.append((ids[i + at], item, score, overlap))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[k] for h in hits], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "item_id", "score", "overlap"])

        found.append(docs.where("doc_id is not null").select("doc_id", "text")
                     .mapInArrow(search, hits))
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max("overlap").alias("overlap")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    return docs.join(benchmark_hits(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
