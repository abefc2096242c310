"""Remove passages of 50 or more words that earlier documents hold too, behind a count-min filter.

Grouping every 50-word window of a corpus would shuffle it several times over,
and most windows occur once.  So sketches first estimate how many documents
hold a window.  A window is counted under its anchor: of its 8-word runs the
one with the smallest hash, which neighbouring windows mostly share.  Whoever
holds a window holds its anchor too, and counters that anchors share only add
up, so an estimate is never too low and no repeated window is lost.

Tasks sketch their own documents; the sketches are added up section by section,
each section being the counters of a range of anchors and of bounded size.
Documents ask the sections about their anchors and then send the windows whose
anchor may be repeated, and only these are grouped exactly, by 128-bit hashes.

What a task can tell by itself it doesn't ask: an anchor that two of its
documents hold is repeated, and of a window that several of them hold only the
first document's is sent.  A passage that a third of all documents share
therefore reaches any group once per task at most.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks, mix, run_hashes, window_hashes
from lampyris.workspace import new_location, write_table

WINDOW, ANCHOR = 50, 8
#: Anchors in a section of the sketch on average, and counters for each of them.
SECTION_ANCHORS, COUNTERS = 1 << 19, 8
#: Anchors, and windows, that a task compares with each other before it sends them.
TASK_ANCHORS, TASK_WINDOWS = 1 << 20, 1 << 21

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SKETCH, _QUESTION, _KNOWN = range(3)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, unchanged) and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    stops = np.cumsum([len(t) + 1 for t in texts])
    return run_hashes(data, edges[0::2], edges[1::2]), np.diff(np.searchsorted(edges[0::2], stops, "right"), prepend=0)


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window, by the window's start."""
    runs, span = window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1
    n = len(runs) - span + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rows = np.full((-(-len(runs) // span), span), np.iinfo(np.uint64).max)
    rows.ravel()[:len(runs)] = runs
    down = np.minimum.accumulate(rows, axis=1).ravel()
    up = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(up[:n], down[span - 1:span - 1 + n])


def _windows(texts: list[bytes]):
    """Words, text of each window that lies in one text, its start and its anchor."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.flatnonzero(text[:max(0, len(words) - WINDOW + 1)] == text[WINDOW - 1:])
    return words, text[start], start, _anchors(words)[start]


def _rows(batch, *columns):
    """Ids, texts as bytes and further columns of the batch's rows, some texts at a time."""
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()] if "text" in batch.schema.names else [
        zlib.decompress(t) for t in batch.column("packed").to_pylist()]
    ids = batch.column("doc_id").to_numpy()
    more = [batch.column(c).to_pylist() for c in columns]
    for i, j in chunks(texts):
        yield ids[i:j], texts[i:j], *[m[i:j] for m in more]


def _packed(text):
    """A text column compressed: both joins shuffle every text."""
    def pack(texts):
        import pandas as pd
        return pd.Series([None if t is None else zlib.compress(t, 1) for t in texts], dtype=object)
    return F.pandas_udf(pack, "binary")(text.cast("binary"))


def _find_anchors(batches):
    for batch in batches:
        for ids, texts in _rows(batch):
            _, text, _, anchor = _windows(texts)
            order = np.lexsort((anchor, text))
            text, anchor = text[order], anchor[order]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[:len(text)]
            text, anchor = text[new], anchor[new]
            held, begin = np.unique(text, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[held]), pa.array([a.tobytes() for a in np.split(anchor, begin[1:])][:len(held)], pa.binary())], names=["doc_id", "anchors"])


def _counters(anchor: np.ndarray) -> np.ndarray:
    """The two counters of each anchor within its section, one in either half."""
    half = SECTION_ANCHORS * COUNTERS // 2
    spread = mix(anchor)
    return np.stack([spread % np.uint64(half), np.uint64(half) + (spread >> np.uint64(32)) % np.uint64(half)]).astype(np.uint32)


def _sketch_and_ask(sections: int):
    """Per section: counters to raise, by 2 at most, and the anchors to ask about; anchors known to be repeated pass by."""
    def ask(batches):
        docs, anchors, held = [], [], 0

        def send():
            doc, anchor = np.concatenate(docs), np.concatenate(anchors)
            order = np.lexsort((doc, anchor))
            doc, anchor = doc[order], anchor[order]
            again = np.append(False, anchor[1:] == anchor[:-1])
            known = again | np.append(again[1:], False)
            section = (anchor % np.uint64(sections)).astype(np.int64)
            third = again & np.append(False, again[:-1])
            for kind, chosen in ((_SKETCH, ~third), (_QUESTION, ~known), (_KNOWN, known)):
                at = np.flatnonzero(chosen)
                at = at[np.argsort(section[at], kind="stable")]
                for own in np.split(at, np.flatnonzero(np.diff(section[at])) + 1):
                    if len(own):
                        values = _counters(anchor[own]) if kind == _SKETCH else anchor[own]
                        yield int(section[own[0]]), kind, b"" if kind == _SKETCH else doc[own].tobytes(), values.tobytes()

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                              names=["section", "kind", "docs", "anchors"])

        for batch in batches:
            for doc, own in zip(batch.column("doc_id").to_pylist(), batch.column("anchors"), strict=True):
                anchors.append(np.frombuffer(own.as_buffer(), np.uint64))
                docs.append(np.full(len(anchors[-1]), doc, np.int64))
                held += len(anchors[-1])
                if held >= TASK_ANCHORS:
                    yield batch_of(list(send()))
                    docs, anchors, held = [], [], 0
        if held:
            yield batch_of(list(send()))
    return ask


def _estimate(batches):
    """Rows come by section, its sketches first: add them up, then pass on the anchors that may be repeated."""
    section, counts = None, None
    for batch in batches:
        for own, kind, docs, values in zip(*(batch.column(c) for c in ("section", "kind", "docs", "anchors")), strict=True):
            if own.as_py() != section:
                section, counts = own.as_py(), np.zeros(SECTION_ANCHORS * COUNTERS, np.uint8)
            if kind.as_py() == _SKETCH:
                cell, times = np.unique(np.frombuffer(values.as_buffer(), np.uint32), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, 2)
                continue
            doc, anchor = np.frombuffer(docs.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.uint64)
            if kind.as_py() == _QUESTION:
                repeated = counts[_counters(anchor)].min(axis=0) > 1
                doc, anchor = doc[repeated], anchor[repeated]
            order = np.argsort(doc, kind="stable")
            ids, begin = np.unique(doc[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([a.tobytes() for a in np.split(anchor[order], begin[1:])][:len(ids)], pa.binary())],
                                             names=["doc_id", "anchors"])


def _both_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return window_hashes(words, WINDOW), window_hashes(mix(words ^ np.uint64(0x5DEECE66D)), WINDOW)


def _send_windows(batches):
    """Windows whose anchor may be repeated: of equal ones the first document's as a row, the others' packed in ``known``."""
    held, size = [], 0

    def settle():
        one, two, doc = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((doc, two, one))
        one, two, doc = one[order], two[order], doc[order]
        new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))[:len(one)]
        later = doc > doc[new][np.cumsum(new) - 1]
        yield pa.RecordBatch.from_arrays([pa.array(one[new].view(np.int64)), pa.array(two[new].view(np.int64)), pa.array(doc[new]), pa.nulls(int(new.sum()), pa.binary())],
                                         names=["one", "two", "doc_id", "known"])
        doc, one = doc[later], one[later]
        order = np.argsort(doc, kind="stable")
        ids, begin = np.unique(doc[order], return_index=True)
        packed = [a.tobytes() for a in np.split(one[order], begin[1:])][:len(ids)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(ids), pa.array(packed, pa.binary())],
                                         names=["one", "two", "doc_id", "known"])

    for batch in batches:
        for ids, texts, asked in _rows(batch, "asked"):
            words, text, start, anchor = _windows(texts)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            wanted = [np.isin(anchor[a:b], np.frombuffer(b"".join(own), np.uint64)) for a, b, own in zip(cuts, cuts[1:], asked, strict=False)]
            wanted = np.concatenate(wanted)
            at = start[wanted]
            one, two = _both_hashes(words)
            held.append((one[at], two[at], ids[text[wanted]].astype(np.int64)))
            size += len(at)
            if size >= TASK_WINDOWS:
                yield from settle()
                held, size = [], 0
    if held:
        yield from settle()


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, found)``: hashes of a document's windows that a smaller id holds too, packed and as a list.

    Documents without such windows may be missing.
    """
    home = new_location(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    anchors = write_table(docs.mapInArrow(_find_anchors, "doc_id long, anchors binary"), f"{home}/anchors")
    total = anchors.agg(F.sum(F.length("anchors"))).first()[0] or 0
    repeated = (anchors.mapInArrow(_sketch_and_ask(max(1, -(-total // 8 // SECTION_ANCHORS))), "section int, kind int, docs binary, anchors binary")
                .repartition("section").sortWithinPartitions("section", "kind")
                .mapInArrow(_estimate, "doc_id long, anchors binary").groupBy("doc_id").agg(F.collect_list("anchors").alias("asked")))
    windows = docs.select("doc_id", _packed(F.col("text")).alias("packed")).join(repeated, "doc_id").mapInArrow(_send_windows, "one long, two long, doc_id long, known binary")
    first = F.min(F.when(F.col("known").isNull(), F.col("doc_id"))).over(Window.partitionBy("one", "two"))
    return (windows.withColumn("first_id", first).where("known is not null or doc_id > first_id")
            .groupBy("doc_id").agg(F.collect_list("known").alias("known"),
                                   F.collect_list(F.when(F.col("known").isNull(), F.col("one"))).alias("found")))


def _keep_other_words(texts, known, found):
    import pandas as pd
    out = []
    for text, packed, listed in zip(texts, known, found, strict=True):
        words = zlib.decompress(text).split()
        gone = np.zeros(len(words) + 1, np.int64)
        if packed is not None and len(words) >= WINDOW:
            repeated = np.concatenate([np.frombuffer(b"".join(packed), np.uint64), np.asarray(listed, np.int64).view(np.uint64)])
            starts = np.flatnonzero(np.isin(window_hashes(word_hashes([b" ".join(words)])[0], WINDOW), repeated))
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + WINDOW, -1)
        gone = np.cumsum(gone)[:-1] > 0
        kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
        out.append((kept.decode("utf-8", "surrogatepass"), len(words), int(gone.sum())))
    return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that lie in a 50-word window which a document of smaller id holds too.

    Windows are judged on the input, not on what is left of it.  ``text``
    becomes the kept words joined by one space, ``n_words`` and ``n_removed``
    are added (or replaced); other columns stay.  A null or empty text has no
    words.  Rows without an id lose nothing and take nothing from others; rows
    that repeat an id count as one document and take nothing from each other.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                      _packed(F.coalesce("text", F.lit(""))).alias("packed"))
    kept = F.pandas_udf(_keep_other_words, "text string, n_words long, n_removed long")("packed", "known", "found")
    columns = [F.col("kept.text").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return row.join(repeated_windows(docs), "doc_id", "left").withColumn("kept", kept).select(*columns, "kept.n_words", "kept.n_removed")
