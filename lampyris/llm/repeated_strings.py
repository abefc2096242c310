"""Remove strings of 50 or more bytes that earlier documents hold too, by suffix arrays.

No machine can sort the suffixes of a whole corpus, and few of them matter.  So
the corpus is first cut into small contexts by content alone: each 50-byte
string is filed under the smallest hash of its 16-byte parts, and neighbouring
strings under the same hash form one context.  Equal strings always meet under
the same hash.  Hashes that one document only has are dropped before any text
moves.

The contexts under the same hashes then share a suffix array with the lengths
of the prefixes that neighbours have in common.  One scan with a stack finds
the intervals of suffixes with a common prefix of 50 bytes or more.  Those that
are preceded by different bytes are maximal repeats; each gives all its
occurrences, and all but those in the first document are removed.

Copies within the texts that a task reads at once are settled there, so a
string that very many documents share sends one context for each such batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import PIECE, _powers, chunks, mix, run_hashes

LEAST, PART = 50, 16
SPREAD = LEAST - PART + 1
#: Text whose hashes, and whose repeated contexts, one group holds on average, in bytes; contexts overlap and may take four times that.
HASH_GROUP_BYTES, GROUP_BYTES = 32 << 20, 8 << 20
#: Contexts that are searched together within a group, in bytes.  The search takes about 40 times as much memory.
SEARCH_BYTES = 2 << 20
_NOBODY = -2**63


def contexts(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first and last start of the 50-byte strings of each context of texts laid end to end."""
    n = len(data) - LEAST + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    up, _ = _powers(len(data) + 1)
    down = _powers(len(data) + 1)[1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    low, width = mix((sums[PART:] - sums[:-PART]) * down[:len(data) - PART + 1]), 1
    while 2 * width <= SPREAD:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:n], low[SPREAD - width:][:n])
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[:n] == text[LEAST - 1:]
    new = np.ones(n, bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:n] != text[:n - 1])
    begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    new |= (np.arange(n) - begin) % SPREAD == 0  # long runs are periodic texts
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
    return low[first], text[first], first, stop


def _groups(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values of a sorted array begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _pieces(batch):
    """Batches of texts as ``(ids, offsets, array, sizes)``; very long texts come in overlapping parts."""
    rows = []
    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
        if text and len(text) >= LEAST:
            rows += [(doc, i, text[i:i + PIECE + LEAST - 1]) for i in range(0, len(text) - LEAST + 1, PIECE)]
    for i, j in chunks([r[2] for r in rows]):
        part = rows[i:j]
        yield (np.array([r[0] for r in part], np.int64), np.array([r[1] for r in part], np.int64),
               np.frombuffer(b"".join(r[2] for r in part), np.uint8), np.array([len(r[2]) for r in part]))


def _split(home: np.ndarray, *columns):
    """Rows of ``(home, bytes of each column)`` for the entries of each home."""
    order = np.argsort(home, kind="stable")
    cuts = np.append(_groups(home[order]), len(home))
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(home[order[a]]), *(c[order[a:b]] for c in columns)


def _filed(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group of each hash and 32 more of its bits, which tell the hashes of a group apart."""
    return (keys % np.uint64(groups)) << np.uint64(32) | keys >> np.uint64(32)


def _ask_hashes(groups: int):
    """Send each hash of a batch once to its group; hashes that two of its documents have need no answer."""

    def ask(batches):
        turn = 0
        for batch in batches:
            for ids, _, data, sizes in _pieces(batch):
                keys, text, _, _ = contexts(data, sizes)
                keys = _filed(keys, groups)
                order = np.argsort(keys, kind="stable")
                keys, docs = keys[order], ids[text[order]]
                at = _groups(keys)
                if not len(at):
                    continue
                shared = np.minimum.reduceat(docs, at) != np.maximum.reduceat(docs, at)
                known = np.repeat(shared, np.diff(np.append(at, len(keys))))
                asked, who = keys[at], np.where(shared, _NOBODY, docs[at])
                rows = [(home, False, k.astype(np.uint32), d) for home, k, d in _split((asked >> np.uint64(32)).astype(np.int64), asked, who)]
                turn += 1
                if known.any():
                    rows.append((turn % groups, True, keys[known], docs[known]))
                tables = [np.unique(r[3], return_inverse=True) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows]), pa.array([r[2].tobytes() for r in rows]),
                     pa.array([t[0].tobytes() for t in tables]), pa.array([t[1].astype(np.uint16).tobytes() for t in tables])],
                    names=["home", "known", "keys", "docs", "doc_at"])

    return ask


def _answer_hashes(group):
    """``(doc_id, key)`` of the hashes that several documents have.

    One row per hash: rows that pack the hashes of a document would number
    documents times groups, which grows with the square of the texts.
    """
    import pandas as pd
    home = np.uint64(group["home"].iloc[0]) << np.uint64(32)
    found = [(np.frombuffer(k, np.uint64) if known else home | np.frombuffer(k, np.uint32), np.frombuffer(d, np.int64)[np.frombuffer(i, np.uint16)], known)
             for k, d, i, known in zip(group["keys"], group["docs"], group["doc_at"], group["known"], strict=True)]
    asked = [f[:2] for f in found if not f[2]]
    out = [f[:2] for f in found if f[2]]
    if asked:
        keys, docs = (np.concatenate([f[i] for f in asked]) for i in (0, 1))
        order = np.argsort(keys)
        keys, docs = keys[order], docs[order]
        at = _groups(keys)
        shared = np.minimum.reduceat(docs, at) != np.maximum.reduceat(docs, at)
        keep = np.repeat(shared, np.diff(np.append(at, len(keys)))) & (docs != _NOBODY)
        out.append((keys[keep], docs[keep]))
    keys, docs = (np.concatenate([o[i] for o in out]) for i in (0, 1))
    return pd.DataFrame({"doc_id": docs, "key": keys.view(np.int64)})


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """``(doc, spans)`` with overlapping or touching spans of a document joined, packed as pairs of int64."""
    for doc, a, b in _split(docs, starts, ends):
        order = np.argsort(a, kind="stable")
        a, b = a[order], np.maximum.accumulate(b[order])
        first = np.append(True, a[1:] > b[:-1])
        last = np.append(first[1:], True)
        yield doc, np.stack([a[first], b[last]], 1).astype(np.int64).tobytes()


def _settle(keys, docs):
    """Of entries with equal keys, which ones have a document larger than the smallest."""
    order = np.argsort(keys, kind="stable")
    at = _groups(keys[order])
    least = np.empty(len(keys), np.int64)
    if len(at):
        least[order] = np.repeat(np.minimum.reduceat(docs[order], at), np.diff(np.append(at, len(keys))))
    return docs > least


def _send_contexts(hash_groups: int, groups: int):
    """Send the contexts of repeated hashes to their groups, and spans that this batch settles by itself."""

    def send(batches):
        for batch in batches:
            wanted = np.unique(batch.column("keys").flatten().to_numpy()).view(np.uint64)
            for ids, offsets, data, sizes in _pieces(batch):
                keys, text, first, last = contexts(data, sizes)
                keep = np.isin(_filed(keys, hash_groups), wanted)
                keys, text, first, end = keys[keep], text[keep], first[keep], last[keep] + LEAST
                begins = np.cumsum(sizes) - sizes
                docs, starts = ids[text], offsets[text] + first - begins[text]
                done = _settle(run_hashes(data, first, end), docs)
                rows = [(int(k % groups), None, None, None, None, None, doc, spans) for k, (doc, spans) in
                        enumerate(_merged(docs[done], starts[done], starts[done] + (end - first)[done]))]
                left = ~done
                home = (keys[left] % np.uint64(groups)).astype(np.int64)
                for where, a, b, k, d, s in _split(home, first[left], end[left], keys[left], docs[left], starts[left]):
                    texts = b"".join(data[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True))
                    rows.append((where, pa.compress(texts, "zstd", asbytes=True), (b - a).astype(np.uint8).tobytes(),
                                 (k >> np.uint64(48)).astype(np.uint16).tobytes(), d.tobytes(), s.astype(np.int32).tobytes(), None, None))
                kinds = (pa.int32(), *(pa.binary(),) * 5, pa.int64(), pa.binary())
                names = ("home", "texts", "sizes", "keys", "docs", "starts", "doc_id", "spans")
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return send


def maximal_repeats(texts: list[bytes], least: int = LEAST):
    """``(length, [(text, offset), ...])`` of every maximal repeat of ``least`` bytes or more, with all occurrences.

    A repeat is maximal if its occurrences are not all followed, nor all
    preceded, by the same byte; the begin of a text differs from every byte.
    """
    suffixes = sorted((t[i:], n, i) for n, t in enumerate(texts) for i in range(len(t) - least + 1))
    common = [0]
    for (a, _, _), (b, _, _) in zip(suffixes, suffixes[1:], strict=False):
        size = min(len(a), len(b))
        differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
        common.append(size - (differ.bit_length() + 7) // 8)
    common.append(0)
    stack: list[tuple[int, int]] = []  # common prefix and first suffix of the open intervals
    for i in range(1, len(suffixes) + 1):
        begin = i - 1
        while stack and stack[-1][0] > common[i]:
            length, begin = stack.pop()
            inside = suffixes[begin:i]
            before = {texts[n][at - 1] if at else -1 - n for _, n, at in inside}
            if len(before) > 1 or min(before) < 0:
                yield length, [(n, at) for _, n, at in inside]
        if common[i] >= least and (not stack or stack[-1][0] < common[i]):
            stack.append((common[i], begin))


def _related(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A label for each text; texts that share a 50-byte string have the same, and those that share none have -1."""
    labels = np.full(len(sizes), -1)
    if len(data) < LEAST:
        return labels
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(text[:len(data) - LEAST + 1] == text[LEAST - 1:])
    keys, owner = run_hashes(data, at, at + LEAST), text[at]
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    same = (keys[1:] == keys[:-1]) & (owner[1:] != owner[:-1])
    root = list(range(len(sizes)))

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    pairs = np.unique(np.stack([owner[:-1][same], owner[1:][same]], 1), axis=0)
    for a, b in pairs.tolist():
        root[find(a)] = find(b)
    linked = np.unique(pairs)
    labels[linked] = [find(x) for x in linked.tolist()]
    return labels


def _searches(keys: np.ndarray, sizes: np.ndarray):
    """Ranges of entries to search together: of whole keys, and of about ``SEARCH_BYTES`` unless one key has more."""
    at, size = np.append(_groups(keys), len(keys)), np.append(0, np.cumsum(sizes))
    begin = 0
    for end, after in zip(at[1:], np.append(at[2:], at[-1]), strict=False):
        if end == at[-1] or size[after] - size[begin] > SEARCH_BYTES:
            yield begin, end
            begin = end


def _later_copies(texts: list[bytes], owners: np.ndarray):
    """``(text, start, end)`` of maximal repeats that a text of a smaller owner holds too."""
    labels = _related(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64))
    for label, members in _split(labels, np.arange(len(labels))):
        if label >= 0:
            members = members.tolist()
            for length, places in maximal_repeats([texts[m] for m in members]):
                first = min(owners[members[n]] for n, _ in places)
                yield from ((members[n], at, at + length) for n, at in places if owners[members[n]] > first)


def _find_repeats(group):
    """``(doc_id, spans)`` to remove, from the contexts of one group.

    One row per span found: rows that join the spans of a document would number
    documents times groups, which grows with the square of the texts.
    """
    import pandas as pd
    rows = [(int(d), s) for d, s in zip(group["doc_id"], group["spans"], strict=True) if s is not None]
    asked = group[group["texts"].notna()]
    if len(asked):
        data = np.frombuffer(b"".join(pa.decompress(t, sum(s), "zstd", asbytes=True) for t, s in zip(asked["texts"], asked["sizes"], strict=True)), np.uint8)
        sizes, filed, docs, starts = (np.frombuffer(b"".join(asked[c]), kind) for c, kind in (
            ("sizes", np.uint8), ("keys", np.uint16), ("docs", np.int64), ("starts", np.int32)))
        sizes, starts = sizes.astype(np.int64), starts.astype(np.int64)
        ends = np.cumsum(sizes)
        keys = run_hashes(data, ends - sizes, ends)
        done = _settle(keys, docs)
        found = [(docs[done], starts[done], (starts + sizes)[done])]
        left = np.flatnonzero(~done)
        _, one, entry = np.unique(keys[left], return_index=True, return_inverse=True)
        order = np.argsort(filed[left[one]], kind="stable")
        gone = []
        for i, j in _searches(filed[left[one[order]]], sizes[left[one[order]]]):
            which = order[i:j]
            texts = [data[ends[k] - sizes[k]:ends[k]].tobytes() for k in left[one[which]].tolist()]
            gone += [(int(which[n]), a, b) for n, a, b in _later_copies(texts, docs[left[one[which]]])]
        if gone:
            gone = np.array(sorted(set(gone)), np.int64)
            order = np.argsort(entry, kind="stable")  # a text may stand at several places of its document
            low, high = (np.searchsorted(entry[order], gone[:, 0], side) for side in ("left", "right"))
            times = high - low
            which = left[order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]]
            found.append((docs[which], starts[which] + np.repeat(gone[:, 1], times), starts[which] + np.repeat(gone[:, 2], times)))
        places, begin, end = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))
        rows += zip(places.tolist(), np.stack([begin, end], 1).view("V16").ravel().tolist(), strict=True)
    return pd.DataFrame(rows, columns=["doc_id", "spans"])


def _cut(texts, spans):
    import pandas as pd
    rows = []
    for text, own in zip(texts, spans, strict=True):
        pairs = np.frombuffer(b"".join(own), np.int64).reshape(-1, 2) if own is not None else np.zeros((0, 2), np.int64)
        kept, at, removed, runs = [], 0, 0, 0
        for start, end in sorted(pairs.tolist()):
            if end > at:
                runs += start > at or not removed
                kept.append(text[at:max(at, start)])
                removed += end - max(at, start)
                at = end
        rows.append((b"".join(kept) + text[at:], len(text), removed, runs))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` for every row of ``docs (doc_id, text)``.

    A byte goes if a 50-byte string around it is in a document of smaller id
    too.  Texts are UTF-8 bytes, null ones empty; a cut may fall within a
    character.  Rows without an id are kept whole and count for no other;
    repeated rows of one id lose the same bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    known = docs.where("doc_id is not null").select("doc_id", text)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hash_groups, groups = 1 + total // HASH_GROUP_BYTES, 1 + total // GROUP_BYTES
    answers = (known.mapInArrow(_ask_hashes(hash_groups), "home int, known boolean, keys binary, docs binary, doc_at binary")
               .groupBy("home").applyInPandas(_answer_hashes, "doc_id long, key long")
               .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    spans = (known.join(answers, "doc_id").select("doc_id", "text", "keys")
             .mapInArrow(_send_contexts(hash_groups, groups), "home int, texts binary, sizes binary, keys binary, docs binary, starts binary, doc_id long, spans binary")
             .groupBy("home").applyInPandas(_find_repeats, "doc_id long, spans binary")
             .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))
    cut = F.pandas_udf(_cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    apart = docs.where("doc_id is null").select("doc_id", text, F.lit(None).cast("array<binary>").alias("spans"))
    return (known.join(spans, "doc_id", "left").unionByName(apart)
            .select("doc_id", cut(F.col("text").cast("binary"), "spans").alias("r")).select("doc_id", "r.*"))
