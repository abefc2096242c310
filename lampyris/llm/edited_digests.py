"""How digests follow an edit: each document beside a copy whose second half is the next document's."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from lampyris.llm.digests import as_text, digests, likeness, rarity_ranks, with_next

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digest of every text, of its edited copy, and how alike it is to that and to the next document.

    The next document is the one of the next larger id; after the last comes
    the first.  Null texts count as empty, rows without an id come first, and
    rows of equal id follow each other in order of their texts.
    """
    ranks = rarity_ranks(docs)

    def work(rows, following):
        changed = [edited(text, after) for (_, text), after in zip(rows, following, strict=True)]
        joined = [following[i] for i in range(len(rows)) if i + 1 == len(rows) or rows[i + 1][1] != following[i]]
        texts = [t.encode("utf-8", "replace") for t in [*(t for _, t in rows), *changed, *joined]]
        found = digests(texts, ranks)
        own, other, rest = found[:len(rows)], found[len(rows):2 * len(rows)], iter(found[2 * len(rows):])
        after = [next(rest) if i + 1 == len(rows) or rows[i + 1][1] != following[i] else own[i + 1] for i in range(len(rows))]
        return pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in rows], pa.int64()), pa.array([len(t) for _, t in rows], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts[len(rows):2 * len(rows)]]),
             pa.array(map(as_text, own), pa.string()), pa.array(map(as_text, other), pa.string()),
             pa.array(map(likeness, own, other), pa.float64()), pa.array(map(likeness, own, after), pa.float64())],
            names=[c.split()[0] for c in SCHEMA.split(", ")])

    return with_next(docs, work, SCHEMA)
