"""Drop lines that other documents hold too, by probing compact arrays.

The lines that several documents hold are numbered by a sharded minimal perfect
hash.  A shard is three arrays: fingerprints, document counts and the smallest
document id.  Documents send only the hashes of their lines, packed by shard,
past the arrays; lines themselves are never shuffled or joined.  Shards whose
lines are in very many documents are held by several tasks that share the
probes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks
from lampyris.llm.line_index import Lookup, build
from lampyris.workspace import new_location, write_table

SPACE = b" \t\n\x0b\x0c\r"
#: Shorter lines, in code points once stripped, always stay.
LEAST_LENGTH = 10
#: Repeated lines in a shard, and documents holding them that one task answers, on average.
SHARD_LINES, TASK_PROBES = 100_000, 2_000_000


def line_keys(text: bytes) -> list[tuple[int, bytes]]:
    """Number and 128-bit hash of every line long enough to count; ASCII case and outer white space are ignored."""
    found = []
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(SPACE).lower()
        if len(key) >= LEAST_LENGTH and (len(key) >= 4 * LEAST_LENGTH or len(key.decode("utf-8", "replace")) >= LEAST_LENGTH):
            found.append((number, xxhash.xxh3_128_digest(key)))
    return found


def _texts(batch):
    rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True)
    return [(doc, text) for doc, text in rows if doc is not None and text]


def _hash_lines(batches):
    for batch in batches:
        rows = _texts(batch)
        for i, j in chunks([t for _, t in rows]):
            docs, keys = [], []
            for doc, text in rows[i:j]:
                own = {key for _, key in line_keys(text)}
                docs += [doc] * len(own)
                keys += own
            both = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(docs, pa.int64())],
                                             names=["one", "two", "doc_id"])


def _build_shard(shard):
    import pandas as pd
    one, two = (shard[c].to_numpy().view(np.uint64) for c in ("one", "two"))
    fields = build(one, two)
    at = Lookup(fields, len(one))(one, two)
    arrays = {"prints": two, "counts": np.minimum(shard["docs"].to_numpy(), 2**32 - 1).astype(np.uint32),
              "firsts": shard["first_id"].to_numpy()}
    packed = {}
    for name, values in arrays.items():
        packed[name] = np.empty_like(values)
        packed[name][at] = values
    return pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "n": [len(one)], "fields": [[f.tobytes() for f in fields]],
                         **{k: [v.tobytes()] for k, v in packed.items()}})


def _probe(batches):
    """Rows come sorted by shard; the arrays of a shard come before the probes for it."""
    held, lookup = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["fields"] is not None:
                lookup = Lookup([np.frombuffer(f, np.uint8) for f in row["fields"]], row["n"])
                held = (row["shard"], np.frombuffer(row["prints"], np.uint64), np.frombuffer(row["firsts"], np.int64))
                continue
            if held is None or held[0] != row["shard"]:
                continue
            keys = np.frombuffer(row["keys"], np.uint64).reshape(-1, 2)
            docs, lines = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["lines"], np.int32)
            at = lookup(keys[:, 0], keys[:, 1])
            hit = at >= 0
            hit[hit] = (held[1][at[hit]] == keys[hit, 1]) & (held[2][at[hit]] < docs[hit])
            docs, lines = docs[hit], lines[hit]
            starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else []
            parts = [lines[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(lines)], strict=True)] if len(docs) else []
            yield pa.RecordBatch.from_arrays([pa.array(docs[starts] if len(docs) else [], pa.int64()), pa.array(parts, pa.binary())],
                                             names=["doc_id", "lines"])


def repeated_line_numbers(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the numbers (from 0, packed int32) of lines that a smaller id holds too.

    Documents without such lines have no row.
    """
    spark = docs.sparkSession
    home = new_location(spark, "repeated-lines")
    docs = docs.select("doc_id", "text")
    repeated = write_table(
        docs.mapInArrow(_hash_lines, "one long, two long, doc_id long").groupBy("one", "two")
        .agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"), f"{home}/lines")
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    placed = repeated.withColumn("shard", F.pmod("one", F.lit(shards)).cast("int"))
    loads = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.sum("docs").alias("n")).collect()}
    copies = np.array([max(1, -(-loads.get(s, 0) // TASK_PROBES)) for s in range(shards)])
    arrays = write_table(placed.groupBy("shard").applyInPandas(
        _build_shard, "shard int, n long, fields array<binary>, prints binary, counts binary, firsts binary"), f"{home}/arrays")

    def ask(batches):
        turn = 0
        for batch in batches:
            rows = _texts(batch)
            for i, j in chunks([t for _, t in rows], 1 << 22):
                found = [(doc, n, key) for doc, text in rows[i:j] for n, key in line_keys(text)]
                keys = np.frombuffer(b"".join(f[2] for f in found), np.int64).reshape(-1, 2)
                ids, lines = np.array([f[0] for f in found], np.int64), np.array([f[1] for f in found], np.int32)
                shard = keys[:, 0] % shards
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)) if len(order) else []
                groups = np.split(order, cuts[1:]) if len(order) else []
                turn += 1
                own = [int(shard[g[0]]) for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array([turn % int(copies[s]) for s in own], pa.int32()),
                     *[pa.array([x[g].tobytes() for g in groups], pa.binary()) for x in (keys, ids, lines)]],
                    names=["shard", "copy", "keys", "docs", "lines"])

    probes = docs.mapInArrow(ask, "shard int, copy int, keys binary, docs binary, lines binary")
    copy_of = spark.createDataFrame([(s, c) for s in range(shards) for c in range(int(copies[s]))], "shard int, copy int")
    held = arrays.join(copy_of, "shard")
    answers = (held.unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
               .sortWithinPartitions("shard", "copy", F.col("fields").isNull())
               .select("shard", "n", "fields", "prints", "firsts", "keys", "docs", "lines")
               .mapInArrow(_probe, "doc_id long, lines binary"))
    return answers.groupBy("doc_id").agg(F.array_join(F.collect_list(F.hex("lines")), "").alias("lines")).select(
        "doc_id", F.unhex("lines").alias("lines"))


def _without(texts, lines):
    import pandas as pd
    kept, dropped = [], []
    for text, numbers in zip(texts, lines, strict=True):
        gone = set(np.frombuffer(numbers, np.int32).tolist()) if numbers is not None else ()
        kept.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
        dropped.append(len(gone))
    return pd.DataFrame({"text": kept, "n_dropped": dropped})


def drop_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with the lines gone that a document of smaller id holds too.

    Lines are compared without outer white space and ASCII case; those of fewer
    than 10 code points stay.  A null text becomes empty.  Rows without an id
    keep all their lines and take none from others; repeated rows of one id
    keep the same lines.  ``count`` names a column for the number of lines
    dropped, which replaces one of that name.  Other columns stay as they are.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id")
    rows = rows.join(repeated_line_numbers(docs), "doc_id", "left").withColumn(
        "kept", F.pandas_udf(_without, "text string, n_dropped long")(F.coalesce("row.text", F.lit("")), "lines"))
    columns = [F.col("kept.text").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != count]
    return rows.select(*columns, *([F.col("kept.n_dropped").alias(count)] if count else []))
