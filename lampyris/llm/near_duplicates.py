"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

Texts are sets of five-word shingles weighted by how often they occur.  Every
shingle is a Poisson process whose rate is its share of the text's weight; a
signature slot keeps the shingle that arrives there first, so two signatures
agree in a slot with the probability Jaccard similarity of the texts.  A text
stops drawing arrivals once all its slots are filled, because later arrivals
can't win.  Texts that agree in a whole band of slots are candidates, and the
exact Jaccard similarity of their shingle sets decides.

Texts of equal words are one class from the start, and only the one of the
smallest id takes part in the search.  The members of a bucket are first
compared with its centre, the member that shares the most buckets with other
texts; that is often the text the others were copied from, so most of a large
group joins one class at the cost of one comparison each.

Centres miss texts that are alike but less like the centre.  So in the buckets
that still hold several classes, every text outside the bucket's largest class
is compared with all members, in blocks of bounded size.  Every two texts that
share a bucket are then in one class or known to differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.llm.hashing import chunks, mix, run_hashes, shingles, word_hashes
from lampyris.operators.components import connected_components
from lampyris.workspace import new_location, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 4 slots: a pair of similarity 0.8 shares no band once in 38,000 times.
BANDS, SLOTS_PER_BAND = 20, 4
#: Texts, and bytes of their shingles, in a block of a bucket whose members are all compared; two blocks are held at once.
BLOCK_TEXTS, BLOCK_BYTES = 512, 8 << 20
#: Shingles counted at once when blocks are compared.
COLUMNS = 4096


def signatures(shingle: np.ndarray, text: np.ndarray, weight: np.ndarray, n: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures (``n`` × ``slots``) of the weighted shingles of ``n`` texts.

    Every text given here has a shingle.  Arrivals are counted in units of the
    text's whole rate, of which about ``slots · ln(slots)`` fill all slots.
    """
    rate = weight / np.bincount(text, weight, n)[text]
    best = np.full(n * slots, np.inf)
    winner = np.zeros(n * slots, np.uint64)
    horizon = np.full(n, slots * np.log(slots))

    def later(state, clock, rates):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
        return state, clock + gap / rates

    state, clock = later(shingle, np.zeros(len(shingle)), rate)
    while len(shingle):
        live = np.flatnonzero(clock < horizon[text])
        while len(live):
            at = text[live] * slots + (mix(~state[live]) % np.uint64(slots)).astype(np.int64)
            first = clock[live] < best[at]
            at, who = at[first], live[first]
            np.minimum.at(best, at, clock[who])
            won = best[at] == clock[who]
            winner[at[won]] = shingle[who[won]]
            state[live], clock[live] = later(state[live], clock[live], rate[live])
            live = live[clock[live] < horizon[text[live]]]
        open_texts = np.isinf(best.reshape(n, slots)).any(axis=1)
        horizon[open_texts] += 2 * slots
        more = open_texts[text]
        shingle, text, rate, state, clock = (x[more] for x in (shingle, text, rate, state, clock))
    return winner.reshape(n, slots)


def _counted(texts: list[str]) -> tuple:
    """Words, words per text, and the distinct shingles with their text and count, sorted by text."""
    words, counts = word_hashes(texts)
    found, text = shingles(words, counts, SHINGLE_WORDS)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return words, counts, found[at], text[at], np.diff(np.append(at, len(found)))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _sign(batches):
    for batch in batches:
        ids, texts = batch.column("doc_id"), _texts(batch)
        for i, j in chunks(texts):
            words, counts, found, text, times = _counted(texts[i:j])
            ends = np.cumsum(counts)
            one = run_hashes(words, ends - counts, ends)
            two = run_hashes(mix(words ^ np.uint64(0x5DEECE66D)), ends - counts, ends)
            for k in np.flatnonzero(counts == 0):  # no words: only the same characters are a copy
                raw = np.frombuffer(texts[i + k].encode("utf-8", "replace"), np.uint8)
                one[k] = run_hashes(raw, np.array([0]), np.array([len(raw)]))[0]
                two[k] = len(raw)
            full = np.flatnonzero(counts)
            rank = np.cumsum(counts > 0) - 1
            bands = np.zeros((0, BANDS), np.uint64)
            if len(full):
                slots = signatures(found, rank[text], 1 + np.log(times), len(full), BANDS * SLOTS_PER_BAND)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for s in range(SLOTS_PER_BAND):
                    bands = mix(bands + slots[:, s::SLOTS_PER_BAND])
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(i, j - i), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "k1", "k2", "bands"])


def _shingle_sets(batches):
    for batch in batches:
        ids, texts = batch.column("doc_id"), _texts(batch)
        for i, j in chunks(texts):
            _, _, found, text, _ = _counted(texts[i:j])
            cuts = np.searchsorted(text, np.arange(j - i + 1))
            sets = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([ids.slice(i, j - i), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _compare(batches):
    for batch in batches:
        scores = []
        for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            scores.append(common / (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(scores, pa.float64())], names=["a", "b", "similarity"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_compare, "a long, b long, similarity double")


def _block_links(block: pa.Table) -> pa.Table:
    """Classes ``(a, b)`` of similar texts of different classes, one of them among the block's ``asking`` rows."""
    part, asking = (block[c].to_numpy() for c in ("part", "asking"))
    links = np.zeros((0, 2), np.int64)
    if (part != part[0]).any():
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block["shingles"]]
        size = np.array([len(s) for s in sets])
        _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = texts > 1
        kept = shared[column]
        row, column = np.repeat(np.arange(len(sets)), size)[kept], (np.cumsum(shared) - 1)[column[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        left, right = np.flatnonzero(asking), np.flatnonzero(~asking)
        common = np.zeros((len(left), len(right)))
        for begin in range(0, int(shared.sum()), COLUMNS):
            i, j = np.searchsorted(column, (begin, begin + COLUMNS))
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[row[i:j], column[i:j] - begin] = 1
            common += held[left] @ held[right].T
        alike = common / (size[left][:, None] + size[right] - common) >= SIMILARITY
        x, y = np.nonzero(alike & (part[left][:, None] != part[right]))
        links = np.unique(np.sort(np.stack([part[left[x]], part[right[y]]], axis=1), axis=1), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _remaining_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, b)`` for all classes that similar texts in a bucket of ``members (doc_id, bucket, part)`` link."""
    sized = members.join(sets.select("doc_id", "bytes"), "doc_id")
    parts = sized.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("texts"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("texts", "bytes", "part"))

    def blocks(texts, size):
        return F.greatest(F.lit(1), F.ceil(F.greatest(texts / BLOCK_TEXTS, size / BLOCK_BYTES))).cast("int")

    split = parts.groupBy("bucket").agg(largest.alias("main"), F.sum("texts").alias("texts"), F.sum("bytes").alias("bytes")).select(
        "bucket", F.col("main.part").alias("main"), blocks(F.col("texts"), F.col("bytes")).alias("answer_blocks"),
        blocks(F.col("texts") - F.col("main.texts"), F.col("bytes") - F.col("main.bytes")).alias("ask_blocks"))

    def own(count):
        return F.array(F.pmod(F.xxhash64("doc_id"), count).cast("int"))

    def every(count):
        return F.sequence(F.lit(0), F.col(count) - 1)

    placed = members.join(split, "bucket")
    answering = placed.select("doc_id", "bucket", "part", F.lit(False).alias("asking"), own("answer_blocks").alias("second"), every("ask_blocks").alias("first"))
    asking = placed.where("part != main").select("doc_id", "bucket", "part", F.lit(True).alias("asking"), every("answer_blocks").alias("second"), own("ask_blocks").alias("first"))
    return (answering.unionByName(asking).withColumn("first", F.explode("first")).withColumn("second", F.explode("second"))
            .join(sets.select("doc_id", "shingles"), "doc_id")
            .groupBy("bucket", "first", "second").applyInArrow(_block_links, "a long, b long").distinct())


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs (doc_id, text)``.

    ``class_id`` is the smallest id among the texts that are linked by chains
    of pairs of similarity 0.8 or more; a text like no other is its own class.
    Texts without words are alike only if equal; null counts as empty.  Rows
    without an id have a null class.  Repeated rows each get a row.
    """
    spark = docs.sparkSession
    home = new_location(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    signed = write_table(docs.mapInArrow(_sign, "doc_id long, k1 long, k2 long, bands array<long>"), f"{home}/signed")
    first = signed.where("doc_id is not null").groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"))
    members = write_table(signed.select("doc_id", "k1", "k2").join(first, ["k1", "k2"], "left")
                          .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("first_id")).alias("first_id")),
                          f"{home}/members")
    distinct = members.where("doc_id = first_id").select("doc_id").distinct()
    places = (signed.join(distinct, "doc_id", "left_semi").dropDuplicates(["doc_id"])
              .select("doc_id", F.explode("bands").alias("bucket")))
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    buckets = write_table(places.join(shared, "bucket"), f"{home}/buckets")
    known = buckets.groupBy("doc_id").agg(F.sum("texts").alias("known"))
    sets = write_table(docs.join(known.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInArrow(_shingle_sets, "doc_id long, shingles binary")
                       .withColumn("bytes", F.length("shingles")), f"{home}/shingles")

    centres = buckets.join(known, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("known", F.xxhash64("doc_id"))).alias("centre"))
    pairs = (buckets.join(centres, "bucket").where("doc_id != centre")
             .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())
    links = write_table(_compared(pairs, sets).where(F.col("similarity") >= SIMILARITY).select("a", "b"), f"{home}/links")
    if links.isEmpty():
        classes, live = None, buckets.withColumn("part", F.col("doc_id"))
    else:
        classes = connected_components(links)
        live = buckets.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    live = write_table(live.where("texts > 2").select("doc_id", "bucket", "part"), f"{home}/parts")  # two texts have been compared
    mixed = live.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("bucket")
    more = write_table(_remaining_links(live.join(mixed, "bucket", "left_semi"), sets), f"{home}/more-links")
    if not more.isEmpty():
        classes = connected_components(more if classes is None else more.unionAll(classes.where("id != component")))
    if classes is None:
        return members.select("doc_id", F.col("first_id").alias("class_id"))
    return (members.join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", F.coalesce("component", "first_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are first in their class, and rows without an id; columns stay."""
    other = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(other, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
