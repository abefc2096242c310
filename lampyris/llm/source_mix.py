"""Mix documents of several, possibly overlapping, sources to target weights.

Documents are grouped by the set of sources they belong to.  A min-cost flow
routes the words of each group to the quotas of its sources.  Reading a group's
words once is free and every further repetition costs more than the last, so
repeats are spread as evenly as the quotas allow.  Each group then takes its
words from its documents in a seeded random order: whole passes over all of
them, and one partial pass that ends inside a document, so totals are exact.

The flow runs on one number per group of sources, never on documents; sources
are expected to number thousands at most.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group's documents are ordered within this many slices, so that no task sorts a whole source.
SLICE_BITS = 12


def target_words(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Share ``budget`` by weight; no share exceeds ``most`` times its source, the excess goes to the others."""
    targets, open_sources = {}, [s for s in sizes if weights[s] > 0]
    while open_sources:
        unit = max(0.0, budget) / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > most * sizes[s]]
        for s in full or open_sources:
            targets[s] = most * float(sizes[s]) if full else unit * weights[s]
            budget -= targets[s] if full else 0.0
        open_sources = [s for s in open_sources if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def route(supply: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, int]:
    """Words each group of sources gives in total, by successive cheapest paths of a min-cost flow.

    ``supply`` has the words of each group (a tuple of its sources).  The
    ``n``-th pass over a group costs ``n`` a word.
    """
    heads, ends, room, cost = {}, [], [], []

    def arc(a, b, capacity, price):
        for tail, head, free, value in ((a, b, capacity, price), (b, a, 0, -price)):
            heads.setdefault(tail, []).append(len(ends))
            ends.append(head)
            room.append(free)
            cost.append(value)

    for group, words in supply.items():
        for n in range(passes):
            arc("in", ("group", group), words, n)
        for source in group:
            arc(("group", group), ("source", source), passes * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "out", quota, 0)
    while True:
        price, via, waiting = {"in": 0}, {}, deque(["in"])
        while waiting:
            node = waiting.popleft()
            for e in heads.get(node, ()):
                if room[e] > 0 and price[node] + cost[e] < price.get(ends[e], float("inf")):
                    price[ends[e]], via[ends[e]] = price[node] + cost[e], e
                    waiting.append(ends[e])
        if "out" not in via:
            break
        path, node = [], "out"
        while node != "in":
            path.append(via[node])
            node = ends[via[node] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    taken = dict.fromkeys(supply, 0)
    for e in heads.get("in", ()):
        taken[ends[e][1]] += room[e ^ 1]
    return taken


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, sources: Column, cycle=(3, 1, 2), budget: float = 1.5, passes: int = 2,
                seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to every row of ``docs``.

    ``sources`` is the array of sources a document belongs to; a null source is
    one of its own.  Sources in code-point order, null last, weigh ``cycle``,
    repeating.  Together they get ``budget`` times all words and each at most
    ``passes`` times its own.  ``source_size`` and ``target`` are summed over a
    document's sources.  ``taken`` counts repeats: a document of 100 words with
    130 taken is read once whole and once for its first 30 words.  Texts come
    from column ``text``, null or empty ones have size 0 and take nothing.
    Columns of the added names are replaced.  Equal input gives equal results
    however it is partitioned; rows that are equal in id and size may swap.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "taken")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"), F.col("doc_id").alias("doc_id"),
                       word_count(F.col("text")).alias("size"), F.to_json(F.array_distinct(sources)).alias("group"))
    groups = {tuple(json.loads(r["group"])): (r["group"], r["words"])
              for r in rows.groupBy("group").agg(F.sum("size").alias("words")).collect()}
    sizes: dict = {}
    for group, (_, words) in groups.items():
        for source in group:
            sizes[source] = sizes.get(source, 0) + words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    total = sum(words for _, words in groups.values())
    targets = target_words(sizes, weights, budget * total, passes)
    taken = route({g: words for g, (_, words) in groups.items()}, {s: round(t) for s, t in targets.items()}, passes)
    plan = spark.createDataFrame(
        [(key, float(sum(targets[s] for s in g)), sum(sizes[s] for s in g), taken[g] // max(1, words), taken[g] % max(1, words))
         for g, (key, words) in groups.items()], "group string, target double, source_size long, whole long, part long")

    drawn = rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    drawn = drawn.withColumn("slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS))
    before = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (drawn.groupBy("group", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .join(F.broadcast(plan), "group").drop("words"))
    within = (Window.partitionBy("group", "slice").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("part") - start))
    return (drawn.join(slices, ["group", "slice"])
            .withColumn("taken", (F.col("whole") * F.col("size") + part).cast("long"))
            .select("row.*", *added))
