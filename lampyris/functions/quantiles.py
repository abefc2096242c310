"""Exact percentiles without gathering a column into one task.

``F.percentile`` is exact but holds every distinct value of a column in one
aggregation buffer.  Here an approximate quantile sketch brackets the wanted
rank, again and again inside the last bracket, until few rows are left; their
distinct values (with counts) reach the driver, and the exact interpolated
value is read off them.  Many percentiles of many columns share the passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the bracketing sketch: rank error at most n / ACCURACY.
ACCURACY = 10_000

# A bracket with more rows than this is narrowed further before it is collected.
ROWS_COLLECTED = 10_000


@dataclass
class Bracket:
    """The rows of a column among which the values at two neighbouring ranks lie."""
    column: str
    rank: int
    next_rank: int
    fraction: float
    rows: int
    below: int = 0
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        v = F.col(self.column)
        inside = v.isNotNull()
        if self.low is not None:
            inside = inside & (v >= F.lit(self.low))
        if self.high is not None:
            inside = inside & (v <= F.lit(self.high))
        return inside


def _narrow(df: DataFrame, brackets: list[Bracket], accuracy: int) -> list[Bracket]:
    """Tighten every bracket by the sketch's rank error; return those that lost rows."""
    sketches = []
    for i, b in enumerate(brackets):
        margin = 2.0 * b.rows / accuracy + 2
        inside = F.when(b.holds(), F.col(b.column))
        for side, at in (("low", b.rank - b.below - margin), ("high", b.next_rank - b.below + margin)):
            if 0 < at < b.rows:
                sketches.append(F.percentile_approx(inside, at / b.rows, accuracy).alias(f"{side}{i}"))
    if not sketches:
        return []
    bounds = df.agg(*sketches).first().asDict()
    for i, b in enumerate(brackets):
        b.low, b.high = bounds.get(f"low{i}", b.low), bounds.get(f"high{i}", b.high)
    counts = []
    for i, b in enumerate(brackets):
        below = F.lit(False) if b.low is None else F.col(b.column) < F.lit(b.low)
        counts += [F.count_if(below).alias(f"below{i}"), F.count_if(b.holds()).alias(f"rows{i}")]
    counted = df.agg(*counts).first()
    smaller = [b for i, b in enumerate(brackets) if counted[f"rows{i}"] < b.rows]
    for i, b in enumerate(brackets):
        b.below, b.rows = counted[f"below{i}"], counted[f"rows{i}"]
    return smaller


def _value_at(values: list, rank: int):
    """The value at ``rank`` among sorted (value, count) pairs."""
    for value, count in values:
        if rank < count:
            return value
        rank -= count
    raise RuntimeError("percentile bracket missed the target rank")


def exact_percentiles(df: DataFrame, specs, accuracy: int = ACCURACY, rows_collected: int = ROWS_COLLECTED) -> list:
    """Percentiles with linear interpolation at position q·(n−1) of each column's sorted values.

    ``specs`` is a list of ``(column, q)``.  Nulls are ignored; NaN must not
    occur.  Returns None for an empty column.
    """
    specs = list(specs)
    sizes = df.agg(*[F.count(c).alias(f"n{i}") for i, (c, _) in enumerate(specs)]).first() if specs else []
    brackets = {}
    for i, ((column, q), n) in enumerate(zip(specs, sizes)):
        if n:
            at = q * (n - 1)
            rank = math.floor(at)
            brackets[i] = Bracket(column, rank, min(rank + 1, n - 1), at - rank, n)
    # A bracket that stops shrinking holds copies of few values, so collecting it is cheap too.
    wide = list(brackets.values())
    while wide:
        wide = [b for b in _narrow(df, wide, accuracy) if b.rows > rows_collected]
    found = {i: [] for i in brackets}
    inside = [F.struct(F.lit(i).alias("i"), F.when(b.holds(), F.col(b.column)).alias("v")) for i, b in brackets.items()]
    if inside:
        values = df.select(F.explode(F.array(*inside)).alias("b")).select("b.*").where(F.col("v").isNotNull())
        for r in values.groupBy("i", "v").agg(F.count(F.lit(1)).alias("c")).collect():
            found[r["i"]].append((r["v"], r["c"]))
    out = [None] * len(specs)
    for i, b in brackets.items():
        values = sorted(found[i])
        value, following = (_value_at(values, rank - b.below) for rank in (b.rank, b.next_rank))
        out[i] = value + (following - value) * b.fraction
    return out


def exact_percentile(df: DataFrame, column: str, q: float, accuracy: int = ACCURACY):
    return exact_percentiles(df, [(column, q)], accuracy)[0]
