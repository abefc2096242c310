"""Mean Euclidean silhouette of binary label splits, for many splits in one pass.

One pass over block pairs gives, per row, the sum of its distances to all
rows and to the rows labelled 1 under each candidate split.  The per-row
silhouette and its mean are then plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.operators.blocks import (block_count, compare_blocks, label_sums,
                                       label_sums_one_sided, paired_sides)


def distance_sums(z: DataFrame, n_labels: int, n: int, key: str = ENTITY,
                  block_size: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Per row of ``sample`` (default all rows): ``total`` and ``s{j}`` distance sums to all rows.

    ``z`` holds ``key, features, labels``.  With a sample, only sampled rows
    are scored, each still against every row.
    """
    key_type = z.schema[key].dataType.simpleString()
    cols = [f"s{j}" for j in range(n_labels)]
    schema = f"id {key_type}, total double" + "".join(f", {c} double" for c in cols)
    blocks = block_count(n, block_size)
    if sample is None:
        left, right = paired_sides(z.select(key, "features", "labels"), key, blocks)
        fn = label_sums(key, n_labels)
    else:
        # Sampled rows against every block: a full grid of (sample block, block) pairs.
        sb = block_count(sample.count(), block_size)
        left = sample.select(F.pmod(F.xxhash64(F.lit(5), key), F.lit(sb)).cast("int").alias("lo"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("hi"),
                             *[F.col(c).alias(c) for c in (key, "features", "labels")])
        right = z.select(F.explode(F.sequence(F.lit(0), F.lit(sb - 1))).alias("lo"),
                         F.pmod(F.xxhash64(F.lit(17), key), F.lit(blocks)).cast("int").alias("hi"),
                         *[F.col(c).alias(c) for c in (key, "features", "labels")])
        fn = label_sums_one_sided(key, n_labels)
    sums = compare_blocks(left, right, fn, key, schema)
    return sums.groupBy("id").agg(F.sum("total").alias("total"),
                                  *[F.sum(c).alias(c) for c in cols])


def silhouettes(z: DataFrame, n_labels: int, key: str = ENTITY, n: int | None = None,
                block_size: int | None = None, sample: DataFrame | None = None) -> list:
    """Mean silhouette of each label split in ``z.labels``; None where one label is absent.

    Returns ``(scores, scored_rows)`` when ``sample`` is given, else the scores.
    """
    n = n if n is not None else z.count()
    ones = z.agg(*[F.sum(F.col("labels")[j]).alias(f"n{j}") for j in range(n_labels)]).first()
    n1 = [int(ones[f"n{j}"] or 0) for j in range(n_labels)]
    sums = distance_sums(z, n_labels, n, key, block_size, sample)
    rows = sums.join(z.select(F.col(key).alias("id"), "labels"), "id")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for j in range(n_labels):
        lab = F.col("labels")[j]
        same_n = F.when(lab == 1, F.lit(n1[j])).otherwise(F.lit(n - n1[j]))
        other_n = F.lit(n) - same_n
        same_sum = F.when(lab == 1, F.col(f"s{j}")).otherwise(F.col("total") - F.col(f"s{j}"))
        other_sum = F.col("total") - same_sum
        a = F.try_divide(same_sum, same_n - 1)
        b = F.try_divide(other_sum, other_n)
        top = F.greatest(a, b)
        s = F.when(same_n <= 1, F.lit(0.0)).when(top == 0, F.lit(0.0)).otherwise(F.try_divide(b - a, top))
        aggs.append(F.avg(s).alias(f"sil{j}"))
    got = rows.agg(*aggs).first()
    scores = [None if n1[j] == 0 or n1[j] == n else float(got[f"sil{j}"]) for j in range(n_labels)]
    if sample is not None:
        return scores, int(got["rows"])
    return scores
