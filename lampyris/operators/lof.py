"""Local Outlier Factor from a k-nearest-neighbour graph.

Reach distances, local reachability densities and factors for several
neighbourhood sizes come from one graph built at the largest size.  All sizes
share the equi-joins on the neighbour key and the group-bys on the row key:
each is a column over the neighbours up to its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.config import ENTITY


def lof_scores(graph: DataFrame, sizes, n: int, key: str = ENTITY) -> DataFrame:
    """``key, n_neighbors, lof`` for each size in ``sizes``.

    ``graph`` holds at least min(max(sizes), n−1) ranked neighbours per row.
    """
    rank, distance = F.col("rank"), F.col("distance")
    nearest = {int(s): min(int(s), n - 1) for s in sizes}
    kdist = (graph.where(rank.isin(*nearest.values())).groupBy(F.col(key).alias("neighbor"))
             .agg(*[F.max(F.when(rank == k, distance)).alias(f"kdist_{s}") for s, k in nearest.items()]))
    # A neighbour without a k-th neighbour of its own has no reach and is left out of the mean.
    reach = {s: F.when((rank <= k) & F.col(f"kdist_{s}").isNotNull(), F.greatest(f"kdist_{s}", distance)) for s, k in nearest.items()}
    lrd = (graph.join(kdist, "neighbor").groupBy(key)
           .agg(*[(F.lit(1.0) / (F.avg(r) + F.lit(1e-10))).alias(f"lrd_{s}") for s, r in reach.items()]))
    around = (graph.join(lrd.withColumnRenamed(key, "neighbor"), "neighbor").groupBy(key)
              .agg(*[F.avg(F.when(rank <= k, F.col(f"lrd_{s}"))).alias(f"around_{s}") for s, k in nearest.items()]))
    factors = F.array(*[F.struct(F.lit(s).alias("n_neighbors"), (F.col(f"around_{s}") / F.col(f"lrd_{s}")).alias("lof")) for s in nearest])
    return (around.join(lrd, key).select(key, F.explode(factors).alias("f")).select(key, "f.n_neighbors", "f.lof")
            .where(F.col("lof").isNotNull()))


def lof_against(neighbors: DataFrame, graph: DataFrame, size: int, n: int, key: str = ENTITY) -> DataFrame:
    """``key, lof`` of rows against the ``n`` rows of a kept neighbour graph, which may not hold them.

    ``neighbors`` are the rows' ranked neighbours among those of ``graph``.
    For the rows of the graph itself the factors equal those of ``lof_scores``.
    """
    k = min(size, n - 1)
    kept, near = graph.where(F.col("rank") <= k), neighbors.where(F.col("rank") <= k)
    kdist = kept.where(F.col("rank") == k).select(F.col(key).alias("neighbor"), F.col("distance").alias("kdist"))

    def density(rows: DataFrame) -> DataFrame:
        reach = F.avg(F.greatest("kdist", "distance"))
        return rows.join(kdist, "neighbor").groupBy(key).agg((F.lit(1.0) / (reach + F.lit(1e-10))).alias("lrd"))

    around = density(kept).select(F.col(key).alias("neighbor"), F.col("lrd").alias("nb_lrd"))
    return (near.join(around, "neighbor").groupBy(key).agg(F.avg("nb_lrd").alias("mean_nb_lrd"))
            .join(density(near), key).select(key, (F.col("mean_nb_lrd") / F.col("lrd")).alias("lof")))
