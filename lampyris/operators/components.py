"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.workspace import new_location, write_table


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node beside them: larger neighbours, or smaller ones."""
    if larger_only:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        linked = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        linked = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .unionAll(least.select("a", F.col("root").alias("b"))))
    return linked.where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``; a component is named by its smallest id.

    Alternates two steps that hang every node on the smallest node near it
    until every node hangs on the root of its tree.  The number of steps grows with the logarithm of
    the graph's size; each is a join and an aggregate, and its result is
    written to the shared folder, so no lineage builds up.
    """
    spark = edges.sparkSession
    home = new_location(spark, "components")
    links = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    step = 0
    while True:
        links = write_table(_stars(_stars(links, True), False).distinct(), f"{home}/{step}")
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("below")).unionAll(links.select("b", F.lit(0)))
        seen = ends.groupBy("id").agg(F.sum("below").alias("above"), F.min("below").alias("below"))
        if seen.where("above > 1 or above = 1 and below = 0").isEmpty():  # every node hangs on one root
            break
        step += 1
    roots = links.select(F.col("b").alias("id")).distinct()
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionAll(roots.select("id", F.col("id").alias("component"))))
