"""How many known faults the detectors find: faults planted in real feature rows, as there is no ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY, LABELS
from lampyris.operators import features as feat
from lampyris.plans import detection as D
from lampyris.plans.features import build_feature_table, feature_names
from lampyris.workspace import new_location, write_table

#: What the second half-year's energy is multiplied by, for one POD in a hundred each: dead meter, surge, half the lamps out.
FAULTS = {0: 0.0, 33: 3.0, 66: 0.5}


def numbered(rows: DataFrame, key: str = ENTITY) -> DataFrame:
    """``rows`` with ``number``, from 0 by ascending key, without sorting them in one task."""
    placed = write_table(rows.repartitionByRange(key).withColumn("range", F.spark_partition_id()), new_location(rows.sparkSession, "ranges"))
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    return placed.withColumn("place", place).join(before, "range").withColumn("number", F.col("before") + F.col("place")).drop("range", "place", "before")


def plant_faults(features: DataFrame, faults=FAULTS, months=range(7, 13)) -> DataFrame:
    """Complete feature rows with ``factor``, by which their energy of ``months`` was multiplied (1 for rows left as they are)."""
    names = feature_names(features)
    rows = numbered(feat.complete_rows(features, names))
    factor = F.lit(1.0)
    for rest, value in faults.items():
        factor = F.when(F.col("number") % 100 == rest, F.lit(value)).otherwise(factor)
    late = {f"{ENERGY}_{kind}_{m}" for kind in ("sum", "mean") for m in months}
    rows = rows.withColumn("factor", factor)
    return rows.select(ENTITY, *[(F.col(c) * F.col("factor")).alias(c) if c in late else F.col(c) for c in names], "factor")


def planted_fault_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planted fault, how many PODs have it and how many of them each detector and the vote flag."""
    features = build_feature_table(spark, tables_dir)
    planted = write_table(plant_faults(features), new_location(spark, "planted-faults"))
    labels = D.detect(planted.drop("factor")).join(planted.select(ENTITY, "factor"), ENTITY)
    found = {"pca_found": LABELS[0], "iso_found": LABELS[1], "lof_found": LABELS[2], "ensemble_found": "anomaly_ensemble"}
    counts = labels.groupBy("factor").agg(F.count(F.lit(1)).alias("pods"), *[F.sum(F.col(c).cast("long")).alias(n) for n, c in found.items()])
    every = spark.createDataFrame([(f,) for f in sorted({1.0, *FAULTS.values()})], "factor double")
    return every.join(counts, "factor", "left").fillna(0)
