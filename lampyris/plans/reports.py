"""Reports over a run's labelled PODs: counts, agreement, overlaps and towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY
from lampyris.functions.columns import digit_code
from lampyris.operators import features as feat
from lampyris.plans import detection as D
from lampyris.plans.features import all_measure_features, features_from
from lampyris.plans.readings import readings
from lampyris.sources.results import read_history
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table

MODELS = (("pca", "anomaly_pca_label"), ("iso", "anomaly_iso_label"),
          ("lof", "anomaly_lof_label"), ("ensemble", "anomaly_ensemble"))


def label_distribution_of(labelled: DataFrame) -> DataFrame:
    """(model, label, n) for both labels of every detector and the vote, zeros included."""
    aggs = []
    for name, col in MODELS:
        aggs += [F.count_if(F.col(col) == 0).alias(f"{name}_0"),
                 F.count_if(F.col(col) == 1).alias(f"{name}_1")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(lab).alias("label"), F.col(f"{name}_{lab}").alias("n"))
        for name, _ in MODELS for lab in (0, 1)]))
    return labelled.agg(*aggs).select(stacked.alias("r")).select("r.*")


def model_agreement_of(labelled: DataFrame) -> DataFrame:
    """(model_a, model_b, both, agreement) for the three detector pairs."""
    pairs = (("pca", "iso"), ("pca", "lof"), ("iso", "lof"))
    col = dict(MODELS)
    aggs = []
    for a, b in pairs:
        ca, cb = F.col(col[a]), F.col(col[b])
        aggs += [F.count_if((ca == 1) & (cb == 1)).alias(f"{a}_{b}_both"),
                 F.avg((ca == cb).cast("double")).alias(f"{a}_{b}_agree")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 F.col(f"{a}_{b}_both").alias("both"), F.col(f"{a}_{b}_agree").alias("agreement"))
        for a, b in pairs]))
    return labelled.agg(*aggs).select(stacked.alias("r")).select("r.*")


def label_overlap_of(labelled: DataFrame) -> DataFrame:
    """PODs per observed combination of the three labels."""
    return labelled.groupBy(F.col("anomaly_pca_label").alias("pca"), F.col("anomaly_iso_label").alias("iso"),
                            F.col("anomaly_lof_label").alias("lof")).agg(F.count(F.lit(1)).alias("n"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged and unflagged PODs for each detector and the ensemble."""
    return label_distribution_of(D.detect_anomalies(spark, tables_dir))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise agreement between the three detectors' labels."""
    return model_agreement_of(D.detect_anomalies(spark, tables_dir))


def label_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each region of the three detectors' Venn diagram."""
    return label_overlap_of(D.detect_anomalies(spark, tables_dir))


def anomaly_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Up to twenty ensemble anomalies, by POD, for a quick look."""
    lab = D.detect_anomalies(spark, tables_dir)
    return (lab.where(F.col("anomaly_ensemble") == 1).orderBy(ENTITY).limit(rows)
            .select(ENTITY, "anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label",
                    "anomaly_ensemble"))


def pca_anomalies_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town: PODs scored by PCA, how many are flagged and the share."""
    # Flattened once: the columns that the features and the POD's towns need.
    rows = write_table(readings(spark, tables_dir).select(ENTITY, "month", "TownCode", ENERGY),
                       new_location(spark, "energy-readings"))
    m = D.standardized_matrix(features_from(rows, read_towns(spark, tables_dir)))
    scored = m.finish(D.pca_labels(m), "pca-labels").select(ENTITY, "anomaly_pca_label")
    codes = (rows.where(F.col(ENTITY).isNotNull())
             .select(ENTITY, digit_code("TownCode").alias("istat_code"))
             .where(F.col("istat_code").isNotNull()).distinct())
    towns = read_towns(spark, tables_dir).where(F.col("istat_code").isNotNull()) \
        .select("istat_code", "istat").distinct()
    pod_towns = codes.join(feat.broadcast_if_small(towns), "istat_code").select(ENTITY, "istat").distinct()
    return (pod_towns.join(scored, ENTITY)
            .groupBy("istat").agg(F.count(F.lit(1)).alias("pods"),
                                  F.sum("anomaly_pca_label").cast("bigint").alias("flagged"))
            .withColumn("share", F.col("flagged") / F.col("pods")))


def compare_with_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODs PCA-flagged now against those PCA-flagged in the latest recorded run."""
    now = (D.pca_anomalies(spark, tables_dir).where(F.col("anomaly_pca_label") == 1)
           .select(ENTITY, F.lit(True).alias("in_current")))
    h = read_history(spark, tables_dir)
    latest = h.agg(F.max("insertion_time").alias("insertion_time"))
    last = (h.join(F.broadcast(latest), "insertion_time", "left_semi")
            .where(F.col("anomaly_pca_label") == 1).select(ENTITY).distinct()
            .withColumn("in_last_run", F.lit(True)))
    return (now.join(last, ENTITY, "full")
            .select(ENTITY, F.coalesce("in_current", F.lit(False)).alias("in_current"),
                    F.coalesce("in_last_run", F.lit(False)).alias("in_last_run")))


def pca_anomalies_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA reconstruction detector on monthly per-capita sums and means of all 23 measures."""
    features, cols = all_measure_features(readings(spark, tables_dir), read_towns(spark, tables_dir))
    m = D.standardized_matrix(features, cols)
    return m.finish(D.pca_labels(m), "pca-labels-all-measures")
