"""Score live readings on arrival with a PCA model fitted on uploaded readings.

The model (scaling, components and error threshold) is fitted once and saved;
every batch, and a stream restarted from its checkpoint, scores with the saved
one, so a reading's score depends on nothing else in the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENTITY, MEASURES, PCA_QUANTILE
from lampyris.functions.quantiles import exact_percentile
from lampyris.operators import pca
from lampyris.operators.scaling import apply_scaler, fit_scaler
from lampyris.streaming.feed_stream import deliver, feed_stream, run_batches
from lampyris.streaming.tablelog import path_exists, read_batches, write_batch
from lampyris.workspace import materialize, write_table

ROW = ("msg_seq", "line_no", ENTITY, "start_ts")


@dataclass
class ReadingModel:
    means: list[float]
    sds: list[float]
    spectrum: pca.Spectrum
    threshold: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model; the settings come last, so a half-written model is not loaded."""
        s = self.spectrum
        s.model.write().overwrite().save(f"{path}/components")
        write_table(spark.createDataFrame([(self.means, self.sds, s.ratios, s.k, self.threshold)],
                                          "means array<double>, sds array<double>, ratios array<double>, k int, threshold double"),
                    f"{path}/settings")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ReadingModel:
        r = spark.read.parquet(f"{path}/settings").first()
        spectrum = pca.Spectrum(r["ratios"], r["k"], PCAModel.load(f"{path}/components"), len(r["means"]))
        return ReadingModel(r["means"], r["sds"], spectrum, r["threshold"])


def finite(measure: str) -> Column:
    return F.coalesce(F.abs(measure) < F.lit(float("inf")), F.lit(False))


def all_finite() -> Column:
    """Whether every measure of a reading is a finite number."""
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & finite(m)
    return ok


def fit_readings(readings: DataFrame, quantile: float = PCA_QUANTILE) -> ReadingModel:
    """Fit scaling, components and the error threshold on the readings that have every measure."""
    # Filtered once the measures are stored: a filter on parsed values is pushed below the parsing and repeats it.
    rows = materialize(readings.select("doc_id", *MEASURES)).where(all_finite())
    means, sds, _ = fit_scaler(rows, MEASURES)
    z = apply_scaler(rows, MEASURES, means, sds, key="doc_id")
    spectrum = pca.fit_pca(z, d=len(MEASURES))
    errors = materialize(pca.reconstruction_error(z, spectrum, key="doc_id"))
    return ReadingModel(means, sds, spectrum, exact_percentile(errors, "reconstruction_error", quantile))


def score_readings(readings: DataFrame, model: ReadingModel) -> DataFrame:
    """Reconstruction error and label of each reading; both null when a measure is missing."""
    # Readings that lack a measure take a stand-in through the projection and lose the error, so one pass serves all.
    filled = readings.select(F.struct(*ROW, all_finite().alias("whole")).alias("row"),
                             *[F.when(finite(m), F.col(m)).otherwise(F.lit(0.0)).alias(m) for m in MEASURES])
    errors = pca.reconstruction_error(apply_scaler(filled, MEASURES, model.means, model.sds, key="row"),
                                      model.spectrum, key="row")
    error = F.when(F.col("row.whole"), F.col("reconstruction_error"))
    threshold = F.lit(model.threshold).cast("double")
    return errors.select(*[f"row.{c}" for c in ROW], error.alias("reconstruction_error"), threshold.alias("threshold"),
                         (error > threshold).cast("int").alias("anomaly_pca_label"))


def stream_reading_anomalies(spark: SparkSession, feed_path: str, uploaded: DataFrame, out_dir: str, checkpoint: str,
                             trigger: dict | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed stream and append every new reading's score to a table; return the table.

    ``uploaded`` readings fit the model on the first start only.
    """
    saved = f"{out_dir}/model"
    if not path_exists(spark, f"{saved}/settings/_SUCCESS"):
        fit_readings(uploaded).save(spark, saved)
    model, base = ReadingModel.load(spark, saved), deliver(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base(batch, batch_id)
        new = read_batches(batch.sparkSession, f"{out_dir}/readings").where(F.col("batch") == batch_id)
        write_batch(score_readings(new, model), f"{out_dir}/scores", batch_id)

    run_batches(feed_stream(spark, feed_path, files_per_trigger), handle, checkpoint, trigger)
    return read_batches(spark, f"{out_dir}/scores").drop("batch")
