"""Principal-component reconstruction error on standardized vectors.

The covariance, its eigenvectors and the projections come from MLlib's PCA:
the covariance is a tree aggregate of a d × d Gramian, so only d² numbers
reach the driver whatever the number of rows, and projection runs inside the
JVM.  Components are kept until their cumulative variance share is strictly
above the target; the error is the mean square of the discarded coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.config import ENTITY, PCA_VARIANCE, ZERO_ERROR


@dataclass
class Spectrum:
    ratios: list[float]
    k: int
    model: PCAModel
    d: int


def kept_components(ratios, variance: float = PCA_VARIANCE) -> int:
    """Smallest count whose cumulative variance ratio is strictly above ``variance``."""
    cum = np.cumsum(ratios)
    above = np.nonzero(cum > variance)[0]
    return int(above[0]) + 1 if len(above) else len(ratios)


def fit_pca(z: DataFrame, variance: float = PCA_VARIANCE, d: int | None = None) -> Spectrum:
    """Fit all d components of the ``features`` arrays and choose k."""
    d = d or len(z.select("features").first()["features"])
    vec = z.select(array_to_vector("features").alias("v"))
    model = PCA(k=d, inputCol="v", outputCol="pcs").fit(vec)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(ratios)
    ratios = [r / total for r in ratios] if total > 0 else ratios
    return Spectrum(ratios, kept_components(ratios, variance), model, d)


def spectrum_table(spark, s: Spectrum) -> DataFrame:
    cum = np.cumsum(s.ratios)
    rows = [(i + 1, float(r), float(c), i + 1 <= s.k) for i, (r, c) in enumerate(zip(s.ratios, cum))]
    return spark.createDataFrame(
        rows, "component int, explained_ratio double, cumulative_ratio double, kept boolean")


def coordinates(z: DataFrame, s: Spectrum, key: str = ENTITY) -> DataFrame:
    """``key``, ``features`` and ``coords``: all d principal coordinates of each row."""
    projected = s.model.setInputCol("_v").setOutputCol("_pcs").transform(
        z.withColumn("_v", array_to_vector("features")))
    return projected.select(key, "features", vector_to_array("_pcs").alias("coords"))


def projection(z: DataFrame, s: Spectrum, key: str = ENTITY) -> DataFrame:
    """``key`` and ``pcs``: the coordinates on the k kept components."""
    return coordinates(z, s, key).select(key, F.slice("coords", 1, s.k).alias("pcs"))


def reconstruction_error(z: DataFrame, s: Spectrum, key: str = ENTITY) -> DataFrame:
    """``key`` and ``reconstruction_error``: mean squared residual after keeping k components."""
    rest = F.slice("coords", s.k + 1, max(s.d - s.k, 1)) if s.k < s.d else F.array().cast("array<double>")
    sq = F.aggregate(rest, F.lit(0.0), lambda acc, x: acc + x * x) / F.lit(float(s.d))
    err = F.when(sq < F.lit(ZERO_ERROR), F.lit(0.0)).otherwise(sq)
    return coordinates(z, s, key).select(key, err.alias("reconstruction_error"))


def residuals(z: DataFrame, s: Spectrum, key: str = ENTITY) -> DataFrame:
    """``key``, ``features`` and ``residuals``: each feature minus its projection on the k kept components."""
    basis = s.model.pc.toArray()
    left = []
    for weights in basis[:, s.k:]:
        terms = [F.col("coords")[s.k + j] * F.lit(float(w)) for j, w in enumerate(weights)]
        left.append(sum(terms, F.lit(0.0)))
    return coordinates(z, s, key).select(key, "features", F.array(*left).alias("residuals"))
