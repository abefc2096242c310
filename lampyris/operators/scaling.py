"""Column-wise standardisation of the feature table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.config import ENTITY


def near_constant(var: float, mean: float, n: int) -> bool:
    """True when a variance is within floating-point rounding of zero."""
    eps = np.finfo(np.float64).eps
    return var <= n * eps * var + (n * abs(mean) * eps) ** 2


def fit_scaler(features: DataFrame, columns) -> tuple[list[float], list[float], int]:
    """Means and population standard deviations of ``columns`` in one pass.

    A column whose deviation is zero up to rounding gets a deviation of 1.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_pop(c).alias(f"v{i}")]
    row = features.agg(*aggs).first()
    n = row["n"]
    means, sds = [], []
    for i in range(len(columns)):
        m, v = row[f"m{i}"], row[f"v{i}"]
        if m is None:
            m, v = 0.0, 0.0
        means.append(float(m))
        sds.append(1.0 if near_constant(float(v), float(m), n) else float(np.sqrt(v)))
    return means, sds, n


def apply_scaler(features: DataFrame, columns, means, sds, key: str = ENTITY) -> DataFrame:
    """``key`` and ``features``: the array of z-scores of ``columns`` under given means and deviations."""
    z = [((F.col(c) - F.lit(m)) / F.lit(s)) for c, m, s in zip(columns, means, sds)]
    return features.select(key, F.array(*z).alias("features"))


def standardize(features: DataFrame, columns, key: str = ENTITY) -> DataFrame:
    """``key`` and ``features``: the array of z-scores of ``columns`` in order."""
    means, sds, _ = fit_scaler(features, columns)
    return apply_scaler(features, columns, means, sds, key)
