"""From readings and towns to the per-POD monthly feature table.

Readings meet towns on the integer value of their codes.  Towns are a small
dimension, so the join broadcasts it after checking its row count; above the
limit it falls back to a shuffled join, which adaptive execution can split
when one town holds a large share of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY, MEASURES
from lampyris.functions.columns import digit_code

# Largest lookup broadcast to every task; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def per_capita(value: Column, population: Column) -> Column:
    """value / population; null when either is null or the population is zero."""
    return F.when(population != 0, value / population.cast("double"))


def join_towns(readings: DataFrame, towns: DataFrame, town_cols=("population",),
               broadcast: bool = True) -> DataFrame:
    """Pair each reading with every town whose code equals its TownCode as integers.

    Repeated town codes multiply readings; codes that are not digit strings
    match nothing.  ``towns`` must carry ``istat_code`` (see ``with_town_code``).
    """
    dim = towns.where(F.col("istat_code").isNotNull()).select("istat_code", *town_cols)
    if broadcast:
        dim = broadcast_if_small(dim)
    keyed = readings.withColumn("_town_code", digit_code("TownCode"))
    return (keyed.join(dim, keyed["_town_code"] == dim["istat_code"], "inner")
            .drop("_town_code", "istat_code"))


def joined_energy(readings: DataFrame, towns: DataFrame, measures=(ENERGY,), keep=()) -> DataFrame:
    """Joined rows with ``{measure}_normalized`` = measure / population for each measure."""
    needed = [ENTITY, "month", "TownCode", *measures, *keep]
    joined = join_towns(readings.select(*needed), towns)
    return joined.select(ENTITY, "month", *keep,
                         *[per_capita(F.col(m), F.col("population")).alias(f"{m}_normalized")
                           for m in measures])


def monthly_energy(joined: DataFrame, measure: str = ENERGY) -> DataFrame:
    """Sum, mean and row count of per-capita energy per (POD, month); null months dropped."""
    value = F.col(f"{measure}_normalized")
    return (joined.where(F.col("month").isNotNull())
            .groupBy(ENTITY, "month")
            .agg(F.sum(value).alias("energy_sum"), F.avg(value).alias("energy_mean"),
                 F.count(F.lit(1)).alias("readings")))


def months_present(monthly: DataFrame) -> list[int]:
    """Sorted distinct months of a monthly table (at most twelve values)."""
    return sorted(r[0] for r in monthly.select("month").distinct().collect())


def months_covered(monthly: DataFrame) -> list[int]:
    """Months in which at least half as many PODs report as in the busiest one.

    A feed of one month also carries a few periods from just before and after
    it; hardly any POD reports in those months.
    """
    pods = {r["month"]: r["n"] for r in monthly.where(F.col(ENTITY).isNotNull() & F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(m for m, n in pods.items() if 2 * n >= max(pods.values()))


def month_coverage(monthly: DataFrame, total_months: int) -> DataFrame:
    """Months each non-null POD has, against the number of months present."""
    return (monthly.where(F.col(ENTITY).isNotNull())
            .groupBy(ENTITY).agg(F.count(F.lit(1)).alias("months"))
            .select(ENTITY, "months", F.lit(total_months).cast("bigint").alias("total_months"),
                    (F.col("months") == F.lit(total_months)).alias("complete")))


def missing_months(monthly: DataFrame, months) -> DataFrame:
    """PODs lacking some of ``months``, with the count and sorted list of the months they lack."""
    months = sorted(int(m) for m in months)
    every = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<int>")
    return (monthly.where(F.col(ENTITY).isNotNull() & F.col("month").isin(months))
            .groupBy(ENTITY)
            .agg(F.count(F.lit(1)).alias("months"), F.collect_set(F.col("month").cast("int")).alias("_have"))
            .where(F.col("months") < len(months))
            .select(ENTITY, "months", (F.lit(len(months)) - F.col("months")).alias("missing"),
                    F.array_sort(F.array_except(every, "_have")).alias("missing_months")))


def feature_columns(months, measure: str = ENERGY) -> list[str]:
    return ([f"{measure}_sum_{m}" for m in months] + [f"{measure}_mean_{m}" for m in months])


def pivot_features(monthly: DataFrame, months, measure: str = ENERGY,
                   required=None) -> DataFrame:
    """One row per POD holding a group for every required month; sums then means per month.

    ``required`` defaults to ``months``.  A single pivot computes both
    aggregates; each cell comes from exactly one monthly row.
    """
    months = sorted(months)
    required = sorted(required) if required is not None else months
    keep = (monthly.where(F.col(ENTITY).isNotNull() & F.col("month").isin(required))
            .groupBy(ENTITY).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(required)).select(ENTITY))
    cells = monthly.where(F.col("month").isin(months)).join(keep, ENTITY, "left_semi")
    wide = (cells.groupBy(ENTITY).pivot("month", months)
            .agg(F.first("energy_sum").alias("s"), F.first("energy_mean").alias("m")))
    out = [F.col(ENTITY)]
    out += [F.col(f"{m}_s").alias(f"{measure}_sum_{m}") for m in months]
    out += [F.col(f"{m}_m").alias(f"{measure}_mean_{m}") for m in months]
    return wide.select(*out)


def complete_rows(features: DataFrame, columns) -> DataFrame:
    """Feature rows with no null and no NaN in ``columns``."""
    return features.dropna(subset=list(columns))


def measure_profile(readings: DataFrame, towns: DataFrame, measures=MEASURES) -> DataFrame:
    """Per (POD, month, measure): sum, mean and non-null count of measure / population."""
    joined = joined_energy(readings, towns, measures)
    joined = joined.where(F.col(ENTITY).isNotNull() & F.col("month").isNotNull())
    aggs = []
    for m in measures:
        v = F.col(f"{m}_normalized")
        aggs += [F.sum(v).alias(f"{m}__sum"), F.avg(v).alias(f"{m}__mean"),
                 F.count(v).alias(f"{m}__present")]
    wide = joined.groupBy(ENTITY, "month").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__sum").alias("value_sum"),
                 F.col(f"{m}__mean").alias("value_mean"),
                 F.col(f"{m}__present").alias("present"))
        for m in measures]))
    return wide.select(ENTITY, "month", stacked.alias("r")).select(ENTITY, "month", "r.*")
