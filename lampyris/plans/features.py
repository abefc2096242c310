"""Jobs that turn readings and towns into monthly per-capita features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY, MEASURES
from lampyris.functions.columns import digit_code
from lampyris.operators import features as feat
from lampyris.plans.readings import readings
from lampyris.sources.tables import read_table
from lampyris.sources.towns import TOWNS, read_towns
from lampyris.workspace import new_location, write_table

log = logging.getLogger(__name__)


def joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings paired with their towns, with per-capita energy."""
    return feat.joined_energy(readings(spark, tables_dir), read_towns(spark, tables_dir))


def monthly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table written under the checkpoint folder and read back.

    Jobs that need the month list before their main pass read the documents
    once this way; the written table (PODs x months) is small next to the
    readings, and nothing stays cached after the job.
    """
    return write_table(feat.monthly_energy(joined_rows(spark, tables_dir)), new_location(spark, "monthly"))


def monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and mean of per-capita energy and reading count per (POD, month).

    Null months are dropped; a null POD is a group of its own; years merge.
    """
    return feat.monthly_energy(joined_rows(spark, tables_dir))


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months each POD has after the town join and whether it has them all."""
    m = monthly_table(spark, tables_dir)
    return feat.month_coverage(m, len(feat.months_present(m)))


def monthly_energy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per POD and month, per-capita energy and its change from the POD's previous month.

    A sudden step up or down (lamps failing, a meter replaced, a circuit
    added) shows as a large ``change`` between consecutive reported months;
    ``prev_month`` names the month compared against, which is not the
    calendar month before when the POD skipped one.  The window holds one
    POD's months, at most twelve rows, however skewed the readings are.
    """
    m = feat.monthly_energy(joined_rows(spark, tables_dir)).where(F.col(ENTITY).isNotNull())
    before = Window.partitionBy(ENTITY).orderBy("month")
    prev_sum = F.lag("energy_sum").over(before)
    return m.select(ENTITY, "month", "energy_sum",
                    F.lag("month").over(before).alias("prev_month"),
                    prev_sum.alias("prev_energy_sum"),
                    (F.col("energy_sum") - prev_sum).alias("change"),
                    F.when(prev_sum != 0, (F.col("energy_sum") - prev_sum) / F.abs(prev_sum)).alias("relative_change"))


def pod_missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODs that miss some month present in the joined data, and which months they miss.

    These are the PODs ``build_features`` leaves out; the list tells a gap in
    uploads (one month) from a POD that started or stopped reporting (a run
    of months at either end).  Each POD holds at most twelve months, so the
    per-POD month set stays small however many readings it has.
    """
    m = monthly_table(spark, tables_dir)
    return feat.missing_months(m, feat.months_present(m))


def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months present among joined rows, ascending, with their row counts."""
    return (joined_rows(spark, tables_dir).where(F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("rows")).orderBy("month"))


def feature_table(monthly: DataFrame, required_months=None, output: str | None = None) -> tuple[DataFrame, dict]:
    """Write the feature table of a monthly table; return it with row, POD and month counts.

    Without ``required_months`` a POD must have every month present in the
    joined data; with it, every listed month (other months are ignored).
    The counts are gathered by observing the write, not by extra passes.
    """
    months = feat.months_present(monthly)
    wanted = sorted(required_months) if required_months is not None else months
    wide = feat.pivot_features(monthly, wanted, required=wanted)
    obs = Observation("features")
    observed = wide.observe(obs, F.count(F.lit(1)).alias("rows"),
                            F.count(ENTITY).alias("pods"))
    path = output or new_location(monthly.sparkSession, "features")
    table = write_table(observed, path)
    stats = dict(obs.get)
    stats["months"] = len(months)
    stats["month_list"] = months
    log.info("feature table %s: %s", path, stats)
    return table, stats


def features_from(readings: DataFrame, towns: DataFrame, required_months=None) -> DataFrame:
    """The feature table of any readings and coded towns, whatever they were read from."""
    monthly = write_table(feat.monthly_energy(feat.joined_energy(readings, towns)), new_location(readings.sparkSession, "monthly"))
    return feature_table(monthly, required_months)[0]


def build_feature_table(spark: SparkSession, tables_dir: str, required_months=None) -> DataFrame:
    """The feature table of a data folder's documents and towns."""
    return features_from(readings(spark, tables_dir), read_towns(spark, tables_dir), required_months)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per POD seen in every month present, monthly per-capita sums then means."""
    return build_feature_table(spark, tables_dir)


def build_features_required_months(spark: SparkSession, tables_dir: str,
                                   required_months=tuple(range(1, 13))) -> DataFrame:
    """As ``build_features`` but a POD needs exactly the listed months."""
    return build_feature_table(spark, tables_dir, required_months)


def feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != ENTITY]


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and NaNs per column of the feature table (NaN is not null)."""
    features = build_features(spark, tables_dir)
    cols = features.columns
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nan = F.count_if(F.isnan(F.col(c))) if c != ENTITY else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{c}__nans"))
    row = features.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__nans").alias("nans")) for c in cols]))
    return row.select(stacked.alias("r")).select("r.*")


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of volume checks for a run: readings, joined rows, PODs, months and features.

    The documents are flattened once, into energy and readings per POD, month
    and town code; every count is read off that small table.
    """
    groups = write_table(readings(spark, tables_dir).groupBy(ENTITY, "month", "TownCode").agg(
        F.sum(ENERGY).alias(ENERGY), F.count(F.lit(1)).alias("readings")), new_location(spark, "statistics"))
    n_readings = groups.agg(F.sum("readings")).first()[0] or 0
    joined = feat.joined_energy(groups, read_towns(spark, tables_dir), keep=("readings",))
    j = joined.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("rows"),
                   F.count_distinct(ENTITY).alias("pods"),
                   F.max(F.col(ENTITY).isNull().cast("int")).alias("null_pod"),
                   F.count_distinct("month").alias("months")).first()
    features, _ = feature_table(feat.monthly_energy(joined))
    names = feature_names(features)
    counts = features.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(_complete(names)).alias("complete")).first()
    row = (n_readings, j["rows"], j["pods"] + (j["null_pod"] or 0), j["months"],
           counts["rows"], counts["complete"])
    return spark.createDataFrame(
        [row], "readings bigint, joined_rows bigint, joined_pods bigint, months bigint, "
               "feature_rows bigint, complete_rows bigint")


def _complete(names):
    ok = F.lit(True)
    for c in names:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def monthly_measure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (POD, month, measure): sum, mean and count of every measure per inhabitant."""
    return feat.measure_profile(readings(spark, tables_dir), read_towns(spark, tables_dir))


def unmatched_town_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading town codes that match no town, with their readings and distinct PODs."""
    r = readings(spark, tables_dir).select("TownCode", ENTITY,
                                           digit_code("TownCode").alias("code"))
    codes = read_towns(spark, tables_dir).where(F.col("istat_code").isNotNull()) \
        .select(F.col("istat_code").alias("code")).distinct()
    lost = r.join(feat.broadcast_if_small(codes), "code", "left_anti")
    return lost.groupBy("TownCode").agg(F.count(F.lit(1)).alias("readings"),
                                        F.count_distinct(ENTITY).alias("pods"))


def towns_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Town codes that repeat or carry a null or zero population."""
    towns = read_table(spark, tables_dir, "towns", TOWNS)
    full = F.struct(*[F.col(f.name) for f in TOWNS.fields])
    bad = F.col("population").isNull() | (F.col("population") == 0)
    g = towns.groupBy("istat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(full).alias("distinct_rows"),
        F.count_distinct("population").alias("populations"),
        F.count_if(bad).alias("bad_population"))
    return (g.where((F.col("rows") > 1) | (F.col("bad_population") > 0))
            .select("istat", "rows", "distinct_rows", "populations", "bad_population"))


def all_measure_features(readings: DataFrame, towns: DataFrame, months_of=feat.months_present) -> tuple[DataFrame, list[str]]:
    """Per POD seen in every month, the monthly per-capita sum and mean of all 23 measures; and the columns' names.

    ``months_of`` tells the months to use from the monthly table.
    """
    home = new_location(readings.sparkSession, "all-measures")
    joined = feat.joined_energy(readings, towns, MEASURES).where(F.col("month").isNotNull())
    aggs = []
    for m in MEASURES:
        v = F.col(f"{m}_normalized")
        aggs += [F.sum(v).alias(f"{m}__s"), F.avg(v).alias(f"{m}__m")]
    monthly = write_table(joined.groupBy(ENTITY, "month").agg(*aggs), f"{home}/monthly")
    months = months_of(monthly)
    monthly = monthly.where(F.col("month").isin(months))
    keep = (monthly.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY)
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(months)).select(ENTITY))
    wide = monthly.join(keep, ENTITY, "left_semi").groupBy(ENTITY).pivot("month", months).agg(
        *[F.first(f"{m}__{k}").alias(f"{m}__{k}") for m in MEASURES for k in ("s", "m")])
    cols = [f"{mo}_{m}__{k}" for k in ("s", "m") for m in MEASURES for mo in months]
    return write_table(wide.select(ENTITY, *[F.col(c) for c in cols]), f"{home}/features"), cols
