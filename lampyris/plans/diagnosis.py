"""Why a POD was flagged: what its trusted readings say about faults, peaks and lasting changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.functions.columns import utc_date
from lampyris.plans.history import latest_run_flags
from lampyris.plans.quality import dedupe_readings
from lampyris.plans.validation import check_readings
from lampyris.workspace import new_location, write_table

NIGHT, DAY = (22, 3), (9, 15)


def within_hours(ts: str, span: tuple[int, int]) -> Column:
    """Whether a timestamp's UTC clock lies in ``[from, to)`` hours; a span may run past midnight."""
    hour = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3.6e9)
    after, before = hour >= F.lit(span[0]), hour < F.lit(span[1])
    return after & before if span[0] < span[1] else after | before


def is_finite(number: str) -> Column:
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))


def diagnose(pods: DataFrame, readings: DataFrame) -> DataFrame:
    """Signs of faults, peaks and bad data in the ``readings`` of each of the distinct ``pods``.

    Only trusted readings with a finite power count, but for ``readings`` and
    ``doubtful_share``.  Lamps that are dark at night raise ``dark_share``,
    lamps on by day ``day_ratio``; ``peak_ratio`` sets the month of the highest
    power at night against all others.
    """
    checked = check_readings(readings.join(pods, ENTITY, "left_semi"))
    usable = F.col("trusted") & is_finite("TotalActivePower")
    power = F.when(usable, F.col("TotalActivePower"))
    night, day = (F.when(within_hours("start_ts", span), power) for span in (NIGHT, DAY))
    rated = is_finite("TotalApparentPower")
    monthly = checked.groupBy(ENTITY, F.trunc(utc_date("start_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~F.col("trusted")).alias("doubtful"),
        F.count_if(night == 0).alias("dark"), F.sum(night).alias("night"), F.count(night).alias("nights"),
        F.sum(day).alias("day"), F.count(day).alias("days"),
        F.sum(F.when(rated, power)).alias("rated"), F.sum(F.when(rated & power.isNotNull(), F.col("TotalApparentPower"))).alias("apparent"))
    lit_months = F.array_sort(F.collect_list(F.when(F.col("nights") > 0, F.struct("month", "night", "nights", (F.col("night") / F.col("nights")).alias("mean")))))
    total = monthly.groupBy(ENTITY).agg(*[F.sum(c).alias(c) for c in monthly.columns[2:]], lit_months.alias("months"))
    highest = F.array_max(F.transform("months", lambda m: m["mean"]))
    peak = F.get(F.filter("months", lambda m: F.abs(m["mean"] - highest) <= F.lit(1e-9) * F.abs(highest)), 0)
    peaked = total.withColumn("peak", peak)
    rest = F.filter("months", lambda m: m["month"] != F.col("peak.month"))
    others = F.try_divide(F.aggregate(rest, F.lit(0.0), lambda s, m: s + m["night"]), F.col("nights") - F.col("peak.nights"))
    signs = peaked.select(
        ENTITY, "readings", F.try_divide("doubtful", "readings").alias("doubtful_share"), F.try_divide("dark", "nights").alias("dark_share"),
        F.try_divide(F.try_divide("day", "days"), F.try_divide("night", "nights")).alias("day_ratio"),
        F.try_divide("rated", "apparent").alias("power_factor"), F.col("peak.month").alias("peak_month"),
        F.try_divide(F.col("peak.mean"), others).alias("peak_ratio"))
    return pods.join(signs, ENTITY, "left").withColumn("readings", F.coalesce("readings", F.lit(0)))


def diagnose_flagged_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signs of a fault, a peak or bad data for each POD that the latest run flagged."""
    flagged = latest_run_flags(spark, tables_dir).select(ENTITY).distinct()
    return diagnose(flagged, dedupe_readings(spark, tables_dir))


def level_changes(readings: DataFrame, least: int = 5) -> DataFrame:
    """The moment that best parts each POD's power into a level before and one after.

    A POD's readings are split where the squared differences from the two
    sides' means are smallest, with at least ``least`` readings on each side;
    the earliest of equally good splits wins.  PODs whose power never changes
    or that have too few readings have no row.
    """
    pod = Window.partitionBy(ENTITY)
    before = pod.orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    centred = readings.select(ENTITY, "start_ts", F.col("TotalActivePower").alias("p")).withColumn("mean", F.avg("p").over(pod))
    off = F.col("p") - F.col("mean")
    moments = (centred.groupBy(ENTITY, "start_ts")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(off).alias("off"), F.sum(off * off).alias("squares"),
                    F.first("mean").alias("mean"), F.min("p").alias("low"), F.max("p").alias("high"))
               .select(ENTITY, "start_ts", "mean", F.sum("n").over(pod).alias("readings"), F.sum("squares").over(pod).alias("total"),
                       (F.min("low").over(pod) < F.max("high").over(pod)).alias("varies"),
                       F.sum("n").over(before).alias("n1"), F.sum("off").over(before).alias("off1"), F.sum("off").over(pod).alias("all_off")))
    n2, off2 = F.col("readings") - F.col("n1"), F.col("all_off") - F.col("off1")
    gain = F.col("off1") ** 2 / F.col("n1") + off2 ** 2 / n2
    splits = (moments.where(F.col("varies") & (F.col("n1") >= least) & (n2 >= least))
              .select(ENTITY, F.col("start_ts").alias("changed_at"), (F.col("mean") + F.col("off1") / F.col("n1")).alias("power_before"),
                      (F.col("mean") + off2 / n2).alias("power_after"), (gain / F.col("total")).alias("explained"), "readings"))
    best = splits.withColumn("most", F.max("explained").over(pod)).where(F.col("explained") >= F.col("most") - F.lit(1e-9))
    return best.groupBy(ENTITY).agg(F.min_by(F.struct(*splits.columns[1:]), "changed_at").alias("s")).select(ENTITY, "s.*")


def power_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each POD's power at night changed for good, and from what level to what."""
    rows = dedupe_readings(spark, tables_dir).where(within_hours("start_ts", NIGHT) & is_finite("TotalActivePower"))
    return write_table(level_changes(rows), new_location(spark, "power-levels"))
