"""Check readings against the physical ties between their measures.

Energy is power over time, total power is the sum of the phases, and active
power is apparent power times the power factor.  A reading that breaks a tie
is kept apart, so that an energy spike does not distort the monthly sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY
from lampyris.plans.readings import readings
from lampyris.workspace import new_location

CHECKS = ("energy_ok", "power_ok", "factor_ok")
PHASES = (1, 2, 3)


def _known(name: str) -> Column:
    """The measure, with NaN read as missing."""
    return F.when(~F.isnan(name), F.col(name))


def agree(a: Column, b: Column, absolute: float, relative: float) -> Column:
    """Whether two numbers are equal up to the tolerances; null when either is missing."""
    return F.abs(a - b) <= F.lit(absolute) + F.lit(relative) * F.greatest(F.abs(a), F.abs(b))


def check_readings(rows: DataFrame, absolute: float = 0.01, relative: float = 0.01) -> DataFrame:
    """Add the three checks, ``trusted`` and the names of the ``failed_checks``.

    A check that lacks a value is null and does not condemn the reading, but
    one phase that disagrees fails ``factor_ok`` whatever the others lack.
    """
    hours = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(3.6e9)
    same = lambda a, b: agree(a, b, absolute, relative)
    power = _known("TotalActivePower")
    phase_power = [_known(f"Phase{p}ActivePower") for p in PHASES]
    factors = [same(w, _known(f"Phase{p}PowerFactor") * _known(f"Phase{p}ApparentPower"))
               for p, w in zip(PHASES, phase_power)]
    checked = rows.select(
        "*", same(_known(ENERGY), power * hours).alias("energy_ok"),
        same(power, reduce(Column.__add__, phase_power)).alias("power_ok"),
        # SQL's AND: false if any is false, else null if any is null.
        reduce(Column.__and__, factors).alias("factor_ok"))
    failed = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in CHECKS]))
    return checked.withColumn("failed_checks", failed).withColumn("trusted", F.size("failed_checks") == 0)


def write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write trusted and quarantined readings in one pass and return them all.

    ``path/trusted=true`` is the table of trusted readings, ``path/trusted=false``
    the quarantine with the checks each reading failed.
    """
    checked.write.mode("overwrite").partitionBy("trusted").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def validate_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every reading with its checks, after writing the trusted and the quarantine table."""
    checked = write_checked(check_readings(readings(spark, tables_dir)), output or new_location(spark, "checked"))
    return checked.select("doc_id", "line_no", ENTITY, "start_ts", ENERGY, *CHECKS, "trusted")
