"""Incremental loads of uploaded documents by receipt time.

Each increment takes the documents received after the stored high-water mark
and up to a new mark, writes its result under a folder named by the starting
mark (overwritten if the increment is retried) and only then records the new
mark.  A restart resumes from the last recorded mark, so a stop at any point
neither loses nor duplicates rows, whatever the increment sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY
from lampyris.operators import features as feat
from lampyris.operators.ingest import flatten_documents
from lampyris.streaming.tablelog import latest_per_key, read_batches, write_batch

_EPOCH = dt.datetime(1970, 1, 1)


def mark_id(mark: dt.datetime | None) -> int:
    """Folder id of an increment: microseconds of its starting mark since 1970."""
    if mark is None:
        return 0
    return int((mark - _EPOCH) / dt.timedelta(microseconds=1)) + 1


def committed_mark(spark: SparkSession, table: str):
    """The last recorded high-water mark of a table (None before the first increment)."""
    marks = read_batches(spark, f"{table}/_marks")
    if marks is None:
        return None
    return marks.agg(F.max("mark")).first()[0]


def record_mark(spark: SparkSession, table: str, start, mark) -> None:
    row = spark.createDataFrame([(mark,)], "mark timestamp_ntz")
    write_batch(row, f"{table}/_marks", mark_id(start))


def _increment(docs: DataFrame, start, upto) -> DataFrame:
    cond = F.col("received_at") <= F.lit(upto).cast("timestamp_ntz")
    if start is not None:
        cond = cond & (F.col("received_at") > F.lit(start).cast("timestamp_ntz"))
    return docs.where(cond)


def ingest_increment(docs: DataFrame, table: str, upto, stop_before_mark: bool = False):
    """Load the documents received after the table's mark and up to ``upto``.

    Returns the new mark.  ``stop_before_mark`` leaves the increment written
    but unrecorded, as a crash between the two steps would.
    """
    spark = docs.sparkSession
    start = committed_mark(spark, table)
    if start is not None and upto <= start:
        return start
    readings = flatten_documents(_increment(docs, start, upto))
    write_batch(readings, f"{table}/readings", mark_id(start))
    if not stop_before_mark:
        record_mark(spark, table, start, upto)
    return upto


def readings_table(spark: SparkSession, table: str) -> DataFrame:
    """Readings of all recorded increments (an unrecorded retry is not visible)."""
    log = read_batches(spark, f"{table}/readings")
    marks = read_batches(spark, f"{table}/_marks")
    if log is None or marks is None:
        raise RuntimeError(f"no committed increments under {table}")
    return log.join(marks.select("batch"), "batch", "left_semi").drop("batch")


def _partials(readings: DataFrame, towns: DataFrame) -> DataFrame:
    joined = feat.joined_energy(readings, towns).where(F.col("month").isNotNull())
    v = F.col(f"{ENERGY}_normalized")
    return joined.groupBy(ENTITY, "month").agg(
        F.sum(v).alias("energy_sum"), F.count(v).alias("energy_count"),
        F.count(F.lit(1)).alias("readings"))


def _add(a: str, b: str):
    x, y = F.col(a), F.col(b)
    return F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y)


def merge_monthly_increment(docs: DataFrame, towns: DataFrame, table: str, upto,
                            stop_before_mark: bool = False):
    """Merge one increment's monthly groups into the keyed (POD, month) table.

    The groups an increment touches are combined with their current totals
    and appended to the table's batch log; untouched keys keep their rows.
    """
    spark = docs.sparkSession
    start = committed_mark(spark, table)
    if start is not None and upto <= start:
        return start
    new = _partials(flatten_documents(_increment(docs, start, upto)), towns)
    current = monthly_state(spark, table, internal=True)
    if current is not None:
        cur = current.select(F.col(ENTITY).alias("old_pod"), F.col("month").alias("old_month"),
                             *[F.col(c).alias(f"old_{c}") for c in ("energy_sum", "energy_count", "readings")])
        # A null POD is a group of its own, so keys match null-safely.
        on = F.col(ENTITY).eqNullSafe(F.col("old_pod")) & (F.col("month") == F.col("old_month"))
        new = (new.join(cur, on, "left")
               .select(ENTITY, "month",
                       _add("energy_sum", "old_energy_sum").alias("energy_sum"),
                       (F.col("energy_count") + F.coalesce("old_energy_count", F.lit(0))).alias("energy_count"),
                       (F.col("readings") + F.coalesce("old_readings", F.lit(0))).alias("readings")))
    write_batch(new, f"{table}/monthly", mark_id(start))
    if not stop_before_mark:
        record_mark(spark, table, start, upto)
    return upto


def monthly_state(spark: SparkSession, table: str, internal: bool = False) -> DataFrame | None:
    """Current (POD, month) totals: the latest recorded row of each key."""
    log = read_batches(spark, f"{table}/monthly")
    marks = read_batches(spark, f"{table}/_marks")
    if log is None or marks is None:
        return None
    log = log.join(marks.select("batch"), "batch", "left_semi")
    state = latest_per_key(log, [ENTITY, "month"])
    if internal:
        return state
    return state.select(ENTITY, "month", "energy_sum",
                        F.when(F.col("energy_count") > 0, F.col("energy_sum") / F.col("energy_count"))
                        .alias("energy_mean"), "readings")
