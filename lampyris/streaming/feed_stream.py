"""Streaming jobs over the live feed.

The feed is read as a file stream of messages.  Each micro-batch keeps the
earliest-arrived message of every body not seen in an earlier batch, parses
it and appends readings and quarantined messages to batch folders.  The
stream's checkpoint records which input it has committed, and every batch
folder is overwritten when a batch is replayed, so stopping and restarting
never loses or duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY
from lampyris.functions.columns import digit_code, utc_date
from lampyris.operators import features as feat
from lampyris.operators.ingest import spread
from lampyris.plans.feed import body_key
from lampyris.sources.feed import FEED, classify, feed_readings, quarantine
from lampyris.streaming.tablelog import latest_per_key, read_batches, write_batch


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages as a stream from parquet files landing under ``path``."""
    reader = spark.readStream.schema(FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None, mode="append") -> None:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def first_new_deliveries(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """(key, msg_seq) of the earliest message of each body ``key`` of a batch that was not seen before."""
    first = (batch.where(F.col("key").isNotNull()).groupBy("key")
             .agg(F.min(F.struct("arrived_at", "msg_seq")).alias("f"))
             .select("key", F.col("f.msg_seq").alias("msg_seq"))
             .where(F.col("msg_seq").isNotNull()))
    if seen is not None:
        first = first.join(seen.select("key"), "key", "left_anti")
    return first


def deliver(out_dir: str):
    """foreachBatch handler writing new readings, quarantined messages and seen body keys."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_batches(spark, f"{out_dir}/seen", before=batch_id)
        # A batch may have landed in few files, or most of it in one; parsed bodies are many times as large.
        classified = classify(spread(batch, "msg_seq")).withColumn("key", body_key()).drop("body").persist()
        write_batch(quarantine(classified), f"{out_dir}/quarantine", batch_id)
        kept = first_new_deliveries(classified, seen).persist()
        # The keys go first: once they are cached, Spark knows their size when it plans the join with the documents.
        write_batch(kept.select("key"), f"{out_dir}/seen", batch_id)
        new = classified.join(kept.select("msg_seq"), "msg_seq", "left_semi")
        write_batch(feed_readings(new, keep=("arrived_at",), is_spread=True), f"{out_dir}/readings", batch_id)
        kept.unpersist()
        classified.unpersist()

    return handle


def stream_feed_readings(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                         trigger: dict | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed stream into the readings table (redeliveries dropped); return the table."""
    run_batches(feed_stream(spark, feed_path, files_per_trigger), deliver(out_dir), checkpoint, trigger)
    return stream_readings_table(spark, out_dir)


def stream_readings_table(spark: SparkSession, out_dir: str, with_arrival: bool = False) -> DataFrame:
    log = read_batches(spark, f"{out_dir}/readings")
    if log is None:
        raise RuntimeError(f"no committed batches under {out_dir}")
    log = log.drop("batch")
    return log if with_arrival else log.drop("arrived_at")


def late_readings(readings: DataFrame, hours: float = 48.0) -> DataFrame:
    """Readings that arrived more than ``hours`` after their period ended (wall-clock, no zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    arrived = F.timestamp_diff("MICROSECOND", epoch, F.col("arrived_at"))
    ended = F.unix_micros(F.col("end_ts"))
    lateness = (arrived - ended) / F.lit(3_600_000_000.0)
    return (readings.where(F.col("end_ts").isNotNull())
            .select("msg_seq", ENTITY, "start_ts", "end_ts", "arrived_at", lateness.alias("lateness_hours"))
            .where(F.col("lateness_hours") > F.lit(hours)))


def stream_late_readings(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                         hours: float = 48.0, trigger: dict | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed stream and write late readings to their own table."""
    base = deliver(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base(batch, batch_id)
        new = read_batches(batch.sparkSession, f"{out_dir}/readings").where(F.col("batch") == batch_id)
        write_batch(late_readings(new.drop("batch"), hours), f"{out_dir}/late", batch_id)

    run_batches(feed_stream(spark, feed_path, files_per_trigger), handle, checkpoint, trigger)
    return read_batches(spark, f"{out_dir}/late").drop("batch")


def stream_monthly_energy(spark: SparkSession, feed_path: str, towns: DataFrame, out_dir: str,
                          checkpoint: str, trigger: dict | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Per-POD monthly per-capita energy kept up to date from the feed.

    A stateful streaming aggregation (state in the checkpoint) emits the new
    totals of every group a batch touches; they are upserted into a keyed
    table by appending them to its batch log, whose latest row per key is
    the current value.  Redelivered bodies are dropped by streaming
    deduplication before parsing.
    """
    stream = feed_stream(spark, feed_path, files_per_trigger)
    unique = stream.withColumn("key", body_key()).dropDuplicates(["key"]).drop("key")
    readings = feed_readings(classify(unique))
    joined = feat.joined_energy(readings, towns)
    value = F.col(f"{ENERGY}_normalized")
    groups = (joined.where(F.col("month").isNotNull()).groupBy(ENTITY, "month")
              .agg(F.sum(value).alias("energy_sum"), F.avg(value).alias("energy_mean"),
                   F.count(F.lit(1)).alias("readings")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{out_dir}/monthly", batch_id)

    run_batches(groups, handle, checkpoint, trigger, mode="update")
    log = read_batches(spark, f"{out_dir}/monthly")
    return latest_per_key(log, [ENTITY, "month"])


def town_day_partials(readings: DataFrame, towns: DataFrame) -> DataFrame:
    """Per (istat, day, POD): energy sum and readings, each reading once per distinct istat."""
    pairs = towns.where(F.col("istat_code").isNotNull()).select("istat_code", "istat").distinct()
    r = (readings.where(F.col("start_ts").isNotNull())
         .select(ENTITY, ENERGY, utc_date("start_ts").alias("day"),
                 digit_code("TownCode").alias("istat_code")))
    j = r.join(feat.broadcast_if_small(pairs), "istat_code")
    return (j.groupBy("istat", "day", ENTITY)
            .agg(F.sum(ENERGY).alias("energy"), F.count(F.lit(1)).alias("readings")))


def town_daily_table(partials: DataFrame) -> DataFrame:
    """Fold a log of (istat, day, POD) partials into per-town daily totals."""
    return (partials.groupBy("istat", "day")
            .agg(F.sum("energy").alias("energy"), F.sum("readings").cast("bigint").alias("readings"),
                 F.count_distinct(ENTITY).alias("pods")))


def stream_town_daily_energy(spark: SparkSession, feed_path: str, towns: DataFrame, out_dir: str,
                             checkpoint: str, trigger: dict | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Total live energy, readings and PODs per town and day, updated batch by batch."""
    base = deliver(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base(batch, batch_id)
        new = read_batches(batch.sparkSession, f"{out_dir}/readings").where(F.col("batch") == batch_id)
        write_batch(town_day_partials(new.drop("batch"), towns), f"{out_dir}/town_day", batch_id)

    run_batches(feed_stream(spark, feed_path, files_per_trigger), handle, checkpoint, trigger)
    return town_daily_table(read_batches(spark, f"{out_dir}/town_day"))


def reconcile(feed_readings_df: DataFrame, doc_readings: DataFrame) -> DataFrame:
    """Per POD: January-2025 periods only in the feed, only in documents, and in both."""
    def periods(df):
        start = F.col("start_ts")
        jan = (F.year(utc_date(start)) == 2025) & (F.month(utc_date(start)) == 1)
        return (df.where(F.col(ENTITY).isNotNull() & F.col("end_ts").isNotNull() & start.isNotNull() & jan)
                .select(ENTITY, "start_ts", "end_ts").distinct())
    f = periods(feed_readings_df).withColumn("in_feed", F.lit(True))
    d = periods(doc_readings).withColumn("in_docs", F.lit(True))
    both = f.join(d, [ENTITY, "start_ts", "end_ts"], "full")
    return both.groupBy(ENTITY).agg(
        F.count_if(F.col("in_feed") & F.col("in_docs").isNull()).alias("feed_only"),
        F.count_if(F.col("in_docs") & F.col("in_feed").isNull()).alias("documents_only"),
        F.count_if(F.col("in_feed") & F.col("in_docs")).alias("both"))
