"""Batch jobs over the live feed table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENTITY, MEASURES
from lampyris.operators import features as feat
from lampyris.sources.feed import classify, feed_readings, quarantine, read_feed, value_kinds
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table


def body_key(body="body"):
    """A fixed-size key for comparing whole bodies (SHA-256 of the text)."""
    return F.sha2(F.col(body), 256)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """(key, msg_seq) of the earliest-arrived message of each distinct non-null body.

    The minimum is taken per body with partial aggregation, so a body
    delivered very often costs no more than any other.
    """
    first = F.min(F.struct("arrived_at", "msg_seq"))
    return (feed.where(F.col("body").isNotNull()).groupBy(body_key().alias("key"))
            .agg(first.alias("f")).select("key", F.col("f.msg_seq").alias("msg_seq")))


def ingest_feed_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse every feed body into readings; bodies that do not parse go to a quarantine table."""
    # Parsed once and reused by both outputs.
    classified = classify(read_feed(spark, tables_dir)).persist()
    base = output or new_location(spark, "feed-ingest")
    write_table(quarantine(classified), f"{base}/quarantine")
    table = write_table(feed_readings(classified), f"{base}/readings")
    classified.unpersist()
    return table


def live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live reading per POD and period.

    Redelivered bodies count once; when several messages carry the same POD
    and period, the latest-arrived one wins (highest ``msg_seq``, then the
    first line, on equal arrival), as a later upload does for documents.  Readings with
    no POD or no parseable period cannot be matched and are kept as they are.
    """
    feed = read_feed(spark, tables_dir)
    msgs = feed.join(first_deliveries(feed).select("msg_seq"), "msg_seq", "left_semi")
    live = feed_readings(classify(msgs), keep=("arrived_at",))
    period = [ENTITY, "start_ts", "end_ts"]
    keyed = F.col(ENTITY).isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    # max_by combines on the map side, so a period sent in very many messages
    # does not gather in one task.
    rest = [c for c in live.columns if c not in period]
    order = F.struct(F.col("arrived_at"), F.col("msg_seq"), -F.col("line_no"))
    kept = (live.where(keyed).groupBy(*period)
            .agg(F.max_by(F.struct(*rest), order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) if c in rest else F.col(c) for c in live.columns]))
    return kept.unionByName(live.where(~keyed))


def feed_monthly_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Monthly per-capita feature rows built from the live feed alone.

    Live readings (see ``live_readings``) are joined to towns, summed and
    averaged per POD and month, and pivoted like the document features: one
    row per POD that reports in every month the feed covers (see
    ``months_covered``), sums then means.  The detectors can score these rows
    before the month's documents are uploaded.
    """
    monthly = (feat.monthly_energy(feat.joined_energy(live_readings(spark, tables_dir), read_towns(spark, tables_dir)))
               .persist(StorageLevel.MEMORY_AND_DISK))
    months = feat.months_covered(monthly)
    table = write_table(feat.pivot_features(monthly, months), output or new_location(spark, "feed-features"))
    monthly.unpersist()
    return table


def quarantine_feed_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Feed messages that yield no reading, with the reason, written as their own table."""
    q = quarantine(classify(read_feed(spark, tables_dir)))
    return write_table(q, output or new_location(spark, "feed-quarantine"))


def feed_partition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed partition: messages, redeliveries, quarantined messages and arrival range."""
    feed = read_feed(spark, tables_dir)
    classified = classify(feed)
    firsts = first_deliveries(feed)
    marked = (classified.withColumn("key", F.when(F.col("body").isNotNull(), body_key()))
              .join(firsts.withColumnRenamed("msg_seq", "first_seq"), "key", "left"))
    redelivered = F.col("key").isNotNull() & (F.col("msg_seq") != F.col("first_seq"))
    return marked.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(redelivered).alias("redelivered"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: measure values sent as JSON numbers, as text and as null."""
    classified = classify(read_feed(spark, tables_dir))
    with_dataset = F.col("reason").isNull() | F.col("reason").isin("no_lines", "no_properties")
    counted = (classified.where(with_dataset).groupBy("partition_no")
               .agg(F.count(F.lit(1)).alias("messages")))
    kinds = (value_kinds(classified, MEASURES).groupBy("partition_no")
             .agg(F.sum("as_number").alias("as_number"), F.sum("as_text").alias("as_text"),
                  F.sum("as_null").alias("as_null")))
    return (counted.join(kinds, "partition_no", "left")
            .select("partition_no", "messages",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("as_number", "as_text", "as_null")]))
