"""Flatten nested meter documents into one typed reading per line.

Line mode (the default) keeps every line with a non-empty property bag as its
own reading and reads the properties within the row: no shuffle, no pivot and
no extra pass to discover property names.  Period mode reproduces the grain of
keying lines only by their period text, which merges meters that report in the
same interval; it needs a pivot, a distinct and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampyris.config import EXTRA_TEXT, IDENTIFIERS, MEASURES
from lampyris.functions.columns import (measure_value, null_token, parse_timestamp,
                                        pick_property, utc_month)

TEXT_PROPERTIES = IDENTIFIERS + EXTRA_TEXT

# Output columns of a reading after the locating key columns.
READING_COLUMNS = (
    ("latitude", "longitude", "height", "start_ts", "end_ts")
    + IDENTIFIERS + MEASURES + EXTRA_TEXT + ("month",)
)


def explode_lines(docs: DataFrame, key: str = "doc_id", keep=(),
                  dataset: str = "UrbanDataset") -> DataFrame:
    """One row per line element with its 0-based position; null or empty arrays give none."""
    return docs.select(key, *keep, F.posexplode(F.col(f"{dataset}.values.line"))
                       .alias("line_no", "line"))


def has_properties(line: Column) -> Column:
    props = line["property"]
    return props.isNotNull() & (F.size(props) > 0)


def _present(val: Column, variant: bool) -> Column:
    return (val.isNotNull() & ~F.is_variant_null(val)) if variant else val.isNotNull()


def _first_value(name: str, variant: bool) -> Column:
    """The first value named ``name`` that is present, from the ``_names``/``_vals`` arrays.

    The first occurrence is found with ``array_position``; only when its value
    is missing (rare: a repeated name whose first copy is null) are the
    remaining elements searched.
    """
    pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
    first = F.get(F.col("_vals"), pos - 1)
    later = F.get(F.filter(F.col("_props"), lambda p: (p["name"] == F.lit(name)) & _present(p["val"], variant)),
                  0)["val"]
    return F.when((pos == 0) | _present(first, variant), first).otherwise(later)


def read_lines(lines: DataFrame, key: str, keep=(), variant: bool = False,
               text=None, measure=None) -> DataFrame:
    """Typed readings from rows holding one ``line`` struct each.

    Works in three projections so that every property array is extracted
    once per line and each property is looked up once: arrays, raw picks,
    then cleaning and casts.  ``variant`` says property values arrive as
    variants (JSON numbers or text) instead of text.
    """
    empty = F.array().cast("array<string>")
    line = F.col("line")
    props = line["property"]
    vals = props["val"] if variant else F.coalesce(props["val"], empty)
    staged = lines.select(
        key, "line_no", *keep,
        line["coordinates"].alias("_coords"), line["period"].alias("_period"),
        props.alias("_props"), F.coalesce(props["name"], empty).alias("_names"), vals.alias("_vals"))
    names = TEXT_PROPERTIES + MEASURES
    picked = staged.select(key, "line_no", *keep, "_coords", "_period",
                           *[_first_value(n, variant).alias(f"_raw_{n}") for n in names])
    text = text or (lambda raw: null_token(raw))
    measure = measure or (lambda raw: measure_value(raw))
    start = parse_timestamp(F.col("_period.start_ts"))
    cols = [
        F.col("_coords.latitude").alias("latitude"),
        F.col("_coords.longitude").alias("longitude"),
        F.col("_coords.height").alias("height"),
        start.alias("start_ts"),
        parse_timestamp(F.col("_period.end_ts")).alias("end_ts"),
    ]
    cols += [text(F.col(f"_raw_{n}")).alias(n) for n in IDENTIFIERS]
    cols += [measure(F.col(f"_raw_{n}")).alias(n) for n in MEASURES]
    cols += [text(F.col(f"_raw_{n}")).alias(n) for n in EXTRA_TEXT]
    out = picked.select(key, "line_no", *cols, *keep)
    return out.withColumn("month", utc_month("start_ts")).select(
        key, "line_no", *READING_COLUMNS, *keep)


def flatten_documents(docs: DataFrame, key: str = "doc_id", keep=()) -> DataFrame:
    """Documents to readings: ``key``, ``line_no``, position, period, properties and month."""
    lines = explode_lines(spread(docs, key), key, keep).where(has_properties(F.col("line")))
    return read_lines(lines, key, keep)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread an input read as fewer partitions than the cluster has cores.

    A large scan already has many splits and is left alone; a small one (a
    single row group, say) would otherwise flatten on one core.  Streams are
    left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def flatten_period_mode(docs: DataFrame) -> DataFrame:
    """Readings keyed only by the period text, as the original pipeline grouped them.

    All lines whose ``start_ts`` and ``end_ts`` text (joined with ``_``, nulls
    skipped) agree form one record; each property takes the first non-null
    value by document and line order, and the record is repeated for every
    distinct position reported in that period.  Lines of different meters in
    the same period therefore share one set of values.
    """
    lines = (explode_lines(docs).where(has_properties(F.col("line")))
             .select("doc_id", "line_no", "line",
                     F.concat_ws("_", F.col("line.period.start_ts"),
                                 F.col("line.period.end_ts")).alias("record_id")))
    names = TEXT_PROPERTIES + MEASURES
    # The first value of a line is picked within its row, so only lines are grouped, not their many properties.
    values = (lines.select("record_id", F.struct("doc_id", "line_no").alias("ord"), F.col("line.property").alias("_props"),
                           F.col("line.property.name").alias("_names"), F.col("line.property.val").alias("_vals"))
              .select("record_id", "ord", *[_first_value(n, False).alias(n) for n in names]))
    picked = values.groupBy("record_id").agg(
        *[F.min_by(n, F.when(F.col(n).isNotNull(), F.col("ord"))).alias(n) for n in names])
    static = lines.select(
        "record_id",
        F.col("line.coordinates.latitude").alias("latitude"),
        F.col("line.coordinates.longitude").alias("longitude"),
        F.col("line.coordinates.height").alias("height"),
        parse_timestamp(F.col("line.period.start_ts")).alias("start_ts"),
        parse_timestamp(F.col("line.period.end_ts")).alias("end_ts"),
    ).distinct()
    joined = static.join(picked, "record_id", "left")
    cols = [F.col(c) for c in ("latitude", "longitude", "height", "start_ts", "end_ts")]
    cols += [null_token(F.col(n)).alias(n) for n in IDENTIFIERS]
    cols += [measure_value(null_token(F.col(n))).alias(n) for n in MEASURES]
    cols += [null_token(F.col(n)).alias(n) for n in EXTRA_TEXT]
    cols.append(utc_month("start_ts").alias("month"))
    return joined.select(*cols)
