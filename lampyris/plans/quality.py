"""Data-quality and volume reports over documents, readings and towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY, MEASURES
from lampyris.functions.columns import (digit_code, is_decimal_text, null_token, pick_property,
                                        utc_date, utc_month, utc_year)
from lampyris.operators import features as feat
from lampyris.operators.ingest import explode_lines, flatten_documents, has_properties
from lampyris.plans.readings import readings
from lampyris.sources.documents import read_documents
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table


def document_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and lines by structural validity, before flattening."""
    docs = read_documents(spark, tables_dir)
    values = F.col("UrbanDataset.values")
    line = F.col("UrbanDataset.values.line")
    no_props = lambda p: p.isNull() | (F.size(p) == 0)
    doc_stats = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(values.isNull()).alias("null_values"),
        F.count_if(values.isNotNull() & line.isNull()).alias("null_line"),
        F.count_if(line.isNotNull() & (F.size(line) == 0)).alias("empty_line"),
        F.sum(F.coalesce(F.size(line), F.lit(0))).alias("lines"),
        F.sum(F.coalesce(F.size(F.filter(line, lambda l: no_props(l["property"]))), F.lit(0)))
        .alias("lines_without_properties"),
        # Copies are told by a hash of the nested part, so whole documents are not shuffled.
        F.count_distinct(F.struct("doc_id", "received_at", "source_file", F.xxhash64("UrbanDataset")))
        .alias("distinct_rows"))
    r = doc_stats.first()
    readings_n = r["lines"] - r["lines_without_properties"]
    row = (r["documents"], r["null_values"], r["null_line"], r["empty_line"], r["lines"],
           r["lines_without_properties"], readings_n, r["documents"] - r["distinct_rows"])
    return spark.createDataFrame(
        [row], "documents bigint, null_values bigint, null_line bigint, empty_line bigint, "
               "lines bigint, lines_without_properties bigint, readings bigint, duplicate_rows bigint")


def property_name_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property name: lines holding it, occurrences, repeats within a line, null values.

    Occurrences come from exploding the property arrays; repeats are counted
    within each line from its own array (only lines that repeat a name do
    that work), so no per-line shuffle is needed.
    """
    lines = explode_lines(read_documents(spark, tables_dir)).select(F.col("line.property").alias("p"))
    occ = (lines.select(F.explode("p").alias("e")).where(F.col("e.name").isNotNull())
           .groupBy(F.col("e.name").alias("name"))
           .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("e.val").isNull()).alias("null_vals")))
    names = F.col("p.name")
    repeats = (lines.where(F.size(F.array_distinct(names)) < F.size(names))
               .select(F.explode(F.transform(F.array_distinct(names), lambda n: F.struct(
                   n.alias("name"), F.size(F.filter(names, lambda x: x == n)).alias("copies")))).alias("r"))
               .where(F.col("r.name").isNotNull() & (F.col("r.copies") > 1))
               .groupBy(F.col("r.name").alias("name"))
               .agg(F.count(F.lit(1)).alias("repeated_lines"), F.sum(F.col("r.copies") - 1).alias("extra")))
    return (occ.join(repeats, "name", "left")
            .select("name", (F.col("occurrences") - F.coalesce("extra", F.lit(0))).alias("lines"),
                    "occurrences", F.coalesce("repeated_lines", F.lit(0)).alias("repeated_lines"),
                    "null_vals"))


def measure_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: readings whose picked text is absent, a null token, not numeric, NaN or valid."""
    lines = explode_lines(read_documents(spark, tables_dir)).where(has_properties(F.col("line")))
    props = F.col("line.property")
    aggs = []
    for m in MEASURES:
        t = pick_property(props, m)
        token = t.isin("", "null")
        nan = t == F.lit("NaN")
        valid = is_decimal_text(t)
        aggs += [F.count_if(t.isNull()).alias(f"{m}__absent"),
                 F.count_if(token).alias(f"{m}__null_token"),
                 F.count_if(t.isNotNull() & ~token & ~nan & ~valid).alias(f"{m}__not_numeric"),
                 F.count_if(nan).alias(f"{m}__nan"),
                 F.count_if(valid).alias(f"{m}__valid")]
    row = lines.agg(*aggs)
    names = ("absent", "null_token", "not_numeric", "nan", "valid")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{k}").alias(k) for k in names])
        for m in MEASURES]))
    return row.select(stacked.alias("r")).select("r.*")


def unparseable_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose period start or end does not parse, with the raw text."""
    docs = read_documents(spark, tables_dir)
    lines = explode_lines(docs).where(has_properties(F.col("line")))
    from lampyris.functions.columns import parse_timestamp
    start, end = F.col("line.period.start_ts"), F.col("line.period.end_ts")
    return (lines.where(parse_timestamp(start).isNull() | parse_timestamp(end).isNull())
            .select("doc_id", "line_no", null_token(pick_property("line.property", ENTITY)).alias(ENTITY),
                    start.alias("start_text"), end.alias("end_text")))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings repeated for one POD and period, and whether their energy disagrees."""
    r = readings(spark, tables_dir).where(
        F.col(ENTITY).isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    # NaN compares equal to NaN in Spark, so it counts as one value.
    return (r.groupBy(ENTITY, "start_ts", "end_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("doc_id").alias("documents"),
                 F.count_distinct(ENERGY).alias("energy_values"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("energy_values") > 1))


def dedupe_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One reading per (POD, period): latest upload first, then larger doc_id, then smaller line."""
    docs = read_documents(spark, tables_dir)
    r = flatten_documents(docs, keep=("received_at",)).where(
        F.col(ENTITY).isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    pick = F.max_by(F.struct(*[F.col(c) for c in r.columns]),
                    F.struct(F.col("received_at"), F.col("doc_id"), -F.col("line_no")))
    best = r.groupBy(ENTITY, "start_ts", "end_ts").agg(pick.alias("r")).select("r.*")
    path = output or new_location(spark, "deduped-readings")
    return write_table(best.select(*r.columns), path)


def pod_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per POD: readings, distinct positions, missing and zero coordinates, distinct heights."""
    r = readings(spark, tables_dir).where(F.col(ENTITY).isNotNull())
    lat, lon = F.col("latitude"), F.col("longitude")
    good = lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
    return r.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.when(good, F.struct(lat, lon))).alias("positions"),
        F.count_if(lat.isNull() | lon.isNull()).alias("missing"),
        F.count_if((lat == 0) & (lon == 0)).alias("zero"),
        F.count_distinct("height").alias("heights"))


def panel_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, readings and PODs per electric panel and calendar month of each year."""
    r = readings(spark, tables_dir).where(
        F.col("ElectricPanelID").isNotNull() & F.col("start_ts").isNotNull())
    return (r.groupBy("ElectricPanelID", utc_year("start_ts").alias("year"),
                      utc_month("start_ts").alias("month"))
            .agg(F.sum(ENERGY).alias("energy"), F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(ENTITY).alias("pods")))


def _town_matches(spark, tables_dir):
    """Distinct (code, istat) pairs and the largest population per istat."""
    towns = read_towns(spark, tables_dir).where(F.col("istat_code").isNotNull())
    pairs = towns.select("istat_code", "istat").distinct()
    pops = towns.groupBy("istat").agg(F.max("population").alias("population"))
    return pairs, pops


def town_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, readings and PODs per town and calendar month of each year, and per inhabitant."""
    r = readings(spark, tables_dir).where(F.col("start_ts").isNotNull()).select(
        ENTITY, ENERGY, "start_ts", digit_code("TownCode").alias("istat_code"))
    pairs, pops = _town_matches(spark, tables_dir)
    j = r.join(feat.broadcast_if_small(pairs), "istat_code")
    g = (j.groupBy("istat", utc_year("start_ts").alias("year"), utc_month("start_ts").alias("month"))
         .agg(F.sum(ENERGY).alias("energy"), F.count(F.lit(1)).alias("readings"),
              F.count_distinct(ENTITY).alias("pods")))
    return (g.join(feat.broadcast_if_small(pops), "istat", "left")
            .select("istat", "year", "month", "energy", "readings", "pods", "population",
                    feat.per_capita(F.col("energy"), F.col("population")).alias("per_capita")))


def energy_quantiles_by_town(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Reading count and approximate median and 95th percentile of energy per town."""
    r = readings(spark, tables_dir).where(F.col(ENERGY).isNotNull() & ~F.isnan(ENERGY)).select(
        ENERGY, digit_code("TownCode").alias("istat_code"))
    pairs, _ = _town_matches(spark, tables_dir)
    j = r.join(feat.broadcast_if_small(pairs), "istat_code")
    q = F.percentile_approx(ENERGY, [0.5, 0.95], accuracy)
    return (j.groupBy("istat").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("istat", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_distinct_pods_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct PODs reporting in each calendar month (HyperLogLog++)."""
    r = readings(spark, tables_dir).where(F.col(ENTITY).isNotNull() & F.col("month").isNotNull())
    return r.groupBy("month").agg(F.approx_count_distinct(ENTITY, rsd).alias("pods"))
