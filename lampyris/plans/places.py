"""Jobs on where PODs are: areas of flagged PODs, and towns of readings that lack a usable code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.config import ENTITY
from lampyris.functions.columns import digit_code
from lampyris.operators.components import connected_components
from lampyris.operators.nearby import is_position, pairs_within
from lampyris.plans.history import latest_run_flags
from lampyris.plans.readings import readings
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table


def latest_positions(rows: DataFrame) -> DataFrame:
    """Each POD's position in its latest reading that has one."""
    newest = F.struct(F.col("start_ts"), F.col("doc_id"), -F.col("line_no"))
    return (rows.where(F.col(ENTITY).isNotNull() & F.col("start_ts").isNotNull() & is_position())
            .groupBy(ENTITY).agg(F.max_by(F.struct("latitude", "longitude"), newest).alias("at")).select(ENTITY, "at.*"))


def areas(flagged: DataFrame, positions: DataFrame, km: float = 5.0) -> DataFrame:
    """The area of each of the distinct ``flagged`` PODs: all that are linked by steps of at most ``km``.

    An area is named by its smallest PODID.  ``near_pods`` and ``near_flagged``
    count the other PODs within ``km``.  A POD without a position is alone.
    """
    home = new_location(flagged.sparkSession, "areas")
    placed = positions.join(flagged.withColumn("flagged", F.lit(True)), ENTITY, "left")
    near = pairs_within(placed.where("flagged").select(ENTITY, "latitude", "longitude"), placed, km)
    near = write_table(near.select(F.col(f"row.{ENTITY}").alias("a"), F.col(f"other.{ENTITY}").alias("b"), F.col("other.flagged").alias("flagged"))
                       .where("a != b"), f"{home}/near")
    counts = near.groupBy(F.col("a").alias(ENTITY)).agg(F.count(F.lit(1)).alias("near_pods"), F.count("flagged").alias("near_flagged"))
    links = near.where("flagged and a < b").select("a", "b")
    linked = connected_components(links).select(F.col("id").alias(ENTITY), F.col("component").alias("area"))
    joined = (flagged.join(positions, ENTITY, "left").join(linked, ENTITY, "left").join(counts, ENTITY, "left")
              .withColumn("area", F.coalesce("area", ENTITY)))
    sizes = joined.groupBy("area").agg(F.count(F.lit(1)).alias("area_pods"))
    return joined.join(sizes, "area").select(ENTITY, "latitude", "longitude", "area", "area_pods",
                                             *[F.coalesce(c, F.lit(0)).alias(c) for c in ("near_pods", "near_flagged")])


def flagged_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PODs that the latest run flagged, grouped where they lie near each other."""
    flagged = latest_run_flags(spark, tables_dir).select(ENTITY).distinct()
    return areas(flagged, write_table(latest_positions(readings(spark, tables_dir)), new_location(spark, "positions")))


def find_towns(rows: DataFrame, known: DataFrame, km: float = 1.0) -> DataFrame:
    """The rows whose ``TownCode`` is not among the ``known (istat_code)``, with a code found for them and its ``source``.

    A POD's home is the known code that most of its readings carry.  A row
    takes its own POD's home, else that of the nearest POD within ``km``.
    """
    home = new_location(rows.sparkSession, "town-codes")
    known = known.where("istat_code is not null").select("istat_code").distinct()
    coded = rows.withColumn("istat_code", digit_code("TownCode"))
    most = F.struct(F.col("n"), -F.col("istat_code"))
    homes = write_table(coded.where(F.col(ENTITY).isNotNull()).join(known, "istat_code", "left_semi").groupBy(ENTITY, "istat_code").agg(F.count(F.lit(1)).alias("n"))
                        .groupBy(ENTITY).agg(F.max_by("istat_code", most).alias("home")), f"{home}/homes")
    lost = write_table(coded.join(known, "istat_code", "left_anti").select("doc_id", "line_no", ENTITY, "TownCode", "latitude", "longitude")
                       .join(homes, ENTITY, "left"), f"{home}/lost")
    spots = lost.where(F.col("home").isNull() & is_position()).select("latitude", "longitude").distinct()
    around = pairs_within(spots, latest_positions(rows).join(homes, ENTITY), km)
    nearest = F.min("km").over(Window.partitionBy("row"))
    found = (around.withColumn("nearest", nearest).where("km < nearest + 1e-6").groupBy("row")
             .agg(F.min_by("other.home", f"other.{ENTITY}").alias("nearby")).select("row.*", "nearby"))
    source = F.when(F.col("home").isNotNull(), "own readings").when(F.col("nearby").isNotNull(), "nearest POD").otherwise("none")
    return lost.join(found, ["latitude", "longitude"], "left").select(
        "doc_id", "line_no", ENTITY, "TownCode", F.coalesce("home", "nearby").alias("istat_code"), source.alias("source"))


def recover_town_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns of the readings whose town code is missing or unknown."""
    columns = ["doc_id", "line_no", ENTITY, "TownCode", "start_ts", "latitude", "longitude"]
    rows = write_table(readings(spark, tables_dir).select(*columns), new_location(spark, "reading-places"))
    return find_towns(rows, read_towns(spark, tables_dir))
