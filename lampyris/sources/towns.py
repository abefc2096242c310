"""The town lookup readings are matched to by municipality code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.functions.columns import digit_code
from lampyris.sources.tables import read_table

TOWNS = T.StructType([
    T.StructField("istat", T.StringType()),
    T.StructField("town_name", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("surface_km2", T.DoubleType()),
])


def with_town_code(towns: DataFrame) -> DataFrame:
    """Add ``istat_code``: the integer value of a digit-only ``istat``, else null."""
    return towns.select(
        "istat", digit_code("istat").alias("istat_code"),
        "town_name", "province", "population", "surface_km2")


def read_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``towns`` table of a data folder with its integer code."""
    return with_town_code(read_table(spark, tables_dir, "towns", TOWNS))


def read_towns_csv(spark: SparkSession, path: str) -> DataFrame:
    """A town CSV with a header.

    Every cell is read as text, untrimmed (no inference pass, so codes keep
    their leading zeros) and the known columns are cast by name; missing ones
    become null.
    """
    raw = (spark.read.option("header", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    present = set(raw.columns)
    cols = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in TOWNS.fields
    ]
    return with_town_code(raw.select(*cols))
