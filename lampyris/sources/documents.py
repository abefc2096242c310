"""Uploaded meter documents, read with a declared nested schema.

A document holds ``UrbanDataset.values.line``: an array of lines, each with
coordinates, a period given as text and a bag of ``{name, val}`` properties.
The schema is declared, never inferred, so a scan costs one pass and nested
column pruning reaches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.sources.tables import read_table

PROPERTY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("val", T.StringType()),
])

LINE = T.StructType([
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ])),
    T.StructField("period", T.StructType([
        T.StructField("start_ts", T.StringType()),
        T.StructField("end_ts", T.StringType()),
    ])),
    T.StructField("property", T.ArrayType(PROPERTY)),
])

URBAN_DATASET = T.StructType([
    T.StructField("values", T.StructType([T.StructField("line", T.ArrayType(LINE))])),
])

# One JSON document as sent by a gateway.
DOCUMENT = T.StructType([T.StructField("UrbanDataset", URBAN_DATASET)])

# The stored upload table: storage id, receipt time, gateway path and the document.
DOCUMENT_TABLE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("UrbanDataset", URBAN_DATASET),
])


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``meter_documents`` table of a data folder."""
    return read_table(spark, tables_dir, "meter_documents", DOCUMENT_TABLE)


def read_document_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored upload table at ``path`` (parquet)."""
    return spark.read.schema(DOCUMENT_TABLE).parquet(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a folder of newline-delimited JSON as ``body``, numbered by ``msg_seq``.

    These are the columns the live feed is parsed from, which takes measures
    sent as JSON numbers or as text and sets lines that are not JSON aside.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("msg_seq"), F.col("value").alias("body"))


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited JSON documents; malformed lines yield no document."""
    return (spark.read.schema(DOCUMENT).option("mode", "PERMISSIVE").json(path)
            .where("UrbanDataset IS NOT NULL"))
