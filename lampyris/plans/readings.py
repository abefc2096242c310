"""Jobs that flatten uploaded documents into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lampyris.operators.ingest import flatten_documents, flatten_period_mode
from lampyris.sources.documents import read_documents
from lampyris.sources.towns import read_towns
from lampyris.workspace import new_location, write_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazily flattened readings of the folder's documents (no shuffle)."""
    return flatten_documents(read_documents(spark, tables_dir))


def load_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flatten every uploaded document into typed readings and write them as a table.

    One reading per line with a non-empty property bag, located by
    ``doc_id`` and ``line_no``; repeated uploads give repeated readings.
    """
    path = output or new_location(spark, "readings")
    return write_table(readings(spark, tables_dir), path)


def load_readings_period_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings at the grain of the period text (lines of one period merge)."""
    return flatten_period_mode(read_documents(spark, tables_dir))


def load_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The town lookup with its declared schema and integer ``istat_code``."""
    return read_towns(spark, tables_dir)
