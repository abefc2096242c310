"""The append-only results table of flagged PODs.

Two stores share one interface: a parquet folder (ids assigned here, above
every existing id) and a JDBC table whose database assigns ids.  A run's rows
are appended idempotently: rows of the run already present (same POD and
insertion time) are not written again, so a restarted append completes the
run without duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.config import ENTITY, RESULT_COLUMNS
from lampyris.sources.tables import read_table

HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("PODID", T.StringType()),
    T.StructField("anomaly_pca_label", T.IntegerType()),
    T.StructField("anomaly_iso_label", T.IntegerType()),
    T.StructField("anomaly_lof_label", T.IntegerType()),
    T.StructField("anomaly_ensemble", T.IntegerType()),
    T.StructField("insertion_time", T.TimestampNTZType()),
])


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``flag_history`` table of a data folder."""
    return read_table(spark, tables_dir, "flag_history", HISTORY)


SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("PODID", T.StringType()),
    T.StructField("lof", T.DoubleType()),
    T.StructField("lof_threshold", T.DoubleType()),
    T.StructField("insertion_time", T.TimestampNTZType()),
])


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``score_history`` table of a data folder: one LOF score per scored POD and run."""
    return read_table(spark, tables_dir, "score_history", SCORES)


def result_rows(labelled: DataFrame, run_time) -> DataFrame:
    """Ensemble anomalies stamped with the run time, in the results table's columns."""
    return (labelled.where(F.col("anomaly_ensemble") == 1)
            .withColumn("insertion_time", F.lit(run_time).cast("timestamp_ntz"))
            .select(*RESULT_COLUMNS))


class ResultsStore:
    """Where flagged PODs are appended."""

    def check(self) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def append(self, rows: DataFrame) -> None:
        raise NotImplementedError

    def append_run(self, rows: DataFrame, run_time) -> None:
        """Append the run's rows that the store does not hold yet (same POD and time)."""
        spark = rows.sparkSession
        present = (self.read(spark).where(F.col("insertion_time") == F.lit(run_time).cast("timestamp_ntz"))
                   .select(ENTITY).distinct())
        missing = rows.join(present, ENTITY, "left_anti")
        self.append(missing)


@dataclass
class ParquetResults(ResultsStore):
    """Results kept as a parquet folder; each append adds files with fresh ids."""
    path: str

    def check(self) -> None:
        if not self.path:
            raise ValueError("results store needs a path")

    def read(self, spark: SparkSession) -> DataFrame:
        from lampyris.streaming.tablelog import path_exists
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], HISTORY)
        return spark.read.schema(HISTORY).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        top = self.read(spark).agg(F.max("id")).first()[0] or 0
        with_ids = rows.select(
            (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"), *RESULT_COLUMNS)
        with_ids.select([f.name for f in HISTORY.fields]).write.mode("append").parquet(self.path)


@dataclass
class JdbcResults(ResultsStore):
    """Results in a database table with an auto-assigned ``id`` column."""
    url: str
    table: str = "anomaly_results"
    properties: dict = field(default_factory=dict)

    def check(self) -> None:
        if not self.url or not self.table:
            raise ValueError("results store needs a JDBC url and table")
        for key in ("user", "password"):
            if key in self.properties and not self.properties[key]:
                raise ValueError(f"results store option {key!r} is empty")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        rows.select(*RESULT_COLUMNS).write.jdbc(self.url, self.table, mode="append",
                                                properties=self.properties)
