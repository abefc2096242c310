"""Turn raw documents into a training corpus, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all the
documents its predecessor kept.  Its result is written as Parquet and read
again for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.llm import decontaminate, near_duplicates, quality_gam, repeated_lines, source_mix
from lampyris.llm.queries import LEAST_QUALITY, held_out
from lampyris.sources.tables import read_table
from lampyris.workspace import new_location, write_table


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_gam.train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return quality_gam.keep_good(docs, model, LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line that several documents hold in the first of them only."""
    clean = repeated_lines.drop_repeated_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Say how many words to take from each document to meet the sources' target weights."""
    return source_mix.mix_sources(docs, F.array("source")).where("taken > 0")


STAGES = [
    ("quality", reject_junk),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs, home = read_table(spark, tables_dir, "documents"), new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{home}/{number}")
    return docs
