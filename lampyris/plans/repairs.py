"""Restore energy values that are missing, misspelt or contradicted by the power."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.config import ENERGY, ENTITY
from lampyris.functions.columns import pick_property
from lampyris.operators.ingest import explode_lines, has_properties, read_lines, spread
from lampyris.plans.diagnosis import is_finite
from lampyris.plans.validation import PHASES, agree
from lampyris.sources.documents import read_documents
from lampyris.workspace import new_location, write_table

_COMMA_TEXT = r"^[+-]?[0-9]+,[0-9]+\z"


def comma_decimal(text: str) -> Column:
    """The number in text such as ``1,5``; null for any other text."""
    return F.when(F.col(text).rlike(_COMMA_TEXT), F.translate(text, ",", ".").try_cast("double"))


def repaired(rows: DataFrame, energy_text: str, absolute: float = 0.01, relative: float = 0.01) -> DataFrame:
    """``rows`` with ``energy`` and its ``source``: as ``written``, from the ``power`` over the period, or ``none``.

    A finite value that the power does not contradict stays as it is.
    ``energy_text`` names the column with the text that the value came from.
    """
    phases = [f"Phase{p}ActivePower" for p in PHASES]
    all_phases = reduce(Column.__and__, [is_finite(p) for p in phases])
    power = (F.when(is_finite("TotalActivePower"), F.col("TotalActivePower"))
             .when(all_phases, reduce(Column.__add__, [F.col(p) for p in phases])))
    hours = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(3.6e9)
    marked = rows.withColumns({"written": F.coalesce(ENERGY, comma_decimal(energy_text)), "expected": F.when(hours > 0, power * hours)})
    good = is_finite("written") & F.coalesce(agree(F.col("written"), F.col("expected"), absolute, relative), F.lit(True))
    source = F.when(good, "written").when(F.col("expected").isNotNull(), "power").otherwise("none")
    energy = F.when(good, F.col("written")).otherwise(F.col("expected"))
    return marked.withColumns({"energy": energy, "source": source}).drop("written", "expected", energy_text)


def repair_energy(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every reading with its repaired energy, after writing them with all columns to a table."""
    lines = explode_lines(spread(read_documents(spark, tables_dir), "doc_id")).where(has_properties(F.col("line")))
    lines = lines.withColumn("energy_text", pick_property(F.col("line")["property"], ENERGY))
    rows = repaired(read_lines(lines, "doc_id", ("energy_text",)), "energy_text")
    return write_table(rows, output or new_location(spark, "repaired-readings")).select(
        "doc_id", "line_no", ENTITY, "start_ts", ENERGY, "energy", "source")
