"""Observations from a document store's JSON export: one document per line, loosely typed, possibly cut off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewait.functions.dates import exact_date
from casewait.sources.store import latest_per_key
from casewait.sources.tables import OBSERVATION_COLUMNS

# Every field is read as text, since a store without a schema holds numbers both ways.
DOCUMENT = ", ".join(f"{name} string" for name in OBSERVATION_COLUMNS) + ", _ts bigint, _broken string"


def read_documents(lines: DataFrame) -> DataFrame:
    """Exported lines (``value``) as observations with the document's ``_ts``; ``readable`` is false for the others.

    A line is readable if it is a complete JSON object with an ``id`` and a
    ``rundate`` written ``yyyy-MM-dd``. Absent fields are NULL, and fields that
    the table doesn't have are dropped.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    parsed = lines.select("value", F.from_json("value", DOCUMENT, options).alias("d")).select("value", "d.*")
    typed = parsed.withColumn("rundate", exact_date(F.col("rundate"))).withColumn(
        "time_val", F.col("time_val").try_cast("double")
    )
    readable = F.col("_broken").isNull() & F.col("id").isNotNull() & F.col("rundate").isNotNull()
    return typed.select(*OBSERVATION_COLUMNS, "_ts", "value", readable.alias("readable"))


def latest_documents(documents: DataFrame) -> DataFrame:
    """One observation per id: of several documents the last written one, whole."""
    readable = documents.where("readable").select(*OBSERVATION_COLUMNS, "_ts", "value")
    return latest_per_key(readable, ["id"], ["_ts", "value"]).select(*OBSERVATION_COLUMNS)
