"""Importing contract and claim extracts delivered as CSV or JSON lines, whole or not at all."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.sources import sinks

CORRUPT = "_unreadable"


class ImportReport(NamedTuple):
    status: str
    missing_columns: list[str]
    unreadable_rows: int
    loaded_rows: int


def import_extract(spark: SparkSession, source: str, fmt: str, schema: StructType, target: str) -> ImportReport:
    """Import the extract in ``source`` (``csv`` with a header, or ``json`` lines) as a typed Parquet table in ``target``.

    Columns are matched by name.  If a declared column is missing, or any value does
    not fit its type, the extract is REFUSED: the report counts such rows, and
    nothing is written.  An extract is read once to check it and, if it is good, once more to import it.
    """
    options = {"csv": sinks.csv_options() | {"multiLine": "true"}, "json": sinks.TIME_OPTIONS}[fmt]
    names = spark.read.options(**options).option("primitivesAsString", "true").format(fmt).load(source).columns
    declared = {f.name: f for f in schema.fields}
    missing = [name for name in declared if name not in names]
    present = StructType([declared.get(name, StructField(name, StringType())) for name in names] + [StructField(CORRUPT, StringType())])
    rows = spark.read.options(**options).options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT).schema(present).format(fmt).load(source)
    typed = [name for name in declared if name in names]
    # Only values that are asked for are read as their type, so every column is counted.
    unreadable, all_rows, *_ = rows.agg(F.count_if(F.col(CORRUPT).isNotNull()), F.count(F.lit(1)), *[F.count(name) for name in typed]).first()
    if missing or unreadable:
        return ImportReport("REFUSED", missing, unreadable, 0)
    sinks.write_parquet(rows.select(*typed), target)
    return ImportReport("LOADED", [], 0, all_rows)
