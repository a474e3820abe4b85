"""Publishing transactions as JSON lines, Parquet or CSV, and reading them back losslessly.

Each writer replaces the target folder.  Readers always apply the declared
schema: JSON inference would turn money into floating point, and CSV would
read every value as text.  In CSV the text backslash-N itself stands for NULL, so a
stored value that is exactly that text reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond timestamps with an explicit offset keep every instant exact in text.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_TEXT = "yyyy-MM-dd"
TIME_OPTIONS = {"timestampFormat": TIMESTAMP_TEXT, "dateFormat": DATE_TEXT}
# Text takes several times the room of its content.  A compressed file is read by one
# task, so no file gets more rows than a task reads well.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}
# NULL in CSV; an empty string is written as "" so the two stay apart.
CSV_NULL = "\\N"


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, **options: str) -> None:
    """Write gzip-compressed JSON lines; ``options`` are further ones of Spark's JSON writer."""
    writer = df.write.mode(mode).options(**TIME_OPTIONS, **GZIP_OPTIONS, **options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("dateFormat", DATE_TEXT)
            .option("mode", "FAILFAST")
            .json(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet; a partitioned overwrite replaces only the partitions present in ``df``."""
    if partition_by:
        # Cluster rows by partition value (few files per partition); adaptive execution splits large ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet; with ``schema`` the declared columns, which also reads a folder holding no rows."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def csv_options(header: bool = True) -> dict:
    # Empty strings are written quoted ("") and NULL as \N, so the two read back apart.
    return {
        "header": str(header).lower(),
        "nullValue": CSV_NULL,
        "timestampFormat": TIMESTAMP_TEXT,
        "dateFormat": DATE_TEXT,
        "escape": '"',
        # Keep leading and trailing spaces of text: 'Direct ' and 'Direct' differ.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    df.write.mode(mode).options(**csv_options(), **options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`.

    ``multiLine`` keeps quoted line breaks inside a value; it makes each file
    one split, which suits folders of part files as written by Spark.
    """
    return (spark.read.schema(schema).options(**csv_options())
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
