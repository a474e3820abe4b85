"""Typed sources: contracts, claims, the transaction store and the run log.

A source is a DataFrame, a catalog table name, or a path with a file format.
The source's own schema is compared with the declared one before any row is
read; a missing or differently typed column fails the load instead of being
filled with NULLs, and no type is inferred.

CSV and JSON lines hold no types.  Their columns are matched by name (the CSV
header, or the names that any JSON line uses), and text that does not fit the
declared type fails the job that reads it.  In CSV, a quoted empty value is an
empty text and a missing one is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from claimflow import schemas
from claimflow.sources.sinks import CSV_NULL

CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Every file's header must name the columns in the order of the first file's.
    "enforceSchema": "false",
}


class SchemaMismatch(ValueError):
    """The source lacks a declared column or holds it under another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_problems(actual: StructType, expected: StructType) -> list[str]:
    have = schemas.field_types(actual)
    problems = []
    for field in expected.fields:
        got = have.get(field.name)
        if got is None:
            problems.append(f"{field.name}: missing")
        elif got != field.dataType:
            problems.append(f"{field.name}: {got.simpleString()} instead of {field.dataType.simpleString()}")
    return problems


def _open(spark: SparkSession, source, schema: StructType, fmt: str, options: dict | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if fmt == "table":
        return spark.table(source)
    options = (CSV_OPTIONS if fmt == "csv" else {}) | (options or {})
    if fmt not in ("csv", "json"):
        return spark.read.options(**options).format(fmt).load(source)
    # Read without a schema, a CSV gives its header and JSON lines all names in use.
    names = spark.read.options(**options).option("primitivesAsString", "true").format(fmt).load(source).columns
    declared = {f.name: f for f in schema.fields}
    present = StructType([declared.get(name, StructField(name, StringType())) for name in names])
    return spark.read.options(**options).option("mode", "FAILFAST").schema(present).format(fmt).load(source)


def load_typed(spark: SparkSession, source, schema: StructType, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Open ``source``, check its schema against ``schema`` and project the declared columns in order."""
    df = _open(spark, source, schema, fmt, options)
    problems = schema_problems(df.schema, schema)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def load_contracts(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.CONTRACT_SCHEMA, fmt, options)


def load_claims(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.CLAIM_SCHEMA, fmt, options)


def load_store(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.STORE_SCHEMA, fmt, options)


def load_batch_log(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.BATCH_LOG_SCHEMA, fmt, options)


def load_claim_feed(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.CLAIM_FEED_SCHEMA, fmt, options)


def load_contract_feed(spark: SparkSession, source, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return load_typed(spark, source, schemas.CONTRACT_FEED_SCHEMA, fmt, options)
