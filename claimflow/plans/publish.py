"""Publishing the transaction store in each supported format and reading it back with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas
from claimflow.plans import common
from claimflow.session import new_work_dir
from claimflow.sources import sinks


def write_transactions_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the stored transactions as JSON lines, replacing the folder; returns them read back."""
    path = output_dir or new_work_dir(spark, "transactions-json")
    sinks.write_json(common.store(spark, data_dir), path)
    return sinks.read_json(spark, path, schemas.STORE_SCHEMA)


def write_transactions_parquet(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the stored transactions as Parquet, replacing the folder; returns them read back."""
    path = output_dir or new_work_dir(spark, "transactions-parquet")
    sinks.write_parquet(common.store(spark, data_dir), path)
    return sinks.read_parquet(spark, path, schemas.STORE_SCHEMA)


def write_transactions_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the stored transactions as CSV with a header (NULL as \\N), replacing the folder; returns them read back."""
    path = output_dir or new_work_dir(spark, "transactions-csv")
    sinks.write_csv(common.store(spark, data_dir), path)
    return sinks.read_csv(spark, path, schemas.STORE_SCHEMA)


# Reference SQL (DuckDB): every publisher reads back exactly the stored rows.
STORED_ROWS_SQL = "SELECT * FROM posted_transactions"
