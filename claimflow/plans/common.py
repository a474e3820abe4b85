"""Opening the named tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas
from claimflow.operators.rejects import contract_systems as systems_of
from claimflow.session import stage
from claimflow.sources import tables


def contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_contracts(spark, tables.table_path(data_dir, "contracts"))


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_claims(spark, tables.table_path(data_dir, "claims"))


def claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_claim_feed(spark, tables.table_path(data_dir, "claim_feed"))


def contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_contract_feed(spark, tables.table_path(data_dir, "contract_feed"))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_store(spark, tables.table_path(data_dir, "posted_transactions"))


def batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_batch_log(spark, tables.table_path(data_dir, "batch_log"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_typed(spark, tables.table_path(data_dir, "control_totals"), schemas.CONTROL_TOTALS_SCHEMA)


def contract_systems(contracts_df: DataFrame) -> DataFrame:
    """The per-contract-id systems table, as the claims will be joined with it.

    It is written to the work folder and read back: as a plain scan it lets
    adaptive execution split the claims partition of a hot contract, which an
    aggregate directly under the join would prevent.
    """
    return stage(systems_of(contracts_df.select("CONTRACT_ID", "SOURCE_SYSTEM")), "contract-systems")
