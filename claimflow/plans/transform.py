"""The transform and its single steps, run over the claims and contracts of a data folder.

Every function takes the session and the folder holding the tables and
returns a lazy DataFrame; parameters have the defaults of the Europe 3 feed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.functions import claim_ids
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.rules import DEFAULT_RULES


def build_transactions(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Transactions of every claim that matches a contract, stamped with one processing time."""
    return tx.build_transactions(common.claims(spark, data_dir), common.contracts(spark, data_dir), run_ts=run_ts)


def join_claims_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims beside their contracts (contract columns prefixed ``CO_``); unmatched claims drop out."""
    return tx.join_claims(common.claims(spark, data_dir), common.contracts(spark, data_dir))


def tag_source_label(spark: SparkSession, data_dir: str, label: str = DEFAULT_RULES.label) -> DataFrame:
    """Claim id and contract id of every claim with the constant target source label."""
    claims = common.claims(spark, data_dir).select("CLAIM_ID", "CONTRACT_ID")
    return tx.tag_source(claims, label)


def map_contract_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract id and amount of every claim under their transaction names, values and types unchanged."""
    claims = common.claims(spark, data_dir)
    return tx.map_columns(claims, {"CONTRACT_ID": "CONTRACT_SOURCE_SYSTEM_ID", "AMOUNT": "CONFORMED_VALUE"}, keep=["CLAIM_ID"])


def decode_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim's type code beside the transaction type it decodes to."""
    return tx.decode_type(common.claims(spark, data_dir).select("CLAIM_ID", "CLAIM_TYPE"))


def classify_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim id beside the transaction direction its prefix gives."""
    return tx.classify_direction(common.claims(spark, data_dir).select("CLAIM_ID"))


def extract_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim id, its prefix-stripped text, and that text as a 32-bit number when it is one."""
    claims = common.claims(spark, data_dir).select("CLAIM_ID")
    return claims.select(
        "CLAIM_ID",
        claim_ids.stripped_id("CLAIM_ID").alias("stripped_id"),
        claim_ids.source_system_id("CLAIM_ID").alias("SOURCE_SYSTEM_ID"),
    )


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim's date of loss as the transaction business date."""
    return tx.business_date(common.claims(spark, data_dir).select("CLAIM_ID", "DATE_OF_LOSS")).select("CLAIM_ID", "BUSINESS_DATE")


def creation_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim's creation time cut to whole seconds."""
    return tx.creation_time(common.claims(spark, data_dir).select("CLAIM_ID", "CREATION_DATE"))


def stamp_run_time(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Every claim id with the run's processing time, one value for the whole run."""
    return tx.stamp_run_time(common.claims(spark, data_dir).select("CLAIM_ID"), run_ts)


def nse_digest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim id with its transaction id: the MD4 of the prefix-stripped claim id."""
    return tx.add_digest_id(common.claims(spark, data_dir).select("CLAIM_ID"))


def tag_batch_id(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """Claims marked with a caller-supplied batch id."""
    from claimflow.operators.batches import tag_batch

    return tag_batch(common.claims(spark, data_dir), batch_id)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each query returns.  ``md4_hex(x)`` is the digest: define it with
# :func:`claimflow.functions.digest.md4_hex_duckdb_macro`, or expand it in place
# with :func:`claimflow.functions.digest.inline_md4`.

STRIPPED_ID_SQL = "regexp_replace(CLAIM_ID, '^[A-Z_]+', '')"
SOURCE_SYSTEM_ID_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(CLAIM_ID, '^[A-Z_]+', ''), '^\\s*[+-]?[0-9]+\\s*$') "
    "THEN TRY_CAST(trim(regexp_replace(CLAIM_ID, '^[A-Z_]+', '')) AS INTEGER) END")

TRANSACTIONS_SQL = """
SELECT 'Europe 3' AS CONTRACT_SOURCE_SYSTEM,
       co.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
       CASE WHEN regexp_matches(regexp_replace(cl.CLAIM_ID, '^[A-Z_]+', ''), '^\\s*[+-]?[0-9]+\\s*$')
            THEN TRY_CAST(trim(regexp_replace(cl.CLAIM_ID, '^[A-Z_]+', '')) AS INTEGER) END AS SOURCE_SYSTEM_ID,
       CASE WHEN cl.CLAIM_TYPE = '2' THEN 'Corporate' WHEN cl.CLAIM_TYPE = '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
       CASE WHEN starts_with(cl.CLAIM_ID, 'CL') THEN 'COINSURANCE'
            WHEN starts_with(cl.CLAIM_ID, 'RX') THEN 'REINSURANCE' ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
       cl.AMOUNT AS CONFORMED_VALUE,
       cl.DATE_OF_LOSS AS BUSINESS_DATE,
       date_trunc('second', cl.CREATION_DATE) AS CREATION_DATE,
       TIMESTAMPTZ '{run_ts}' AS SYSTEM_TIMESTAMP,
       md4_hex(regexp_replace(cl.CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID
FROM claims cl
JOIN contracts co ON cl.CONTRACT_SOURCE_SYSTEM = co.SOURCE_SYSTEM AND cl.CONTRACT_ID = co.CONTRACT_ID
"""

JOIN_CLAIMS_CONTRACTS_SQL = """
SELECT cl.SOURCE_SYSTEM, cl.CLAIM_ID, cl.CONTRACT_SOURCE_SYSTEM, cl.CONTRACT_ID, cl.CLAIM_TYPE, cl.DATE_OF_LOSS,
       cl.AMOUNT, cl.CREATION_DATE,
       co.SOURCE_SYSTEM AS CO_SOURCE_SYSTEM, co.CONTRACT_ID AS CO_CONTRACT_ID, co.CONTRACT_TYPE AS CO_CONTRACT_TYPE,
       co.INSURED_PERIOD_FROM AS CO_INSURED_PERIOD_FROM, co.INSURED_PERIOD_TO AS CO_INSURED_PERIOD_TO,
       co.CREATION_DATE AS CO_CREATION_DATE
FROM claims cl
JOIN contracts co ON cl.CONTRACT_SOURCE_SYSTEM = co.SOURCE_SYSTEM AND cl.CONTRACT_ID = co.CONTRACT_ID
"""

TAG_SOURCE_LABEL_SQL = "SELECT CLAIM_ID, CONTRACT_ID, 'Europe 3' AS CONTRACT_SOURCE_SYSTEM FROM claims"

MAP_CONTRACT_AND_AMOUNT_SQL = "SELECT CLAIM_ID, CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, AMOUNT AS CONFORMED_VALUE FROM claims"

DECODE_CLAIM_TYPE_SQL = """
SELECT CLAIM_ID, CLAIM_TYPE,
       CASE WHEN CLAIM_TYPE = '2' THEN 'Corporate' WHEN CLAIM_TYPE = '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE
FROM claims
"""

CLASSIFY_DIRECTION_SQL = """
SELECT CLAIM_ID,
       CASE WHEN starts_with(CLAIM_ID, 'CL') THEN 'COINSURANCE'
            WHEN starts_with(CLAIM_ID, 'RX') THEN 'REINSURANCE' ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION
FROM claims
"""

EXTRACT_SOURCE_IDS_SQL = f"SELECT CLAIM_ID, {STRIPPED_ID_SQL} AS stripped_id, {SOURCE_SYSTEM_ID_SQL} AS SOURCE_SYSTEM_ID FROM claims"

BUSINESS_DATES_SQL = "SELECT CLAIM_ID, DATE_OF_LOSS AS BUSINESS_DATE FROM claims"

CREATION_TIME_SECONDS_SQL = "SELECT CLAIM_ID, date_trunc('second', CREATION_DATE) AS CREATION_DATE FROM claims"

STAMP_RUN_TIME_SQL = "SELECT CLAIM_ID, TIMESTAMPTZ '{run_ts}' AS SYSTEM_TIMESTAMP FROM claims"

NSE_DIGEST_IDS_SQL = f"SELECT CLAIM_ID, md4_hex({STRIPPED_ID_SQL}) AS NSE_ID FROM claims"

TAG_BATCH_ID_SQL = "SELECT *, 1::BIGINT AS BATCH_ID FROM claims"
