"""End-to-end jobs: typed or text inputs to published, validated, de-duplicated transactions.

A job writes its rejects and conflicts to quarantine folders beside the
published output, and returns the published rows as read back from the
output folder.  A failed input check stops the job before anything is
written; the job then returns no rows and its report says why.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import claim_ids, digest
from claimflow.operators import dedup, quality, rejects
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.checks import NOT_NULL_COLUMNS, InputCheckError, input_quality_report, require_passed
from claimflow.plans.reports import CONFORM_CLAIM_FEED_SQL, CONFORM_CONTRACT_FEED_SQL
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL, TRANSACTIONS_SQL
from claimflow.session import new_work_dir, scratch, stage
from claimflow.sources import feeds, sinks, tables


@dataclass
class JobResult:
    transactions: DataFrame
    report: DataFrame | None
    failed: bool
    reason: str | None = None
    output_dir: str | None = None
    quarantine_dir: str | None = None


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.TRANSACTION_SCHEMA)


def stage_screened(screened: DataFrame, run_ts: datetime | str | None, extra: list[str] | None = None,
                   hashed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Write claims screened by :func:`rejects.classify_claims` once; return (rejected lines, accepted transactions).

    Both results read that one table, partitioned by outcome, so the join runs once,
    and only accepted claims are mapped and hashed.  Contract keys are unique here, so
    an accepted claim has exactly one transaction and its contract id is the claim's own.
    Without ``hashed``, NSE_ID holds the text that the digest is made from, which tells
    transactions apart as well and takes a fraction of the room.
    """
    claim_cols = [c for c in screened.columns if c not in ("_systems", "reason")]
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome")
    staged = stage(screened.select(*claim_cols, "reason", outcome), "screened", partition_by=["outcome"])
    rejected = staged.where(F.col("outcome") == "rejected").select(*claim_cols, "reason")
    accepted = staged.where(F.col("outcome") == "accepted").withColumn("_claimed_system", F.col("CONTRACT_SOURCE_SYSTEM"))
    columns = dict(zip(schemas.TRANSACTION_COLUMNS, tx.transaction_columns(run_ts=run_ts, contract_id="CONTRACT_ID")))
    if not hashed:
        columns["NSE_ID"] = claim_ids.stripped_id("CLAIM_ID").alias("NSE_ID")
    return rejected, accepted.select(*columns.values(), *(extra or []))


def publish_accepted(spark: SparkSession, screened: DataFrame, run_ts: datetime | str | None, output_dir: str,
                     quarantine_dir: str) -> DataFrame:
    """From screened claims: quarantine rejects, resolve transaction keys, quarantine conflicts, publish JSON lines."""
    rejected, accepted = stage_screened(screened, run_ts, hashed=False)
    sinks.write_parquet(rejected, f"{quarantine_dir}/rejected")
    staged = stage(dedup.classify_transactions(accepted, stage=lambda rows: stage(rows, "variants")), "classified")
    # Ids are hashed as they are written; a digest is NULL where its text is.
    hashed = staged.withColumn("NSE_ID", digest.md4_hex_col("NSE_ID"))
    sinks.write_parquet(dedup.conflict_rows(hashed), f"{quarantine_dir}/conflicts")
    nulls = quality.check_not_null(dedup.new_rows(staged), NOT_NULL_COLUMNS).where(~F.col("passed")).collect()
    if nulls:
        raise RuntimeError("output keys hold NULL: " + ", ".join(r.column_name for r in nulls))
    sinks.write_json(dedup.new_rows(hashed), output_dir)
    return sinks.read_json(spark, output_dir, schemas.TRANSACTION_SCHEMA)


def run_claims_job(spark: SparkSession, claims_source, contracts_source, run_ts: datetime | str | None = None,
                   output_dir: str | None = None, quarantine_dir: str | None = None) -> JobResult:
    """Typed claims and contracts to published transactions.

    Stops without writing when an input lacks a schema column or the
    contracts repeat a key; repeated claim keys are only a warning.
    """
    output_dir = output_dir or new_work_dir(spark, "transactions")
    quarantine_dir = quarantine_dir or new_work_dir(spark, "quarantine")
    try:
        claims = tables.load_claims(spark, claims_source)
        contracts = tables.load_contracts(spark, contracts_source)
    except tables.SchemaMismatch as err:
        return JobResult(_empty(spark), None, True, f"schema: {err}")
    report = input_quality_report(contracts, claims)
    try:
        require_passed(report)
    except InputCheckError as err:
        return JobResult(_empty(spark), report, True, str(err))
    with scratch(spark):
        screened = rejects.classify_claims(claims, None, systems=common.contract_systems(contracts))
        published = publish_accepted(spark, screened, run_ts, output_dir, quarantine_dir)
    return JobResult(published, report, False, None, output_dir, quarantine_dir)


def claims_to_transactions_job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                               output_dir: str | None = None) -> DataFrame:
    """Publish the validated transactions of a folder's claims and contracts; no rows if the inputs fail."""
    return run_claims_job(spark, tables.table_path(data_dir, "claims"), tables.table_path(data_dir, "contracts"),
                          run_ts, output_dir).transactions


def run_feed_job(spark: SparkSession, contract_feed: DataFrame, claim_feed: DataFrame,
                 run_ts: datetime | str | None = None, output_dir: str | None = None,
                 quarantine_dir: str | None = None) -> JobResult:
    """Text feeds to published transactions: type, quarantine bad lines, reject, resolve keys, publish.

    Quarantined lines keep the text that could not be read (``delivered``), claim
    lines also their batch and line number.
    """
    output_dir = output_dir or new_work_dir(spark, "transactions")
    quarantine_dir = quarantine_dir or new_work_dir(spark, "quarantine")
    typed_contracts = feeds.conform_contract_feed(contract_feed, keep_text=True)
    bad = F.col("bad_column").isNotNull() | F.col("SOURCE_SYSTEM").isNull() | F.col("CONTRACT_ID").isNull()
    contracts = typed_contracts.where(~bad).drop("bad_column", "delivered").distinct()
    report = input_quality_report(contracts)
    try:
        require_passed(report)
    except InputCheckError as err:
        return JobResult(_empty(spark), report, True, str(err))
    sinks.write_parquet(typed_contracts.where(bad), f"{quarantine_dir}/contract_lines")
    typed_claims = feeds.conform_claim_feed(claim_feed, keep_text=True)
    with scratch(spark):
        screened = rejects.classify_claims(typed_claims, None, bad_column="bad_column", systems=common.contract_systems(contracts))
        published = publish_accepted(spark, screened, run_ts, output_dir, quarantine_dir)
    return JobResult(published, report, False, None, output_dir, quarantine_dir)


def feed_to_transactions_job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Publish the validated transactions of a folder's text feeds; no rows if the contract feed conflicts."""
    return run_feed_job(spark, common.contract_feed(spark, data_dir), common.claim_feed(spark, data_dir),
                        run_ts, output_dir).transactions


def validated_publish(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Publish the plain transform's output only if every error-level output check passes; returns the checks.

    The candidate rows are written once to the work folder, so the rows that
    are checked are exactly the rows that are published.
    """
    candidates = tx.build_transactions(common.claims(spark, data_dir), common.contracts(spark, data_dir), run_ts=run_ts)
    target = output_dir or new_work_dir(spark, "published")
    with scratch(spark):
        report = quality.validated_write(
            stage(candidates, "candidates"),
            [quality.not_null_rows(NOT_NULL_COLUMNS), quality.decimal_scale_rows("CONFORMED_VALUE", 5)],
            lambda df: sinks.write_json(df, target),
            keys=schemas.TRANSACTION_KEY)
    return report


# Reference SQL (DuckDB) of the jobs' published rows and of the publish gate.
# ``{run_ts}`` marks the processing time; the md4_hex macro must be defined.
_PROCESSED = ("'Europe 3' AS CONTRACT_SOURCE_SYSTEM, CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, "
              + SOURCE_SYSTEM_ID_SQL + " AS SOURCE_SYSTEM_ID, "
              "CASE WHEN CLAIM_TYPE = '2' THEN 'Corporate' WHEN CLAIM_TYPE = '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE, "
              "CASE WHEN starts_with(CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN starts_with(CLAIM_ID, 'RX') THEN 'REINSURANCE' "
              "ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION, AMOUNT AS CONFORMED_VALUE, DATE_OF_LOSS AS BUSINESS_DATE, "
              "date_trunc('second', CREATION_DATE) AS CREATION_DATE, TIMESTAMPTZ '{run_ts}' AS SYSTEM_TIMESTAMP, "
              "md4_hex(regexp_replace(CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID")

_RESOLVED = """
tx AS (SELECT DISTINCT * FROM (SELECT """ + _PROCESSED + """ FROM accepted)),
single AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID FROM tx GROUP BY ALL HAVING count(*) = 1)
SELECT tx.* FROM tx JOIN single USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID)
"""


def _screened(claims_cte: str, contracts_cte: str, bad_value: bool) -> str:
    bad = "WHEN c.bad_column IS NOT NULL THEN false" if bad_value else ""
    return f"""
ids AS (SELECT CONTRACT_ID, list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL) AS systems
        FROM {contracts_cte} WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID),
accepted AS (
  SELECT c.* FROM {claims_cte} c LEFT JOIN ids ON c.CONTRACT_ID = ids.CONTRACT_ID
  WHERE NOT (c.SOURCE_SYSTEM IS NULL OR c.CLAIM_ID IS NULL OR c.CONTRACT_SOURCE_SYSTEM IS NULL OR c.CONTRACT_ID IS NULL)
    AND CASE {bad} WHEN ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 'c.CLAIM_ID')}) IS NULL THEN false
             WHEN ids.CONTRACT_ID IS NULL THEN false
             WHEN NOT list_contains(coalesce(ids.systems, []), c.CONTRACT_SOURCE_SYSTEM) THEN false ELSE true END
    AND (SELECT count(*) FROM {contracts_cte}) =
        (SELECT count(*) FROM (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID FROM {contracts_cte}))),"""


CLAIMS_TO_TRANSACTIONS_JOB_SQL = "WITH " + _screened("claims", "contracts", False) + _RESOLVED

FEED_TO_TRANSACTIONS_JOB_SQL = f"""
WITH typed_contracts AS ({CONFORM_CONTRACT_FEED_SQL}),
feed_contracts AS (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE
                   FROM typed_contracts WHERE bad_column IS NULL AND SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL),
typed_claims AS ({CONFORM_CLAIM_FEED_SQL}),""" + _screened("typed_claims", "feed_contracts", True) + _RESOLVED

VALIDATED_PUBLISH_SQL = f"""
WITH tx AS ({TRANSACTIONS_SQL.replace("{run_ts}", "2025-01-01 00:00:00")}),
f AS (
  SELECT 'not_null' AS check_name, 'CONTRACT_SOURCE_SYSTEM' AS column_name, count_if(CONTRACT_SOURCE_SYSTEM IS NULL) AS failing_rows FROM tx
  UNION ALL SELECT 'not_null', 'CONTRACT_SOURCE_SYSTEM_ID', count_if(CONTRACT_SOURCE_SYSTEM_ID IS NULL) FROM tx
  UNION ALL SELECT 'not_null', 'NSE_ID', count_if(NSE_ID IS NULL) FROM tx
  UNION ALL SELECT 'not_null', 'TRANSACTION_TYPE', count_if(TRANSACTION_TYPE IS NULL) FROM tx
  UNION ALL SELECT 'decimal_scale', 'CONFORMED_VALUE', count_if(CONFORMED_VALUE IS NOT NULL AND CONFORMED_VALUE <> round(CONFORMED_VALUE, 5)) FROM tx
  UNION ALL SELECT 'unique_key', 'CONTRACT_SOURCE_SYSTEM,CONTRACT_SOURCE_SYSTEM_ID,NSE_ID',
    (SELECT count(*) FROM tx) - (SELECT count(*) FROM (SELECT DISTINCT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID FROM tx)))
SELECT check_name, column_name, failing_rows::BIGINT AS failing_rows, 'error' AS severity, failing_rows = 0 AS passed FROM f
"""
