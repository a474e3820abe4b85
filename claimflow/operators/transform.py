"""Row-level operators of the claims-to-transactions transform.

Each operator is a ``DataFrame -> DataFrame`` function that composes with
``df.transform``.  They share the column builders of :mod:`claimflow.functions`,
so :func:`build_transactions` is one join followed by one projection, which
Catalyst prunes and pushes down as a whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import claim_ids, digest, temporal
from claimflow.rules import DEFAULT_RULES, MappingRules


def tag_source(df: DataFrame, label: str = DEFAULT_RULES.label, column: str = "CONTRACT_SOURCE_SYSTEM") -> DataFrame:
    """Stamp every row with the constant target source label."""
    return df.withColumn(column, F.lit(label))


def map_columns(df: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Carry columns to new names with values and types unchanged."""
    return df.select(*[F.col(c) for c in (keep or [])], *[F.col(src).alias(dst) for src, dst in mapping.items()])


def decode_type(df: DataFrame, column: str = "CLAIM_TYPE", rules: MappingRules = DEFAULT_RULES,
                target: str = "TRANSACTION_TYPE") -> DataFrame:
    return df.withColumn(target, claim_ids.transaction_type(column, rules))


def classify_direction(df: DataFrame, column: str = "CLAIM_ID", rules: MappingRules = DEFAULT_RULES,
                       target: str = "TRANSACTION_DIRECTION") -> DataFrame:
    return df.withColumn(target, claim_ids.transaction_direction(column, rules))


def business_date(df: DataFrame, column: str = "DATE_OF_LOSS", target: str = "BUSINESS_DATE") -> DataFrame:
    return df.withColumn(target, F.col(column).cast("date"))


def creation_time(df: DataFrame, column: str = "CREATION_DATE", target: str = "CREATION_DATE") -> DataFrame:
    return df.withColumn(target, temporal.to_second(column))


def stamp_run_time(df: DataFrame, run_ts: datetime | str | None = None, target: str = "SYSTEM_TIMESTAMP") -> DataFrame:
    """Give every row the same processing time, fixed once for the run."""
    return df.withColumn(target, temporal.run_ts_literal(run_ts))


def add_digest_id(df: DataFrame, column: str = "CLAIM_ID", rules: MappingRules = DEFAULT_RULES,
                  target: str = "NSE_ID") -> DataFrame:
    """Add the hex MD4 of the prefix-stripped claim id, computed locally in Arrow batches."""
    return df.withColumn(target, digest_id(column, rules))


def digest_id(column: Column | str = "CLAIM_ID", rules: MappingRules = DEFAULT_RULES) -> Column:
    if rules.digest != "md4":
        raise ValueError(f"unsupported digest {rules.digest!r}")
    return digest.md4_hex_col(claim_ids.stripped_id(column, rules))


def join_claims(claims: DataFrame, contracts: DataFrame, how: str = "inner") -> DataFrame:
    """Match claims to contracts on (CONTRACT_SOURCE_SYSTEM, CONTRACT_ID) = (SOURCE_SYSTEM, CONTRACT_ID).

    Output: the claim columns under their own names, then every contract column
    prefixed ``CO_``.  NULL keys never match; repeated rows on either side
    multiply.  The planner picks broadcast or sort-merge by the contract side's
    size, and adaptive execution splits a claims partition that one hot
    contract makes too large.
    """
    co = contracts.select(*[F.col(c).alias(f"CO_{c}") for c in contracts.columns])
    cond = (F.col("CONTRACT_SOURCE_SYSTEM") == F.col("CO_SOURCE_SYSTEM")) & (F.col("CONTRACT_ID") == F.col("CO_CONTRACT_ID"))
    return claims.join(co, cond, how)


def transaction_columns(rules: MappingRules = DEFAULT_RULES, run_ts: datetime | str | None = None,
                        contract_id: str = "CO_CONTRACT_ID") -> list[Column]:
    """The ten transaction columns as expressions over a joined claim-contract row."""
    return [
        F.lit(rules.label).alias("CONTRACT_SOURCE_SYSTEM"),
        F.col(contract_id).alias("CONTRACT_SOURCE_SYSTEM_ID"),
        claim_ids.source_system_id("CLAIM_ID", rules).alias("SOURCE_SYSTEM_ID"),
        claim_ids.transaction_type("CLAIM_TYPE", rules).alias("TRANSACTION_TYPE"),
        claim_ids.transaction_direction("CLAIM_ID", rules).alias("TRANSACTION_DIRECTION"),
        F.col("AMOUNT").alias("CONFORMED_VALUE"),
        F.col("DATE_OF_LOSS").cast("date").alias("BUSINESS_DATE"),
        temporal.to_second("CREATION_DATE").alias("CREATION_DATE"),
        temporal.run_ts_literal(run_ts).alias("SYSTEM_TIMESTAMP"),
        digest_id("CLAIM_ID", rules).alias("NSE_ID"),
    ]


def to_transactions(matched: DataFrame, rules: MappingRules = DEFAULT_RULES, run_ts: datetime | str | None = None,
                    contract_id: str = "CO_CONTRACT_ID") -> DataFrame:
    """Map matched claim rows to the ten transaction columns."""
    return matched.select(*transaction_columns(rules, run_ts, contract_id))


def build_transactions(claims: DataFrame, contracts: DataFrame, rules: MappingRules = DEFAULT_RULES,
                       run_ts: datetime | str | None = None) -> DataFrame:
    """Join claims to their contracts and map each match to a ten-column transaction.

    Only the two key columns of the contracts are read: the contract
    contributes nothing but its id.
    """
    keys = contracts.select(*schemas.CONTRACT_KEY)
    return to_transactions(join_claims(claims, keys), rules, run_ts)
