"""Setting aside claims that cannot become a trustworthy transaction.

A single left join of the claims against one row per contract id (with the
set of systems holding that id) decides every reason at once and also tells
which claims match their contract, so the job reads and shuffles the claims
once for both.  The per-id system set is bounded by the number of contract
systems; adaptive execution broadcasts the per-id table when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import claim_ids
from claimflow.rules import DEFAULT_RULES, MappingRules

# Reject reasons in the order they are tested; the first that applies wins.
REASONS = ("NULL_KEY", "BAD_VALUE", "BAD_CLAIM_ID", "UNKNOWN_CONTRACT", "SOURCE_MISMATCH")


def contract_systems(contracts: DataFrame) -> DataFrame:
    """One row per known CONTRACT_ID with the distinct systems that hold it.

    Joined as it is, the aggregation sits between the shuffle and the join,
    which keeps adaptive execution from splitting a skewed claims partition;
    jobs over large inputs therefore write this table once (see
    :func:`claimflow.session.stage`) and join the written copy.
    """
    return (contracts.where(F.col("CONTRACT_ID").isNotNull())
            .groupBy("CONTRACT_ID")
            .agg(F.collect_set("SOURCE_SYSTEM").alias("_systems")))


def reason_column(rules: MappingRules = DEFAULT_RULES, bad_column: str | None = None) -> Column:
    """Reject reason of a claim row already joined to :func:`contract_systems`; NULL when accepted."""
    null_key = None
    for k in schemas.CLAIM_KEY:
        test = F.col(k).isNull()
        null_key = test if null_key is None else null_key | test
    reason = F.when(null_key, F.lit("NULL_KEY"))
    if bad_column is not None:
        reason = reason.when(F.col(bad_column).isNotNull(), F.lit("BAD_VALUE"))
    return (reason
            .when(claim_ids.source_system_id("CLAIM_ID", rules).isNull(), F.lit("BAD_CLAIM_ID"))
            .when(F.col("_systems").isNull(), F.lit("UNKNOWN_CONTRACT"))
            .when(~F.array_contains(F.col("_systems"), F.col("CONTRACT_SOURCE_SYSTEM")), F.lit("SOURCE_MISMATCH")))


def classify_claims(claims: DataFrame, contracts: DataFrame | None, rules: MappingRules = DEFAULT_RULES,
                    bad_column: str | None = None, systems: DataFrame | None = None) -> DataFrame:
    """The claims with a ``reason`` column (NULL for accepted claims) and the ``_systems`` of their id.

    ``systems`` may pass a prepared :func:`contract_systems` table (for example
    one written once and reused by every micro-batch of a stream).
    """
    systems = contract_systems(contracts) if systems is None else systems
    joined = claims.join(systems, "CONTRACT_ID", "left")
    cols = [c for c in claims.columns]
    return joined.select(*cols, "_systems", reason_column(rules, bad_column).alias("reason"))


def reject_claims(claims: DataFrame, contracts: DataFrame, rules: MappingRules = DEFAULT_RULES,
                  bad_column: str | None = None) -> DataFrame:
    """Rejected claim rows, repeats kept, with the first reason that applies."""
    classified = classify_claims(claims, contracts, rules, bad_column)
    return classified.where(F.col("reason").isNotNull()).drop("_systems")
