"""A contract holding a third of all claims: the shuffle join splits its partition and the result stays whole."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from claimflow import schemas
from claimflow.operators import rejects
from claimflow.operators import transform as tx
from claimflow.plans import intake, reviews
from claimflow.session import new_work_dir, stage

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _book(spark, n_claims: int = 3000):
    # A made-up book: 200 contracts, and contract 1 carries every third claim.
    contracts = [("SRC_A", i, "Direct", date(2020, 1, 1), date(2030, 1, 1), datetime(2019, 1, 1)) for i in range(1, 201)]
    claims = []
    for i in range(n_claims):
        contract = 1 if i % 3 == 0 else 2 + i % 199
        claims.append(("CLM", f"CL_{i}", "SRC_A", contract, "1", date(2021, 1, 1), Decimal(i), datetime(2021, 2, 1)))
    return (spark.createDataFrame(contracts, schemas.CONTRACT_SCHEMA).repartition(4),
            spark.createDataFrame(claims, schemas.CLAIM_SCHEMA).repartition(8))


def _with_conf(spark, conf, fn):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_contract_join_is_split_and_whole(spark):
    contracts, claims = _book(spark)

    def run():
        df = tx.build_transactions(claims, contracts, run_ts="2025-01-01 00:00:00")
        rows = df.collect()
        return rows, df._jdf.queryExecution().executedPlan().toString()

    rows, plan = _with_conf(spark, SKEW_CONF, run)
    counts = Counter(r.CONTRACT_SOURCE_SYSTEM_ID for r in rows)
    assert counts[1] == 1000 and sum(counts.values()) == 3000 and len({r.NSE_ID for r in rows}) == 3000
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_hot_contract_rejects_are_split_and_whole(spark):
    contracts, claims = _book(spark)

    def run():
        df = rejects.classify_claims(claims, None, systems=stage(rejects.contract_systems(contracts), "t-systems"))
        rows = df.collect()
        return rows, df._jdf.queryExecution().executedPlan().toString()

    screened, plan = _with_conf(spark, SKEW_CONF, run)
    assert len(screened) == 3000 and all(r.reason is None for r in screened)
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_claims_of_a_hot_contract_are_counted_without_sorting(spark):
    contracts, claims = _book(spark)
    folder = new_work_dir(spark, "t-book")
    contracts.write.parquet(f"{folder}/contracts.parquet")
    claims.write.parquet(f"{folder}/claims.parquet")
    frequency = intake.claim_frequency(spark, folder)
    plan = frequency._jdf.queryExecution().executedPlan().toString()
    assert [r.claims for r in frequency.collect()] == [3000]
    assert "ShuffledHashJoin" in plan


def test_claims_of_a_hot_contract_are_developed_without_sorting(spark):
    contracts, claims = _book(spark)
    rows = reviews.claims_to_develop(claims, contracts.unionByName(contracts))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 3000
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
