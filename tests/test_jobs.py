"""End-to-end jobs: published rows against reference SQL, quarantine contents, failure and gating behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import dedup
from claimflow.plans import jobs as q
from claimflow.session import new_work_dir, path_exists
from claimflow.sources import sinks, tables
from tests.conftest import RUN_TS, assert_same, duck_for, spark_rows, with_run_ts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(q.claims_to_transactions_job, q.CLAIMS_TO_TRANSACTIONS_JOB_SQL),
                                       (q.feed_to_transactions_job, q.FEED_TO_TRANSACTIONS_JOB_SQL)],
                         ids=["claims_to_transactions_job", "feed_to_transactions_job"])
def test_published_rows_match_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path, run_ts=RUN_TS), duck_for(path), with_run_ts(sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validated_publish_report(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(q.validated_publish(spark, path, run_ts=RUN_TS), duck_for(path), q.VALIDATED_PUBLISH_SQL)


def test_claims_job_outputs(spark, sf001):
    out, quarantine = new_work_dir(spark, "t-out"), new_work_dir(spark, "t-q")
    result = q.run_claims_job(spark, tables.table_path(sf001, "claims"), tables.table_path(sf001, "contracts"),
                              RUN_TS, out, quarantine)
    assert not result.failed
    published = result.transactions
    assert published.groupBy(*schemas.TRANSACTION_KEY).count().where(F.col("count") > 1).count() == 0
    rejected = spark.read.parquet(f"{quarantine}/rejected")
    conflicts = spark.read.parquet(f"{quarantine}/conflicts")
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert set(r.conflict_reason for r in conflicts.select("conflict_reason").distinct().collect()) == {"BATCH_RIVALS"}
    assert not set(spark_rows(published.select(*schemas.TRANSACTION_KEY))) & set(spark_rows(conflicts.select(*schemas.TRANSACTION_KEY)))
    first_rows = spark_rows(published)
    again = q.run_claims_job(spark, tables.table_path(sf001, "claims"), tables.table_path(sf001, "contracts"),
                             RUN_TS, out, quarantine).transactions
    assert spark_rows(again) == first_rows


def test_claims_job_fails_without_writing(spark, odd):
    out = new_work_dir(spark, "t-fail")
    result = q.run_claims_job(spark, tables.table_path(odd, "claims"), tables.table_path(odd, "contracts"), RUN_TS, out)
    assert result.failed and result.transactions.count() == 0 and not path_exists(spark, out)


def test_claims_job_fails_on_missing_column(spark, sf0001):
    claims = spark.read.parquet(tables.table_path(sf0001, "claims")).drop("AMOUNT")
    out = new_work_dir(spark, "t-missing")
    result = q.run_claims_job(spark, claims, tables.table_path(sf0001, "contracts"), RUN_TS, out)
    assert result.failed and "AMOUNT" in result.reason and not path_exists(spark, out)


def test_input_order_does_not_change_result(spark, sf0001):
    claims = spark.read.parquet(tables.table_path(sf0001, "claims"))
    shuffled = claims.orderBy(F.rand(7)).repartition(5)
    a = q.run_claims_job(spark, claims, tables.table_path(sf0001, "contracts"), RUN_TS).transactions
    b = q.run_claims_job(spark, shuffled, tables.table_path(sf0001, "contracts"), RUN_TS).transactions
    assert spark_rows(a) == spark_rows(b)


def test_validated_publish_leaves_target_untouched_on_failure(spark, sf0001):
    out = new_work_dir(spark, "t-gate")
    report = q.validated_publish(spark, sf0001, run_ts=RUN_TS, output_dir=out)
    failed = [r for r in report.collect() if not r.passed]
    assert failed and not path_exists(spark, out)


def test_validated_publish_writes_when_checks_pass(spark, sf0001):
    claims = spark.read.parquet(tables.table_path(sf0001, "claims"))
    single = claims.where(F.col("CLAIM_ID").rlike("^CL_[0-9]+$")).dropDuplicates(["CLAIM_ID"])
    folder = new_work_dir(spark, "t-clean-input")
    single.write.parquet(tables.table_path(folder, "claims"))
    spark.read.parquet(tables.table_path(sf0001, "contracts")).write.parquet(tables.table_path(folder, "contracts"))
    out = new_work_dir(spark, "t-pub")
    report = q.validated_publish(spark, folder, run_ts=RUN_TS, output_dir=out)
    assert all(r.passed for r in report.collect())
    assert sinks.read_json(spark, out, schemas.TRANSACTION_SCHEMA).count() > 0


def test_jobs_remove_their_staging(spark, sf0001):
    import os

    from claimflow.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "") + "/claimflow"

    def staged():
        return {n for n in os.listdir(root) if n.startswith(("screened-", "classified-", "candidates-"))} if os.path.isdir(root) else set()

    before = staged()
    q.claims_to_transactions_job(spark, sf0001, run_ts=RUN_TS).count()
    q.validated_publish(spark, sf0001, run_ts=RUN_TS).count()
    assert staged() == before


def test_only_keys_with_several_variants_are_listed(spark):
    row = lambda number, digest, kind: ("Europe 3", number, 1, kind, "COINSURANCE", None, None, None, None, digest)
    incoming = spark.createDataFrame([row(1, "a", "Private"), row(1, "a", "Private"), row(2, "b", "Private"), row(3, "c", "Private"), row(3, "c", "Corporate"),
                                      row(4, None, "Private")], schemas.TRANSACTION_SCHEMA)
    lengths = []
    got = dedup.classify_transactions(incoming, stage=lambda rows: lengths.append(rows.count()) or rows).collect()
    assert lengths == [5, 1]
    assert {(r.CONTRACT_SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE): r.outcome for r in got} == {
        (1, "Private"): "NEW", (2, "Private"): "NEW", (3, "Private"): "BATCH_RIVALS", (3, "Corporate"): "BATCH_RIVALS", (4, "Private"): "BATCH_RIVALS"}
