"""The daily intake job, format drift and claim frequency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow.plans import batches, checks, common, contract_master, intake
from claimflow.plans.store import TransactionStore
from claimflow.session import new_work_dir
from claimflow.sources.committed import CommittedTables
from tests.conftest import RUN_TS, assert_same, duck_for, spark_rows

CASES = [(intake.feed_format_drift, intake.FEED_FORMAT_DRIFT_SQL), (intake.claim_frequency, intake.CLAIM_FREQUENCY_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_intake_holds_back_short_batches_until_they_are_whole(spark, sf001, odd):
    folder, roots = new_work_dir(spark, "t-landed"), {name: new_work_dir(spark, f"t-{name}") for name in ("store_root", "log_root", "master_root")}
    for name in ("contracts", "contract_feed", "posted_transactions", "batch_log", "claim_feed"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    pending = batches.pending_batches(spark, sf001)
    late = pending.agg(F.max("BATCH_ID")).first()[0]
    lines = common.claim_feed(spark, sf001).groupBy("BATCH_ID").agg(F.count_distinct("LINE_NO").alias("n"))
    totals = lambda missing: lines.select(F.lit("claim_feed").alias("TABLE_NAME"), "BATCH_ID", (F.col("n") + F.when(F.col("BATCH_ID") == late, missing).otherwise(0)).alias("EXPECTED_ROWS"),
                                          F.lit(f"2025-04-0{2 - missing}").cast("timestamp").alias("SENT_AT"))
    # Made-up figures: one batch misses a line, and a later figure puts that right.
    totals(1).write.parquet(f"{folder}/control_totals.parquet")
    first = intake.daily_intake_job(spark, folder, RUN_TS, **roots)
    assert {r.BATCH_ID for r in checks.delivery_completeness(spark, folder).where("status = 'SHORT'").collect()} == {late}
    assert first.count() and first.where(F.col("BATCH_ID") == late).count() == 0
    assert intake.daily_intake_job(spark, folder, RUN_TS, **roots).count() == 0
    totals(0).write.mode("append").parquet(f"{folder}/control_totals.parquet")
    second = intake.daily_intake_job(spark, folder, RUN_TS, **roots)
    assert {r.BATCH_ID for r in second.select("BATCH_ID").distinct().collect()} == {late}
    # The same rows as one load of everything with the refreshed master.
    store, master = TransactionStore(spark, new_work_dir(spark, "t-at-once"), [f"{sf001}/posted_transactions.parquet"]), contract_master.refresh_contract_master(spark, sf001)
    at_once = batches.load_pending(common.claim_feed(spark, sf001), master.drop("change"), store, batches.open_log(spark, sf001), RUN_TS)
    assert spark_rows(first) + spark_rows(second) == spark_rows(at_once)

    root = new_work_dir(spark, "t-odd-master")
    assert intake.daily_intake_job(spark, odd, RUN_TS, master_root=root).count() == 0
    assert CommittedTables(spark, root).state()["version"] == 0
