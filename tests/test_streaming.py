"""Streams over the landed feed: final results against reference SQL, restart from the checkpoint."""

from __future__ import annotations

import pytest

from claimflow.plans import common
from claimflow.session import new_work_dir
from claimflow.sources.tables import table_path
from claimflow.streaming import feed_stream as q
from tests.conftest import assert_same, duck_for, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(q.stream_feed_quarantine, q.STREAM_FEED_QUARANTINE_SQL),
                                       (q.stream_received_counts, q.STREAM_RECEIVED_COUNTS_SQL)],
                         ids=["quarantine", "received_counts"])
def test_final_result_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_restart_processes_only_new_files(spark, sf0001):
    landing = new_work_dir(spark, "t-landing")
    feed = common.claim_feed(spark, sf0001)
    batches = sorted(r.BATCH_ID for r in feed.select("BATCH_ID").distinct().collect())
    feed.where(feed.BATCH_ID == batches[0]).write.parquet(f"{landing}/part=1")
    out, ckpt = new_work_dir(spark, "t-q"), new_work_dir(spark, "t-ckpt")
    contracts = common.contracts(spark, sf0001)
    q.run_quarantine(spark, landing + "/*", contracts, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    feed.where(feed.BATCH_ID != batches[0]).write.parquet(f"{landing}/part=2")
    q.run_quarantine(spark, landing + "/*", contracts, out, ckpt).awaitTermination()
    whole = q.quarantine_stream(feed, contracts)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(whole)
    assert 0 < first < spark.read.parquet(out).count()


def test_counts_survive_restart(spark, sf0001):
    counts, ckpt = new_work_dir(spark, "t-counts"), new_work_dir(spark, "t-counts-ckpt")
    location = table_path(sf0001, "claim_feed")
    q.run_received_counts(spark, location, counts, ckpt).awaitTermination()
    q.run_received_counts(spark, location, counts, ckpt).awaitTermination()
    assert_same(q.received_counts(spark, counts), duck_for(sf0001), q.STREAM_RECEIVED_COUNTS_SQL)
