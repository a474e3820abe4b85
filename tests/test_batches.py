"""Batch lifecycle: reference SQL, a brute-force sequential load, replays and archiving."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from pkgutil import resolve_name

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.plans import batches as q
from claimflow.plans import common
from claimflow.plans import reports
from claimflow.plans.store import TransactionStore
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL
from claimflow.plans.checks import InputCheckError
from claimflow.session import new_work_dir, path_exists
from claimflow.sources.committed import ConcurrentCommit
from tests.conftest import RUN_TS, _norm, assert_same, duck_for, spark_rows, with_run_ts

CASES = [
    (q.new_transactions, q.NEW_TRANSACTIONS_SQL, {"run_ts": RUN_TS}),
    (q.find_conflicts, q.FIND_CONFLICTS_SQL, {"run_ts": RUN_TS}),
    (q.conflict_review, q.CONFLICT_REVIEW_SQL, {}),
    (q.append_batch, q.APPEND_BATCH_SQL, {"run_ts": RUN_TS}),
    (q.pending_batches, q.PENDING_BATCHES_SQL, {}),
    (q.batch_turnaround, q.BATCH_TURNAROUND_SQL, {}),
    (q.archive_old_batches, q.ARCHIVE_OLD_BATCHES_SQL, {}),
    (q.reconcile_batch_outcomes, q.RECONCILE_BATCH_OUTCOMES_SQL, {"run_ts": RUN_TS}),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql, params):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path, **params), duck_for(path), with_run_ts(sql))


# Typed feed lines with their reject reason (BAD_VALUE for unreadable text) and,
# for accepted lines, their transaction; the contract id is the claim's own.
SCREENED_LINES_SQL = f"""
WITH typed AS ({reports.CONFORM_CLAIM_FEED_SQL}),
ids AS (SELECT CONTRACT_ID, list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL) AS systems
        FROM contracts WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID)
SELECT t.BATCH_ID, t.CONTRACT_SOURCE_SYSTEM AS CLAIMED_SYSTEM,
       CASE WHEN t.SOURCE_SYSTEM IS NULL OR t.CLAIM_ID IS NULL OR t.CONTRACT_SOURCE_SYSTEM IS NULL OR t.CONTRACT_ID IS NULL THEN 'NULL_KEY'
            WHEN t.bad_column IS NOT NULL THEN 'BAD_VALUE'
            WHEN ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 't.CLAIM_ID')}) IS NULL THEN 'BAD_CLAIM_ID'
            WHEN ids.CONTRACT_ID IS NULL THEN 'UNKNOWN_CONTRACT'
            WHEN NOT list_contains(coalesce(ids.systems, []), t.CONTRACT_SOURCE_SYSTEM) THEN 'SOURCE_MISMATCH' END AS reason,
       'Europe 3' AS CONTRACT_SOURCE_SYSTEM, t.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
       {SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 't.CLAIM_ID')} AS SOURCE_SYSTEM_ID,
       CASE WHEN t.CLAIM_TYPE = '2' THEN 'Corporate' WHEN t.CLAIM_TYPE = '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
       CASE WHEN starts_with(t.CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN starts_with(t.CLAIM_ID, 'RX') THEN 'REINSURANCE'
            ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
       t.AMOUNT AS CONFORMED_VALUE, t.DATE_OF_LOSS AS BUSINESS_DATE, date_trunc('second', t.CREATION_DATE) AS CREATION_DATE,
       md4_hex(regexp_replace(t.CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID
FROM typed t LEFT JOIN ids ON t.CONTRACT_ID = ids.CONTRACT_ID
"""


def brute_force_load(path: str):
    """Load the pending batches one at a time in plain Python; returns (appended rows, outcome counts)."""
    con = duck_for(path)
    pending = {r[0] for r in con.execute(q.PENDING_BATCHES_SQL).fetchall()}
    stored = {}
    for row in con.execute("SELECT * FROM posted_transactions").fetchall():
        if row[10] not in pending:
            stored[(row[0], row[1], row[9])] = tuple(_norm(v) for v in (row[2], row[3], row[4], row[5], row[6], row[7]))
    cur = con.execute(SCREENED_LINES_SQL)
    names = [d[0] for d in cur.description]
    lines = [dict(zip(names, r)) for r in cur.fetchall()]
    copies = {(s, c): n for s, c, n in con.execute(
        "SELECT SOURCE_SYSTEM, CONTRACT_ID, count(*) FROM contracts GROUP BY ALL").fetchall()}
    appended, outcomes = [], {}
    for batch in sorted(pending):
        mine = [r for r in lines if r["BATCH_ID"] == batch]
        counts = Counter(lines=len(mine), rejected=sum(r["reason"] is not None for r in mine))
        by_key = defaultdict(list)
        for r in mine:
            for _ in range(copies.get((r["CLAIMED_SYSTEM"], r["CONTRACT_SOURCE_SYSTEM_ID"]), 1) if r["reason"] is None else 0):
                key = (r["CONTRACT_SOURCE_SYSTEM"], r["CONTRACT_SOURCE_SYSTEM_ID"], r["NSE_ID"])
                by_key[key].append(tuple(_norm(r[c]) for c in ("SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "TRANSACTION_DIRECTION",
                                                                "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE")))
        for key, values in by_key.items():
            if key in stored:
                same = sum(v == stored[key] for v in values)
                counts["duplicates"] += same
                counts["conflicts"] += len(values) - same
            elif len(set(values)) == 1:
                stored[key] = values[0]
                counts["accepted"] += 1
                counts["duplicates"] += len(values) - 1
                appended.append((key, values[0], batch))
            else:
                counts["conflicts"] += len(values)
        outcomes[batch] = counts
    return appended, outcomes


@pytest.mark.parametrize("broadcast", ["10MB", "-1"], ids=["small-store", "large-store"])
def test_load_matches_brute_force(spark, sf001, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        _check_load(spark, sf001)
        assert_same(q.new_transactions(spark, sf001, run_ts=RUN_TS), duck_for(sf001), with_run_ts(q.NEW_TRANSACTIONS_SQL))
        assert_same(q.find_conflicts(spark, sf001, run_ts=RUN_TS), duck_for(sf001), with_run_ts(q.FIND_CONFLICTS_SQL))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _check_load(spark, sf001):
    appended, outcomes = brute_force_load(sf001)
    loaded = q.load_claim_batches(spark, sf001, run_ts=RUN_TS)
    got = Counter((r.CONTRACT_SOURCE_SYSTEM, r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID, _norm(r.SOURCE_SYSTEM_ID), r.TRANSACTION_TYPE,
                   r.TRANSACTION_DIRECTION, _norm(r.CONFORMED_VALUE), r.BUSINESS_DATE, _norm(r.CREATION_DATE), r.BATCH_ID)
                  for r in loaded.collect())
    want = Counter((*key, *values, batch) for key, values, batch in appended)
    assert got == want
    assert {r.SYSTEM_TIMESTAMP for r in loaded.select("SYSTEM_TIMESTAMP").distinct().collect()} == {datetime.fromisoformat(RUN_TS)}
    rec = {r.BATCH_ID: r for r in q.reconcile_batch_outcomes(spark, sf001, run_ts=RUN_TS).collect()}
    assert set(rec) == set(outcomes)
    for batch, counts in outcomes.items():
        r = rec[batch]
        assert (r.lines, r.rejected, r.duplicates, r.conflicts, r.accepted) == (
            counts["lines"], counts["rejected"], counts["duplicates"], counts["conflicts"], counts["accepted"])
        assert r.lines == r.rejected + r.duplicates + r.conflicts + r.accepted


def test_load_replay_appends_nothing_and_logs(spark, sf0001):
    store_root, log_root = new_work_dir(spark, "t-store"), new_work_dir(spark, "t-log")
    first = q.load_claim_batches(spark, sf0001, run_ts=RUN_TS, store_root=store_root, log_root=log_root)
    assert first.count() > 0
    again = q.load_claim_batches(spark, sf0001, run_ts=RUN_TS, store_root=store_root, log_root=log_root)
    assert again.count() == 0
    log = spark.read.parquet(log_root)
    statuses = {(r.BATCH_ID, r.STATUS) for r in log.collect()}
    pending = {r.BATCH_ID for r in q.pending_batches(spark, sf0001).collect()}
    assert statuses == {(b, s) for b in pending for s in ("STARTED", "COMMITTED")}
    store = TransactionStore(spark, root=store_root, sources=[f"{sf0001}/posted_transactions.parquet"]).read()
    assert store.groupBy(*schemas.TRANSACTION_KEY).count().where(F.col("count") > 1).count() == 0


def test_retry_that_adds_nothing_leaves_no_rows_of_the_failed_attempt(spark, sf0001):
    store = new_work_dir(spark, "t-store")
    # Stands for an attempt that failed after writing: the second load does not see its log.
    assert q.load_claim_batches(spark, sf0001, RUN_TS, store_root=store).count() > 0
    folder = new_work_dir(spark, "t-no-contracts")
    for name in ("claim_feed", "posted_transactions", "batch_log", "contracts"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "contracts":
            table = table.limit(0)
        elif name == "claim_feed":
            # An unreadable amount, made up for this test.
            table = table.withColumn("AMOUNT", F.when(F.col("LINE_NO") % 5 == 0, F.lit("12,x")).otherwise(F.col("AMOUNT")))
        table.write.parquet(f"{folder}/{name}.parquet")
    assert q.load_claim_batches(spark, folder, RUN_TS, store_root=store).count() == 0
    assert TransactionStore(spark, root=store).read().count() == 0

    # What could not be read is in quarantine as it was delivered.
    bad = TransactionStore(spark, root=store).tables.read("rejected").where("bad_column = 'AMOUNT' AND LINE_NO % 5 = 0")
    assert {r.AMOUNT for r in bad.select("delivered.AMOUNT").collect()} == {"12,x"}


def test_load_refuses_repeated_contract_keys(spark, odd):
    store, log = new_work_dir(spark, "t-refused"), new_work_dir(spark, "t-refused-log")
    with pytest.raises(InputCheckError):
        q.load_claim_batches(spark, odd, run_ts=RUN_TS, store_root=store, log_root=log)
    assert not path_exists(spark, store) and not path_exists(spark, log)


def test_append_batch_replay_changes_nothing(spark, sf0001):
    root = new_work_dir(spark, "t-append")
    once = spark_rows(q.append_batch(spark, sf0001, batch_id=900001, run_ts=RUN_TS, store_root=root))
    twice = spark_rows(q.append_batch(spark, sf0001, batch_id=900001, run_ts="2030-01-01 00:00:00", store_root=root))
    assert once == twice
    stored = spark_rows(common.store(spark, sf0001))
    assert stored - once == Counter()


def test_append_of_stored_batch_id_is_skipped(spark, sf0001):
    stored = spark_rows(common.store(spark, sf0001))
    existing = common.store(spark, sf0001).agg(F.min("BATCH_ID")).first()[0]
    after = spark_rows(q.append_batch(spark, sf0001, batch_id=existing, run_ts=RUN_TS))
    assert after == stored


def test_archive_loses_and_doubles_nothing(spark, sf001):
    posted = common.store(spark, sf001)
    store = TransactionStore(spark, root=new_work_dir(spark, "t-active"))
    store.append(posted)
    cutoff = posted.agg(F.max("SYSTEM_TIMESTAMP")).first()[0]
    archived = q.archive_batches(store, cutoff)
    moved, active = spark_rows(archived), spark_rows(store.read())
    assert moved and active
    assert moved + active == spark_rows(posted)
    assert not set(r[10] for r in moved) & set(r[10] for r in active)
    assert q.archive_batches(store, cutoff).count() == 0


def test_archived_keys_stay_stored(spark, sf0001):
    posted = common.store(spark, sf0001)
    root = new_work_dir(spark, "t-reopened")
    TransactionStore(spark, root=root).append(posted)
    assert q.archive_batches(TransactionStore(spark, root=root), datetime(2100, 1, 1)).count() == posted.count()
    reopened = TransactionStore(spark, root=root)
    assert reopened.read().count() == 0
    assert spark_rows(reopened.history()) == spark_rows(posted)
    assert reopened.append_batch(posted.drop("BATCH_ID"), 10**6)
    assert reopened.read().count() == 0


def test_archive_takes_over_batches_of_earlier_locations(spark, sf0001):
    posted = common.store(spark, sf0001)
    store = TransactionStore(spark, root=new_work_dir(spark, "t-src"), sources=[f"{sf0001}/posted_transactions.parquet"])
    cutoff = posted.agg(F.max("SYSTEM_TIMESTAMP")).first()[0]
    moved = q.archive_batches(store, cutoff)
    assert moved.count() and spark_rows(moved) + spark_rows(store.read()) == spark_rows(posted)
    assert spark_rows(store.history()) == spark_rows(posted)


def test_load_with_nothing_to_append(spark, sf0001):
    folder = new_work_dir(spark, "t-all-rejected")
    for name in ("contracts", "posted_transactions", "batch_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    # Made-up variation of the feed: every landed line names a contract system that holds no contract.
    feed = spark.read.parquet(f"{sf0001}/claim_feed.parquet").withColumn("CONTRACT_SOURCE_SYSTEM", F.lit("NOWHERE"))
    feed.write.parquet(f"{folder}/claim_feed.parquet")
    loaded = q.load_claim_batches(spark, folder, run_ts=RUN_TS)
    assert loaded.count() == 0
    rec = q.reconcile_batch_outcomes(spark, folder, run_ts=RUN_TS).collect()
    assert rec and all(r.rejected == r.lines and r.accepted == 0 for r in rec)


def test_reconcile_counts_transaction_rows_on_repeated_contracts(spark, odd):
    _, outcomes = brute_force_load(odd)
    rec = {r.BATCH_ID: r for r in q.reconcile_batch_outcomes(spark, odd, run_ts=RUN_TS).collect()}
    assert set(rec) == set(outcomes)
    for batch, counts in outcomes.items():
        r = rec[batch]
        assert (r.lines, r.rejected, r.duplicates, r.conflicts, r.accepted) == (
            counts["lines"], counts["rejected"], counts["duplicates"], counts["conflicts"], counts["accepted"])


def test_store_append_batch_is_idempotent(spark, sf0001):
    store = TransactionStore(spark, root=new_work_dir(spark, "t-store-append"),
                             sources=[f"{sf0001}/posted_transactions.parquet"])
    incoming = q.feed_transactions(spark, sf0001, run_ts=RUN_TS)
    assert store.append_batch(incoming, 777)
    after = spark_rows(store.read())
    assert not store.append_batch(incoming, 777)
    assert spark_rows(store.read()) == after
    store.append_batch(incoming, 778)
    assert store.read().where("BATCH_ID = 778").count() == 0
    assert store.read().groupBy(*schemas.TRANSACTION_KEY).count().where(F.col("count") > 1).count() == 0


def test_quarantine_summary_agrees_with_reconciliation(spark, sf001):
    summary = q.quarantine_summary(spark, sf001, run_ts=RUN_TS).collect()
    rec = {r.BATCH_ID: r for r in q.reconcile_batch_outcomes(spark, sf001, run_ts=RUN_TS).collect()}
    for batch, r in rec.items():
        rejected = sum(s.lines for s in summary if s.BATCH_ID == batch and s.category == "rejected")
        conflicts = sum(s.lines for s in summary if s.BATCH_ID == batch and s.category == "conflict")
        assert (rejected, conflicts) == (r.rejected, r.conflicts)
    assert {s.reason for s in summary if s.category == "conflict"} <= {"STORED_DIFFERS", "BATCH_RIVALS"}


class Stopped(BaseException):
    """Stands for the end of a process in the middle of a job."""


def layers(spark, store):
    rows = TransactionStore(spark, store.root, store.sources)
    return spark_rows(rows.read()), spark_rows(rows.archived())


# A step of the nightly job, which of its calls the process ends at, and whether that call is still done.
STOPS = [("claimflow.sources.committed:Change.add", 1, True), ("claimflow.session:write_new_text", 1, False), ("claimflow.session:write_new_text", 1, True),
         ("claimflow.sources.committed:Change.add", 3, False), ("claimflow.session:write_new_text", 2, False), ("claimflow.session:write_new_text", 2, True),
         ("claimflow.plans.store:RunLog.record", 3, False)]


@pytest.fixture(scope="module")
def nightly(spark, sf0001):
    """What an undisturbed run of the nightly job holds afterwards."""
    return spark_rows(q.archive_and_load_job(spark, sf0001, RUN_TS, cutoff="2024-01-01 00:00:00"))


@pytest.mark.parametrize("step,call,done", STOPS)
def test_archive_and_load_goes_on_after_a_stop(spark, sf0001, nightly, monkeypatch, step, call, done):
    posted = spark_rows(common.store(spark, sf0001))
    assert {layer for *_, layer in nightly} == {"ARCHIVED", "ACTIVE"}
    assert not posted - Counter({row[:-1]: n for row, n in nightly.items()})
    roots = {"store_root": new_work_dir(spark, "t-nightly"), "log_root": new_work_dir(spark, "t-nightly-log")}
    real, calls = resolve_name(step), []

    def stopping(*args, **options):
        calls.append(args)
        result = real(*args, **options) if len(calls) != call or done else None
        if len(calls) == call:
            raise Stopped
        return result

    with monkeypatch.context() as patch:
        patch.setattr(step.replace(":", "."), stopping)
        with pytest.raises(Stopped):
            q.archive_and_load_job(spark, sf0001, RUN_TS, "2024-01-01 00:00:00", **roots)
    active, archived = layers(spark, TransactionStore(spark, roots["store_root"], [f"{sf0001}/posted_transactions.parquet"]))
    assert not posted - (active + archived) and max((active + archived).values()) == 1
    for _ in range(2 if call == 3 else 1):
        assert spark_rows(q.archive_and_load_job(spark, sf0001, RUN_TS, "2024-01-01 00:00:00", **roots)) == nightly


def test_archive_and_load_with_repeated_contracts_moves_nothing(spark, odd):
    root = new_work_dir(spark, "t-odd-nightly")
    assert q.archive_and_load_job(spark, odd, RUN_TS, store_root=root).count() == 0
    assert TransactionStore(spark, root).tables.state()["version"] == 0


def test_two_writers_cannot_start_from_one_commit(spark, sf0001):
    store = TransactionStore(spark, root=new_work_dir(spark, "t-writers"))
    with pytest.raises(ConcurrentCommit):
        with store.tables.change():
            store.append(common.store(spark, sf0001))
    assert spark_rows(store.read()) == spark_rows(common.store(spark, sf0001))
