"""Late lines and withdrawn batches against a plain sequential load; proposed contracts and restored ids."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import transform as tx
from claimflow.plans import batches, common, corrections, repairs
from claimflow.plans.store import TransactionStore
from claimflow.session import new_work_dir
from claimflow.sources import sinks
from tests.conftest import RUN_TS, _norm, assert_same, duck_for
from tests.test_batches import SCREENED_LINES_SQL

VALUES = ("SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE")


class PlainStore:
    """Keys with the values and batch they are stored with, filled batch after batch."""

    def __init__(self, path: str):
        con = duck_for(path)
        self.held = {(r[1], r[9]): (tuple(map(_norm, r[2:8])), r[10]) for r in con.execute("SELECT * FROM posted_transactions").fetchall()}
        cursor = con.execute(SCREENED_LINES_SQL.replace("SELECT t.BATCH_ID,", "SELECT t.BATCH_ID, t.RECEIVED_AT,", 1))
        names = [d[0] for d in cursor.description]
        lines = [dict(zip(names, row)) for row in cursor.fetchall()]
        first = {}
        for line in lines:
            first[line["BATCH_ID"]] = min(line["RECEIVED_AT"], first.get(line["BATCH_ID"], line["RECEIVED_AT"]))
        # Per batch and key: the values of its accepted lines, and whether each is an hour late.
        self.lines = defaultdict(lambda: defaultdict(list))
        for line in lines:
            if line["reason"] is None:
                late = (line["RECEIVED_AT"] - first[line["BATCH_ID"]]).total_seconds() >= 3600
                self.lines[line["BATCH_ID"]][line["CONTRACT_SOURCE_SYSTEM_ID"], line["NSE_ID"]].append((tuple(_norm(line[c]) for c in VALUES), late))

    def load(self, late=(False, True), keys=None, judged_by=None) -> dict:
        """Treats the lines with one of the ``late`` marks; those ``judged_by`` decide whether a batch agrees."""
        added = {}
        for batch in sorted(self.lines):
            for key, lines in self.lines[batch].items():
                values = {v for v, is_late in lines if is_late in (judged_by or late)}
                if key not in self.held and any(is_late in late for _, is_late in lines) and len(values) == 1 and (keys is None or key in keys):
                    self.held[key] = added[key] = (*values, batch)
        return added


def held(rows) -> dict:
    found = [((r.CONTRACT_SOURCE_SYSTEM_ID, r.NSE_ID), (tuple(_norm(r[c]) for c in VALUES), r.BATCH_ID)) for r in rows.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def test_late_lines_join_their_batches_once(spark, sf001):
    plain = PlainStore(sf001)
    plain.load(late=(False,))
    want = plain.load(late=(True,), judged_by=(False, True))
    feed, contracts = common.claim_feed(spark, sf001), common.contracts(spark, sf001)
    store, log = batches.open_store(spark, sf001), batches.open_log(spark, sf001)
    first = feed.groupBy("BATCH_ID").agg(F.min("RECEIVED_AT").alias("first"))
    batches.load_pending(feed.join(first, "BATCH_ID").where("RECEIVED_AT < first + INTERVAL 1 HOUR").select(feed.columns), contracts, store, log, RUN_TS)
    got = held(corrections.add_late_lines(feed, contracts, store, log, RUN_TS))
    assert got == want and got
    assert held(store.read()) == plain.held
    quarantined = store.tables.read("rejected").count()
    # Every line that a whole load rejects is in quarantine once, and each addition is in the log.
    whole = new_work_dir(spark, "t-whole")
    batches.load_claim_batches(spark, sf001, RUN_TS, store_root=whole)
    assert quarantined == TransactionStore(spark, whole).tables.read("rejected").count()
    entries = {(r.BATCH_ID, r.ATTEMPT) for r in log.read().where("STATUS = 'COMMITTED'").collect()}
    additions = store.tables.state()["notes"]["additions"]
    assert additions and {(int(b), a) for b, a in additions.items()} <= entries
    assert corrections.add_late_lines(feed, contracts, store, log, RUN_TS).count() == 0
    assert store.tables.read("rejected").count() == quarantined


@pytest.mark.parametrize("which", ["posted", "delivered"])
def test_withdrawn_batch_gives_way_to_others(spark, sf001, which):
    plain = PlainStore(sf001)
    posted = max(batch for _, batch in plain.held.values())
    plain.load()
    batch = posted if which == "posted" else min(plain.lines)
    taken = {key: row for key, row in plain.held.items() if row[1] == batch}
    for key in taken:
        del plain.held[key]
    plain.lines.pop(batch, None)
    supplied = plain.load(keys=taken)
    store_root, log_root = new_work_dir(spark, "t-store"), new_work_dir(spark, "t-log")
    run = lambda: corrections.withdraw_batch(spark, sf001, RUN_TS, batch, store_root, log_root)
    for _ in range(2):
        rows = run()
        assert held(rows.where("layer = 'ACTIVE'")) == plain.held
        assert held(rows.where("layer = 'WITHDRAWN'")) == taken and taken
    if which == "posted":
        assert supplied
    conflicts = TransactionStore(spark, store_root).tables.read("conflicts")
    assert conflicts.where(F.col("BATCH_ID") == batch).count() == 0
    assert conflicts.where(F.col("stored_batch_id") == batch).count() == 0


def test_withdrawal_with_repeated_contracts_changes_nothing(spark, odd):
    assert corrections.withdraw_batch(spark, odd).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_proposed_contracts_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(repairs.propose_contracts(spark, path), duck_for(path), repairs.PROPOSE_CONTRACTS_SQL)


def test_every_slip_is_recognised(spark):
    contracts = spark.createDataFrame([("A", i) for i in (1234, 1123, 10, 100)] + [("B", 1234), (None, 1243), ("A", None)], "SOURCE_SYSTEM string, CONTRACT_ID long")
    contracts = contracts.select("*", F.lit(None).cast("date").alias("INSURED_PERIOD_FROM"), F.lit(None).cast("date").alias("INSURED_PERIOD_TO"))
    claimed = [("A", 1239), ("A", 1324), ("A", 123), ("A", 11234), ("C", 1234), ("A", 1), ("A", -1234), ("A", 9999)]
    claims = spark.createDataFrame([("S", str(i), s, n) for i, (s, n) in enumerate(claimed)], "SOURCE_SYSTEM string, CLAIM_ID string, CONTRACT_SOURCE_SYSTEM string, CONTRACT_ID long")
    found = defaultdict(set)
    for r in repairs.nearby_contracts(claims.withColumn("DATE_OF_LOSS", F.to_date(F.lit("2020-01-01"))), contracts).collect():
        found[r.CONTRACT_SOURCE_SYSTEM, r.CONTRACT_ID].add((r.proposed_system, r.proposed_id, r.slip, r.proposals))
    assert found == {
        ("A", 1239): {("A", 1234, "DIGIT", 1)}, ("A", 1324): {("A", 1234, "SWAP", 1)}, ("A", 123): {("A", 1234, "MISSING", 2), ("A", 1123, "MISSING", 2)},
        ("A", 11234): {("A", 1234, "EXTRA", 2), ("A", 1123, "EXTRA", 2)}, ("C", 1234): {("A", 1234, "SYSTEM", 2), ("B", 1234, "SYSTEM", 2)}, ("A", 1): {("A", 10, "MISSING", 1)}}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lost_ids_are_restored_where_one_claim_fits(spark, request, folder):
    path = request.getfixturevalue(folder)
    claims, contracts = common.claims(spark, path), common.contracts(spark, path)
    whole = repairs.tx.build_transactions(claims, contracts, run_ts=RUN_TS)
    published, repaired = new_work_dir(spark, "t-published"), new_work_dir(spark, "t-repaired")
    # Ids are taken out for this test.
    sinks.write_json(whole.withColumn("NSE_ID", F.when(F.col("SOURCE_SYSTEM_ID") % 3 == 0, "").when(F.col("SOURCE_SYSTEM_ID") % 3 == 1, None).otherwise(F.col("NSE_ID"))), published)
    rows = [tuple(map(_norm, r)) for r in whole.select(*repairs.KNOWN_COLUMNS, "NSE_ID").collect()]
    ids = defaultdict(set)
    for row in rows:
        ids[row[:-1]] |= {row[-1]} - {None}
    got = repairs.repair_lost_ids(spark, published, claims, contracts, repaired)
    assert got.count() == len(rows)
    for r in got.collect():
        known = tuple(_norm(r[c]) for c in repairs.KNOWN_COLUMNS)
        number = r.SOURCE_SYSTEM_ID
        if number is None or number % 3 == 2:
            assert r.status == ("KEPT" if r.NSE_ID else "UNRESOLVED")
        elif len(ids[known]) == 1:
            assert (r.status, {r.NSE_ID}) == ("RESTORED", ids[known])
        else:
            assert (r.status, r.NSE_ID) == ("UNRESOLVED", "" if number % 3 == 0 else None)
    again = new_work_dir(spark, "t-again")
    sinks.write_json(got.drop("status"), again)
    repeated = repairs.repair_lost_ids(spark, again, claims, contracts, new_work_dir(spark, "t-repaired"))
    assert repeated.select(*schemas.TRANSACTION_COLUMNS).exceptAll(got.select(*schemas.TRANSACTION_COLUMNS)).count() == 0
    with pytest.raises(Exception, match="exists"):
        repairs.repair_lost_ids(spark, published, claims, contracts, repaired)


def test_repaired_transactions_are_compressed(spark, sf0001):
    claims, contracts = common.claims(spark, sf0001), common.contracts(spark, sf0001)
    published, repaired = new_work_dir(spark, "t-published"), new_work_dir(spark, "t-repaired")
    sinks.write_json(tx.build_transactions(claims, contracts, run_ts=RUN_TS), published)
    rows = repairs.repair_lost_ids(spark, published, claims, contracts, repaired)
    assert rows.count() == sinks.read_json(spark, published, schemas.TRANSACTION_SCHEMA).count() > 0
    assert all(f.endswith(".json.gz") for f in rows.inputFiles())


def test_stray_claims_are_screened_once(spark, sf0001):
    claims = common.claims(spark, sf0001).withColumn("CONTRACT_ID", F.col("CONTRACT_ID") + 1)
    found = repairs.nearby_contracts(claims, common.contracts(spark, sf0001))
    assert found.count() > 0
    # The proposals read the claims that were set aside, not the whole table again.
    assert not any("claims.parquet" in f for f in found.inputFiles())
