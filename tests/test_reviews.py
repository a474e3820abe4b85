"""Contract master refresh, sender corrections, amount history, reserves and the transaction stream against reference SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.plans import common, contract_master, reports, reviews
from claimflow.session import new_work_dir
from claimflow.sources import sinks
from claimflow.sources.committed import CommittedTables
from claimflow.sources.extracts import import_extract
from claimflow.streaming import transaction_stream
from tests.conftest import assert_same, duck_for, duck_rows, spark_rows

CASES = [
    (contract_master.refresh_contract_master, contract_master.REFRESH_CONTRACT_MASTER_SQL),
    (reviews.sender_correction_lines, reviews.SENDER_CORRECTION_LINES_SQL),
    (reviews.claim_amount_history, reviews.CLAIM_AMOUNT_HISTORY_SQL),
    (transaction_stream.stream_feeds_to_transactions, transaction_stream.STREAM_FEEDS_TO_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reserves_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    columns = ["loss_year", "reported", "development_factor", "expected", "reserve"]
    got = {r[0]: r for r in spark_rows(reviews.loss_development_reserves(spark, path), columns)}
    want = {r[0]: r for r in duck_rows(duck_for(path), reviews.LOSS_DEVELOPMENT_RESERVES_SQL, columns)}
    assert got.keys() == want.keys() and got
    for year, row in want.items():
        assert got[year] == pytest.approx(row, rel=1e-9)


def test_chain_ladder_by_hand(spark):
    # 2012 is missing; nothing of 2013 came in its first year, and no year says how age 3 goes on to 4.
    counts = spark.createDataFrame([(2010, 0, 10), (2010, 1, 5), (2010, 3, 1), (2011, 0, 20), (2011, 1, 4), (2013, 1, 6), (2014, 0, 7)], "loss_year int, age int, claims long")
    factors = {r.loss_year: r.development_factor for r in reviews.chain_ladder(counts).collect()}
    # Growth: age 0 to 1 is (15 + 24 + 6) / (10 + 20 + 0), 1 to 2 is (15 + 24) / (15 + 24), 2 to 3 is (16 + 24) / (15 + 24), 3 to 4 is 1.
    assert factors == pytest.approx({2010: 1, 2011: 1, 2013: 40 / 39, 2014: 45 / 30 * 40 / 39})
    assert reviews.chain_ladder(counts.limit(0)).count() == 0


def test_lines_without_faults_are_those_accepted(spark, odd):
    feed = common.claim_feed(spark, odd)
    faulty = reviews.sender_correction_lines(spark, odd, output := new_work_dir(spark, "t-corrections"))
    accepted = duck_for(odd).execute(f"""SELECT count(*) FROM ({reports.CONFORM_CLAIM_FEED_SQL}) f WHERE bad_column IS NULL AND SOURCE_SYSTEM IS NOT NULL
        AND ({reports.SOURCE_SYSTEM_ID_SQL}) IS NOT NULL
        AND EXISTS (SELECT 1 FROM contracts c WHERE c.SOURCE_SYSTEM = f.CONTRACT_SOURCE_SYSTEM AND c.CONTRACT_ID = f.CONTRACT_ID)""").fetchone()[0]
    assert feed.count() - faulty.agg(F.sum("copies")).first()[0] == accepted
    apart = spark.read.option("basePath", output).parquet(output).groupBy("sender").agg(F.collect_set("SOURCE_SYSTEM").alias("systems")).collect()
    assert all(set(r.systems) <= {r.sender or ""} for r in apart) and len(apart) > 1


def test_refreshing_again_and_failing_leave_the_master(spark, odd, monkeypatch):
    root = new_work_dir(spark, "t-master")
    first = spark_rows(contract_master.refresh_contract_master(spark, odd, root).drop("change"))
    again = contract_master.refresh_contract_master(spark, odd, root)
    assert spark_rows(again.drop("change")) == first
    assert {r.change for r in again.select("change").distinct().collect()} == {"UNCHANGED", "KEPT"}
    set_aside = CommittedTables(spark, root).read("contract_lines")
    assert {r.reason for r in set_aside.select("reason").distinct().collect()} == {"BAD_VALUE", "NULL_KEY", "CONTRADICTED"}
    assert set_aside.where("bad_column = 'CONTRACT_ID' AND delivered.CONTRACT_ID IS NULL").count() == 0
    monkeypatch.setattr("claimflow.session.write_new_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        contract_master.refresh_contract_master(spark, odd, root)
    assert spark_rows(CommittedTables(spark, root).read("contracts").drop("change")) == first


@pytest.mark.parametrize("contracts_first", [True, False])
def test_stream_in_any_order_and_after_a_stop(spark, sf0001, monkeypatch, contracts_first):
    claims, contracts, root, checkpoint = (new_work_dir(spark, f"t-{name}") for name in ("claim-lines", "contract-lines", "matched", "ckpt"))
    monkeypatch.setattr(transaction_stream, "MOST_FOLDERS", 3)
    for folder, schema in ((claims, schemas.CLAIM_FEED_SCHEMA), (contracts, schemas.CONTRACT_FEED_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(folder)
    landings = [(claims, common.claim_feed(spark, sf0001)), (contracts, common.contract_feed(spark, sf0001))]
    run = lambda: transaction_stream.run_matching(spark, claims, contracts, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    for folder, lines in landings[::-1] if contracts_first else landings:
        lines.repartition(3).write.mode("append").parquet(folder)
        # The stream ends before it can note that a micro-batch is done, and has to run it again.
        with monkeypatch.context() as patch:
            real = transaction_stream.match_lines
            patch.setattr(transaction_stream, "match_lines", lambda *a: (real(*a), 1 / 0))
            with pytest.raises(Exception):
                run()
        run()
    assert_same(CommittedTables(spark, root).read("transactions"), duck_for(sf0001), transaction_stream.STREAM_FEEDS_TO_TRANSACTIONS_SQL)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_extract_is_imported_whole_or_refused(spark, fmt):
    # Made-up contracts with awkward text.
    kinds = ['say "no"', "two\nlines", "a,b;\\", "", None, " Direct ", "\\", "é\ttab"]
    rows = [("S", i, kind, None, None, datetime(2020, 1, 2, 3, 4, 5, 678901)) for i, kind in enumerate(kinds)] * 2
    table = spark.createDataFrame(rows, schemas.CONTRACT_SCHEMA)

    def deliver(extract) -> str:
        source = new_work_dir(spark, "t-extract")
        if fmt == "csv":
            sinks.write_csv(extract, source)
        else:
            extract.write.options(**sinks.TIME_OPTIONS, ignoreNullFields="false").json(source)
        return source

    target = new_work_dir(spark, "t-imported")
    assert import_extract(spark, deliver(table.drop("CONTRACT_TYPE")), fmt, schemas.CONTRACT_SCHEMA, target) == ("REFUSED", ["CONTRACT_TYPE"], 0, 0)
    bad = table.withColumn("CONTRACT_ID", F.when(F.col("CONTRACT_ID") == 3, F.lit("C-3")).otherwise(F.col("CONTRACT_ID").cast("string")))
    # In JSON, an id written as text is no number.
    assert import_extract(spark, deliver(bad), fmt, schemas.CONTRACT_SCHEMA, target) == ("REFUSED", [], 2 if fmt == "csv" else 16, 0)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(target)
    assert import_extract(spark, deliver(table.select(table.columns[::-1])), fmt, schemas.CONTRACT_SCHEMA, target) == ("LOADED", [], 0, 16)
    assert spark_rows(sinks.read_parquet(spark, target, schemas.CONTRACT_SCHEMA)) == spark_rows(table)
