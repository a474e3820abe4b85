"""The transform and each of its steps against reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from claimflow.plans import transform as q
from tests.conftest import RUN_TS, assert_same, duck_for

CASES = [
    (q.join_claims_contracts, q.JOIN_CLAIMS_CONTRACTS_SQL, {}),
    (q.tag_source_label, q.TAG_SOURCE_LABEL_SQL, {}),
    (q.map_contract_and_amount, q.MAP_CONTRACT_AND_AMOUNT_SQL, {}),
    (q.decode_claim_type, q.DECODE_CLAIM_TYPE_SQL, {}),
    (q.classify_direction, q.CLASSIFY_DIRECTION_SQL, {}),
    (q.extract_source_ids, q.EXTRACT_SOURCE_IDS_SQL, {}),
    (q.business_dates, q.BUSINESS_DATES_SQL, {}),
    (q.creation_time_seconds, q.CREATION_TIME_SECONDS_SQL, {}),
    (q.stamp_run_time, q.STAMP_RUN_TIME_SQL.format(run_ts=RUN_TS), {"run_ts": RUN_TS}),
    (q.nse_digest_ids, q.NSE_DIGEST_IDS_SQL, {}),
    (q.tag_batch_id, q.TAG_BATCH_ID_SQL, {"batch_id": 1}),
    (q.build_transactions, q.TRANSACTIONS_SQL.format(run_ts=RUN_TS), {"run_ts": RUN_TS}),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql, params):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path, **params), duck_for(path), sql)


def test_flagship_figures(spark, sf001):
    df = q.build_transactions(spark, sf001, run_ts=RUN_TS)
    assert df.columns == ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID", "TRANSACTION_TYPE",
                          "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE",
                          "SYSTEM_TIMESTAMP", "NSE_ID"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "bigint", "int", "string", "string", "decimal(16,5)", "date", "timestamp", "timestamp", "string"]
    assert df.select("SYSTEM_TIMESTAMP").distinct().count() == 1


def test_run_time_taken_once(spark, sf0001):
    df = q.stamp_run_time(spark, sf0001)
    first = {r[0] for r in df.select("SYSTEM_TIMESTAMP").distinct().collect()}
    again = {r[0] for r in df.select("SYSTEM_TIMESTAMP").distinct().collect()}
    assert len(first) == 1 and first == again


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = q.build_transactions(spark, sf001, run_ts=RUN_TS)._jdf.queryExecution().executedPlan().toString()
    contract_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "contracts.parquet" in line][0]
    claim_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "claims.parquet" in line][0]
    # Only the contract key is read from the contracts, with the NULL-key filter pushed into the scan.
    assert "ReadSchema: struct<SOURCE_SYSTEM:string,CONTRACT_ID:bigint>" in contract_scan
    assert "IsNotNull(CONTRACT_ID)" in contract_scan and "IsNotNull(SOURCE_SYSTEM)" in contract_scan
    assert "SOURCE_SYSTEM:" not in claim_scan.split("ReadSchema:")[1].split(">")[0].replace("CONTRACT_SOURCE_SYSTEM:", "")
    assert "IsNotNull(CONTRACT_SOURCE_SYSTEM)" in claim_scan
