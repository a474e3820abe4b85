"""Input and output checks against reference SQL, plus planted faults for each check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import quality
from claimflow.plans import checks as q
from tests.conftest import assert_same, duck_for

CASES = [
    (q.contract_id_match_count, q.CONTRACT_ID_MATCH_COUNT_SQL),
    (q.row_count_check, q.ROW_COUNT_CHECK_SQL),
    (q.blank_value_counts, q.BLANK_VALUE_COUNTS_SQL),
    (q.contract_key_check, q.CONTRACT_KEY_CHECK_SQL),
    (q.claim_key_check, q.CLAIM_KEY_CHECK_SQL),
    (q.transaction_not_null_check, q.TRANSACTION_NOT_NULL_CHECK_SQL),
    (q.transaction_null_profile, q.TRANSACTION_NULL_PROFILE_SQL),
    (q.schema_check_inputs, q.SCHEMA_CHECK_INPUTS_SQL),
    (q.schema_check_transactions, q.SCHEMA_CHECK_TRANSACTIONS_SQL),
    (q.decimal_scale_check, q.DECIMAL_SCALE_CHECK_SQL),
    (q.temporal_check, q.TEMPORAL_CHECK_SQL),
    (q.store_key_audit, q.STORE_KEY_AUDIT_SQL),
    (q.input_quality_gate, q.INPUT_QUALITY_GATE_SQL),
    (q.delivery_completeness, q.DELIVERY_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


def test_row_count_against_control_totals(spark, sf0001):
    rows = {r.table_name: r for r in q.row_count_check(spark, sf0001, expected_contracts=201, expected_claims=1).collect()}
    assert rows["contracts"].passed and not rows["claims"].passed and rows["claims"].expected == 1


def test_unique_key_treats_null_as_value(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 1, "a"), (None, 1, "b"), ("S", 2, "a")], "k string, i bigint, v string")
    rows = quality.check_unique_key(df, ["k", "i"]).collect()
    assert [(r.k, r.i, r.rows, r.distinct_rows) for r in rows] == [(None, 1, 3, 2)]


def test_schema_check_fails_on_other_decimal(spark):
    df = spark.createDataFrame([], "CONFORMED_VALUE decimal(18,2), NSE_ID int")
    report = {r.column_name: r for r in quality.check_schema(
        spark, {"t": df.schema}, {"t": schemas.TRANSACTION_SCHEMA}).collect()}
    assert not report["CONFORMED_VALUE"].passed and report["CONFORMED_VALUE"].actual_type == "decimal(18,2)"
    assert not report["NSE_ID"].passed and report["BUSINESS_DATE"].actual_type is None


def test_not_null_and_profile_on_planted_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    nn = {r.column_name: r for r in quality.check_not_null(df, ["x", "y"]).collect()}
    assert nn["x"].null_rows == 1 and not nn["x"].passed and nn["y"].null_rows == 2
    empty = quality.profile_nulls(df.where(F.lit(False)), ["x"]).collect()
    assert empty[0].total_rows == 0 and empty[0].warning


def test_decimal_scale_catches_wider_scale(spark):
    df = spark.createDataFrame([(1,)], "i int").select(F.lit("1.123456").cast("decimal(20,6)").alias("CONFORMED_VALUE"))
    row = quality.check_decimal_scale(df).first()
    assert row.off_scale_rows == 1 and not row.passed


def test_gate_stops_on_repeated_contract_keys(spark, odd):
    report = q.input_quality_gate(spark, odd)
    with pytest.raises(q.InputCheckError):
        q.require_passed(report)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(q.contract_feed_drift, q.CONTRACT_FEED_DRIFT_SQL),
                                       (q.committed_batch_audit, q.COMMITTED_BATCH_AUDIT_SQL)],
                         ids=["contract_feed_drift", "committed_batch_audit"])
def test_audits_match_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)
