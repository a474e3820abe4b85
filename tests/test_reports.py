"""Reports, rejects and feed typing against reference SQL; approximate reports against exact figures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimflow.plans import reports as q
from claimflow.session import new_work_dir
from tests.conftest import assert_same, duck_for

CASES = [
    (q.reject_claims, q.REJECT_CLAIMS_SQL),
    (q.reject_reason_summary, q.REJECT_REASON_SUMMARY_SQL),
    (q.source_mismatch_pairs, q.SOURCE_MISMATCH_PAIRS_SQL),
    (q.transaction_key_collisions, q.TRANSACTION_KEY_COLLISIONS_SQL),
    (q.claims_outside_cover, q.CLAIMS_OUTSIDE_COVER_SQL),
    (q.transaction_totals_by_type_direction, q.TRANSACTION_TOTALS_BY_TYPE_DIRECTION_SQL),
    (q.contract_exposure, q.CONTRACT_EXPOSURE_SQL),
    (q.top_contracts_by_claims, q.TOP_CONTRACTS_BY_CLAIMS_SQL),
    (q.monthly_loss_totals, q.MONTHLY_LOSS_TOTALS_SQL),
    (q.reporting_lag_profile, q.REPORTING_LAG_PROFILE_SQL),
    (q.feed_repeated_lines, q.FEED_REPEATED_LINES_SQL),
    (q.store_batch_summary, q.STORE_BATCH_SUMMARY_SQL),
    (q.conform_claim_feed, q.CONFORM_CLAIM_FEED_SQL),
    (q.conform_contract_feed, q.CONFORM_CONTRACT_FEED_SQL),
    (q.feed_bad_value_summary, q.FEED_BAD_VALUE_SUMMARY_SQL),
    (q.load_contracts, q.LOAD_CONTRACTS_SQL),
    (q.load_claims, q.LOAD_CLAIMS_SQL),
    (q.cross_system_claim_ids, q.CROSS_SYSTEM_CLAIM_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_band(spark, request, folder):
    path = request.getfixturevalue(folder)
    ranks = {}
    for system, amount, rnk, n in duck_for(path).execute(q.EXACT_AMOUNT_RANKS_SQL).fetchall():
        ranks.setdefault(system, {"n": n, "ranks": {}})["ranks"].setdefault(amount, []).append(rnk)
    for row in q.approx_amount_quantiles(spark, path).collect():
        group = ranks[row.SOURCE_SYSTEM]
        n = group["n"]
        assert row.amounts == n
        for qv, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(qv * n)
            got = group["ranks"][value]
            assert min(abs(r - target) for r in got) <= 0.01 * n, (row.SOURCE_SYSTEM, qv)


def test_large_amounts_keep_their_last_decimal_place(spark, sf0001):
    folder = new_work_dir(spark, "t-large-amounts")
    claims = spark.read.parquet(f"{sf0001}/claims.parquet").withColumn("AMOUNT", F.lit("99999999999.99999").cast("decimal(16,5)"))
    claims.write.parquet(f"{folder}/claims.parquet")
    for row in q.approx_amount_quantiles(spark, folder).collect():
        assert {str(row.p50), str(row.p90), str(row.p99)} == {"99999999999.99999"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r[0]: r for r in duck_for(path).execute(q.EXACT_DISTINCT_CLAIMS_SQL).fetchall()}
    for row in q.approx_distinct_claims(spark, path).collect():
        _, rows, ids, contracts = exact[row.SOURCE_SYSTEM]
        assert row.rows == rows
        assert abs(row.claim_ids - ids) <= 0.05 * ids
        assert abs(row.contracts - contracts) <= 0.05 * contracts


def test_feed_parsers_reject_unreal_values(spark):
    from claimflow.functions import parsing
    from pyspark.sql import functions as F

    # Made-up feed texts, each invalid in one way.
    texts = ["2021-01-01 10:59:60", "2021-02-29 00:00:00", "2021-1-1 24:00:00", "2021-01-01T10:00:00", "2021-01-01  10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(r[0] is None for r in df.select(parsing.parse_year_first_second(F.col("t"))).collect())
    ok = spark.createDataFrame([("2020-2-29 1:2:3",)], "t string").select(parsing.parse_year_first_second(F.col("t"))).first()[0]
    assert ok is not None
    dates = ["31.02.2015", "30.02.2020", "14/02/2021", "2021-03-04", "00.00.0000", "1.13.2020", "1.1.20201"]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    assert all(r[0] is None for r in df.select(parsing.parse_day_first_date(F.col("t"))).collect())
    amounts = ["100000000000", "1.234,50", "12,50", "n/a", "1e5", "--1", ""]
    df = spark.createDataFrame([(t,) for t in amounts], "t string")
    assert all(r[0] is None for r in df.select(parsing.parse_amount(F.col("t"))).collect())
    good = spark.createDataFrame([(" 12.345675 ",), ("-0.000005",), ("+7",)], "t string")
    assert [str(r[0]) for r in good.select(parsing.parse_amount(F.col("t"))).collect()] == ["12.34568", "-0.00001", "7.00000"]
