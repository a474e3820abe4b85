"""Every registered query over empty tables: no errors, empty or zero results."""

from __future__ import annotations

import pytest

from claimflow import schemas
from claimflow.plans import batches, checks, jobs, publish, reports, transform
from claimflow.session import new_work_dir
from claimflow.streaming import feed_stream

EMPTY_TABLES = {
    "contracts": schemas.CONTRACT_SCHEMA,
    "claims": schemas.CLAIM_SCHEMA,
    "contract_feed": schemas.CONTRACT_FEED_SCHEMA,
    "claim_feed": schemas.CLAIM_FEED_SCHEMA,
    "posted_transactions": schemas.STORE_SCHEMA,
    "batch_log": schemas.BATCH_LOG_SCHEMA,
}

QUERIES = [
    transform.build_transactions, transform.join_claims_contracts, transform.nse_digest_ids,
    checks.contract_id_match_count, checks.row_count_check, checks.blank_value_counts, checks.contract_key_check,
    checks.claim_key_check, checks.transaction_not_null_check, checks.transaction_null_profile,
    checks.schema_check_inputs, checks.decimal_scale_check, checks.temporal_check, checks.store_key_audit,
    checks.input_quality_gate, checks.contract_feed_drift, checks.committed_batch_audit,
    reports.reject_claims, reports.reject_reason_summary, reports.source_mismatch_pairs, reports.transaction_key_collisions,
    reports.claims_outside_cover, reports.transaction_totals_by_type_direction, reports.contract_exposure,
    reports.top_contracts_by_claims, reports.monthly_loss_totals, reports.reporting_lag_profile,
    reports.feed_repeated_lines, reports.approx_amount_quantiles, reports.approx_distinct_claims,
    reports.feed_bad_value_summary, reports.store_batch_summary,
    batches.new_transactions, batches.find_conflicts, batches.conflict_review, batches.append_batch,
    batches.pending_batches, batches.batch_turnaround, batches.load_claim_batches, batches.reconcile_batch_outcomes, batches.quarantine_summary,
    batches.archive_old_batches, jobs.claims_to_transactions_job, jobs.feed_to_transactions_job, jobs.validated_publish,
    publish.write_transactions_json, publish.write_transactions_parquet, publish.write_transactions_csv,
    feed_stream.stream_feed_quarantine, feed_stream.stream_received_counts,
]


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = new_work_dir(spark, "t-empty")
    for name, schema in EMPTY_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_on_empty_tables(spark, empty_folder, query):
    rows = query(spark, empty_folder).collect()
    for row in rows:
        for name, value in row.asDict().items():
            if isinstance(value, int) and not isinstance(value, bool) and name not in ("expected",):
                assert value == 0, (name, value)
