"""Input and output checks over a data folder, each returning a small report."""

from __future__ import annotations

import logging

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import joins, quality
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.reports import CONFORM_CONTRACT_FEED_SQL
from claimflow.plans.transform import TRANSACTIONS_SQL
from claimflow.sources import tables

NOT_NULL_COLUMNS = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "TRANSACTION_TYPE"]
NULLABLE_COLUMNS = ["TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE", "SYSTEM_TIMESTAMP"]


log = logging.getLogger(__name__)


class InputCheckError(RuntimeError):
    """An error-level input check failed, so the transform must not run."""


def contract_id_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-contract pairs with equal contract id whatever their systems, and claims with no such contract."""
    return joins.match_count(common.claims(spark, data_dir), common.contracts(spark, data_dir))


def row_count_check(spark: SparkSession, data_dir: str, expected_contracts: int | None = None,
                    expected_claims: int | None = None) -> DataFrame:
    """Row counts of contracts and claims beside the sender's control totals, when given."""
    return quality.check_row_count(
        {"contracts": common.contracts(spark, data_dir), "claims": common.claims(spark, data_dir)},
        {"contracts": expected_contracts, "claims": expected_claims})


def blank_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty-string and NULL counts per text column of contracts and claims."""
    contracts, claims = common.contracts(spark, data_dir), common.claims(spark, data_dir)
    return quality.count_blanks(contracts, "contracts", quality.string_columns(contracts)).unionByName(
        quality.count_blanks(claims, "claims", quality.string_columns(claims)))


def contract_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract keys held by two or more rows, with how many distinct rows share each."""
    return quality.check_unique_key(common.contracts(spark, data_dir), schemas.CONTRACT_KEY)


def claim_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim keys held by two or more rows: exact repeats (one distinct row) or disagreeing rows."""
    return quality.check_unique_key(common.claims(spark, data_dir), schemas.CLAIM_KEY)


def transaction_not_null_check(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """NULLs in the transform's key columns and transaction type; each must have none."""
    txs = tx.build_transactions(common.claims(spark, data_dir), common.contracts(spark, data_dir), run_ts=run_ts)
    return quality.check_not_null(txs, NOT_NULL_COLUMNS)


def transaction_null_profile(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """NULLs in the transform's nullable columns, with a warning where a column has none."""
    txs = tx.build_transactions(common.claims(spark, data_dir), common.contracts(spark, data_dir), run_ts=run_ts)
    return quality.profile_nulls(txs, NULLABLE_COLUMNS)


def _file_schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(tables.table_path(data_dir, name)).schema


def schema_check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared contract and claim column present with exactly its declared type."""
    actual = {"contracts": _file_schema(spark, data_dir, "contracts"), "claims": _file_schema(spark, data_dir, "claims")}
    return quality.check_schema(spark, actual, {"contracts": schemas.CONTRACT_SCHEMA, "claims": schemas.CLAIM_SCHEMA})


def schema_check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction column of the store present with exactly its declared type."""
    actual = {"posted_transactions": _file_schema(spark, data_dir, "posted_transactions")}
    report = quality.check_schema(spark, actual, {"posted_transactions": schemas.TRANSACTION_SCHEMA})
    return report.drop("table_name")


def decimal_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values checked for a five-place decimal type and no value with more places."""
    stored = spark.read.parquet(tables.table_path(data_dir, "posted_transactions"))
    return quality.check_decimal_scale(stored, "CONFORMED_VALUE", 5)


def temporal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored business dates and creation times: types, distinct values, NULLs and range."""
    stored = spark.read.parquet(tables.table_path(data_dir, "posted_transactions"))
    return quality.check_temporal(stored, {"BUSINESS_DATE": "date", "CREATION_DATE": "timestamp"})


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch: rows, NULL keys, keys shared with any other row, distinct processing times.

    Rows are first counted per (key, batch), so a key repeated by many rows is
    one row downstream; whether a key is shared is a window over those counts.
    """
    stored = common.store(spark, data_dir)
    key = schemas.TRANSACTION_KEY
    per_key_batch = stored.groupBy(*key, "BATCH_ID").agg(F.count(F.lit(1)).alias("_n"))
    with_total = per_key_batch.withColumn("_key_rows", F.sum("_n").over(Window.partitionBy(*key)))
    null_key = F.col(key[0]).isNull() | F.col(key[1]).isNull() | F.col(key[2]).isNull()
    keys = with_total.groupBy("BATCH_ID").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_key_rows") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("shared_key_rows"))
    times = stored.groupBy("BATCH_ID").agg(F.count_distinct("SYSTEM_TIMESTAMP").cast("bigint").alias("system_times"))
    out = keys.join(times, "BATCH_ID")
    return out.withColumn("passed", (F.col("null_key_rows") == 0) & (F.col("shared_key_rows") == 0) & (F.col("system_times") == 1))


def input_quality_report(contracts: DataFrame, claims: DataFrame | None = None) -> DataFrame:
    """Row counts, blank types, id types, repeated keys and id-only matches, with severities.

    Without ``claims``, only the contracts are checked.
    """
    inputs = [("contracts", contracts, "CONTRACT_TYPE", schemas.CONTRACT_KEY)]
    if claims is not None:
        inputs.append(("claims", claims, "CLAIM_TYPE", schemas.CLAIM_KEY))
    id_wrong = {name: int(df.schema["CONTRACT_ID"].dataType.simpleString() != "bigint") for name, df, _, _ in inputs}
    figures = []
    for name, df, type_col, key in inputs:
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(type_col) == "").alias("blank_types"))
        figures.append(counts.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(
                F.struct(F.lit("row_count").alias("check_name"), F.col("row_count").cast("bigint").alias("value")),
                F.struct(F.lit("blank_types").alias("check_name"), F.col("blank_types").cast("bigint").alias("value")),
                F.struct(F.lit("id_type_wrong").alias("check_name"), F.lit(id_wrong[name]).cast("bigint").alias("value")),
            )).alias("_r")).select("table_name", "_r.*"))
        figures.append(quality.repeated_key_rows(df, key).select(
            F.lit(name).alias("table_name"), F.lit("repeated_keys").alias("check_name"), "value"))
    if claims is not None:
        figures.insert(0, joins.match_count(claims, contracts).select(
            F.lit("claims").alias("table_name"), F.lit("id_only_matches").alias("check_name"), F.col("matches").alias("value")))
    report = figures[0]
    for part in figures[1:]:
        report = part.unionByName(report)
    severity = (F.when(F.col("check_name") == "id_type_wrong", "error")
                .when((F.col("check_name") == "repeated_keys") & (F.col("table_name") == "contracts"), "error")
                .when(F.col("check_name") == "repeated_keys", "warning")
                .otherwise("info"))
    report = report.withColumn("severity", severity)
    return report.withColumn("passed", ~(F.col("severity").isin("error", "warning") & (F.col("value") > 0)))


def require_passed(report: DataFrame) -> None:
    """The gate that every job passes before it writes: raises :class:`InputCheckError` if an error check failed, logs warnings."""
    # The optimizer prunes the checks that only inform.
    flagged = report.where(F.col("severity").isin("error", "warning") & ~F.col("passed")).collect()
    named = {level: "; ".join(f"{r.table_name}.{r.check_name}={r.value}" for r in flagged if r.severity == level) for level in ("error", "warning")}
    if named["error"]:
        raise InputCheckError(named["error"])
    if named["warning"]:
        log.warning("input checks: %s", named["warning"])


def input_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input checks run before any transform; see :func:`require_passed` to stop a run on errors."""
    return input_quality_report(common.contracts(spark, data_dir), common.claims(spark, data_dir))


DRIFT_ATTRIBUTES = ["CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CREATION_DATE"]


def contract_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract attributes on which the readable text feed disagrees with the contract master.

    One row per (contract key, attribute, master value, feed value) that differ
    (NULL equal to NULL), with the number of feed lines carrying that value.
    Values are shown as text: dates ``yyyy-MM-dd``, instants in UTC.
    """
    from claimflow.functions.temporal import utc_text
    from claimflow.sources import feeds

    typed = feeds.conform_contract_feed(common.contract_feed(spark, data_dir))
    readable = typed.where(F.col("bad_column").isNull() & F.col("SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
    feed = readable.groupBy(*schemas.CONTRACT_KEY, *DRIFT_ATTRIBUTES).agg(F.count(F.lit(1)).alias("lines"))
    master = common.contracts(spark, data_dir).select(*schemas.CONTRACT_KEY, *[F.col(c).alias(f"m_{c}") for c in DRIFT_ATTRIBUTES]).distinct()
    paired = feed.join(master, schemas.CONTRACT_KEY)

    def text(c):
        return utc_text(F.col(c)) if c.endswith("CREATION_DATE") else F.col(c).cast("string")

    rows = F.array(*[F.struct(F.lit(a).alias("attribute"), text(f"m_{a}").alias("master_value"), text(a).alias("feed_value"),
                              (~F.col(a).eqNullSafe(F.col(f"m_{a}"))).alias("_differs")) for a in DRIFT_ATTRIBUTES])
    exploded = paired.select(*schemas.CONTRACT_KEY, "lines", F.explode(rows).alias("_r"))
    return (exploded.where("_r._differs")
            .groupBy(*schemas.CONTRACT_KEY, "_r.attribute", "_r.master_value", "_r.feed_value")
            .agg(F.sum("lines").cast("bigint").alias("lines")))


def committed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch known to the run log or the store: its logged state, its stored rows, and any mismatch.

    ``issue`` is 'ROWS_WITHOUT_COMMIT' when rows are stored but the latest log
    entry is not COMMITTED (or there is none), 'COMMITTED_WITHOUT_ROWS' when the
    log says COMMITTED and nothing is stored (possible when every line was a
    duplicate or rejected), else NULL.
    """
    from claimflow.operators.batches import batch_states

    states = batch_states(common.batch_log(spark, data_dir)).select("BATCH_ID", "state")
    stored = common.store(spark, data_dir).groupBy("BATCH_ID").agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows"))
    both = states.join(stored, "BATCH_ID", "full")
    rows = F.coalesce(F.col("stored_rows"), F.lit(0).cast("bigint"))
    committed = F.coalesce(F.col("state") == "COMMITTED", F.lit(False))
    issue = F.when((rows > 0) & ~committed, "ROWS_WITHOUT_COMMIT").when(committed & (rows == 0), "COMMITTED_WITHOUT_ROWS")
    return both.select("BATCH_ID", "state", rows.alias("stored_rows"), issue.alias("issue"))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim batch: the lines that landed against the figure its sender announced last.

    Repeated lines and re-deliveries count once.  ``status`` is 'NOT_ARRIVED',
    'NO_TOTAL', 'SHORT', 'OVER' or 'COMPLETE', so that a load can hold back
    batches that are not complete.
    """
    landed = common.claim_feed(spark, data_dir).groupBy("BATCH_ID").agg(F.count_distinct("LINE_NO").alias("landed"))
    latest = F.max(F.struct("SENT_AT", "EXPECTED_ROWS"))["EXPECTED_ROWS"]
    announced = (common.control_totals(spark, data_dir).where("TABLE_NAME = 'claim_feed' AND BATCH_ID IS NOT NULL")
                 .groupBy("BATCH_ID").agg(latest.alias("expected_lines")))
    both = landed.join(announced, "BATCH_ID", "full").withColumn("landed_lines", F.coalesce("landed", F.lit(0).cast("bigint")))
    missing = F.col("expected_lines") - F.col("landed_lines")
    status = (F.when(F.col("landed_lines") == 0, "NOT_ARRIVED").when(missing.isNull(), "NO_TOTAL")
              .when(missing > 0, "SHORT").when(missing < 0, "OVER").otherwise("COMPLETE"))
    return both.select("BATCH_ID", "landed_lines", "expected_lines", missing.alias("missing_lines"), status.alias("status"))


# Reference SQL (DuckDB) of the checks; the transaction CTE needs the md4_hex macro.

# DuckDB type names in the notation of the reports.
DUCK_TYPE_SQL = """
CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
     WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DATE' THEN 'date'
     WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
     WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'DOUBLE' THEN 'double'
     ELSE lower(replace(data_type, ' ', '')) END"""

CONTRACT_ID_MATCH_COUNT_SQL = """
SELECT (SELECT count(*) FROM claims cl JOIN contracts co ON cl.CONTRACT_ID = co.CONTRACT_ID) AS matches,
       (SELECT count(*) FROM claims cl
         WHERE NOT EXISTS (SELECT 1 FROM contracts co WHERE co.CONTRACT_ID = cl.CONTRACT_ID)) AS unmatched_claims
"""

ROW_COUNT_CHECK_SQL = """
SELECT 'contracts' AS table_name, count(*) AS row_count, NULL::BIGINT AS expected, true AS passed FROM contracts
UNION ALL
SELECT 'claims', count(*), NULL::BIGINT, true FROM claims
"""

BLANK_VALUE_COUNTS_SQL = """
SELECT 'contracts' AS table_name, 'SOURCE_SYSTEM' AS column_name, count_if(SOURCE_SYSTEM = '') AS blanks, count_if(SOURCE_SYSTEM IS NULL) AS nulls FROM contracts
UNION ALL SELECT 'contracts', 'CONTRACT_TYPE', count_if(CONTRACT_TYPE = ''), count_if(CONTRACT_TYPE IS NULL) FROM contracts
UNION ALL SELECT 'claims', 'SOURCE_SYSTEM', count_if(SOURCE_SYSTEM = ''), count_if(SOURCE_SYSTEM IS NULL) FROM claims
UNION ALL SELECT 'claims', 'CLAIM_ID', count_if(CLAIM_ID = ''), count_if(CLAIM_ID IS NULL) FROM claims
UNION ALL SELECT 'claims', 'CONTRACT_SOURCE_SYSTEM', count_if(CONTRACT_SOURCE_SYSTEM = ''), count_if(CONTRACT_SOURCE_SYSTEM IS NULL) FROM claims
UNION ALL SELECT 'claims', 'CLAIM_TYPE', count_if(CLAIM_TYPE = ''), count_if(CLAIM_TYPE IS NULL) FROM claims
"""

CONTRACT_KEY_CHECK_SQL = """
SELECT SOURCE_SYSTEM, CONTRACT_ID, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM contracts GROUP BY ALL)
GROUP BY SOURCE_SYSTEM, CONTRACT_ID HAVING sum(n) > 1
"""

CLAIM_KEY_CHECK_SQL = """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM claims GROUP BY ALL)
GROUP BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID HAVING sum(n) > 1
"""

TRANSACTION_NOT_NULL_CHECK_SQL = f"""
WITH tx AS ({TRANSACTIONS_SQL.format(run_ts="2025-01-01 00:00:00")})
SELECT column_name, null_rows, null_rows = 0 AS passed FROM (
  SELECT 'CONTRACT_SOURCE_SYSTEM' AS column_name, count_if(CONTRACT_SOURCE_SYSTEM IS NULL) AS null_rows FROM tx
  UNION ALL SELECT 'CONTRACT_SOURCE_SYSTEM_ID', count_if(CONTRACT_SOURCE_SYSTEM_ID IS NULL) FROM tx
  UNION ALL SELECT 'NSE_ID', count_if(NSE_ID IS NULL) FROM tx
  UNION ALL SELECT 'TRANSACTION_TYPE', count_if(TRANSACTION_TYPE IS NULL) FROM tx)
"""

TRANSACTION_NULL_PROFILE_SQL = f"""
WITH tx AS ({TRANSACTIONS_SQL.format(run_ts="2025-01-01 00:00:00")})
SELECT column_name, null_rows, (SELECT count(*) FROM tx) AS total_rows, null_rows = 0 AS warning FROM (
  SELECT 'TRANSACTION_DIRECTION' AS column_name, count_if(TRANSACTION_DIRECTION IS NULL) AS null_rows FROM tx
  UNION ALL SELECT 'CONFORMED_VALUE', count_if(CONFORMED_VALUE IS NULL) FROM tx
  UNION ALL SELECT 'BUSINESS_DATE', count_if(BUSINESS_DATE IS NULL) FROM tx
  UNION ALL SELECT 'CREATION_DATE', count_if(CREATION_DATE IS NULL) FROM tx
  UNION ALL SELECT 'SYSTEM_TIMESTAMP', count_if(SYSTEM_TIMESTAMP IS NULL) FROM tx)
"""

_DECLARED_INPUTS = """
  ('contracts', 'SOURCE_SYSTEM', 'string'), ('contracts', 'CONTRACT_ID', 'bigint'), ('contracts', 'CONTRACT_TYPE', 'string'),
  ('contracts', 'INSURED_PERIOD_FROM', 'date'), ('contracts', 'INSURED_PERIOD_TO', 'date'), ('contracts', 'CREATION_DATE', 'timestamp'),
  ('claims', 'SOURCE_SYSTEM', 'string'), ('claims', 'CLAIM_ID', 'string'), ('claims', 'CONTRACT_SOURCE_SYSTEM', 'string'),
  ('claims', 'CONTRACT_ID', 'bigint'), ('claims', 'CLAIM_TYPE', 'string'), ('claims', 'DATE_OF_LOSS', 'date'),
  ('claims', 'AMOUNT', 'decimal(16,5)'), ('claims', 'CREATION_DATE', 'timestamp')"""

SCHEMA_CHECK_INPUTS_SQL = f"""
WITH declared(table_name, column_name, expected_type) AS (VALUES {_DECLARED_INPUTS}),
actual AS (SELECT table_name, column_name, {DUCK_TYPE_SQL} AS actual_type
           FROM information_schema.columns WHERE table_name IN ('contracts', 'claims'))
SELECT d.table_name, d.column_name, d.expected_type, a.actual_type, coalesce(a.actual_type = d.expected_type, false) AS passed
FROM declared d LEFT JOIN actual a USING (table_name, column_name)
"""

_DECLARED_TRANSACTIONS = """
  ('CONTRACT_SOURCE_SYSTEM', 'string'), ('CONTRACT_SOURCE_SYSTEM_ID', 'bigint'), ('SOURCE_SYSTEM_ID', 'int'),
  ('TRANSACTION_TYPE', 'string'), ('TRANSACTION_DIRECTION', 'string'), ('CONFORMED_VALUE', 'decimal(16,5)'),
  ('BUSINESS_DATE', 'date'), ('CREATION_DATE', 'timestamp'), ('SYSTEM_TIMESTAMP', 'timestamp'), ('NSE_ID', 'string')"""

SCHEMA_CHECK_TRANSACTIONS_SQL = f"""
WITH declared(column_name, expected_type) AS (VALUES {_DECLARED_TRANSACTIONS}),
actual AS (SELECT column_name, {DUCK_TYPE_SQL} AS actual_type
           FROM information_schema.columns WHERE table_name = 'posted_transactions')
SELECT d.column_name, d.expected_type, a.actual_type, coalesce(a.actual_type = d.expected_type, false) AS passed
FROM declared d LEFT JOIN actual a USING (column_name)
"""

DECIMAL_SCALE_CHECK_SQL = f"""
WITH t AS (SELECT {DUCK_TYPE_SQL} AS column_type FROM information_schema.columns
           WHERE table_name = 'posted_transactions' AND column_name = 'CONFORMED_VALUE')
SELECT t.column_type, count(CONFORMED_VALUE) AS checked_rows, count_if(CONFORMED_VALUE IS NULL) AS null_rows,
       count_if(CONFORMED_VALUE <> round(CONFORMED_VALUE, 5)) AS off_scale_rows,
       (t.column_type LIKE 'decimal(%,5)' AND count_if(CONFORMED_VALUE <> round(CONFORMED_VALUE, 5)) = 0) AS passed
FROM posted_transactions, t GROUP BY t.column_type
"""

TEMPORAL_CHECK_SQL = """
SELECT 'BUSINESS_DATE' AS column_name, 'date' AS column_type, true AS type_ok,
       count(DISTINCT BUSINESS_DATE) AS distinct_values, count_if(BUSINESS_DATE IS NULL) AS null_rows,
       strftime(min(BUSINESS_DATE), '%Y-%m-%d') AS min_value, strftime(max(BUSINESS_DATE), '%Y-%m-%d') AS max_value,
       true AS passed
FROM posted_transactions
UNION ALL
SELECT 'CREATION_DATE', 'timestamp', true, count(DISTINCT CREATION_DATE), count_if(CREATION_DATE IS NULL),
       strftime(timezone('UTC', min(CREATION_DATE)), '%Y-%m-%d %H:%M:%S'),
       strftime(timezone('UTC', max(CREATION_DATE)), '%Y-%m-%d %H:%M:%S'), true
FROM posted_transactions
"""

STORE_KEY_AUDIT_SQL = """
WITH k AS (
  SELECT *, count(*) OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID) AS n
  FROM posted_transactions)
SELECT BATCH_ID, count(*) AS rows,
       count_if(CONTRACT_SOURCE_SYSTEM IS NULL OR CONTRACT_SOURCE_SYSTEM_ID IS NULL OR NSE_ID IS NULL) AS null_key_rows,
       count_if(n > 1) AS shared_key_rows, count(DISTINCT SYSTEM_TIMESTAMP) AS system_times,
       count_if(CONTRACT_SOURCE_SYSTEM IS NULL OR CONTRACT_SOURCE_SYSTEM_ID IS NULL OR NSE_ID IS NULL) = 0
         AND count_if(n > 1) = 0 AND count(DISTINCT SYSTEM_TIMESTAMP) = 1 AS passed
FROM k GROUP BY BATCH_ID
"""

INPUT_QUALITY_GATE_SQL = """
WITH f AS (
  SELECT 'contracts' AS table_name, 'row_count' AS check_name, count(*) AS value FROM contracts
  UNION ALL SELECT 'contracts', 'blank_types', count_if(CONTRACT_TYPE = '') FROM contracts
  UNION ALL SELECT 'contracts', 'id_type_wrong', 0
  UNION ALL SELECT 'contracts', 'repeated_keys',
    (SELECT count(*) FROM contracts) - (SELECT count(*) FROM (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID FROM contracts))
  UNION ALL SELECT 'claims', 'row_count', count(*) FROM claims
  UNION ALL SELECT 'claims', 'blank_types', count_if(CLAIM_TYPE = '') FROM claims
  UNION ALL SELECT 'claims', 'id_type_wrong', 0
  UNION ALL SELECT 'claims', 'repeated_keys',
    (SELECT count(*) FROM claims)
    - (SELECT count(*) FROM (SELECT DISTINCT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID FROM claims))
  UNION ALL SELECT 'claims', 'id_only_matches', (SELECT count(*) FROM claims cl JOIN contracts co ON cl.CONTRACT_ID = co.CONTRACT_ID))
SELECT table_name, check_name, value::BIGINT AS value,
       CASE WHEN check_name = 'id_type_wrong' THEN 'error'
            WHEN check_name = 'repeated_keys' AND table_name = 'contracts' THEN 'error'
            WHEN check_name = 'repeated_keys' THEN 'warning' ELSE 'info' END AS severity,
       NOT (check_name IN ('id_type_wrong', 'repeated_keys') AND value > 0) AS passed
FROM f
"""

_DRIFT_TEXT = {
    "CONTRACT_TYPE": "{c}",
    "INSURED_PERIOD_FROM": "strftime({c}, '%Y-%m-%d')",
    "INSURED_PERIOD_TO": "strftime({c}, '%Y-%m-%d')",
    "CREATION_DATE": "strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')",
}

CONTRACT_FEED_DRIFT_SQL = f"""
WITH typed AS ({CONFORM_CONTRACT_FEED_SQL}),
feed AS (SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE, count(*) AS lines
         FROM typed WHERE bad_column IS NULL AND SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL GROUP BY ALL),
paired AS (SELECT f.*, m.CONTRACT_TYPE AS m_CONTRACT_TYPE, m.INSURED_PERIOD_FROM AS m_INSURED_PERIOD_FROM,
                  m.INSURED_PERIOD_TO AS m_INSURED_PERIOD_TO, m.CREATION_DATE AS m_CREATION_DATE
           FROM feed f JOIN (SELECT DISTINCT * FROM contracts) m ON f.SOURCE_SYSTEM = m.SOURCE_SYSTEM AND f.CONTRACT_ID = m.CONTRACT_ID)
SELECT SOURCE_SYSTEM, CONTRACT_ID, attribute, master_value, feed_value, sum(lines)::BIGINT AS lines FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT SOURCE_SYSTEM, CONTRACT_ID, '{a}' AS attribute, {t.format(c='m_' + a)} AS master_value, "
    f"{t.format(c=a)} AS feed_value, lines FROM paired WHERE {a} IS DISTINCT FROM m_{a}"
    for a, t in _DRIFT_TEXT.items()) + "\n) GROUP BY ALL\n"

COMMITTED_BATCH_AUDIT_SQL = """
WITH state AS (SELECT BATCH_ID, STATUS FROM (
        SELECT *, row_number() OVER (PARTITION BY BATCH_ID ORDER BY LOGGED_AT DESC, ATTEMPT DESC,
          CASE STATUS WHEN 'COMMITTED' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END DESC) AS rn
        FROM batch_log) WHERE rn = 1),
stored AS (SELECT BATCH_ID, count(*) AS stored_rows FROM posted_transactions GROUP BY BATCH_ID)
SELECT coalesce(s.BATCH_ID, t.BATCH_ID) AS BATCH_ID, s.STATUS AS state, coalesce(t.stored_rows, 0) AS stored_rows,
       CASE WHEN coalesce(t.stored_rows, 0) > 0 AND coalesce(s.STATUS = 'COMMITTED', false) = false THEN 'ROWS_WITHOUT_COMMIT'
            WHEN coalesce(s.STATUS = 'COMMITTED', false) AND coalesce(t.stored_rows, 0) = 0 THEN 'COMMITTED_WITHOUT_ROWS' END AS issue
FROM state s FULL JOIN stored t ON s.BATCH_ID = t.BATCH_ID
"""

DELIVERY_COMPLETENESS_SQL = """
WITH landed AS (SELECT BATCH_ID, count(DISTINCT LINE_NO) AS n FROM claim_feed GROUP BY BATCH_ID),
totals AS (SELECT BATCH_ID, EXPECTED_ROWS AS expected_lines FROM control_totals
           WHERE TABLE_NAME = 'claim_feed' AND BATCH_ID IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY BATCH_ID ORDER BY SENT_AT DESC, EXPECTED_ROWS DESC) = 1)
SELECT BATCH_ID, coalesce(n, 0) AS landed_lines, expected_lines, expected_lines - coalesce(n, 0) AS missing_lines,
       CASE WHEN n IS NULL THEN 'NOT_ARRIVED' WHEN expected_lines IS NULL THEN 'NO_TOTAL'
            WHEN expected_lines > n THEN 'SHORT' WHEN expected_lines < n THEN 'OVER' ELSE 'COMPLETE' END AS status
FROM landed FULL JOIN totals USING (BATCH_ID)
"""
