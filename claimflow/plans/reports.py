"""Reports over the transform's output, the claims, the rejects, the store and the feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from claimflow.functions.temporal import utc_date
from claimflow.operators import rejects
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL, TRANSACTIONS_SQL
from claimflow.sources import feeds

# Money sums widen by ten digits, as Spark's exact decimal sum does.
TOTAL = "decimal(26,5)"


def _transactions(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    return tx.build_transactions(common.claims(spark, data_dir), common.contracts(spark, data_dir), run_ts=run_ts)


def _screened(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts = common.contracts(spark, data_dir)
    return rejects.classify_claims(common.claims(spark, data_dir), None, systems=common.contract_systems(contracts))


def reject_claims(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected claims with their reason, written to a quarantine folder and read back."""
    from claimflow.session import new_work_dir
    from claimflow.sources import sinks

    rejected = _screened(spark, data_dir).where(F.col("reason").isNotNull()).drop("_systems")
    path = quarantine_dir or new_work_dir(spark, "rejected-claims")
    sinks.write_parquet(rejected, path)
    return sinks.read_parquet(spark, path, rejected.schema)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected claims per reason and claim system, with their rows and money."""
    rejected = _screened(spark, data_dir).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason", "SOURCE_SYSTEM").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"),
        F.sum("AMOUNT").cast(TOTAL).alias("total_amount"),
        F.count_if(F.col("AMOUNT").isNull()).cast("bigint").alias("null_amounts"))


def source_mismatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed contract system versus the systems that really hold the contract id."""
    screened = _screened(spark, data_dir)
    mismatched = screened.where(F.col("reason") == "SOURCE_MISMATCH")
    pairs = mismatched.select(F.col("CONTRACT_SOURCE_SYSTEM").alias("claimed_system"),
                              F.explode("_systems").alias("contract_system"))
    return pairs.groupBy("claimed_system", "contract_system").agg(F.count(F.lit(1)).cast("bigint").alias("claim_rows"))


def transaction_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys reached by two or more distinct claim ids."""
    matched = tx.join_claims(common.claims(spark, data_dir).where(F.col("CLAIM_ID").isNotNull()),
                             common.contracts(spark, data_dir).select("SOURCE_SYSTEM", "CONTRACT_ID"))
    keyed = matched.select(F.col("CO_CONTRACT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
                           tx.digest_id("CLAIM_ID").alias("NSE_ID"), "CLAIM_ID")
    # One aggregation: the set of claim ids per key is merged map-side, and it is
    # bounded by the few prefixes that can precede one claim number.
    per_key = keyed.groupBy("CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID").agg(
        F.array_sort(F.collect_set("CLAIM_ID")).alias("claim_ids"),
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"))
    return (per_key.where(F.size("claim_ids") >= 2)
            .select("CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID", "claim_ids", F.size("claim_ids").cast("bigint").alias("claims"),
                    "claim_rows"))


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched claims whose loss date lies before or after their contract's insured period."""
    matched = tx.join_claims(common.claims(spark, data_dir), common.contracts(spark, data_dir))
    loss, start, end = F.col("DATE_OF_LOSS"), F.col("CO_INSURED_PERIOD_FROM"), F.col("CO_INSURED_PERIOD_TO")
    position = F.when(start.isNotNull() & (start > loss), "BEFORE").when(end.isNotNull() & (end < loss), "AFTER")
    days = F.when(position == "BEFORE", F.datediff(start, loss)).otherwise(F.datediff(loss, end))
    out = matched.where(loss.isNotNull()).select(
        "CLAIM_ID", "CONTRACT_ID", "DATE_OF_LOSS",
        start.alias("INSURED_PERIOD_FROM"), end.alias("INSURED_PERIOD_TO"),
        position.alias("position"), days.cast("int").alias("days_outside"))
    return out.where(F.col("position").isNotNull())


def transaction_totals_by_type_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, money and contracts per transaction type and direction."""
    txs = _transactions(spark, data_dir).select("TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "CONTRACT_SOURCE_SYSTEM_ID")
    return txs.groupBy("TRANSACTION_TYPE", "TRANSACTION_DIRECTION").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("CONFORMED_VALUE").cast(TOTAL).alias("total_value"),
        F.count_if(F.col("CONFORMED_VALUE").isNull()).cast("bigint").alias("null_values"),
        F.count_distinct("CONTRACT_SOURCE_SYSTEM_ID").cast("bigint").alias("contracts"))


def contract_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: transactions, distinct ids, money, recoveries and loss-date span."""
    txs = _transactions(spark, data_dir)
    v = F.col("CONFORMED_VALUE")
    return txs.groupBy("CONTRACT_SOURCE_SYSTEM_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("NSE_ID").cast("bigint").alias("distinct_ids"),
        F.sum(v).cast(TOTAL).alias("total_value"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).cast(TOTAL).alias("negative_value"),
        F.min("BUSINESS_DATE").alias("first_loss"),
        F.max("BUSINESS_DATE").alias("last_loss"))


def top_contracts_by_claims(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k contracts with most transactions and their share of all transactions.

    Counting is a partial aggregation whose result (one row per contract) is
    written once; ranking reads it, and ``limit`` after the sort plans as a
    distributed top-k.
    """
    from claimflow.session import stage

    txs = _transactions(spark, data_dir).select("CONTRACT_SOURCE_SYSTEM_ID")
    # Written once: both the top-k and the grand total read these per-contract counts.
    per_contract = stage(txs.groupBy("CONTRACT_SOURCE_SYSTEM_ID").agg(F.count(F.lit(1)).cast("bigint").alias("rows")),
                         "contract-counts")
    top = per_contract.orderBy(F.col("rows").desc(), F.col("CONTRACT_SOURCE_SYSTEM_ID").asc()).limit(k)
    total = per_contract.agg(F.sum("rows")).first()[0] or 0
    # The window sees only the k rows that survived the top-k, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("CONTRACT_SOURCE_SYSTEM_ID").asc())))
    return ranked.select(F.col("rank").cast("int"), "CONTRACT_SOURCE_SYSTEM_ID", "rows",
                         (F.col("rows") / F.lit(max(total, 1))).cast("double").alias("share"))


def monthly_loss_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and money per loss month and transaction type."""
    txs = _transactions(spark, data_dir)
    month = F.trunc("BUSINESS_DATE", "month")
    return txs.groupBy(month.alias("month"), "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("CONFORMED_VALUE").cast(TOTAL).alias("total_value"))


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per claim system and whole years between loss and entry."""
    claims = common.claims(spark, data_dir)
    lag = F.datediff(utc_date(F.col("CREATION_DATE")), F.col("DATE_OF_LOSS"))
    lagged = claims.select("SOURCE_SYSTEM", lag.alias("lag_days"))
    years = F.floor(F.col("lag_days") / F.lit(365)).cast("int")
    return lagged.groupBy("SOURCE_SYSTEM", years.alias("lag_years")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


def feed_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that occur more than once, with how many distinct deliveries they came in."""
    feed = common.claim_feed(spark, data_dir)
    content = ["BATCH_ID", "LINE_NO", "SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID",
               "CLAIM_TYPE", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE"]
    per_delivery = feed.groupBy(*content, "RECEIVED_AT").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_delivery.groupBy(*content).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    return per_line.where(F.col("copies") >= 2).select("BATCH_ID", "LINE_NO", "CLAIM_ID", "copies", "deliveries")


def approx_amount_quantiles(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of claim amounts per claim system, from sketches of about ``k`` kept amounts.

    Amounts are sketched as whole numbers of their last decimal place, so that
    large ones come back exactly.  With the default, ranks are off by well under 1 %.
    """
    claims = common.claims(spark, data_dir).where(F.col("AMOUNT").isNotNull())
    sketch = F.kll_sketch_agg_bigint((F.col("AMOUNT") * 100_000).cast("bigint"), k)
    agg = claims.groupBy("SOURCE_SYSTEM").agg(F.count(F.lit(1)).cast("bigint").alias("amounts"), sketch.alias("_sketch"))
    amount = lambda q: (F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).cast("decimal(19,0)") / 100_000).cast("decimal(16,5)")
    return agg.select("SOURCE_SYSTEM", "amounts", amount(0.5).alias("p50"), amount(0.9).alias("p90"), amount(0.99).alias("p99"))


def approx_distinct_claims(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct claim ids and claimed contracts per claim system."""
    claims = common.claims(spark, data_dir)
    pair = F.when(F.col("CONTRACT_SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull(),
                  F.struct("CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"))
    return claims.groupBy("SOURCE_SYSTEM").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("CLAIM_ID", rsd).cast("double").alias("claim_ids"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("contracts"))


def feed_bad_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column of both feeds: lines, NULL text and unreadable text."""
    parts = []
    for table, raw, conversions in (("contract_feed", common.contract_feed(spark, data_dir), feeds.CONTRACT_FEED_CONVERSIONS),
                                    ("claim_feed", common.claim_feed(spark, data_dir), feeds.CLAIM_FEED_CONVERSIONS)):
        flags = feeds.bad_flags(raw, conversions)
        agg = raw.agg(F.count(F.lit(1)).alias("_lines"),
                      *[F.count_if(F.col(n).isNull()).alias(f"n_{i}") for i, (n, _) in enumerate(conversions)],
                      *[F.count_if(flags[n]).alias(f"b_{i}") for i, (n, _) in enumerate(conversions)])
        rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n_{i}").alias("null_values"), F.col(f"b_{i}").alias("bad_values"))
                         for i, (n, _) in enumerate(conversions)])
        parts.append(agg.select(F.lit(table).alias("table_name"), F.col("_lines").alias("lines"), F.explode(rows).alias("_r"))
                     .select("table_name", "_r.column_name", F.col("lines").cast("bigint"),
                             F.col("_r.null_values").cast("bigint").alias("null_values"),
                             F.col("_r.bad_values").cast("bigint").alias("bad_values")))
    return parts[0].unionByName(parts[1])


def store_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch: rows, money, processing time, business-date span and contracts."""
    stored = common.store(spark, data_dir)
    v = F.col("CONFORMED_VALUE")
    return stored.groupBy("BATCH_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(v).cast(TOTAL).alias("total_value"),
        F.count_if(v.isNull()).cast("bigint").alias("null_values"),
        F.max("SYSTEM_TIMESTAMP").alias("processed_at"),
        F.min("BUSINESS_DATE").alias("first_business_date"),
        F.max("BUSINESS_DATE").alias("last_business_date"),
        F.count_distinct("CONTRACT_SOURCE_SYSTEM_ID").cast("bigint").alias("contracts"))


def cross_system_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids delivered by two or more claim systems: possible double submissions.

    One row per non-NULL CLAIM_ID (exact text) held by at least two distinct
    non-NULL SOURCE_SYSTEM values: the sorted systems (a set bounded by the
    number of claim systems), the number of distinct contracts named
    (non-NULL system and id), and the claim rows, repeats included.
    """
    claims = common.claims(spark, data_dir).where(F.col("CLAIM_ID").isNotNull())
    contract = F.when(F.col("CONTRACT_SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull(),
                      F.struct("CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"))
    per_id = claims.groupBy("CLAIM_ID").agg(
        F.array_sort(F.collect_set("SOURCE_SYSTEM")).alias("claim_systems"),
        F.count_distinct(contract).cast("bigint").alias("contracts"),
        F.count(F.lit(1)).cast("bigint").alias("claim_rows"))
    return per_id.where(F.size("claim_systems") >= 2)


def conform_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed claim line typed, with the first column whose text did not convert."""
    return feeds.conform_claim_feed(common.claim_feed(spark, data_dir))


def conform_contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract feed line typed, with the first column whose text did not convert."""
    return feeds.conform_contract_feed(common.contract_feed(spark, data_dir))


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts under the declared schema, after checking the source schema."""
    return common.contracts(spark, data_dir)


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims under the declared schema, after checking the source schema."""
    return common.claims(spark, data_dir)




# Reference SQL (DuckDB).  Queries over the transform's output reuse its CTE,
# which needs the md4_hex macro.
_TX = TRANSACTIONS_SQL.format(run_ts="2025-01-01 00:00:00")

_SCREENED_CLAIMS = f"""
WITH ids AS (SELECT CONTRACT_ID, list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL) AS systems
             FROM contracts WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID),
screened AS (
  SELECT cl.*, ids.systems,
         CASE WHEN cl.SOURCE_SYSTEM IS NULL OR cl.CLAIM_ID IS NULL OR cl.CONTRACT_SOURCE_SYSTEM IS NULL OR cl.CONTRACT_ID IS NULL
                THEN 'NULL_KEY'
              WHEN ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 'cl.CLAIM_ID')}) IS NULL THEN 'BAD_CLAIM_ID'
              WHEN ids.CONTRACT_ID IS NULL THEN 'UNKNOWN_CONTRACT'
              WHEN NOT list_contains(coalesce(ids.systems, []), cl.CONTRACT_SOURCE_SYSTEM) THEN 'SOURCE_MISMATCH' END AS reason
  FROM claims cl LEFT JOIN ids ON cl.CONTRACT_ID = ids.CONTRACT_ID)
"""

REJECT_CLAIMS_SQL = _SCREENED_CLAIMS + """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE, reason
FROM screened WHERE reason IS NOT NULL
"""

REJECT_REASON_SUMMARY_SQL = _SCREENED_CLAIMS + """
SELECT reason, SOURCE_SYSTEM, count(*) AS claim_rows, sum(AMOUNT)::DECIMAL(26,5) AS total_amount,
       count_if(AMOUNT IS NULL) AS null_amounts
FROM screened WHERE reason IS NOT NULL GROUP BY reason, SOURCE_SYSTEM
"""

SOURCE_MISMATCH_PAIRS_SQL = _SCREENED_CLAIMS + """
SELECT j.CONTRACT_SOURCE_SYSTEM AS claimed_system, s.contract_system, count(*) AS claim_rows
FROM screened j, unnest(j.systems) AS s(contract_system)
WHERE j.reason = 'SOURCE_MISMATCH' GROUP BY ALL
"""

TRANSACTION_KEY_COLLISIONS_SQL = """
WITH m AS (
  SELECT co.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, md4_hex(regexp_replace(cl.CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID, cl.CLAIM_ID
  FROM claims cl JOIN contracts co ON cl.CONTRACT_SOURCE_SYSTEM = co.SOURCE_SYSTEM AND cl.CONTRACT_ID = co.CONTRACT_ID
  WHERE cl.CLAIM_ID IS NOT NULL)
SELECT CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, list_sort(list(DISTINCT CLAIM_ID)) AS claim_ids,
       count(DISTINCT CLAIM_ID) AS claims, count(*) AS claim_rows
FROM m GROUP BY CONTRACT_SOURCE_SYSTEM_ID, NSE_ID HAVING count(DISTINCT CLAIM_ID) >= 2
"""

CLAIMS_OUTSIDE_COVER_SQL = """
SELECT cl.CLAIM_ID, cl.CONTRACT_ID, cl.DATE_OF_LOSS, co.INSURED_PERIOD_FROM, co.INSURED_PERIOD_TO,
       CASE WHEN co.INSURED_PERIOD_FROM > cl.DATE_OF_LOSS THEN 'BEFORE' ELSE 'AFTER' END AS position,
       CASE WHEN co.INSURED_PERIOD_FROM > cl.DATE_OF_LOSS THEN date_diff('day', cl.DATE_OF_LOSS, co.INSURED_PERIOD_FROM)
            ELSE date_diff('day', co.INSURED_PERIOD_TO, cl.DATE_OF_LOSS) END::INTEGER AS days_outside
FROM claims cl JOIN contracts co ON cl.CONTRACT_SOURCE_SYSTEM = co.SOURCE_SYSTEM AND cl.CONTRACT_ID = co.CONTRACT_ID
WHERE cl.DATE_OF_LOSS IS NOT NULL
  AND (co.INSURED_PERIOD_FROM > cl.DATE_OF_LOSS OR co.INSURED_PERIOD_TO < cl.DATE_OF_LOSS)
"""

TRANSACTION_TOTALS_BY_TYPE_DIRECTION_SQL = f"""
WITH tx AS ({_TX})
SELECT TRANSACTION_TYPE, TRANSACTION_DIRECTION, count(*) AS rows, sum(CONFORMED_VALUE)::DECIMAL(26,5) AS total_value,
       count_if(CONFORMED_VALUE IS NULL) AS null_values, count(DISTINCT CONTRACT_SOURCE_SYSTEM_ID) AS contracts
FROM tx GROUP BY ALL
"""

CONTRACT_EXPOSURE_SQL = f"""
WITH tx AS ({_TX})
SELECT CONTRACT_SOURCE_SYSTEM_ID, count(*) AS rows, count(DISTINCT NSE_ID) AS distinct_ids,
       sum(CONFORMED_VALUE)::DECIMAL(26,5) AS total_value,
       coalesce(sum(CONFORMED_VALUE) FILTER (WHERE CONFORMED_VALUE < 0), 0)::DECIMAL(26,5) AS negative_value,
       min(BUSINESS_DATE) AS first_loss, max(BUSINESS_DATE) AS last_loss
FROM tx GROUP BY CONTRACT_SOURCE_SYSTEM_ID
"""

TOP_CONTRACTS_BY_CLAIMS_SQL = f"""
WITH tx AS ({_TX}),
per AS (SELECT CONTRACT_SOURCE_SYSTEM_ID, count(*) AS rows FROM tx GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY rows DESC, CONTRACT_SOURCE_SYSTEM_ID))::INTEGER AS rank, CONTRACT_SOURCE_SYSTEM_ID, rows,
       rows / (SELECT count(*) FROM tx) AS share
FROM per ORDER BY rows DESC, CONTRACT_SOURCE_SYSTEM_ID LIMIT 10
"""

MONTHLY_LOSS_TOTALS_SQL = f"""
WITH tx AS ({_TX})
SELECT date_trunc('month', BUSINESS_DATE)::DATE AS month, TRANSACTION_TYPE, count(*) AS rows,
       sum(CONFORMED_VALUE)::DECIMAL(26,5) AS total_value
FROM tx GROUP BY ALL
"""

REPORTING_LAG_PROFILE_SQL = """
WITH l AS (SELECT SOURCE_SYSTEM, date_diff('day', DATE_OF_LOSS, timezone('UTC', CREATION_DATE)::DATE) AS lag_days FROM claims)
SELECT SOURCE_SYSTEM, floor(lag_days / 365)::INTEGER AS lag_years, count(*) AS claim_rows, max(lag_days)::INTEGER AS max_lag_days
FROM l GROUP BY ALL
"""

FEED_REPEATED_LINES_SQL = """
SELECT BATCH_ID, LINE_NO, CLAIM_ID, count(*) AS copies, count(DISTINCT RECEIVED_AT) AS deliveries
FROM claim_feed
GROUP BY BATCH_ID, LINE_NO, SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE
HAVING count(*) >= 2
"""

STORE_BATCH_SUMMARY_SQL = """
SELECT BATCH_ID, count(*) AS rows, sum(CONFORMED_VALUE)::DECIMAL(26,5) AS total_value,
       count_if(CONFORMED_VALUE IS NULL) AS null_values, max(SYSTEM_TIMESTAMP) AS processed_at,
       min(BUSINESS_DATE) AS first_business_date, max(BUSINESS_DATE) AS last_business_date,
       count(DISTINCT CONTRACT_SOURCE_SYSTEM_ID) AS contracts
FROM posted_transactions GROUP BY BATCH_ID
"""

# Text conversions of the feeds in DuckDB.
PARSE_LONG_SQL = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS BIGINT) END"
PARSE_DATE_SQL = ("CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') THEN TRY_CAST(printf('%04d-%02d-%02d', "
                  "split_part({c}, '.', 3)::INT, split_part({c}, '.', 2)::INT, split_part({c}, '.', 1)::INT) AS DATE) END")
PARSE_AMOUNT_SQL = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
                    "THEN TRY_CAST(trim({c}) AS DECIMAL(16,5)) END")
PARSE_YEAR_FIRST_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$') "
    "THEN timezone('UTC', TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 1)::INT, "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 2)::INT, "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 3)::INT, "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 4)::INT, "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 5)::INT, "
    "regexp_extract({c}, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)$', 6)::INT) AS TIMESTAMP)) END")
PARSE_DAY_FIRST_MINUTE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}$') "
    "THEN timezone('UTC', TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', "
    "regexp_extract({c}, '^([0-9]+)\\.([0-9]+)\\.([0-9]+) ([0-9]+):([0-9]+)$', 3)::INT, "
    "regexp_extract({c}, '^([0-9]+)\\.([0-9]+)\\.([0-9]+) ([0-9]+):([0-9]+)$', 2)::INT, "
    "regexp_extract({c}, '^([0-9]+)\\.([0-9]+)\\.([0-9]+) ([0-9]+):([0-9]+)$', 1)::INT, "
    "regexp_extract({c}, '^([0-9]+)\\.([0-9]+)\\.([0-9]+) ([0-9]+):([0-9]+)$', 4)::INT, "
    "regexp_extract({c}, '^([0-9]+)\\.([0-9]+)\\.([0-9]+) ([0-9]+):([0-9]+)$', 5)::INT) AS TIMESTAMP)) END")

CLAIM_FEED_PARSERS = {"CONTRACT_ID": PARSE_LONG_SQL, "DATE_OF_LOSS": PARSE_DATE_SQL, "AMOUNT": PARSE_AMOUNT_SQL,
                      "CREATION_DATE": PARSE_YEAR_FIRST_SQL}
CONTRACT_FEED_PARSERS = {"CONTRACT_ID": PARSE_LONG_SQL, "INSURED_PERIOD_FROM": PARSE_DATE_SQL,
                         "INSURED_PERIOD_TO": PARSE_DATE_SQL, "CREATION_DATE": PARSE_DAY_FIRST_MINUTE_SQL}


def _typed_select(parsers: dict[str, str], passthrough: list[str], order: list[str]) -> str:
    cols = [parsers[c].format(c=c) + f" AS {c}" if c in parsers else c for c in order]
    bad = " ".join(f"WHEN {c} IS NOT NULL AND ({parsers[c].format(c=c)}) IS NULL THEN '{c}'" for c in parsers)
    return ", ".join(cols) + f", CASE {bad} END AS bad_column"


CONFORM_CLAIM_FEED_SQL = "SELECT " + _typed_select(
    CLAIM_FEED_PARSERS, [], ["BATCH_ID", "RECEIVED_AT", "LINE_NO", "SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM",
                             "CONTRACT_ID", "CLAIM_TYPE", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE"]) + " FROM claim_feed"

CONFORM_CONTRACT_FEED_SQL = "SELECT " + _typed_select(
    CONTRACT_FEED_PARSERS, [], ["SOURCE_SYSTEM", "CONTRACT_ID", "CONTRACT_TYPE", "INSURED_PERIOD_FROM",
                                "INSURED_PERIOD_TO", "CREATION_DATE"]) + " FROM contract_feed"

FEED_BAD_VALUE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS lines, count_if({c} IS NULL) AS null_values, "
    f"count_if({c} IS NOT NULL AND ({parser.format(c=c)}) IS NULL) AS bad_values FROM {table}"
    for table, parsers in (("contract_feed", CONTRACT_FEED_PARSERS), ("claim_feed", CLAIM_FEED_PARSERS))
    for c, parser in parsers.items())

LOAD_CONTRACTS_SQL = "SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE FROM contracts"

LOAD_CLAIMS_SQL = ("SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, "
                   "CREATION_DATE FROM claims")

# Exact figures the approximate reports are held against in tests.
EXACT_AMOUNT_RANKS_SQL = """
SELECT SOURCE_SYSTEM, AMOUNT, row_number() OVER (PARTITION BY SOURCE_SYSTEM ORDER BY AMOUNT) AS rnk,
       count(*) OVER (PARTITION BY SOURCE_SYSTEM) AS n
FROM claims WHERE AMOUNT IS NOT NULL
"""

EXACT_DISTINCT_CLAIMS_SQL = """
SELECT SOURCE_SYSTEM, count(*) AS rows, count(DISTINCT CLAIM_ID)::DOUBLE AS claim_ids,
       count(DISTINCT (CONTRACT_SOURCE_SYSTEM, CONTRACT_ID)) FILTER (WHERE CONTRACT_SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL)::DOUBLE AS contracts
FROM claims GROUP BY SOURCE_SYSTEM
"""

CROSS_SYSTEM_CLAIM_IDS_SQL = """
SELECT CLAIM_ID, list_sort(list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL)) AS claim_systems,
       count(DISTINCT (CONTRACT_SOURCE_SYSTEM, CONTRACT_ID))
         FILTER (WHERE CONTRACT_SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL) AS contracts,
       count(*) AS claim_rows
FROM claims WHERE CLAIM_ID IS NOT NULL
GROUP BY CLAIM_ID
HAVING count(DISTINCT SOURCE_SYSTEM) >= 2
"""
