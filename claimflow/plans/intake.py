"""The daily intake: what has landed is screened as a whole before it is loaded."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.plans import batches, checks, common
from claimflow.plans.contract_master import refresh_master
from claimflow.session import new_work_dir, spread, stage
from claimflow.sources.committed import CommittedTables

log = logging.getLogger(__name__)


def daily_intake_job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = "2025-04-03 02:00:00",
                     store_root: str | None = None, log_root: str | None = None, master_root: str | None = None) -> DataFrame:
    """Refresh the contract master, then load the pending batches that are complete; returns the appended rows.

    Batches with fewer lines than their sender announced are held back: they stay
    pending until the rest has landed.  If the new master repeats a key, the earlier
    one stays, nothing is loaded and no row returned.
    """
    master = CommittedTables(spark, master_root or new_work_dir(spark, "contract-master"))
    try:
        contracts = refresh_master(master, common.contracts(spark, data_dir), common.contract_feed(spark, data_dir),
                                   lambda merged: checks.require_passed(checks.input_quality_report(merged))).drop("change")
    except checks.InputCheckError as err:
        log.error("nothing loaded: %s", err)
        return spark.createDataFrame([], schemas.STORE_SCHEMA)
    # One row per batch: a bounded list.
    short = checks.delivery_completeness(spark, data_dir).where("status = 'SHORT'").collect()
    for r in short:
        log.warning("batch %s is held back: %s lines are missing", r.BATCH_ID, r.missing_lines)
    return batches.load_pending(common.claim_feed(spark, data_dir), contracts, batches.open_store(spark, data_dir, store_root),
                                batches.open_log(spark, data_dir, log_root), run_ts, held_back=[r.BATCH_ID for r in short])


def text_pattern(text: F.Column) -> F.Column:
    """The text with each run of digits as ``9`` and each run of ASCII letters as ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")


def feed_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each claim delivery writes its text columns, compared with all deliveries before it."""
    feed, columns = common.claim_feed(spark, data_dir), [f.name for f in schemas.CLAIM_SCHEMA.fields]
    patterns = feed.select("BATCH_ID", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text_pattern(F.col(c)).alias("pattern")) for c in columns])).alias("p"))
    counts = stage(patterns.groupBy("BATCH_ID", "p.column_name", "p.pattern").agg(F.count(F.lit(1)).alias("lines")), "text-patterns")
    before = lambda *keys: Window.partitionBy(*keys).orderBy("BATCH_ID").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each batch.
    totals = (counts.where(F.col("column_name") == columns[0]).groupBy("BATCH_ID").agg(F.sum("lines").alias("all_lines"))
              .withColumn("all_earlier", F.sum("all_lines").over(before())))
    earlier = F.coalesce(F.sum("lines").over(before("column_name", "pattern")), F.lit(0))
    return counts.withColumn("earlier", earlier).join(F.broadcast(totals), "BATCH_ID").select(
        "BATCH_ID", "column_name", "pattern", "lines", (F.col("lines") / F.col("all_lines")).alias("share"), (F.col("earlier") / F.col("all_earlier")).alias("earlier_share"))


FEED_FORMAT_DRIFT_SQL = """
WITH texts AS (""" + " UNION ALL ".join(
    f"SELECT BATCH_ID, '{f.name}' AS column_name, regexp_replace(regexp_replace({f.name}, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS pattern FROM claim_feed"
    for f in schemas.CLAIM_SCHEMA.fields) + """),
counts AS (SELECT BATCH_ID, column_name, pattern, count(*) AS lines FROM texts GROUP BY ALL),
n AS (SELECT BATCH_ID, count(*) AS n FROM claim_feed GROUP BY BATCH_ID)
SELECT c.*, lines / (SELECT n FROM n WHERE n.BATCH_ID = c.BATCH_ID) AS share,
       coalesce((SELECT sum(e.lines) FROM counts e WHERE e.BATCH_ID < c.BATCH_ID AND e.column_name = c.column_name AND e.pattern IS NOT DISTINCT FROM c.pattern), 0)
       / (SELECT sum(n) FROM n WHERE n.BATCH_ID < c.BATCH_ID) AS earlier_share
FROM counts c
"""


def cover_periods(contracts: DataFrame) -> DataFrame:
    """The days on which each contract gives cover, as periods ``first_day`` to ``last_day`` that do not overlap."""
    key = ["SOURCE_SYSTEM", "CONTRACT_ID"]
    periods = (contracts.dropna(subset=key).where("INSURED_PERIOD_FROM <= INSURED_PERIOD_TO")
               .select(*key, F.col("INSURED_PERIOD_FROM").alias("first_day"), F.col("INSURED_PERIOD_TO").alias("last_day")).distinct())
    in_order = Window.partitionBy(*key).orderBy("first_day", "last_day")
    covered_until = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("first_day") > covered_until, F.lit(True)).cast("int")
    return (periods.withColumn("gap", gap).withColumn("period", F.sum("gap").over(in_order))
            .groupBy(*key, "period").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("period"))


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims for each year of cover, by loss year and contract system."""
    claims = common.claims(spark, data_dir)
    covered = stage(cover_periods(common.contracts(spark, data_dir)), "cover-periods")
    first, last = claims.agg(F.year(F.min("DATE_OF_LOSS")), F.year(F.max("DATE_OF_LOSS"))).first()
    years = F.sequence(F.greatest(F.year("first_day"), F.lit(first)), F.least(F.year("last_day"), F.lit(last)))
    inside = (F.year("first_day") <= F.lit(last)) & (F.year("last_day") >= F.lit(first))
    start, end = F.make_date("loss_year", F.lit(1), F.lit(1)), F.make_date("loss_year", F.lit(12), F.lit(31))
    days = F.date_diff(F.least("last_day", end), F.greatest("first_day", start)) + 1
    exposure = (covered.where(inside).select("*", F.explode(years).alias("loss_year"))
                .groupBy("loss_year", "SOURCE_SYSTEM").agg(F.sum(days).alias("days")).withColumn("contract_years", F.col("days") / (F.date_diff(end, start) + 1)))
    named = covered.select(F.col("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"), "CONTRACT_ID", "first_day", "last_day")
    # Cover is looked up in a hash table, so that the claims of a hot contract need no sorting.
    insured = (claims.join(named.hint("shuffle_hash"), ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"]).where(F.col("DATE_OF_LOSS").between(F.col("first_day"), F.col("last_day")))
               .select(F.year("DATE_OF_LOSS").alias("loss_year"), *schemas.CLAIM_KEY))
    losses = (spread(insured, insured.columns).distinct()
              .groupBy("loss_year", F.col("CONTRACT_SOURCE_SYSTEM").alias("SOURCE_SYSTEM")).agg(F.count(F.lit(1)).alias("claims")))
    n = F.coalesce("claims", F.lit(0))
    return exposure.join(losses, ["loss_year", "SOURCE_SYSTEM"], "left").select(
        "loss_year", "SOURCE_SYSTEM", "contract_years", n.alias("claims"), (n / F.col("contract_years")).alias("frequency"))


# Cover is counted day by day here.
CLAIM_FREQUENCY_SQL = """
WITH span AS (SELECT date_trunc('year', min(DATE_OF_LOSS))::DATE AS a, (date_trunc('year', max(DATE_OF_LOSS)) + INTERVAL 1 YEAR - INTERVAL 1 DAY)::DATE AS b FROM claims),
days AS (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID, unnest(generate_series(greatest(INSURED_PERIOD_FROM, a), least(INSURED_PERIOD_TO, b), INTERVAL 1 DAY))::DATE AS d
         FROM contracts, span WHERE SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL AND INSURED_PERIOD_FROM <= INSURED_PERIOD_TO),
exposure AS (SELECT year(d) AS y, SOURCE_SYSTEM, count(*) / any_value(dayofyear(make_date(year(d), 12, 31))) AS contract_years FROM days GROUP BY ALL),
losses AS (SELECT year(DATE_OF_LOSS) AS y, CONTRACT_SOURCE_SYSTEM, count(DISTINCT (c.SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, c.CONTRACT_ID)) AS n
           FROM claims c JOIN days ON days.SOURCE_SYSTEM = CONTRACT_SOURCE_SYSTEM AND days.CONTRACT_ID = c.CONTRACT_ID AND d = DATE_OF_LOSS GROUP BY ALL)
SELECT e.y::INTEGER AS loss_year, SOURCE_SYSTEM, contract_years, coalesce(n, 0) AS claims, coalesce(n, 0) / contract_years AS frequency
FROM exposure e LEFT JOIN losses l ON l.y = e.y AND l.CONTRACT_SOURCE_SYSTEM = SOURCE_SYSTEM
"""
