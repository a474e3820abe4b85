"""Reviews for people outside the load: faulty lines for their senders, amounts that changed, and reserves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.functions import claim_ids
from claimflow.functions.temporal import utc_date
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.reports import CONFORM_CLAIM_FEED_SQL
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL, TRANSACTIONS_SQL
from claimflow.session import new_work_dir, spread, stage
from claimflow.sources import feeds, sinks

LINE_COLUMNS = ["BATCH_ID", "LINE_NO", *[f.name for f in schemas.CLAIM_SCHEMA.fields]]


def line_faults(feed: DataFrame, systems: DataFrame) -> DataFrame:
    """Each distinct line of the feed that has faults, as delivered, with its number of ``copies`` and all its ``faults``.

    ``systems`` is the per-contract-id table of :func:`claimflow.operators.rejects.contract_systems`.
    """
    parse_id = dict(feeds.CLAIM_FEED_CONVERSIONS)["CONTRACT_ID"]
    lines = feed.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("_id", parse_id(F.col("CONTRACT_ID")))
    joined = lines.join(systems.withColumnRenamed("CONTRACT_ID", "_id"), "_id", "left")
    known = F.col("_systems").isNotNull()
    tests = [(F.col(c).isNull(), f"NULL {c}") for c in schemas.CLAIM_KEY]
    tests += [(flag, f"UNREADABLE {c}") for c, flag in feeds.bad_flags(joined, feeds.CLAIM_FEED_CONVERSIONS).items()]
    tests += [(F.col("CLAIM_ID").isNotNull() & claim_ids.source_system_id("CLAIM_ID").isNull(), "BAD_CLAIM_ID"),
              (F.col("_id").isNotNull() & ~known, "UNKNOWN_CONTRACT"),
              (known & ~F.array_contains("_systems", F.col("CONTRACT_SOURCE_SYSTEM")), "SOURCE_MISMATCH")]
    faults = F.filter(F.array(*[F.when(test, F.lit(name)) for test, name in tests]), lambda fault: fault.isNotNull())
    return joined.select(*LINE_COLUMNS, "copies", faults.alias("faults")).where(F.size("faults") > 0)


def sender_correction_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The landed lines that cannot become transactions, written apart for each claim system as ``sender=`` folders."""
    faulty = line_faults(common.claim_feed(spark, data_dir), common.contract_systems(common.contracts(spark, data_dir)))
    path = output_dir or new_work_dir(spark, "sender-corrections")
    # The folder name cannot tell an empty system from a missing one; the column can.
    sinks.write_parquet(faulty.withColumn("sender", F.col("SOURCE_SYSTEM")), path, partition_by=["sender"])
    return sinks.read_parquet(spark, path, faulty.schema)


def amount_versions(stored: DataFrame, feed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every amount and type that each transaction has had in the store or in readable feed lines."""
    version = [*schemas.TRANSACTION_KEY, "CONFORMED_VALUE", "TRANSACTION_TYPE"]
    keys = stage(contracts.select(F.col("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"), "CONTRACT_ID").distinct(), "contract-keys")
    lines = feeds.conform_claim_feed(feed).where("bad_column IS NULL AND CLAIM_ID IS NOT NULL").join(keys, ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"], "left_semi")
    columns = dict(zip(schemas.TRANSACTION_COLUMNS, tx.transaction_columns(contract_id="CONTRACT_ID")))
    # Lines that are alike are hashed once.
    landed = (lines.groupBy("CLAIM_ID", "CONTRACT_ID", "AMOUNT", "CLAIM_TYPE")
              .agg(F.count(F.lit(1)).alias("feed_lines"), F.min("RECEIVED_AT").alias("first_seen"), F.max("RECEIVED_AT").alias("last_seen"))
              .select(*[columns[c] for c in version], F.lit(None).cast("bigint").alias("stored_batch_id"), "feed_lines", "first_seen", "last_seen"))
    held = stored.select(*version, F.col("BATCH_ID").alias("stored_batch_id"), F.lit(0).cast("bigint").alias("feed_lines"),
                         F.col("SYSTEM_TIMESTAMP").alias("first_seen"), F.col("SYSTEM_TIMESTAMP").alias("last_seen"))
    versions = stage(held.unionByName(landed).groupBy(*version).agg(
        F.max("stored_batch_id").alias("stored_batch_id"), F.sum("feed_lines").alias("feed_lines"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")), "amount-versions")
    different = lambda column, name: F.count_distinct(F.struct(column)).alias(name)
    per_key = versions.groupBy(*schemas.TRANSACTION_KEY).agg(different("CONFORMED_VALUE", "amounts"), different("TRANSACTION_TYPE", "types"))
    return versions.join(stage(per_key, "amounts-per-key"), schemas.TRANSACTION_KEY)


def claim_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and types of each transaction across the posted batches and the landed feed lines."""
    return amount_versions(common.store(spark, data_dir), common.claim_feed(spark, data_dir), common.contracts(spark, data_dir))


def chain_ladder(counts: DataFrame) -> DataFrame:
    """Expected claims of each loss year, from ``counts``: ``loss_year``, ``age`` in years, and the number of ``claims`` of that age.

    Age by age, the years that have reached the next age say by which factor claims
    grow; a year still to reach some ages is multiplied by their factors.  Ages that
    no year tells anything about count as no growth.
    """
    first, last = counts.agg(F.min("loss_year"), F.max(F.col("loss_year") + F.col("age"))).first()
    years = counts.groupBy("loss_year").agg(F.sum("claims").alias("reported"))
    if first is None:
        return years.select("loss_year", "reported", F.lit(1.0).alias("development_factor"))
    by_age = Window.partitionBy("loss_year").orderBy("age")
    triangle = (years.select("loss_year", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("loss_year"))).alias("age"))
                .join(counts, ["loss_year", "age"], "left")
                .withColumn("so_far", F.sum(F.coalesce("claims", F.lit(0))).over(by_age)).withColumn("next", F.lead("so_far").over(by_age)))
    growth = triangle.where("next IS NOT NULL").groupBy("age").agg(F.sum("so_far").alias("now"), F.sum("next").alias("next"))
    factor = F.when(F.col("now") == 0, 1.0).otherwise(F.col("next") / F.col("now"))
    # One row for each age: a handful.
    ahead = growth.select((F.lit(last) - F.col("age")).cast("int").alias("loss_year"), F.product(factor).over(Window.orderBy(F.desc("age"))).alias("ahead"))
    return years.join(ahead, "loss_year", "left").select("loss_year", "reported", F.coalesce("ahead", F.lit(1.0)).alias("development_factor"))


def claims_to_develop(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """The distinct transactions with a loss and a creation date, each with the text that its id is made from.

    Contracts are looked up in a hash table, so that the claims of a hot one need no
    sorting.  Repeated contracts would only give equal rows, which count once.
    """
    matched = tx.join_claims(claims, contracts.select(*schemas.CONTRACT_KEY).hint("shuffle_hash"), "left_semi")
    # The digest tells claims apart exactly as the text that it is made from.
    columns = dict(zip(schemas.TRANSACTION_COLUMNS, tx.transaction_columns(contract_id="CONTRACT_ID"))) | {"NSE_ID": claim_ids.stripped_id("CLAIM_ID").alias("NSE_ID")}
    rows = matched.select(*[columns[c] for c in schemas.PAYLOAD_COLUMNS]).where("BUSINESS_DATE IS NOT NULL AND CREATION_DATE IS NOT NULL")
    # All columns but the first, which is the same everywhere.
    return spread(rows, schemas.PAYLOAD_COLUMNS[1:]).distinct()


def loss_development_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims each loss year will still receive, by the chain ladder, and what they will cost at its mean amount."""
    rows = claims_to_develop(common.claims(spark, data_dir), common.contracts(spark, data_dir))
    loss_year = F.year("BUSINESS_DATE")
    counts = stage(rows.groupBy(loss_year.alias("loss_year"), F.greatest(F.year(utc_date(F.col("CREATION_DATE"))) - loss_year, F.lit(0)).alias("age"))
                   .agg(F.count(F.lit(1)).alias("claims"), F.sum("CONFORMED_VALUE").alias("amount"), F.count("CONFORMED_VALUE").alias("amounts")), "claims-by-age")
    mean = counts.groupBy("loss_year").agg((F.sum("amount").cast("double") / F.nullif(F.sum("amounts"), F.lit(0))).alias("mean"))
    expected = F.col("reported") * F.col("development_factor")
    return chain_ladder(counts.select("loss_year", "age", "claims")).join(mean, "loss_year").select(
        "loss_year", "reported", "development_factor", expected.alias("expected"), ((expected - F.col("reported")) * F.col("mean")).alias("reserve"))


_FAULTS_SQL = ", ".join(
    [f"CASE WHEN l.{c} IS NULL THEN 'NULL {c}' END" for c in schemas.CLAIM_KEY]
    + [f"CASE WHEN l.{c} IS NOT NULL AND t.{c} IS NULL THEN 'UNREADABLE {c}' END" for c, _ in feeds.CLAIM_FEED_CONVERSIONS]
    + [f"CASE WHEN l.CLAIM_ID IS NOT NULL AND ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 'l.CLAIM_ID')}) IS NULL THEN 'BAD_CLAIM_ID' END",
       "CASE WHEN t.CONTRACT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.CONTRACT_ID = t.CONTRACT_ID) THEN 'UNKNOWN_CONTRACT' END",
       "CASE WHEN l.CONTRACT_SOURCE_SYSTEM IS NOT NULL AND EXISTS (SELECT 1 FROM contracts c WHERE c.CONTRACT_ID = t.CONTRACT_ID) AND NOT EXISTS "
       "(SELECT 1 FROM contracts c WHERE c.CONTRACT_ID = t.CONTRACT_ID AND c.SOURCE_SYSTEM = l.CONTRACT_SOURCE_SYSTEM) THEN 'SOURCE_MISMATCH' END"])

SENDER_CORRECTION_LINES_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM (
  SELECT {', '.join(LINE_COLUMNS)}, count(*) AS copies, max(RECEIVED_AT) AS RECEIVED_AT FROM claim_feed GROUP BY {', '.join(LINE_COLUMNS)})),
typed AS (SELECT * FROM ({CONFORM_CLAIM_FEED_SQL.replace('SELECT ', 'SELECT n, ', 1).replace('FROM claim_feed', 'FROM numbered')}))
SELECT * FROM (SELECT {', '.join('l.' + c for c in LINE_COLUMNS)}, l.copies, list_filter([{_FAULTS_SQL}], lambda f: f IS NOT NULL) AS faults
               FROM numbered l JOIN typed t USING (n)) WHERE len(faults) > 0
"""

CLAIM_AMOUNT_HISTORY_SQL = f"""
WITH lines AS (SELECT * FROM ({CONFORM_CLAIM_FEED_SQL}) f WHERE bad_column IS NULL AND CLAIM_ID IS NOT NULL
    AND EXISTS (SELECT 1 FROM contracts c WHERE c.SOURCE_SYSTEM = f.CONTRACT_SOURCE_SYSTEM AND c.CONTRACT_ID = f.CONTRACT_ID)),
seen AS (
  SELECT 'Europe 3' AS CONTRACT_SOURCE_SYSTEM, CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, md4_hex(regexp_replace(CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID,
         AMOUNT AS CONFORMED_VALUE, CASE CLAIM_TYPE WHEN '2' THEN 'Corporate' WHEN '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
         NULL::BIGINT AS stored_batch_id, 1 AS feed_lines, RECEIVED_AT AS seen FROM lines
  UNION ALL SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, CONFORMED_VALUE, TRANSACTION_TYPE, BATCH_ID, 0, SYSTEM_TIMESTAMP
  FROM posted_transactions),
versions AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, CONFORMED_VALUE, TRANSACTION_TYPE, max(stored_batch_id) AS stored_batch_id,
                    sum(feed_lines)::BIGINT AS feed_lines, min(seen) AS first_seen, max(seen) AS last_seen FROM seen GROUP BY ALL),
keys AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID,
                count(DISTINCT CONFORMED_VALUE) + max((CONFORMED_VALUE IS NULL)::INT) AS amounts, count(DISTINCT TRANSACTION_TYPE) AS types FROM versions GROUP BY ALL)
SELECT * FROM versions JOIN keys USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID)
"""

LOSS_DEVELOPMENT_RESERVES_SQL = f"""
WITH tx AS (SELECT DISTINCT * FROM ({TRANSACTIONS_SQL.replace("{run_ts}", "2025-01-01 00:00:00")}) WHERE BUSINESS_DATE IS NOT NULL AND CREATION_DATE IS NOT NULL),
t AS (SELECT year(BUSINESS_DATE) AS i, greatest(year(CREATION_DATE) - year(BUSINESS_DATE), 0) AS age, CONFORMED_VALUE AS v FROM tx),
span AS (SELECT min(i) AS e, max(i + age) AS l FROM t),
grid AS (SELECT y.i, a.age, (SELECT count(*) FROM t WHERE t.i = y.i AND t.age <= a.age) AS n
         FROM (SELECT DISTINCT i FROM t) y, span, unnest(range(0, l - e + 1)) AS a(age) WHERE y.i + a.age <= l),
f AS (SELECT g.age, CASE WHEN sum(g.n) = 0 THEN 1 ELSE sum(h.n) / sum(g.n) END AS factor FROM grid g JOIN grid h ON h.i = g.i AND h.age = g.age + 1 GROUP BY g.age),
years AS (SELECT i, count(*) AS reported, avg(v::DOUBLE) AS mean FROM t GROUP BY i),
factors AS (SELECT i, coalesce((SELECT product(factor) FROM f WHERE f.age >= l - i), 1)::DOUBLE AS factor FROM years, span)
SELECT i::INTEGER AS loss_year, reported, factor AS development_factor, reported * factor AS expected, (reported * factor - reported) * mean AS reserve
FROM years JOIN factors USING (i)
"""
