"""Keeping the contract master up to date with the delivered contract feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.plans import common
from claimflow.plans.reports import CONFORM_CONTRACT_FEED_SQL
from claimflow.session import new_work_dir, scratch, stage
from claimflow.sources import feeds
from claimflow.sources.committed import CommittedTables

COLUMNS = [f.name for f in schemas.CONTRACT_SCHEMA.fields]
KEY = schemas.CONTRACT_KEY
MASTER, SET_ASIDE = "contracts", "contract_lines"


def screen_contract_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The one line that counts for each contract key of a text feed, and the lines set aside with their reason.

    Lines that cannot be read or lack a key are set aside, and so are all lines of a
    key whose lines differ.  These keep their text as ``delivered``.
    """
    text = F.struct(*COLUMNS).alias("delivered")
    typed = feeds.conform_feed(feed.select("*", text), feeds.CONTRACT_FEED_CONVERSIONS, [*COLUMNS, "delivered"])
    reason = F.when(F.col("bad_column").isNotNull(), "BAD_VALUE").when(F.col("SOURCE_SYSTEM").isNull() | F.col("CONTRACT_ID").isNull(), "NULL_KEY")
    lines = stage(typed.withColumn("reason", reason), "contract-lines")
    readable = lines.where("reason IS NULL")
    # Repeats collapse before lines of one key meet.
    per_key = stage(readable.select(COLUMNS).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct(COLUMNS)).alias("line")), "contract-keys")
    contradicted = readable.join(per_key.where("lines > 1").select(KEY), KEY, "left_semi").withColumn("reason", F.lit("CONTRADICTED"))
    return per_key.where("lines = 1").select("line.*"), lines.where("reason IS NOT NULL").unionByName(contradicted).select(lines.columns)


def merge_contracts(master: DataFrame, accepted: DataFrame) -> DataFrame:
    """The master after each accepted line replaced all rows of its key, with what ``change`` that was."""
    same = F.struct(*[F.col(f"m.{c}") for c in COLUMNS]).eqNullSafe(F.struct(*[F.col(f"a.{c}") for c in COLUMNS]))
    on = [F.col(f"m.{c}") == F.col(f"a.{c}") for c in KEY]
    # Written on its own, so that the joins with it can be split where one key has many rows.
    known = stage(master.alias("m").join(accepted.alias("a"), on).groupBy(*[F.col(f"a.{c}") for c in KEY]).agg(F.min(same).alias("same")), "known-contracts")
    change = F.when(F.col("same").isNull(), "INSERTED").when(F.col("same"), "UNCHANGED").otherwise("UPDATED")
    replaced = accepted.join(known, KEY, "left").select(*COLUMNS, change.alias("change"))
    return replaced.unionByName(master.join(accepted, KEY, "left_anti").select(*COLUMNS, F.lit("KEPT").alias("change")))


def refresh_master(tables: CommittedTables, master: DataFrame, feed: DataFrame, require: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Bring a contract master up to date with a text feed; returns it with the ``change`` of each row.

    ``master`` is where the first refresh starts from; later ones start from what
    ``tables`` hold.  The new master and the lines set aside are committed
    together, so the earlier master stays readable if the run fails.  ``require``
    may look at the new master first, and raise to keep the earlier one.
    """
    if MASTER in tables.state()["tables"]:
        master = tables.read(MASTER).drop("change")
    with scratch(tables.spark), tables.change() as change:
        accepted, set_aside = screen_contract_lines(feed)
        merged = stage(merge_contracts(master, accepted), "merged-contracts")
        if require:
            require(merged)
        change.drop(MASTER)
        change.drop(SET_ASIDE)
        change.add(SET_ASIDE, set_aside)
        return change.add(MASTER, merged)


def refresh_contract_master(spark: SparkSession, data_dir: str, master_root: str | None = None) -> DataFrame:
    """The contract master of a folder after its contract feed, with the change of each row."""
    tables = CommittedTables(spark, master_root or new_work_dir(spark, "contract-master"))
    return refresh_master(tables, common.contracts(spark, data_dir), common.contract_feed(spark, data_dir))


REFRESH_CONTRACT_MASTER_SQL = f"""
WITH lines AS (SELECT DISTINCT * EXCLUDE (bad_column) FROM ({CONFORM_CONTRACT_FEED_SQL})
               WHERE bad_column IS NULL AND SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL),
accepted AS (SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID) = 1),
known AS (SELECT c.SOURCE_SYSTEM, c.CONTRACT_ID, bool_and(c.CONTRACT_TYPE IS NOT DISTINCT FROM a.CONTRACT_TYPE
            AND c.INSURED_PERIOD_FROM IS NOT DISTINCT FROM a.INSURED_PERIOD_FROM AND c.INSURED_PERIOD_TO IS NOT DISTINCT FROM a.INSURED_PERIOD_TO
            AND c.CREATION_DATE IS NOT DISTINCT FROM a.CREATION_DATE) AS same
          FROM contracts c JOIN accepted a USING (SOURCE_SYSTEM, CONTRACT_ID) GROUP BY ALL)
SELECT a.*, CASE WHEN k.same IS NULL THEN 'INSERTED' WHEN k.same THEN 'UNCHANGED' ELSE 'UPDATED' END AS change
FROM accepted a LEFT JOIN known k USING (SOURCE_SYSTEM, CONTRACT_ID)
UNION ALL SELECT c.*, 'KEPT' FROM contracts c ANTI JOIN accepted a USING (SOURCE_SYSTEM, CONTRACT_ID)
"""
