"""Repairs of what went wrong upstream: claims that name a wrong contract, and transactions published without their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow import schemas
from claimflow.operators import rejects
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.reports import REJECT_CLAIMS_SQL
from claimflow.session import stage
from claimflow.sources import sinks

CLAIM_COLUMNS = [*schemas.CLAIM_KEY, "DATE_OF_LOSS"]


def _each_digit(number: Column, change) -> Column:
    """``change(before, digit, after)`` for every digit of a number written in decimal."""
    text = number.cast("string")
    return F.transform(F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(1)) != "-"),
                       lambda i: change(F.substr(text, F.lit(1), i - 1), F.substr(text, i, F.lit(1)), F.substr(text, i + 1)))


def _forms(system: Column, number: Column, claimed: bool) -> Column:
    """What a contract number looks like with one slip, as ``(system, form, slip)``.

    A claimed and a real number are one slip apart if they share a form.  ``*``
    stands for any digit and ``less:`` marks real numbers with a digit taken out, so each
    number has about twenty forms and a form belongs to few numbers.
    """
    as_it_is = F.array(number.cast("string"))
    any_digit = _each_digit(number, lambda before, digit, after: F.concat(before, F.lit("*"), after))
    shorter = _each_digit(number, lambda before, digit, after: F.concat(before, after))
    cut = lambda forms: F.transform(forms, lambda form: F.concat(F.lit("less:"), form))
    swapped = _each_digit(number, lambda before, digit, after: F.concat(before, F.substr(after, F.lit(1), F.lit(1)), digit, F.substr(after, F.lit(2))))
    forms = [(system, any_digit, "DIGIT"), (F.lit(""), as_it_is, "SYSTEM")]
    if claimed:
        forms += [(system, swapped, "SWAP"), (system, shorter, "EXTRA"), (system, cut(as_it_is), "MISSING")]
    else:
        forms += [(system, as_it_is, ""), (system, cut(shorter), "")]
    label = lambda of, texts, slip: F.transform(texts, lambda form: F.struct(of.alias("of"), form.alias("form"), F.lit(slip).alias("slip")))
    # Repeated digits give the same form more than once.
    return F.array_distinct(F.flatten(F.array(*[label(*form) for form in forms])))


def nearby_contracts(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each distinct claim, the contracts one slip away from the claimed one that cover its loss.

    ``slip`` is SYSTEM (same number in another system), DIGIT (one digit replaced), SWAP
    (two neighbouring digits exchanged), MISSING or EXTRA (the claim has one digit
    too few or too many).  ``proposals`` counts a claim's contracts.  Claimed
    contracts are compared once, however many claims name them.
    """
    claims = stage(claims.select(*CLAIM_COLUMNS).dropna().distinct(), "stray-claims")
    claimed = claims.select(F.col("CONTRACT_SOURCE_SYSTEM").alias("claimed_system"), F.col("CONTRACT_ID").alias("claimed_id")).distinct()
    covers = contracts.select(F.col("SOURCE_SYSTEM").alias("proposed_system"), F.col("CONTRACT_ID").alias("proposed_id"),
                              F.col("INSURED_PERIOD_FROM").alias("_from"), F.col("INSURED_PERIOD_TO").alias("_to")).dropna(subset=["proposed_system", "proposed_id"]).distinct()
    real = covers.select("proposed_system", "proposed_id").distinct()
    # Numbers meet by the hashes of their forms, which are much shorter; those that meet are compared in full.
    claimed_forms, real_forms = _forms(F.col("claimed_system"), F.col("claimed_id"), True), _forms(F.col("proposed_system"), F.col("proposed_id"), False)
    text = lambda form: F.struct(form.of, form.form)
    share_form = F.arrays_overlap(F.transform(F.filter(claimed_forms, lambda form: form.slip == F.col("slip")), text), F.transform(real_forms, text))
    hashed = F.xxhash64("of", "form").alias("hash")
    near = (claimed.select("*", F.inline(claimed_forms)).select("claimed_system", "claimed_id", "slip", hashed)
            .join(real.select("*", F.inline(real_forms)).select("proposed_system", "proposed_id", hashed).hint("shuffle_hash"), "hash")
            .where(share_form)
            .where(F.when(F.col("slip") == "SYSTEM", F.col("proposed_system") != F.col("claimed_system")).otherwise(F.col("proposed_id") != F.col("claimed_id")))
            .select("claimed_system", "claimed_id", "proposed_system", "proposed_id", "slip").distinct())
    # Written, so that the claims on one contract can be split over tasks.
    near = stage(near.join(covers, ["proposed_system", "proposed_id"]), "nearby-contracts")
    loss = F.col("DATE_OF_LOSS")
    covered = (F.col("_from").isNull() | (F.col("_from") <= loss)) & (F.col("_to").isNull() | (F.col("_to") >= loss))
    same = (F.col("CONTRACT_SOURCE_SYSTEM") == F.col("claimed_system")) & (F.col("CONTRACT_ID") == F.col("claimed_id"))
    proposed = (claims.join(near, same).where(covered).groupBy(*CLAIM_COLUMNS)
                .agg(F.collect_set(F.struct("proposed_system", "proposed_id", "slip")).alias("found")))
    return proposed.select(*CLAIM_COLUMNS, F.inline("found"), F.size("found").cast("long").alias("proposals"))


def propose_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For claims that miss their contract, the contracts that the sender probably meant."""
    contracts = common.contracts(spark, data_dir)
    screened = rejects.classify_claims(common.claims(spark, data_dir), None, systems=common.contract_systems(contracts))
    return nearby_contracts(screened.where(F.col("reason").isin("UNKNOWN_CONTRACT", "SOURCE_MISMATCH")), contracts)


# What a transaction is recognised by if it has no id.
KNOWN_COLUMNS = [c for c in schemas.PAYLOAD_COLUMNS if c != "NSE_ID"]


def restore_ids(published: DataFrame, claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """``published`` with the ids that are NULL or empty taken from the claims they came from, and a ``status``.

    A transaction without id is RESTORED if all claims that give a transaction with its
    other values (but for the processing time) have the same id, else it stays
    UNRESOLVED as it is.  All others are KEPT.  Only claims that fit a transaction
    without id are hashed.
    """
    lost = F.coalesce(F.col("NSE_ID"), F.lit("")) == ""
    wanted = published.where(lost).select(*[F.col(c).alias(f"_{c}") for c in KNOWN_COLUMNS]).distinct()
    same = lambda: [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KNOWN_COLUMNS]
    # The transaction columns but for the processing time and the id, which come last.
    mapped = tx.join_claims(claims, contracts.select(*schemas.CONTRACT_KEY)).select(*tx.transaction_columns()[:len(KNOWN_COLUMNS)], "CLAIM_ID")
    fitting = mapped.join(wanted, same(), "left_semi").distinct().withColumn("_id", tx.digest_id("CLAIM_ID"))
    found = (fitting.groupBy(*[F.col(c).alias(f"_{c}") for c in KNOWN_COLUMNS]).agg(F.min("_id").alias("_id"), F.max("_id").alias("_other"))
             .where("_id = _other").drop("_other"))
    # Written, so that many transactions with the same values can be split over tasks.
    restored = published.where(lost).join(stage(found, "found-ids"), same(), "left").select(
        *[F.coalesce("_id", "NSE_ID").alias(c) if c == "NSE_ID" else F.col(c) for c in schemas.TRANSACTION_COLUMNS],
        F.when(F.col("_id").isNotNull(), "RESTORED").otherwise("UNRESOLVED").alias("status"))
    return restored.unionByName(published.where(~lost).withColumn("status", F.lit("KEPT")))


def repair_lost_ids(spark: SparkSession, published: str, claims: DataFrame, contracts: DataFrame, repaired: str) -> DataFrame:
    """Read transactions published as JSON lines, restore lost ids and publish the result in a new folder.

    The new folder has a part for each status, so unresolved rows lie apart; it must not
    exist yet, and the published one is left as it is.  Returns all rows, read back.
    """
    rows = restore_ids(sinks.read_json(spark, published, schemas.TRANSACTION_SCHEMA), claims, contracts)
    sinks.write_json(rows, repaired, mode="error", partition_by=["status"])
    return sinks.read_json(spark, repaired, StructType([*schemas.TRANSACTION_SCHEMA.fields, StructField("status", StringType())]))


PROPOSE_CONTRACTS_SQL = f"""
WITH claimed AS (SELECT DISTINCT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, DATE_OF_LOSS
                 FROM ({REJECT_CLAIMS_SQL}) WHERE reason IN ('UNKNOWN_CONTRACT', 'SOURCE_MISMATCH') AND DATE_OF_LOSS IS NOT NULL),
pairs AS (SELECT a.system, a.id, b.SOURCE_SYSTEM AS proposed_system, b.CONTRACT_ID AS proposed_id, a.id::VARCHAR AS x, b.CONTRACT_ID::VARCHAR AS y
          FROM (SELECT DISTINCT CONTRACT_SOURCE_SYSTEM AS system, CONTRACT_ID AS id FROM claimed) a,
               (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID FROM contracts WHERE SOURCE_SYSTEM IS NOT NULL AND CONTRACT_ID IS NOT NULL) b
          WHERE a.id = b.CONTRACT_ID OR a.system = b.SOURCE_SYSTEM),
near AS (SELECT *, CASE WHEN id = proposed_id THEN 'SYSTEM'
                        WHEN length(x) = length(y) AND hamming(x, y) = 1 THEN 'DIGIT'
                        WHEN length(x) = length(y) AND hamming(x, y) = 2 AND damerau_levenshtein(x, y) = 1 THEN 'SWAP'
                        WHEN length(x) + 1 = length(y) AND levenshtein(x, y) = 1 THEN 'MISSING'
                        WHEN length(x) = length(y) + 1 AND levenshtein(x, y) = 1 THEN 'EXTRA' END AS slip
         FROM pairs WHERE abs(length(x) - length(y)) <= 1)
SELECT c.*, n.proposed_system, n.proposed_id, n.slip, count(*) OVER (PARTITION BY c.SOURCE_SYSTEM, c.CLAIM_ID, c.CONTRACT_SOURCE_SYSTEM, c.CONTRACT_ID, c.DATE_OF_LOSS) AS proposals
FROM claimed c JOIN near n ON c.CONTRACT_SOURCE_SYSTEM = n.system AND c.CONTRACT_ID = n.id
WHERE n.slip IS NOT NULL AND EXISTS (
  SELECT 1 FROM contracts o WHERE o.SOURCE_SYSTEM = n.proposed_system AND o.CONTRACT_ID = n.proposed_id
    AND coalesce(o.INSURED_PERIOD_FROM <= c.DATE_OF_LOSS, true) AND coalesce(o.INSURED_PERIOD_TO >= c.DATE_OF_LOSS, true))
"""
