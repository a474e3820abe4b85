"""A small book of contracts and claims whose keys are hard to match, and claim-id edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import dedup, rejects
from claimflow.operators import transform as tx
from claimflow.functions import claim_ids, digest

RUN_TS = datetime(2024, 1, 31, 12, 0, 0)
ENTERED = datetime(2022, 5, 4, 7, 30, 20)


def contract(system: str | None, number: int | None, kind: str | None = "Direct") -> tuple:
    return system, number, kind, date(2018, 1, 1), None, ENTERED


def claim(claim_id: str | None, system: str | None, number: int | None, amount: str | None = "10", kind: str | None = "1") -> tuple:
    return "DESK", claim_id, system, number, kind, date(2021, 3, 9), None if amount is None else Decimal(amount), ENTERED


# Made-up keys that are hard to match: one number in two systems, a repeated key, and missing parts.
CONTRACTS = [contract("NORTH", 71), contract("SOUTH", 71, "Reinsurance"), contract("NORTH", 72), contract("NORTH", 72, None), contract("NORTH", None), contract(None, 73)]
# Each claim with its reject reason, or with its transactions: number of rows, direction and numeric id.
CLAIMS = [
    (claim("CL_31", "NORTH", 71), (1, "COINSURANCE", 31)),
    (claim("RX_31", "NORTH", 71, "-2.5"), (1, "REINSURANCE", 31)),
    (claim("31", "SOUTH", 71, None, None), (1, "UNKNOWN", 31)),
    (claim("AB_5", "NORTH", 72, kind="2"), (2, "UNKNOWN", 5)),
    (claim("CL_6", "SOUTH", 72), "SOURCE_MISMATCH"),
    (claim("CL_7", "NORTH", 73), "SOURCE_MISMATCH"),
    (claim("CL_8", "NORTH", 404), "UNKNOWN_CONTRACT"),
    (claim("CL_9", "NORTH", None), "NULL_KEY"),
    (claim(None, "NORTH", 71), "NULL_KEY"),
    (claim("CL_one", "NORTH", 404), "BAD_CLAIM_ID"),
]


@pytest.fixture(scope="module")
def book(spark):
    return (spark.createDataFrame(CONTRACTS, schemas.CONTRACT_SCHEMA), spark.createDataFrame([row for row, _ in CLAIMS], schemas.CLAIM_SCHEMA))


def test_transactions(book):
    contracts, claims = book
    accepted = rejects.classify_claims(claims, contracts).where("reason IS NULL").select(claims.columns)
    out = tx.build_transactions(accepted, contracts, run_ts=RUN_TS).collect()
    got = Counter((r.CONTRACT_SOURCE_SYSTEM_ID, r.SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE, r.TRANSACTION_DIRECTION, r.CONFORMED_VALUE, r.NSE_ID) for r in out)
    types = {"1": "Private", "2": "Corporate", None: "Unknown"}
    assert got == Counter({(c[3], found[2], types[c[4]], found[1], c[6], digest.md4_hex(str(found[2]))): found[0] for c, found in CLAIMS if isinstance(found, tuple)})
    assert {(r.CONTRACT_SOURCE_SYSTEM, r.SYSTEM_TIMESTAMP, r.BUSINESS_DATE, r.CREATION_DATE) for r in out} == {("Europe 3", RUN_TS, date(2021, 3, 9), ENTERED)}


def test_reject_reasons(book):
    contracts, claims = book
    reasons = Counter((r.CLAIM_ID, r.reason) for r in rejects.reject_claims(claims, contracts).collect())
    assert reasons == Counter((c[1], reason) for c, reason in CLAIMS if isinstance(reason, str))


def test_ids_that_share_a_key_are_rivals(book):
    contracts, claims = book
    # Contract numbers alone make the key, so the three claims numbered 31 meet, and so do the two copies of claim 5.
    outcomes = dedup.classify_transactions(dedup.drop_null_keys(tx.build_transactions(claims.where("CLAIM_ID <> 'CL_one'"), contracts, run_ts=RUN_TS)))
    assert {(r.SOURCE_SYSTEM_ID, r.TRANSACTION_DIRECTION, r.lines, r.outcome) for r in outcomes.collect()} == {
        (31, "COINSURANCE", 1, "BATCH_RIVALS"), (31, "REINSURANCE", 1, "BATCH_RIVALS"), (31, "UNKNOWN", 1, "BATCH_RIVALS"), (5, "UNKNOWN", 2, "NEW")}


# Claim id, numeric id, direction, digest input.
CLAIM_ID_CASES = [
    ("CL_007", 7, "COINSURANCE", "007"),
    ("RX_007", 7, "REINSURANCE", "007"),
    ("CLX_42", 42, "COINSURANCE", "42"),
    ("42", 42, "UNKNOWN", "42"),
    ("cl_42", None, "UNKNOWN", "cl_42"),
    ("CL_", None, "COINSURANCE", ""),
    ("CL_2147483648", None, "COINSURANCE", "2147483648"),
    ("CL_-2147483648", -2147483648, "COINSURANCE", "-2147483648"),
    ("CL_-2147483649", None, "COINSURANCE", "-2147483649"),
    ("CL_12.5", None, "COINSURANCE", "12.5"),
    ("", None, "UNKNOWN", ""),
    (None, None, "UNKNOWN", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_claim_id_edge_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in CLAIM_ID_CASES], "CLAIM_ID string")
        rows = df.select(
            "CLAIM_ID",
            claim_ids.source_system_id("CLAIM_ID").alias("sid"),
            claim_ids.transaction_direction("CLAIM_ID").alias("dir"),
            claim_ids.stripped_id("CLAIM_ID").alias("stripped"),
            tx.digest_id("CLAIM_ID").alias("digest")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    got = {r.CLAIM_ID: (r.sid, r.dir, r.stripped, r.digest) for r in rows}
    for cid, sid, direction, text in CLAIM_ID_CASES:
        assert got[cid] == (sid, direction, text, digest.md4_hex(text)), cid


def test_signed_ids_in_range(spark):
    df = spark.createDataFrame([("CL_-2147483648",), ("CL_+12",), ("CL_ 12 ",)], "CLAIM_ID string")
    # The prefix run stops at the sign or space, so the remainder keeps it.
    got = [r[0] for r in df.select(claim_ids.source_system_id("CLAIM_ID")).collect()]
    assert got == [-2147483648, 12, 12]


def test_creation_time_keeps_instant_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        # 01:30 UTC on the last Sunday of October is 02:30 local time, inside the repeated hour.
        df = spark.createDataFrame([(datetime(2022, 10, 30, 0, 30, 15, 987654),)], "t timestamp")
        row = df.select(F.unix_micros("t").alias("a"), F.unix_micros(tx.temporal.to_second("t")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.b == row.a - 987654
