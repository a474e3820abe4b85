"""Typing of the raw text feeds.

Contract and claim lines arrive as text.  Conforming them yields the typed
schema plus ``bad_column``: the first converted column, in schema order, whose
text was present but could not be read.  NULL text stays NULL and is not bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import parsing

# Converted columns of each feed, in schema order, with their parser.
CLAIM_FEED_CONVERSIONS = (
    ("CONTRACT_ID", parsing.parse_long),
    ("DATE_OF_LOSS", parsing.parse_day_first_date),
    ("AMOUNT", parsing.parse_amount),
    ("CREATION_DATE", parsing.parse_year_first_second),
)
CONTRACT_FEED_CONVERSIONS = (
    ("CONTRACT_ID", parsing.parse_long),
    ("INSURED_PERIOD_FROM", parsing.parse_day_first_date),
    ("INSURED_PERIOD_TO", parsing.parse_day_first_date),
    ("CREATION_DATE", parsing.parse_day_first_minute),
)

CLAIM_FEED_OUTPUT = [
    "BATCH_ID", "RECEIVED_AT", "LINE_NO", "SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM",
    "CONTRACT_ID", "CLAIM_TYPE", "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE",
]
CONTRACT_FEED_OUTPUT = [
    "SOURCE_SYSTEM", "CONTRACT_ID", "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CREATION_DATE",
]


def bad_flags(raw: DataFrame, conversions) -> dict[str, Column]:
    """Per converted column: true when its text is present but does not convert."""
    return {name: F.col(name).isNotNull() & parse(F.col(name)).isNull() for name, parse in conversions}


def conform_feed(raw: DataFrame, conversions, output: list[str], keep_text: bool = False) -> DataFrame:
    """Type a text feed: ``conversions`` are (column, parser) pairs in schema order; other ``output``
    columns are copied unchanged; ``bad_column`` names the first column whose text did not convert.
    With ``keep_text``, ``delivered`` holds the converted columns of such lines as they were delivered."""
    parsed = {name: parse(F.col(name)).alias(name) for name, parse in conversions}
    first_bad = None
    for name, flag in bad_flags(raw, conversions).items():
        first_bad = F.when(flag, F.lit(name)) if first_bad is None else first_bad.when(flag, F.lit(name))
    cols = [parsed.get(c, F.col(c)) for c in output]
    delivered = F.when(first_bad.isNotNull(), F.struct(*[F.col(name) for name, _ in conversions])).alias("delivered")
    return raw.select(*cols, first_bad.alias("bad_column"), *[delivered] * keep_text)


def conform_claim_feed(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type raw claim lines: BATCH_ID, RECEIVED_AT, LINE_NO, the eight claim columns and bad_column."""
    return conform_feed(raw, CLAIM_FEED_CONVERSIONS, CLAIM_FEED_OUTPUT, keep_text)


def conform_contract_feed(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type raw contract lines: the six contract columns and bad_column."""
    return conform_feed(raw, CONTRACT_FEED_CONVERSIONS, CONTRACT_FEED_OUTPUT, keep_text)
