"""Strict, null-safe parsers for the text feeds.

Each parser accepts only the whole text in its declared form and returns NULL
for anything else, so one bad value never aborts a job; the callers record
which column failed.  All are built-in expressions (regex gate plus a ``try_``
conversion); time values are assembled from their fields in UTC, so the
session time zone never changes a parsed instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.claim_ids import int_or_null

# Day-first calendar date: d.M.yyyy, day and month one or two digits, four-digit year.
DAY_FIRST_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
# Day-first time to the minute: d.M.yyyy H:m with one space.
DAY_FIRST_MINUTE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
# Year-first time to the second: yyyy-M-d H:m:s with one space.
YEAR_FIRST_SECOND = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# Plain decimal with optional sign and surrounding spaces; no exponent, no grouping marks.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _fields(text: Column, pattern: str, count: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, count + 1)]


def parse_long(text: Column) -> Column:
    """Signed digit run fitting 64 bits, surrounding spaces ignored."""
    return int_or_null(text, "bigint")


def parse_day_first_date(text: Column) -> Column:
    """``d.M.yyyy`` as a real calendar date."""
    day, month, year = _fields(text, DAY_FIRST_DATE, 3)
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DAY_FIRST_DATE), ts.cast("date"))


def parse_day_first_minute(text: Column) -> Column:
    """``d.M.yyyy H:m`` read as UTC, seconds zero."""
    day, month, year, hour, minute = _fields(text, DAY_FIRST_MINUTE, 5)
    ts = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(text.rlike(DAY_FIRST_MINUTE), ts)


def parse_year_first_second(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` read as UTC."""
    year, month, day, hour, minute, second = _fields(text, YEAR_FIRST_SECOND, 6)
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    # make_timestamp reads second 60 as the next minute; a real time has seconds 0-59.
    return F.when(text.rlike(YEAR_FIRST_SECOND) & (second < 60), ts)


def parse_amount(text: Column, sql_type: str = "decimal(16,5)") -> Column:
    """Plain decimal into ``sql_type``; extra places round half away from zero, overflow is NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast(sql_type))
