"""The strict feed parsers against plain-Python parsers of the same text forms, on generated text."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from claimflow.functions import parsing, temporal


def _py_date(text):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", text)
    if not m:
        return None
    try:
        return date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def _py_year_first(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return datetime(*(int(g) for g in m.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def _py_day_first_minute(text):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5]), tzinfo=timezone.utc)
    except ValueError:
        return None


def _py_amount(text):
    if not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("100000000000") else None


def _texts(seed: int, n: int, make) -> list[str]:
    """Made-up feed texts from a seeded generator, valid and invalid forms mixed."""
    rnd = random.Random(seed)
    return [make(rnd) for _ in range(n)]


def _date_text(rnd):
    d, m, y = rnd.randint(0, 32), rnd.randint(0, 13), rnd.choice([1900, 1999, 2000, 2020, 2023, 2024, 2100])
    sep = rnd.choice([".", ".", ".", "/", "-"])
    return f"{d:0{rnd.choice([1, 2])}d}{sep}{m:0{rnd.choice([1, 2])}d}{sep}{y}"


def _time_text(rnd):
    y, mo, d = rnd.choice([2019, 2020, 2021, 2024]), rnd.randint(0, 13), rnd.randint(0, 31)
    h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
    sep = rnd.choice([" ", " ", " ", "T", "  "])
    return f"{y}-{mo}-{d:0{rnd.choice([1, 2])}d}{sep}{h}:{mi:02d}:{s}"


def _minute_text(rnd):
    return f"{rnd.randint(0, 32)}.{rnd.randint(0, 13)}.{rnd.choice([2013, 2020, 2024])}{rnd.choice([' ', ' ', 'T'])}{rnd.randint(0, 25)}:{rnd.randint(0, 61)}"


def _amount_text(rnd):
    whole = str(rnd.randint(0, 10 ** rnd.randint(0, 13)))
    frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 8)))
    text = rnd.choice(["", "-", "+"]) + whole + (("." + frac) if rnd.random() < 0.7 else "")
    return rnd.choice(["", " "]) + text.replace(".", rnd.choice([".", ".", ".", ","])) + rnd.choice(["", " "])


def _compare(spark, texts, parser, reference, cast_back=None):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            values = [r[0] for r in df.select(parser(F.col("t"))).collect()]
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
        assert not got or values == got, "ANSI mode changed a parsed value"
        got = values
    for text, value in zip(texts, got):
        want = reference(text)
        if cast_back is not None and value is not None:
            value = cast_back(value)
        assert value == want, (text, value, want)


def test_day_first_dates(spark):
    _compare(spark, _texts(1, 3000, _date_text), parsing.parse_day_first_date, _py_date)


def test_year_first_times(spark):
    _compare(spark, _texts(2, 3000, _time_text), parsing.parse_year_first_second, _py_year_first,
             lambda v: v.replace(tzinfo=timezone.utc))


def test_day_first_minutes(spark):
    _compare(spark, _texts(3, 3000, _minute_text), parsing.parse_day_first_minute, _py_day_first_minute,
             lambda v: v.replace(tzinfo=timezone.utc))


def test_amounts(spark):
    _compare(spark, _texts(4, 3000, _amount_text), parsing.parse_amount, _py_amount)


def test_trailing_line_breaks_are_no_part_of_a_value(spark):
    df = spark.createDataFrame([("14.02.2021",), ("14.02.2021\r",), ("14.02.2021\n",)], "t string")
    assert [str(r[0]) for r in df.select(parsing.parse_day_first_date(df.t)).collect()] == ["2021-02-14", "None", "None"]


def test_utc_text_in_another_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 UTC, an hour after clocks went forward in Berlin.
        text = spark.range(1).select(temporal.utc_text(F.timestamp_seconds(F.lit(1616898600)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2021-03-28 02:30:00"
