"""Date and time expressions that never shift an instant between time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_second(ts: Column | str) -> Column:
    """The timestamp with its fraction of a second removed (same instant otherwise)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", c)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ, whatever the session time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    # date_format() would read the wall-clock time in the session's zone, where it may not exist.
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)


def resolve_run_ts(run_ts: datetime | str | None) -> datetime:
    """The processing time of a run: the given instant, or now, taken once.

    Naive datetimes and text are read as UTC.  The value becomes a literal in
    the plan, so every row and every re-read of a result carries the same time.
    """
    if run_ts is None:
        return datetime.now(timezone.utc)
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts


def run_ts_literal(run_ts: datetime | str | None) -> Column:
    return F.lit(resolve_run_ts(run_ts)).cast("timestamp")
