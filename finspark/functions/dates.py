"""Date and period expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.config import LEASE_UTC_OFFSET_HOURS, PAY_RUN_DAY, UNSET_EPOCH_MS

MS_PER_DAY = 86_400_000


def parse_month(month: str | dt.date) -> dt.date:
    """``'2018-06'``, ``'201806'`` or a date -> first day of that month."""
    if isinstance(month, dt.date):
        return month.replace(day=1)
    text = month.strip().replace("/", "-")
    if "-" in text:
        year, mon = text.split("-")[:2]
    else:
        year, mon = text[:4], text[4:6]
    return dt.date(int(year), int(mon), 1)


def next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Whole months ``[first day of start, first day after end)``."""
    lo = parse_month(start)
    hi = next_month(parse_month(end))
    return lo, hi


def months_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First days of every month from ``start`` to ``end`` inclusive."""
    lo, hi = month_range(start, end)
    out, cur = [], lo
    while cur < hi:
        out.append(cur)
        cur = next_month(cur)
    return out


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
                name: str = "month") -> DataFrame:
    """One row per calendar month in the inclusive range, with its year."""
    lo, hi = month_range(start, end)
    last = parse_month(end)
    seq = F.sequence(F.lit(lo), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    del hi
    return (spark.range(1).select(F.explode(seq).alias(name))
            .withColumn("year", F.year(name)))


def period_columns(d: Column | str) -> dict[str, Column]:
    """Text forms of a date: ``yyyy``, ``yyyyMM``, ``yyyy-MM`` and ``yyyy-MM-dd``."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year_text": F.date_format(d, "yyyy"),
        "month_key": F.date_format(d, "yyyyMM"),
        "month_text": F.date_format(d, "yyyy-MM"),
        "day_text": F.date_format(d, "yyyy-MM-dd"),
    }


def epoch_ms_to_date(ms: Column | str, utc_offset_hours: int = LEASE_UTC_OFFSET_HOURS,
                     unset_at_or_below: int = UNSET_EPOCH_MS) -> Column:
    """Local calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Null values and values at or below ``unset_at_or_below`` (the source system's
    "not set") give null.  Integer arithmetic keeps the result independent of the
    session time zone.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    local_days = F.floor((ms + F.lit(utc_offset_hours * 3_600_000)) / F.lit(MS_PER_DAY))
    return F.when(ms > F.lit(unset_at_or_below),
                  F.date_from_unix_date(local_days.cast("int")))


def epoch_ms_to_zone_date(ms: Column | str, zone: str, unset_at_or_below: int = UNSET_EPOCH_MS) -> Column:
    """Calendar date of an epoch-millisecond instant in a named time zone, by the zone's own
    rules, clock changes included.

    Unset values give null, as in :func:`epoch_ms_to_date`.  The instant is kept as a UTC
    timestamp without zone, so the session's time zone has no part in it.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=ms.cast("decimal(18,3)") / 1000)
    return F.when(ms > F.lit(unset_at_or_below), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date"))


def shift_months(d: Column | str, n: Column | int, sticky_end: bool = False) -> Column:
    """Add months clamping the day; when ``sticky_end``, a month end stays a month end."""
    d = F.col(d) if isinstance(d, str) else d
    n = F.lit(n) if isinstance(n, int) else n
    plain = F.add_months(d, n)
    if not sticky_end:
        return plain
    return F.when(d == F.last_day(d), F.last_day(plain)).otherwise(plain)


def pay_run_in_month(month_first_day: Column) -> Column:
    """The pay-run day (the 15th) of the month starting at ``month_first_day``."""
    return F.date_add(month_first_day, PAY_RUN_DAY - 1)


def due_date_monthly(d: Column | str, credit_days: Column, not_before: dt.date,
                     as_of: dt.date) -> Column:
    """Monthly-settlement due date.

    The pay run (15th) of the month ``floor(days / 30) + 1`` months after the month of
    ``d``, raised to ``not_before`` if earlier.  A missing date is due on the pay run
    of the month after ``as_of``.
    """
    d = F.col(d) if isinstance(d, str) else d
    months_ahead = (F.floor(credit_days / F.lit(30)) + F.lit(1)).cast("int")
    due = pay_run_in_month(F.add_months(F.trunc(d, "month"), months_ahead))
    missing = pay_run_in_month(F.lit(next_month(as_of)))
    return F.when(d.isNull(), missing).otherwise(F.greatest(due, F.lit(not_before)))


def due_date_next_run(d: Column | str, credit_days: Column) -> Column:
    """First pay run (the 15th) on or after ``d + credit_days``."""
    d = F.col(d) if isinstance(d, str) else d
    x = F.date_add(d, credit_days.cast("int"))
    this_run = pay_run_in_month(F.trunc(x, "month"))
    return F.when(F.dayofmonth(x) <= PAY_RUN_DAY, this_run).otherwise(
        pay_run_in_month(F.add_months(F.trunc(x, "month"), 1)))
