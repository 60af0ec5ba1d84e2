"""Calendar column expressions: month and quarter labels, time of day, solar block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month abbreviations used on report axes, January to December.
MONTH_ABBREVIATIONS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(ts) -> Column:
    """A wall-clock timestamp without its minutes and seconds, whatever the session's time zone."""
    second = F.extract(F.lit("SECOND"), _c(ts)).cast("decimal(18,6)")
    return _c(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(_c(ts)), second)


def month_label(ts) -> Column:
    """'yyyy-MM' label of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_key(ts) -> Column:
    """Integer yyyyMM of a timestamp or date."""
    return (F.year(_c(ts)) * 100 + F.month(_c(ts))).cast("int")


def quarter_of_month(month) -> Column:
    return (F.floor((_c(month) - 1) / 3) + 1).cast("int")


def quarter_label(month) -> Column:
    """'Q1'..'Q4' from a month number (months 1-3 are Q1)."""
    return F.concat(F.lit("Q"), quarter_of_month(month).cast("string"))


def hour_decimal(hour, minute) -> Column:
    """Time of day in hours, e.g. 13:45 -> 13.75."""
    return (_c(hour) + _c(minute) / F.lit(60.0)).cast("double")


def in_hours(ts, start: int, end: int) -> Column:
    """True when the hour of ``ts`` lies in the half-open range [start, end)."""
    h = F.hour(_c(ts))
    return (h >= start) & (h < end)


def spanish_month(month) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), _c(month))


def quarter_short(month) -> Column:
    """'1T'..'4T' quarter label of a month number."""
    return F.concat(quarter_of_month(month).cast("string"), F.lit("T"))
