"""Calendar parts of Unix-second times, in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Month abbreviations used in every report and export, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

SECONDS_PER_DAY = 86400


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of a Unix-second time (floor division, so it also holds before 1970)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """The UTC hour of day, 0-23."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def iso_weekday(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def month_name(month_num: Column) -> Column:
    """'Jan'..'Dec' for 1..12, null otherwise."""
    months = F.array(*[F.lit(m) for m in MONTHS])
    return F.when(month_num.between(1, 12), F.element_at(months, month_num.cast("int")))


def month_number(name: Column) -> Column:
    """1..12 for exactly 'Jan'..'Dec' (case-sensitive), null otherwise."""
    months = F.array(*[F.lit(m) for m in MONTHS])
    return F.nullif(F.array_position(months, name), F.lit(0)).cast("int")


def whole_number(text: Column) -> Column:
    """The integer value of a trimmed text such as '2021' or '2021.0'; null for anything else."""
    trimmed = F.trim(text)
    ok = trimmed.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    return F.when(ok, F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def real_date(year: Column, month_num: Column, day: Column) -> Column:
    """The date year-month-day, or null when a part is null or the date does not exist."""
    first = F.make_date(F.when(month_num.between(1, 12) & year.between(1, 9999), year),
                        F.when(month_num.between(1, 12), month_num), F.lit(1))
    candidate = F.date_add(first, (day - F.lit(1)).cast("int"))
    return F.when(day.between(1, 31) & (F.month(candidate) == month_num), candidate)
