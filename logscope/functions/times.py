"""Calendar arithmetic on whole UTC seconds, as Spark column expressions.

Times are kept as ``long`` epoch seconds. Every function here is pure integer
arithmetic or a ``date`` function, so results never depend on the session time
zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
FIXED_YEAR_SECONDS = 365 * SECONDS_PER_DAY

# The last whole year that Spark's date type holds; later years are treated as impossible dates.
MAX_YEAR = 5_881_579

GRAINS = ("year", "month", "day", "hour", "minute", "second")


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def is_leap_year(y: Column) -> Column:
    """Proleptic Gregorian leap-year test on a non-negative year column."""
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_month(y: Column, m: Column) -> Column:
    return (
        F.when(m == 2, F.when(is_leap_year(y), 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_valid_date(y: Column, m: Column, d: Column) -> Column:
    return (
        y.between(0, MAX_YEAR)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )


def days_from_civil(y, m, d) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date.

    Only call on a checked date (see :func:`is_valid_date`): under ANSI mode an
    impossible date raises, so callers guard it with ``when``.
    """
    return F.unix_date(F.make_date(_col(y).cast("int"), _col(m).cast("int"), _col(d).cast("int"))).cast("long")


def epoch_seconds(y, m, d, hh=0, mi=0, ss=0) -> Column:
    return (
        days_from_civil(y, m, d) * SECONDS_PER_DAY
        + _col(hh).cast("long") * SECONDS_PER_HOUR
        + _col(mi).cast("long") * SECONDS_PER_MINUTE
        + _col(ss).cast("long")
    )


def utc_day_number(ts) -> Column:
    """Whole UTC days since the epoch, floor division so pre-1970 works."""
    return F.floor(_col(ts) / SECONDS_PER_DAY).cast("long")


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-seconds column (a ``date``, no time zone)."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def period_start(ts, grain: str) -> Column:
    """Epoch second at which the calendar period of ``grain`` holding ``ts`` starts."""
    ts = _col(ts)
    if grain == "second":
        return ts
    if grain == "minute":
        return ts - F.pmod(ts, F.lit(SECONDS_PER_MINUTE))
    if grain == "hour":
        return ts - F.pmod(ts, F.lit(SECONDS_PER_HOUR))
    if grain == "day":
        return ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))
    if grain in ("month", "year"):
        unit = "MM" if grain == "month" else "YEAR"
        start = F.trunc(utc_date(ts), unit)
        return F.unix_date(start).cast("long") * SECONDS_PER_DAY
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def fixed_year_start(ts) -> Column:
    """Start of the 365-day year holding ``ts``, or null on 31 December of a leap year."""
    start = period_start(ts, "year")
    return F.when(_col(ts) - start < FIXED_YEAR_SECONDS, start)


def period_end(lbound: Column, grain: Column, fixed_year: bool = False) -> Column:
    """Exclusive end of the period of ``grain`` (a string column) starting at ``lbound``."""
    start_date = utc_date(lbound)
    next_year = F.unix_date(F.add_months(start_date, 12)).cast("long") * SECONDS_PER_DAY
    next_month = F.unix_date(F.add_months(start_date, 1)).cast("long") * SECONDS_PER_DAY
    year_end = lbound + FIXED_YEAR_SECONDS if fixed_year else next_year
    return (
        F.when(grain == "year", year_end)
        .when(grain == "month", next_month)
        .when(grain == "day", lbound + SECONDS_PER_DAY)
        .when(grain == "hour", lbound + SECONDS_PER_HOUR)
        .when(grain == "minute", lbound + SECONDS_PER_MINUTE)
        .when(grain == "second", lbound + 1)
    )


def civil_from_days(days: int) -> tuple[int, int, int]:
    """``(year, month, day)`` of a day number since 1970-01-01 (plain Python integers)."""
    z = days + 719_468
    era = z // 146_097
    doe = z - era * 146_097
    yoe = (doe - doe // 1460 + doe // 36_524 - doe // 146_096) // 365
    doy = doe - (365 * yoe + yoe // 4 - yoe // 100)
    mp = (5 * doy + 2) // 153
    d = doy - (153 * mp + 2) // 5 + 1
    m = mp + 3 if mp < 10 else mp - 9
    return yoe + era * 400 + (m <= 2), m, d


def days_from_civil_int(y: int, m: int, d: int) -> int:
    """Day number since 1970-01-01 of a proleptic Gregorian date (plain Python integers)."""
    y -= m <= 2
    era = y // 400
    yoe = y - era * 400
    doy = (153 * ((m + 9) % 12) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146_097 + doe - 719_468


def next_period_start(lbound: int, grain: str) -> int:
    """Exclusive end of the calendar period of ``grain`` that starts at ``lbound``."""
    fixed = {"day": SECONDS_PER_DAY, "hour": SECONDS_PER_HOUR, "minute": SECONDS_PER_MINUTE, "second": 1}
    if grain in fixed:
        return lbound + fixed[grain]
    y, m, _ = civil_from_days(lbound // SECONDS_PER_DAY)
    if grain == "year":
        return days_from_civil_int(y + 1, 1, 1) * SECONDS_PER_DAY
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return days_from_civil_int(ny, nm, 1) * SECONDS_PER_DAY
