"""Column expressions that read raw log lines and calendar prefixes.

Everything is built from Spark's own string functions, so parsing runs in the
JVM inside whole-stage code generation; no Python runs per row.

Log lines are ``time<TAB>key`` where ``time`` is read leniently: the date and
the time of day are split on ``-`` and ``:``, a component that is not an
unsigned 32-bit number counts as 0, missing time of day means midnight, and
tokens after the time (such as a zone offset) are ignored. A line whose date is
impossible, or whose hour, minute or second is out of range, has no time.

Prefixes name one calendar period: ``Y``, ``Y-M``, ``Y-M-D``, ``Y-M-D h``,
``Y-M-D h:m`` or ``Y-M-D h:m:s``, parts being ASCII digits with optional
padding. Anything else is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.times import (
    FIXED_YEAR_SECONDS,
    MAX_YEAR,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    days_from_civil_int,
)

_U32_MAX = 4_294_967_295

# The six accepted prefix forms, as one pattern with nested optional parts.
PREFIX_PATTERN = r"^([0-9]+)(?:-([0-9]+)(?:-([0-9]+)(?: ([0-9]+)(?::([0-9]+)(?::([0-9]+))?)?)?)?)?\z"
_PREFIX_RE = re.compile(r"([0-9]+)(?:-([0-9]+)(?:-([0-9]+)(?: ([0-9]+)(?::([0-9]+)(?::([0-9]+))?)?)?)?)?")

GRAIN_BY_PARTS = {1: "year", 2: "month", 3: "day", 4: "hour", 5: "minute", 6: "second"}


# ------------------------------------------------------------------- plan shape


def with_fenced_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator.

    A filter on a generated column cannot be pushed below the generator, so
    the optimizer keeps one evaluation of each (possibly large) parsing
    expression instead of copying it into every later predicate.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


# --------------------------------------------------------------------------- lines
#
# The row-level rules are written as Spark SQL expression text: one call per
# projection builds the whole expression on the JVM side, which keeps plan
# construction fast, and the staged projections keep generated code small.

# ``PREFIX_PATTERN`` as a SQL string literal (backslashes doubled).
_PREFIX_SQL = "'" + PREFIX_PATTERN.replace("\\", "\\\\") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def line_text(line: str) -> Column:
    """The line's text without one trailing CR, or null when its bytes are not UTF-8."""
    t = f"CAST({_q(line)} AS STRING)"
    return F.expr(
        f"CASE WHEN is_valid_utf8({t}) THEN "
        f"CASE WHEN endswith({t}, '\\r') THEN substr({t}, 1, length({t}) - 1) ELSE {t} END END"
    )


def time_field(text: str) -> Column:
    """Text before the first tab (the whole text when there is none)."""
    return F.expr(f"substring_index({_q(text)}, '\\t', 1)")


def key_field(text: str) -> Column:
    """Text between the first and second tab; null when the line has no tab."""
    t = _q(text)
    return F.expr(f"CASE WHEN instr({t}, '\\t') > 0 THEN split_part({t}, '\\t', 2) END")


def _u32_or_zero_sql(part: str) -> str:
    """A date/time component as the loader reads it: its u32 value, else 0.

    Valid text is ASCII digits with an optional leading '+'; after leading
    zeros at most ten digits may remain, and the value must fit in 32 bits.
    Plain character functions (no regular expression) keep this cheap.
    """
    unsigned = f"(CASE WHEN startswith({part}, '+') THEN substr({part}, 2) ELSE {part} END)"
    digits = f"TRIM(LEADING '0' FROM {unsigned})"
    value = f"try_cast({digits} AS BIGINT)"
    return (
        f"CASE WHEN length({unsigned}) > 0 AND translate({unsigned}, '0123456789', '') = '' THEN "
        f"CASE WHEN length({digits}) = 0 THEN 0L WHEN length({digits}) > 10 THEN 0L "
        f"WHEN {value} <= {_U32_MAX} THEN {value} ELSE 0L END ELSE 0L END"
    )


def _valid_date_sql(y: str, m: str, d: str) -> str:
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    month_days = f"CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return f"({y} BETWEEN 0 AND {MAX_YEAR} AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {month_days})"


def _epoch_sql(y: str, m: str, d: str, hh: str, mi: str, ss: str) -> str:
    day = f"CAST(unix_date(make_date(CAST({y} AS INT), CAST({m} AS INT), CAST({d} AS INT))) AS BIGINT)"
    return f"({day} * {SECONDS_PER_DAY} + {hh} * {SECONDS_PER_HOUR} + {mi} * {SECONDS_PER_MINUTE} + {ss})"


def _count_sql(text: str, char: str) -> str:
    return f"(length({text}) - length(replace({text}, '{char}', '')))"


def with_lenient_epoch_seconds(df: DataFrame, raw_time: str, out: str = "ts_sec") -> DataFrame:
    """Add ``out``: whole UTC seconds of a lenient ``Y-M-D[ h:m:s]`` text, or null when invalid.

    Tokens and components are cut with ``split_part`` (plain substring search,
    no regular expressions), in successive projections so each piece is
    computed once and the generated code stays small.
    """
    raw = _q(raw_time)
    staged = df.select(
        "*",
        F.expr(f"split_part({raw}, ' ', 1)").alias("_date"),
        F.expr(f"CASE WHEN instr({raw}, ' ') > 0 THEN split_part({raw}, ' ', 2) END").alias("_time"),
    )
    parts = [("_y", "_date", "-", 1), ("_m", "_date", "-", 2), ("_d", "_date", "-", 3)]
    parts += [("_hh", "_time", ":", 1), ("_mi", "_time", ":", 2), ("_ss", "_time", ":", 3)]
    staged = staged.select(
        "*",
        *[
            F.expr(f"coalesce({_u32_or_zero_sql(f'split_part({src}, {chr(39)}{sep}{chr(39)}, {i})')}, 0L)").alias(name)
            for name, src, sep, i in parts
        ],
    )
    ok = (
        f"{raw} IS NOT NULL AND {_count_sql('_date', '-')} >= 2 "
        f"AND (_time IS NULL OR {_count_sql('_time', ':')} >= 2) "
        f"AND {_valid_date_sql('_y', '_m', '_d')} AND _hh <= 23 AND _mi <= 59 AND _ss <= 59"
    )
    value = F.expr(f"CASE WHEN {ok} THEN {_epoch_sql('_y', '_m', '_d', '_hh', '_mi', '_ss')} END")
    temps = ["_date", "_time"] + [name for name, _, _, _ in parts]
    return staged.withColumn(out, value).drop(*temps)


# ------------------------------------------------------------------------ prefixes


def _prefix_part_sql(text: str) -> str:
    digits = f"regexp_replace({text}, '^0*', '')"
    return (
        f"CASE WHEN {text} = '' THEN CAST(NULL AS BIGINT) WHEN length({digits}) > 9 THEN -1L "
        f"WHEN {digits} = '' THEN 0L ELSE try_cast({digits} AS BIGINT) END"
    )


def _period_end_sql(lbound: str, grain: str, fixed_year: bool) -> str:
    start_date = f"date_from_unix_date(CAST(floor({lbound} / {SECONDS_PER_DAY}) AS INT))"
    year_end = (
        f"({lbound} + {FIXED_YEAR_SECONDS})"
        if fixed_year
        else f"CAST(unix_date(add_months({start_date}, 12)) AS BIGINT) * {SECONDS_PER_DAY}"
    )
    return (
        f"CASE {grain} WHEN 'year' THEN {year_end} "
        f"WHEN 'month' THEN CAST(unix_date(add_months({start_date}, 1)) AS BIGINT) * {SECONDS_PER_DAY} "
        f"WHEN 'day' THEN {lbound} + {SECONDS_PER_DAY} WHEN 'hour' THEN {lbound} + {SECONDS_PER_HOUR} "
        f"WHEN 'minute' THEN {lbound} + {SECONDS_PER_MINUTE} WHEN 'second' THEN {lbound} + 1 END"
    )


def with_prefix_bounds(
    df: DataFrame, prefix: str = "prefix", fixed_year: bool = False, names: tuple[str, ...] = ("grain", "lbound", "ubound", "error")
) -> DataFrame:
    """Add grain, half-open bounds and error for a prefix column.

    Bad prefixes give null grain and bounds and the error ``bad_prefix``.
    """
    grain_name, lbound_name, ubound_name, error_name = names
    p = _q(prefix)
    staged = df.select(
        "*",
        F.expr(f"coalesce({p} RLIKE {_PREFIX_SQL}, false)").alias("_matched"),
        *[F.expr(f"regexp_extract({p}, {_PREFIX_SQL}, {g})").alias(f"_t{g}") for g in range(1, 7)],
    )
    staged = staged.select("*", *[F.expr(_prefix_part_sql(f"_t{g}")).alias(f"_n{g}") for g in range(1, 7)])
    m, d = "coalesce(_n2, 1L)", "coalesce(_n3, 1L)"
    hh, mi, ss = "coalesce(_n4, 0L)", "coalesce(_n5, 0L)", "coalesce(_n6, 0L)"
    ok = (
        f"coalesce(_matched AND {_valid_date_sql('_n1', m, d)} AND {hh} BETWEEN 0 AND 23 "
        f"AND {mi} BETWEEN 0 AND 59 AND {ss} BETWEEN 0 AND 59, false)"
    )
    n_parts = " + ".join(f"CASE WHEN _n{g} IS NULL THEN 0 ELSE 1 END" for g in range(1, 7))
    grains = ", ".join(f"{n}, '{g}'" for n, g in GRAIN_BY_PARTS.items())
    staged = staged.select(
        "*",
        F.expr(f"CASE WHEN {ok} THEN element_at(map({grains}), {n_parts}) END").alias("_grain"),
        F.expr(f"CASE WHEN {ok} THEN {_epoch_sql('_n1', m, d, hh, mi, ss)} END").alias("_lbound"),
    )
    temps = ["_matched"] + [f"_t{g}" for g in range(1, 7)] + [f"_n{g}" for g in range(1, 7)]
    fenced = with_fenced_columns(
        staged,
        {
            grain_name: F.col("_grain"),
            lbound_name: F.col("_lbound"),
            ubound_name: F.expr(_period_end_sql("_lbound", "_grain", fixed_year)),
            error_name: F.expr("CASE WHEN _grain IS NULL THEN 'bad_prefix' END"),
        },
    )
    return fenced.drop(*temps, "_grain", "_lbound")


@dataclass(frozen=True)
class Period:
    """One calendar period: its grain and the half-open range ``[lbound, ubound)``."""

    grain: str
    lbound: int
    ubound: int


def _days_in_month(y: int, m: int) -> int:
    if m == 2:
        return 29 if (y % 4 == 0 and y % 100 != 0) or y % 400 == 0 else 28
    return 30 if m in (4, 6, 9, 11) else 31


def parse_prefix(prefix: str, fixed_year: bool = False) -> Period:
    """Parse one prefix into a :class:`Period`; raise ``ValueError`` when it is bad.

    This is the single-value twin of :func:`with_prefix_bounds`: a single prefix
    becomes plain literals, so the range filter reaches the scan as constants.
    """
    match = _PREFIX_RE.fullmatch(prefix) if isinstance(prefix, str) else None
    if match is None:
        raise ValueError(f"bad prefix {prefix!r}")
    given = [g for g in match.groups() if g is not None]
    values = [int(g) for g in given]
    y = values[0]
    m, d, hh, mi, ss = (values[1:] + [None] * 5)[:5]
    m = 1 if m is None else m
    d = 1 if d is None else d
    hh, mi, ss = hh or 0, mi or 0, ss or 0
    if not (0 <= y <= MAX_YEAR and 1 <= m <= 12 and 1 <= d <= _days_in_month(y, m)):
        raise ValueError(f"bad prefix {prefix!r}: impossible date")
    if hh > 23 or mi > 59 or ss > 59:
        raise ValueError(f"bad prefix {prefix!r}: impossible time")
    grain = GRAIN_BY_PARTS[len(given)]
    days = days_from_civil_int(y, m, d)
    lbound = days * SECONDS_PER_DAY + hh * SECONDS_PER_HOUR + mi * SECONDS_PER_MINUTE + ss
    if grain == "year":
        width_days = 365 if fixed_year else days_from_civil_int(y + 1, 1, 1) - days
        ubound = lbound + width_days * SECONDS_PER_DAY
    elif grain == "month":
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        ubound = days_from_civil_int(ny, nm, 1) * SECONDS_PER_DAY
    else:
        ubound = lbound + {"day": SECONDS_PER_DAY, "hour": SECONDS_PER_HOUR, "minute": SECONDS_PER_MINUTE}.get(
            grain, 1
        )
    return Period(grain, lbound, ubound)
