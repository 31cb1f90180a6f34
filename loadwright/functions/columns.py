"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar helpers work on the epoch value of an instant, so
the UTC day, month and hour do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Text inside (), [] or {} together with the brackets, matched shortest first.
BRACKETED_TEXT = r"\(.*?\)|\[.*?\]|\{.*?\}"
# Everything except ASCII letters, digits, space, hyphen and underscore.
NOT_NAME_CHARACTER = r"[^ \-_A-Za-z0-9]+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def vendor_of(source="source") -> Column:
    """Vendor key of a feed row: its source trimmed and lower-cased."""
    return normalized(source)


def clean_name(c) -> Column:
    """Normalise a name for comparison.

    In order: lower-case; drop bracketed text with its brackets; delete every
    character other than ASCII letters, digits, space, '-' and '_'; turn '-'
    and '_' into spaces; collapse runs of spaces; trim.
    """
    s = F.lower(col_(c))
    s = F.regexp_replace(s, BRACKETED_TEXT, "")
    s = F.regexp_replace(s, NOT_NAME_CHARACTER, "")
    s = F.regexp_replace(s, r"[-_]", " ")
    s = F.regexp_replace(s, r" +", " ")
    return F.trim(s)


def utc_day(ts) -> Column:
    """Calendar day (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hours_between(start, end) -> Column:
    """(end - start) in hours as a double; negative when end precedes start."""
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))) / F.lit(float(MICROS_PER_HOUR))


def parsed_date(c) -> Column:
    """The calendar day a text names, or NULL.

    After trimming, the text must be ``YYYY-MM-DD`` or ``DD/MM/YYYY`` in digits
    and name a real day; anything else (empty, ``n/a``, ``2025-13-40``,
    ``31/02/2025``) gives NULL.
    """
    s = F.trim(col_(c))
    # year 0000 is not a calendar year
    iso = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~s.startswith("0000")
    dmy = s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & ~s.endswith("0000")
    return (
        F.when(iso, F.try_to_date(s, "yyyy-MM-dd"))
        .when(dmy, F.try_to_date(s, "dd/MM/yyyy"))
    )


def percent_change(latest, previous) -> Column:
    """100 * (latest - previous) / previous, rounded half away from zero to 2 places.

    Computed with integer arithmetic, so there is no intermediate rounding.
    Both zero gives 0.00; a zero previous with a non-zero latest gives NULL.
    Returns ``decimal(20,2)``.
    """
    latest, previous = col_(latest).cast("decimal(38,0)"), col_(previous).cast("decimal(38,0)")
    diff = latest - previous
    # round(|x| / y, 2) half up == floor((2 * 10^4 * |x| + |y|) / (2 * |y|)) / 100
    numerator = F.abs(diff) * F.lit(20000) + F.abs(previous)
    denominator = F.abs(previous) * F.lit(2)
    # exact integer division: the remainder is taken off before dividing
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    sign = F.signum(diff) * F.signum(previous)
    value = (hundredths * sign).cast("decimal(38,0)") * F.lit(0.01).cast("decimal(2,2)")
    return (
        F.when(previous == 0, F.when(latest == 0, F.lit(0).cast("decimal(20,2)")))
        .otherwise(value.cast("decimal(20,2)"))
    )


def round_to_integer(c) -> Column:
    """Round a decimal half away from zero to a whole number (bigint)."""
    return F.round(col_(c), 0).cast("bigint")


def variance_failures(change_pct) -> Column:
    """Failure count of an append-variance check.

    n is the percentage rounded to an integer; the check yields n failures
    when n >= 1 and 2 - n otherwise (one row per element of sequence(1, n)).
    NULL stays NULL.
    """
    n = round_to_integer(change_pct)
    return F.when(n >= 1, n).otherwise(F.lit(2) - n)
