"""Scalar Column helpers shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, as written in the birth-date text.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

BIRTH_DATE_PATTERN = (
    "^(" + "|".join(MONTH_ABBREVIATIONS) + ") [0-9]{1,2}, [0-9]{4}$"
)

# Keys, group columns and text comparisons that ignore case and accents use
# this ICU collation (MySQL's default collation behaves the same way).
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not just spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def tidy_country(c: Column | str) -> Column:
    """Trim, give each space-separated word a capital first letter, empty to NULL."""
    tidy = F.initcap(strip_whitespace(c))
    return F.when(tidy != "", tidy)


def same_text_ci_ai(c: Column | str, text: str) -> Column:
    """``c = text`` ignoring letter case and accents (NULL when ``c`` is NULL)."""
    return F.collate(col_of(c), CASE_ACCENT_INSENSITIVE) == F.lit(text)


def python_round1(c: Column | str) -> Column:
    """Round a double to one decimal the way Python's ``round(x, 1)`` does.

    Python rounds the exact binary value (273.15 is stored just below, so it
    gives 273.1), while Spark's ``round``/``bround`` round the decimal
    representation.  ``format_number`` with a pattern rounds the exact binary
    value half-even, matching Python.  Infinite values and NaN stay as they are.
    """
    c = col_of(c)
    finite = F.abs(c) < float("inf")
    rounded = F.call_function("format_number", F.when(finite, c), F.lit("0.0")).cast("double")
    return F.when(finite, rounded).otherwise(c)


def birth_date_of(text: Column | str) -> Column:
    """Parse text such as ``Nov 7, 1985``; anything else, or no real date, is NULL."""
    t = col_of(text)
    parsed = F.call_function("try_to_date", t, F.lit("MMM d, yyyy"))
    return F.when(t.rlike(BIRTH_DATE_PATTERN), parsed)


def completed_years(birth: Column, as_of: _dt.date | str) -> Column:
    """Whole years from ``birth`` to ``as_of``; a 29 February birthday counts on 1 March."""
    ref = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return (F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from text: a Python datetime literal would pass through a zoned
    timestamp and shift when the session and machine time zones differ.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_dt.datetime(1970, 1, 1)), col_of(ts))


def round_mean_2(mean: Column) -> Column:
    """A decimal mean (already half-up at 6 places by ``avg``) rounded half up to 2."""
    return F.round(mean, 2).cast("decimal(11,2)")
