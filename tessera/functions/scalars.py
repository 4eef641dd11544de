"""Scalar column functions: parsing mixed text, labelled bins, case-blind matching, rounding.

All are built from Spark's JVM functions (no Python UDFs) and are safe under ANSI mode:
invalid input becomes null (or 0 where stated) instead of raising.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed text that is an optional sign and ASCII digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# Trimmed text that reads as a plain decimal number (optional sign, optional fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day-month-year with one- or two-digit day and month, around a separator.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_or_zero(c) -> Column:
    """Integer value of text that is a whole number after trimming, else 0 (null gives 0)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.coalesce(t.try_cast("bigint"), F.lit(0))).otherwise(
        F.lit(0)
    ).cast("bigint")


def to_decimal_or_zero(c) -> Column:
    """Trimmed text read as a decimal number, else 0.0 (words and null give 0.0)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(0.0)).cast("double")


def first_digits(c) -> Column:
    """The first run of ASCII digits in a text as a double, null if there is none."""
    s = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(s != "", s.try_cast("double"))


def parse_day_month_year(c, sep: str = "-") -> Column:
    """Parse ``d-m-yyyy`` text (one- or two-digit day and month) into a date.

    Any other form (ISO dates, impossible dates such as 31-02-2024, null) becomes null.
    """
    pattern = DAY_MONTH_YEAR_PATTERN.format(sep=re.escape(sep))
    fmt = f"d{sep}M{sep}yyyy"
    col = _col(c)
    parsed = F.to_date(F.try_to_timestamp(col, F.lit(fmt)))
    return F.when(col.rlike(pattern), parsed)


def bin_labeled(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding the value.

    Values outside ``(edges[0], edges[-1]]`` and nulls have no label (null).
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    col = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(float(lo))) & (col <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def contains_ignore_case(c, text: str) -> Column:
    """Whether a string contains ``text``, ignoring case; null is false."""
    return F.coalesce(F.lower(_col(c)).contains(text.lower()), F.lit(False))


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), for display values."""
    return F.round(_col(c), digits)
