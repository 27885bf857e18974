"""Date parsing and the inspection-rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_date(text: Column | str) -> Column:
    """The first ten characters of ``text`` read as a yyyy-MM-dd date; null when unusable."""
    return F.try_to_date(F.substring(F.col(text) if isinstance(text, str) else text, 1, 10), "yyyy-MM-dd")


def year_span(first: Column | str, last: Column | str) -> Column:
    """Years between two dates counted in whole months: ((y2 - y1) * 12 + m2 - m1) / 12.

    Days are ignored on purpose, so two dates a day apart across a month end
    span one twelfth of a year.  ``months_between`` would count days.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    months = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    return months.cast("double") / F.lit(12.0)


def per_year(n: Column | str, span: Column | str) -> Column:
    """``n / span``, where a span of zero counts as one year; null span gives null."""
    n = F.col(n) if isinstance(n, str) else n
    span = F.col(span) if isinstance(span, str) else span
    return n.cast("double") / F.when(span == 0, F.lit(1.0)).otherwise(span)
