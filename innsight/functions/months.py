"""Month arithmetic for audits and series.

Month lists are job parameters, so they are computed once on the driver and
enter plans as literals; Catalyst folds them into the Parquet date filters.
Column helpers stay in native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def add_months(d: date, n: int) -> date:
    """First day of the month ``n`` months after ``d``'s month (``n`` may be negative)."""
    index = d.year * 12 + (d.month - 1) + n
    return date(index // 12, index % 12 + 1, 1)


def parse_months(months: Sequence[str]) -> list[date]:
    """Turn ``'YYYY-MM'`` strings into month starts, keeping order and repeats.

    Raises ``ValueError`` on the first malformed string, before any table is read.
    """
    if isinstance(months, str):
        raise ValueError("months must be a list of 'YYYY-MM' strings, not one string")
    out = []
    for m in months:
        match = _MONTH.match(m) if isinstance(m, str) else None
        if match is None:
            raise ValueError(f"malformed month {m!r}; expected 'YYYY-MM'")
        out.append(date(int(match.group(1)), int(match.group(2)), 1))
    return out


def trailing_months(as_of: date, n: int) -> list[date]:
    """The ``n`` month starts before ``as_of``'s month, newest first; the current month is excluded."""
    if n < 0:
        raise ValueError("n must be non-negative")
    m0 = month_start(as_of)
    return [add_months(m0, -i) for i in range(1, n + 1)]


def span(months: Sequence[date]) -> tuple[date, date]:
    """Half-open date range ``[first month, month after the last)`` covering ``months``."""
    if not months:
        raise ValueError("empty month list")
    return min(months), add_months(max(months), 1)


def month_of(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_label(c: Column | str) -> Column:
    """``2024-03`` style label."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_title(c: Column | str) -> Column:
    """``Mar 2024`` style label, as shown on charts."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "MMM yyyy")


def in_range(c: Column | str, start: date, end: date) -> Column:
    """``start <= c < end`` on the raw date column, so it reaches the scan."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(start)) & (col < F.lit(end))
