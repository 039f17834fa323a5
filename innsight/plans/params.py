"""Default parameters of the packaged jobs; every job also takes them as keyword arguments."""

from __future__ import annotations

from datetime import date

# Month list of the custom audits, unless another is given.
CUSTOM_MONTHS = ("2023-12", "2024-01", "2024-03")

# Months in a recent audit and in a forecast history.
RECENT_MONTHS = 6
HISTORY_MONTHS = 36

_fixed: date | None = None


def report_date(as_of: date | None = None) -> date:
    """The date reports count back from: ``as_of``, else the one fixed for this process, else today."""
    return as_of or _fixed or date.today()


def fix_report_date(day: date | None) -> None:
    """Let all jobs of this process count back from ``day``, as for a rerun of old reports; None ends that."""
    global _fixed
    _fixed = day
