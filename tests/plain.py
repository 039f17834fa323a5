"""Tables as plain Python rows, for tests that work results out again without Spark."""

from datetime import date
from types import SimpleNamespace

import pyarrow.dataset as ds

from innsight.functions.months import add_months


def read(root: str, table: str) -> list[SimpleNamespace]:
    return read_folder(f"{root}/{table}.parquet")


def read_folder(path) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in ds.dataset(str(path), format="parquet").to_table().to_pylist()]


def month(day) -> date:
    return date(day.year, day.month, 1)


def months_from(start: date, n: int) -> list[date]:
    return [add_months(start, i) for i in range(n)]


def total(values):
    """Sum of what is not None; None if nothing is."""
    known = [v for v in values if v is not None]
    return sum(known[1:], known[0]) if known else None
