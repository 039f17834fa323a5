import math
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from innsight.plans.params import fix_report_date
from innsight.sources.schemas import SCHEMAS


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session", autouse=True)
def report_day():
    """The tables end in the month of this day."""
    fix_report_date(date(2025, 1, 15))
    yield
    fix_report_date(None)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)


def duck(root: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.3g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort(rows):
    return sorted(rows, key=lambda r: repr(tuple(_coarse(x) for x in r)))


def rows_of_spark(df):
    return _sort([tuple(_norm(x) for x in r) for r in df.collect()])


def rows_of_duck(con, sql):
    return _sort([tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()])


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
