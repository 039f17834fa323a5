"""Table access: Parquet folders or a JDBC database behind one loader.

``Tables`` hands out conformed DataFrames by table name. Conforming checks the
required columns, casts declared columns to their declared type and keeps any
other column as it is, so registry listings can return every column a site
stores. Reads are lazy; Catalyst prunes the columns a job does not use and
pushes date filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.schemas import REQUIRED, SCHEMAS


class SchemaError(ValueError):
    """A table lacks a column a job needs."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check required columns of ``table`` and cast declared columns to their types."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [c for c in REQUIRED[table] if c not in present]
    if missing:
        raise SchemaError(f"table {table!r} lacks required column(s) {missing}; "
                          f"it has {sorted(present)}")
    declared = {f.name: f.dataType for f in schema.fields}
    current = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        want = declared.get(name)
        if want is not None and current[name] != want:
            exprs.append(F.col(name).cast(want).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


class Tables:
    """Named, conformed tables read through one reader function."""

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]):
        self.spark = spark
        self._reader = reader
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            if table not in SCHEMAS:
                raise KeyError(f"unknown table {table!r}")
            self._cache[table] = conform(self._reader(table), table)
        return self._cache[table]

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> Tables:
        """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
        root = root.rstrip("/")
        return cls(spark, lambda name: spark.read.parquet(f"{root}/{name}.parquet"))

    @classmethod
    def frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Tables given as DataFrames, e.g. built in memory or read elsewhere."""
        return cls(spark, lambda name: frames[name])

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str],
             partitioning: Mapping[str, tuple[str, int, int, int] | Sequence[str]] | None = None,
             schema: str | None = None, names: Mapping[str, str] | None = None) -> Tables:
        """Tables read over JDBC.

        ``properties`` carries the driver class, user and password; nothing is
        hard-coded. ``partitioning`` maps a table name either to
        ``(column, lower_bound, upper_bound, num_partitions)``, for even ranges of
        a numeric column, or to a list of SQL predicates, one task each. Fact
        tables are best split by date (:func:`month_predicates`): a hotel that
        holds a large share of the rows is then spread over many tasks, where a
        ``hotel_id`` range would put it in one. ``names`` maps tables to the
        names they have in the database, e.g. ``{"traffic_source": "source"}``.
        """
        parts = dict(partitioning or {})
        props = dict(properties)

        def read(name: str) -> DataFrame:
            stored_as = (names or {}).get(name, name)
            qualified = f"{schema}.{stored_as}" if schema else stored_as
            how = parts.get(name)
            if how is None:
                return spark.read.jdbc(url, qualified, properties=props)
            if isinstance(how, tuple) and len(how) == 4 and isinstance(how[1], int):
                column, lower, upper, num = how
                return spark.read.jdbc(url, qualified, column=column, lowerBound=lower,
                                       upperBound=upper, numPartitions=num, properties=props)
            return spark.read.jdbc(url, qualified, predicates=list(how), properties=props)

        return cls(spark, read)


def month_predicates(start: date, end: date, column: str = "date") -> list[str]:
    """One ``column >= 'm' AND column < 'next m'`` predicate per month in ``[start, end)``,
    plus one for NULL dates, so a predicate-partitioned read covers every row once."""
    out = []
    month = date(start.year, start.month, 1)
    while month < end:
        nxt = date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        out.append(f"{column} >= '{month.isoformat()}' AND {column} < '{nxt.isoformat()}'")
        month = nxt
    out.append(f"{column} < '{date(start.year, start.month, 1).isoformat()}' "
               f"OR {column} >= '{month.isoformat()}' OR {column} IS NULL")
    return out
