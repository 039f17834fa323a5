"""Small helpers the text operators share: checkpoints, size-checked broadcasts, components."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.session import checkpoint_dir

#: ASCII whitespace, the only characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows of a few numbers each that may be broadcast (about 20 MB).
BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    A temporary folder is made only for a local master with no such setting;
    on a cluster the setting is required.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="innsight-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast when it has at most ``rows`` rows.

    A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def columns_apart(df: DataFrame, used: list[str]) -> DataFrame:
    """Only the columns an operator uses, so that others cannot clash with its own."""
    return df.select(*[F.col(f"`{c}`") for c in used])


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: rows ``(node, component)``.

    The component is the smallest node reachable. Alternates two steps until
    nothing changes: every node hands its larger neighbours to the smallest
    one it knows (large star), then its smaller ones (small star). Each round
    is a grouped minimum with partial aggregation and a join, so a node with
    many links is never collected. Links with a null end are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed(
                "a", "node").union(edges.select("b", "b").distinct())
        before = state


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` but for the rows whose id is in the first column of ``ids``."""
    gone = broadcast_if_small(stored(ids.select(F.col(ids.columns[0]).alias("_gone")).distinct()))
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")
