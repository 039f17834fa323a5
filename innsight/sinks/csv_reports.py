"""CSV reports.

``write_single_csv`` writes one named CSV file: Spark writes the rows as one
part file into a staging folder beside the target, then the part file is renamed
onto the target path, replacing an earlier report in one step. It is meant for
reports bounded by the hotel registry (one line per hotel code), never for
fact-sized data; those go through :func:`write_csv_folder`, a plain parallel
Spark write.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

#: Files that are renamed at the same time.
RENAMES = 16

_CSV_OPTIONS = {"header": "true", "lineSep": "\r\n", "quote": '"', "escape": '"',
                "nullValue": "", "emptyValue": ""}


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf), conf


def write_csv_folder(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     dynamic: bool = False) -> None:
    """Parallel CSV write of ``df`` into the folder ``path``, overwriting.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as exactly one CSV file at ``path``; header only when empty."""
    spark = df.sparkSession
    jvm, target, fs, conf = _fs(spark, path)
    parent = target.getParent()
    fs.mkdirs(parent)
    staging = jvm.org.apache.hadoop.fs.Path(parent, f"._staging-{uuid.uuid4().hex}")
    df.coalesce(1).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(staging.toString())
    parts = [s.getPath() for s in fs.listStatus(staging)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(parts[0], target, options)
    fs.delete(staging, True)  # the staging folder was made above, in this call
    return path


def write_missing_months_csv(lines: DataFrame, path: str) -> str:
    """The audit summary file, headed ``Hotel Code,Missing Months``."""
    out = lines.select(lines["hotel_code"].alias("Hotel Code"),
                       lines["missing_months"].alias("Missing Months"))
    return write_single_csv(out.orderBy(out["Hotel Code"].asc_nulls_last()), path)


def write_metrics_csv(metrics: DataFrame, folder: str) -> str | None:
    """One file ``<hotel code>/evaluation_metrics.csv`` per hotel code in a new folder ``run=<id>`` of ``folder``.

    Headed ``Hotel Code,Channel Type,MAE,RMSE,MAPE (%)``. Ids sort by time, so the
    last folder holds the latest reports, and no hotel that is no longer scored.
    Returns the new folder; without metrics, writes nothing and logs a warning.
    """
    out = metrics.select(
        metrics["hotel_code"], metrics["hotel_code"].alias("Hotel Code"), metrics["channel_type"].alias("Channel Type"),
        metrics["mae"].alias("MAE"), metrics["rmse"].alias("RMSE"), metrics["mape"].alias("MAPE (%)"))
    spark = metrics.sparkSession
    jvm, top, fs, _ = _fs(spark, f"{folder.rstrip('/')}/run={time.time_ns()}-{uuid.uuid4().hex[:8]}")
    staging = jvm.org.apache.hadoop.fs.Path(top, "._staging")
    write_csv_folder(out.repartition("hotel_code"), staging.toString(), ["hotel_code"])
    hotels = [s.getPath() for s in fs.listStatus(staging) if s.isDirectory()]

    def publish(hotel) -> None:
        part = next(s.getPath() for s in fs.listStatus(hotel) if s.getPath().getName().startswith("part-"))
        target = jvm.org.apache.hadoop.fs.Path(top, hotel.getName().removeprefix("hotel_code="))
        fs.mkdirs(target)
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(target, "evaluation_metrics.csv"))

    # One small file per hotel of the registry; the rows were written by the tasks. Renames mostly wait for the store.
    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(publish, hotels))
    if hotels:
        fs.delete(staging, True)  # made above, in this call
        return top.toString()
    fs.delete(top, True)  # made above, in this call, and empty
    log.warning("no evaluation metrics to export to %s", folder)
    return None
