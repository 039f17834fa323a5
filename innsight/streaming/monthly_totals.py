"""Website monthly totals kept current while ``visit_revenue`` rows arrive.

New files landing in a folder are read as a stream with the declared schema.
A stateful aggregation keeps the running sums per hotel and month; there is no
watermark, because rows may arrive months late and must still update their own
month (the state is one small row per hotel-month, so it stays bounded by the
registry times the calendar). In ``update`` mode every micro-batch emits the
full new totals of the hotel-months it touched, and ``foreachBatch`` adds them
to the result folder under the batch's id. Readers take the latest totals of each
hotel and month.

Nothing written is ever replaced or deleted, so a stop at any moment loses
nothing: a batch that is replayed adds the same totals under the same id again.
Progress and state live in the query's checkpoint location, which belongs to one
result folder: a new checkpoint starts a new folder.
:func:`compact_monthly_totals` sums up many batches in a new folder.

For large state, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.functions.months import month_of
from innsight.sources.schemas import SCHEMAS

KEYS = ["hotel_id", "month_start"]

RESULT_SCHEMA = T.StructType([
    T.StructField("hotel_id", T.LongType()),
    T.StructField("total_traffic", T.LongType()),
    T.StructField("total_booking", T.LongType()),
    T.StructField("total_room_nights", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(28, 2)),
    T.StructField("month_start", T.DateType()),
])


def running_totals(rows: DataFrame) -> DataFrame:
    """Sums per hotel and month; NULLs skipped, an empty sum is 0. Works on streams."""
    return rows.groupBy("hotel_id", month_of("date").alias("month_start")).agg(
        F.coalesce(F.sum("traffic"), F.lit(0).cast("bigint")).alias("total_traffic"),
        F.coalesce(F.sum("booking"), F.lit(0).cast("bigint")).alias("total_booking"),
        F.coalesce(F.sum("room_nights"), F.lit(0).cast("bigint")).alias("total_room_nights"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("total_revenue"))


def append_totals(totals: DataFrame, result_dir: str, batch_id: int) -> None:
    """Add a batch's totals to the table at ``result_dir``, in files of even size."""
    (totals.select(*[f.name for f in RESULT_SCHEMA.fields]).hint("rebalance")
     .write.mode("append").parquet(f"{result_dir}/batch_id={batch_id}"))


def start_monthly_totals_stream(spark: SparkSession, source_dir: str, result_dir: str,
                                checkpoint_location: str, *,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental job; returns the running query.

    ``available_now`` processes everything that has landed and stops;
    otherwise the query keeps running, triggered every ``processing_time``.
    """
    reader = spark.readStream.schema(SCHEMAS["visit_revenue"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = running_totals(reader.parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_totals(batch, result_dir, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_monthly_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest totals of every hotel and month, in the column order of the batch totals."""
    totals = ["total_traffic", "total_booking", "total_room_nights", "total_revenue"]
    written = spark.read.schema(T.StructType([*RESULT_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))
    return (written.parquet(result_dir).groupBy(*KEYS)
            .agg(F.max_by(F.struct(*totals), "batch_id").alias("latest")).select(*KEYS, "latest.*"))


def compact_monthly_totals(spark: SparkSession, result_dir: str, new_dir: str) -> None:
    """Write the current totals to ``new_dir``, which must not exist, as the oldest batch there.

    Run it while the stream is stopped, then start the stream with ``new_dir`` and
    its usual checkpoint. The old folder is left for its owner to remove.
    """
    totals = read_monthly_totals(spark, result_dir).select(*[f.name for f in RESULT_SCHEMA.fields])
    totals.hint("rebalance").write.mode("errorifexists").parquet(f"{new_dir}/batch_id=-1")
