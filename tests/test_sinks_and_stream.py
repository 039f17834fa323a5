"""Report files and the incremental monthly totals."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from innsight.operators import audit
from innsight.plans import forecasts, jobs
from innsight.sinks.csv_reports import write_metrics_csv, write_missing_months_csv
from innsight.streaming import monthly_totals
from innsight.streaming.monthly_totals import (RESULT_SCHEMA, compact_monthly_totals,
                                               read_monthly_totals, start_monthly_totals_stream)

from .builders import LOADED, SCHEMAS, hotel, tables


@pytest.fixture(scope="module")
def checkpoint(spark, tmp_path_factory):
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark.sparkContext.getCheckpointDir()


def _summary(spark, rows):
    df = spark.createDataFrame(rows, "hotel_code string, month string")
    return audit.summary_lines(audit.missing_months_summary(df))


def test_missing_months_file(spark, tmp_path):
    path = tmp_path / "reports" / "missing_vnr_summary.csv"
    lines = _summary(spark, [("B", "2024-01"), ("A", "2024-02"), ("A", "2024-01"),
                             (None, "2024-03")])
    write_missing_months_csv(lines, str(path))
    text = path.read_bytes().decode()
    assert text.split("\r\n")[:4] == ["Hotel Code,Missing Months",
                                      "A,\"['2024-01', '2024-02']\"",
                                      "B,['2024-01']", "None,['2024-03']"]
    write_missing_months_csv(_summary(spark, []), str(path))
    assert path.read_bytes().decode().strip() == "Hotel Code,Missing Months"
    assert sorted(p.name for p in path.parent.iterdir()
                  if not p.name.startswith(".")) == ["missing_vnr_summary.csv"]


def test_audit_writes_its_report_folder(spark, sf001, tmp_path):
    jobs.missing_visit_revenue_recent(spark, sf001, report_root=str(tmp_path))
    written = tmp_path / "brandDotCom/missingData/VNR/lastXmonths/missing_vnr_summary.csv"
    assert written.read_text().startswith("Hotel Code,Missing Months")


def test_metrics_files_per_hotel(spark, sf001, tmp_path):
    metrics = forecasts.channel_mix_room_nights_metrics_csv(spark, sf001)
    write_metrics_csv(metrics, str(tmp_path / "m"))
    (run,) = (tmp_path / "m").iterdir()
    files = {p.parent.name: p.read_text().splitlines() for p in run.glob("*/evaluation_metrics.csv")}
    assert {c: len(lines) - 1 for c, lines in files.items()} == {
        r.hotel_code: r["count"] for r in metrics.groupBy("hotel_code").count().collect()}
    assert {lines[0] for lines in files.values()} == {"Hotel Code,Channel Type,MAE,RMSE,MAPE (%)"}
    one = metrics.where(F.col("hotel_code") == min(files))
    latest = write_metrics_csv(one, str(tmp_path / "m"))
    assert latest.endswith(max(p.name for p in (tmp_path / "m").iterdir()))
    assert [p.name for p in Path(latest.removeprefix("file:")).iterdir() if not p.name.startswith(".")] == [min(files)]
    empty = metrics.where(F.lit(False))
    assert not write_metrics_csv(empty, str(tmp_path / "none"))
    assert not any((tmp_path / "none").iterdir())


def _vr(hotel_id, day, traffic, revenue):
    return (hotel_id, date.fromisoformat(day), traffic, 1, 1, Decimal(revenue), LOADED)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["visit_revenue"]).coalesce(1).write.mode(
        "append").parquet(str(folder))


def test_stream_resumes_and_takes_late_rows(spark, tmp_path, checkpoint):
    landing, result, state = tmp_path / "landing", tmp_path / "result", tmp_path / "state"
    batches = [
        [_vr(1, "2024-05-03", 10, "1.50"), _vr(2, "2024-05-04", 5, "2.00")],
        [_vr(1, "2024-06-01", 7, "3.00"), _vr(1, "2024-05-20", -10, "-1.50")],
    ]
    for rows in batches:
        _land(spark, landing, rows)
    q = start_monthly_totals_stream(spark, str(landing), str(result), str(state),
                                    max_files_per_trigger=1)
    q.awaitTermination()
    # A late row for May and a repeat arrive after a stop; the restart continues.
    late = [_vr(1, "2024-05-28", 4, "0.25"), _vr(2, "2024-05-04", 5, "2.00")]
    _land(spark, landing, late)
    q = start_monthly_totals_stream(spark, str(landing), str(result), str(state),
                                    max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.hotel_id, r.month_start.month): (r.total_traffic, r.total_revenue)
           for r in read_monthly_totals(spark, str(result)).collect()}
    assert got == {(1, 5): (4, Decimal("0.25")), (1, 6): (7, Decimal("3.00")),
                   (2, 5): (10, Decimal("4.00"))}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_batch_totals(spark, folder, request, tmp_path, checkpoint):
    root = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{root}/visit_revenue.parquet")
    landing = tmp_path / "landing"
    for half in (0, 1):
        rows.where(F.year("loaded_at") % 2 == half).coalesce(1).write.mode("append").parquet(
            str(landing))
    q = start_monthly_totals_stream(spark, str(landing), str(tmp_path / "r"),
                                    str(tmp_path / "s"), max_files_per_trigger=1)
    q.awaitTermination()
    streamed = read_monthly_totals(spark, str(tmp_path / "r"))
    batch = jobs.monthly_totals(spark, root)
    assert streamed.schema.simpleString() == batch.schema.simpleString()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert [f.name for f in RESULT_SCHEMA.fields][-1] == "month_start"


def test_stream_survives_a_stop_within_a_batch(spark, tmp_path, monkeypatch):
    landing, result, state = (str(tmp_path / d) for d in ("landing", "result", "state"))

    def land(*rows):
        tables(spark, visit_revenue=list(rows))["visit_revenue"].coalesce(1).write.mode("append").parquet(landing)

    def run(folder=result):
        start_monthly_totals_stream(spark, landing, folder, state).awaitTermination()

    def totals(folder=result):
        return {r.hotel_id: r.total_traffic for r in read_monthly_totals(spark, folder).collect()}

    land(_vr(1, "2024-01-03", 10, "1.00"), _vr(2, "2024-01-03", 20, "1.00"), _vr(3, "2024-01-03", 30, "1.00"))
    run()
    land(_vr(1, "2024-01-09", 1, "1.00"), _vr(2, "2024-01-09", 2, "1.00"))
    whole = monthly_totals.append_totals

    def stopped(batch, folder, batch_id):
        whole(batch.where("hotel_id = 1"), folder, batch_id)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(monthly_totals, "append_totals", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    assert totals() == {1: 11, 2: 20, 3: 30}
    monkeypatch.setattr(monthly_totals, "append_totals", whole)
    run()
    assert totals() == {1: 11, 2: 22, 3: 30}

    compacted = str(tmp_path / "compacted")
    compact_monthly_totals(spark, result, compacted)
    land(_vr(3, "2024-01-10", 3, "1.00"))
    run(compacted)
    assert totals(compacted) == {1: 11, 2: 22, 3: 33}


def test_tables_pass_extra_columns_and_check_required(spark):
    t = tables(spark, hotel=[hotel(1, "AAAAAAA")])
    extra = t["hotel"].withColumn("region", F.lit("north"))
    from innsight.sources.tables import SchemaError, Tables, conform
    assert "region" in conform(extra, "hotel").columns
    with pytest.raises(SchemaError):
        conform(extra.drop("is_active"), "hotel")
    listed = jobs.hotels_all(spark, Tables.frames(spark, {"hotel": extra}))
    assert listed.columns == ["id", "code", "name", "is_active", "updated_at", "region"]


def test_chart_data_folders(spark, sf001, tmp_path):
    chart = forecasts.forecast_chart_data(spark, sf001, ["forecast_source_traffic_visits"],
                                          out_dir=str(tmp_path / "charts"))
    folder = tmp_path / "charts" / "sourceTraffic" / "Visits"
    stems = {p.name for code in folder.iterdir() if code.is_dir() for p in code.iterdir()}
    assert stems == {f"file_stem={r.file_stem}" for r in
                     chart.select("file_stem").distinct().collect()}
    assert chart.where(F.col("is_split_start")).count() == \
        chart.select("preset", "hotel_code", "dimension").distinct().count()


def test_metrics_report_job(spark, sf001, tmp_path):
    forecasts.channel_mix_revenue_metrics_csv(spark, sf001, report_root=str(tmp_path))
    folder = tmp_path / "brandDotCom/prophet/channelMix/revenue"
    assert any(folder.glob("run=*/*/evaluation_metrics.csv"))


def test_all_feeds_write_each_report(spark, sf001, tmp_path):
    from innsight.plans.feeds import FEEDS
    gaps = jobs.missing_months_all_feeds(spark, sf001, report_root=str(tmp_path))
    for feed in FEEDS.values():
        path = Path(feed.report_path(str(tmp_path), custom=False))
        lines = path.read_text().splitlines()
        assert lines[0] == "Hotel Code,Missing Months"
        codes = {r.hotel_code for r in gaps.where(F.col("feed") == feed.name).collect()}
        assert len(lines) - 1 == len(codes)
