"""Plan shape: filters reach the scan, audits stay in the JVM, one fit per run and no
shuffle after it."""

from innsight.plans import forecasts, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.missing_visit_revenue_recent(spark, sf001))
    scan = [line for line in plan.splitlines() if "visit_revenue" in line and "Scan" in line]
    assert scan and "PushedFilters" in scan[0] and "date" in scan[0]
    assert "ReadSchema: struct<hotel_id:bigint,date:date,traffic:bigint,revenue" in scan[0]


def test_audits_have_no_python(spark, sf001):
    for name in ("missing_months_all_feeds", "feed_coverage_matrix", "missing_ota_custom"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_paid_channels_share_one_scan(spark, sf001):
    plan = _plan(jobs.missing_months_all_feeds(spark, sf001))
    assert sum("paid_media.parquet" in line and "Scan" in line
               for line in plan.splitlines()) == 1


def test_all_presets_fit_in_one_pass(spark, sf001):
    rows, _ = forecasts.forecasts(spark, sf001)
    rows.write.format("noop").mode("overwrite").save()
    plan = _plan(rows)
    assert plan.count("MapInPandas") == 1
    for table in ("visit_revenue", "source_traffic", "top_ref_domain", "channel_mix"):
        scans = [line for line in plan.splitlines()
                 if f"{table}.parquet" in line and "Scan" in line]
        assert len(scans) == 1, table


def _above_fit(plan: str) -> str:
    """The part of a plan tree printed above (downstream of) the model fit."""
    return plan[:plan.index("MapInPandas")]


def test_nothing_shuffles_after_the_fit(spark, sf001):
    names = ["forecast_visit_revenue_revenue", "forecast_channel_mix_revenue"]
    for df in (forecasts.forecast_accuracy(spark, sf001, names),
               forecasts.forecast_holdout_accuracy(spark, sf001, names),
               forecasts.forecast_chart_data(spark, sf001, names)):
        plan = _plan(df)
        assert plan.count("MapInPandas") == 1
        assert "Exchange" not in _above_fit(plan) and "Window" not in _above_fit(plan)


def test_model_and_baseline_share_one_fit(spark, sf001):
    plan = _plan(forecasts.forecast_vs_baseline(spark, sf001))
    assert plan.count("MapInPandas") == 1
    assert _above_fit(plan).count("Exchange") == 1


def test_series_status_brings_no_hotel_together(spark, sf001):
    assert "Window" not in _plan(forecasts.series_status(spark, sf001))


def test_series_status_packs_series_once(spark, sf001):
    assert _plan(forecasts.series_status(spark, sf001)).count("REPARTITION_BY_NUM") == 1
