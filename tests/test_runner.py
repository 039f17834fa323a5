"""The command-line runner."""

from innsight.__main__ import available_jobs, main

from .conftest import data_dir


def test_runner_lists_the_jobs_that_return_tables():
    found = available_jobs()
    for name in ("hotels_all", "missing_ota_custom", "forecast_vs_baseline", "series_status"):
        assert name in found
    assert "prepared_series" not in found and "forecasts" not in found


def test_runner_runs_a_job(spark, capsys):
    root = data_dir() / "sf0.001"
    main(["missing_ota_custom", str(root), "--months", "2024-01,2024-03", "--show", "3"])
    out = capsys.readouterr().out
    assert out.startswith("missing_ota_custom: ") and "hotel_code" in out
