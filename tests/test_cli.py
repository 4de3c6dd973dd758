"""Tests that the CLI passes paths and settings to the jobs."""

import json

import pytest

from shelfcast.cli import main
from shelfcast.jobs import discover_jobs
from tests.support import collect_sorted


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_paths_threshold_and_target_month_to_job(spark, odd, tmp_path):
    (tmp_path / "wanted.csv").write_text("ID,shop_id,item_id\n8,2,10\n")
    inputs = ["--data", odd, "--table", "forecast_requests", f"{tmp_path}/wanted.csv"]
    settings = ["--threshold", "3", "--target-month", "2013-02"]
    main(["trend_forecast", *inputs, "--output", str(tmp_path), *settings])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/trend_forecast/forecast")
    ) == [(8, 2, 10, 0)]
    main(["trend_forecast", *inputs, "--output", f"{tmp_path}/all", *settings[2:]])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/all/trend_forecast/forecast")
    ) == [(8, 2, 10, 3)]


def test_report_is_printed_or_written_to_output(spark, odd, tmp_path, capsys):
    main(
        [
            "polynomial_trend",
            "--data",
            odd,
            "--degrees",
            "5",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/polynomial_trend/result")
    assert set(collect_sorted(result_df, "degree")) == {(1,), (5,)}
    main(["table_profile", "--data", odd])
    assert "daily_sales" in capsys.readouterr().out
