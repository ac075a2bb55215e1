"""Physical-plan properties: no Python evaluation or cross joins on the hot paths, filters reach the scans."""

import tempfile

import pytest

from tests.conftest import data_dir
from voltfleet.plans import jobs

WRITERS = {"ingest_telemetry_job", "refresh_market_analytics_job", "refresh_weather_analytics_job",
           "validate_forecast_job"}
BATCH_JOBS = sorted(n for n in dir(jobs) if n.endswith("_job") and not n.startswith("stream_") and n not in WRITERS)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cross_join(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if "SinglePartition" in plan and name != "sensor_label_job":  # which gathers one empty row from each task
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_current_filter_is_pushed_to_parquet(spark):
    plan = physical(jobs.high_current_samples_job(spark, data_dir("sf0.01")))
    assert "GreaterThan(rack_total_current_A,5.0)" in plan and "LessThan(rack_total_current_A,-5.0)" in plan


def test_unused_columns_are_not_read(spark):
    plan = physical(jobs.kpi_summary_job(spark, data_dir("sf0.01")))
    env_scan = [line for line in plan.splitlines() if "environment_telemetry" in line and "ReadSchema" in line]
    assert env_scan and all("ambient_temp_sensor_02_C" not in line for line in env_scan)
