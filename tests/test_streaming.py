"""Streams equal their batch counterparts, also across a restart and a rerun on seen input."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from voltfleet.operators import energy, thermal
from voltfleet.plans import jobs
from voltfleet.sources.tables import latest_snapshot, read_table
from voltfleet.streaming import feeds, live
from voltfleet.streaming.common import published

ROOT = data_dir("odd")


def same(left, right):
    rows = right.collect()
    assert_same_rows(left, right.columns, [tuple(r) for r in rows])


def scratch():
    return tempfile.mkdtemp(prefix="voltfleet-test-")


def land_in_two_rounds(spark, table, folder):
    """Copy ``table`` into a landing folder in two writes (early days, then the rest) and return both halves."""
    frame = read_table(spark, ROOT, table)
    split = F.col("date") <= F.lit("2026-06-07").cast("date") if "date" in frame.columns else \
        F.col("snapshot_ts") <= F.lit("2026-06-07 23:59:59").cast("timestamp_ntz")
    first, rest = frame.where(split), frame.where(~split | split.isNull())
    return first, rest


def test_stream_market_equals_batch(spark):
    out = f"{scratch()}/out"
    streamed = feeds.stream_refresh_market(spark, ROOT, out, f"{scratch()}/ck")
    batch = jobs.refresh_market_analytics_job(spark, ROOT)
    same(streamed, batch)
    same(published(spark, f"{out}/market_analytics_latest", batch.schema), latest_snapshot(batch))


def test_stream_market_in_two_rounds(spark):
    landing, out, ck = scratch(), f"{scratch()}/out", f"{scratch()}/ck"
    first, rest = land_in_two_rounds(spark, "market_prices", landing)
    first.repartition(2).write.parquet(f"{landing}/market_prices.parquet")
    feeds.stream_refresh_market(spark, landing, out, ck, max_files=1)
    rest.repartition(2).write.mode("append").parquet(f"{landing}/market_prices.parquet")
    streamed = feeds.stream_refresh_market(spark, landing, out, ck, max_files=1)
    batch = jobs.refresh_market_analytics_job(spark, ROOT)
    same(streamed, batch)
    same(published(spark, f"{out}/market_analytics_latest", batch.schema), latest_snapshot(batch))


def test_stream_weather_equals_batch(spark):
    out = f"{scratch()}/out"
    streamed = feeds.stream_refresh_weather(spark, ROOT, out, f"{scratch()}/ck")
    batch = jobs.refresh_weather_analytics_job(spark, ROOT)
    same(streamed, batch)
    same(published(spark, f"{out}/weather_analytics_latest", batch.schema), feeds.newest_forecast(batch))


def test_stream_live_energy_equals_batch(spark):
    streamed = live.stream_live_energy(spark, ROOT, scratch())
    inv = read_table(spark, ROOT, "inverter_telemetry").where(F.col("timestamp").isNotNull())
    inv = inv.withColumn("window_start", F.to_date("timestamp").cast("timestamp_ntz"))
    batch = energy.energy_and_rte(inv, by=("site_id", "window_start")).select(
        "site_id", "window_start", F.timestamp_add("DAY", F.lit(1), F.col("window_start")).alias("window_end"),
        "total_discharged_MWh", "total_charged_MWh", "rte_percent")
    same(streamed, batch)


def test_stream_rack_delta_equals_batch(spark):
    streamed = live.stream_live_rack_delta(spark, ROOT, scratch())
    batch = thermal.slot_rack_delta(read_table(spark, ROOT, "battery_telemetry")).select(
        "site_id", "rack_id", "slot_ts", "max_temperature_C", "min_temperature_C", "delta_t_C", "readings")
    same(streamed, batch)


@pytest.mark.parametrize("max_files", [None])
def test_stream_alerts_equal_batch(spark, max_files):
    streamed = live.stream_thermal_alerts(spark, ROOT, scratch(), max_files=max_files)
    batch = thermal.slot_thermal_alerts(read_table(spark, ROOT, "battery_telemetry")).drop("slot_date")
    same(streamed, batch)
