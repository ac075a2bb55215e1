"""Invariants over the dirty tables and schema enforcement before any write."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from voltfleet.operators import energy, timeseries
from voltfleet.plans import jobs, reports
from voltfleet.schemas import WEATHER_COLUMNS
from voltfleet.sources import forecast
from voltfleet.sources.tables import read_table, scan_telemetry_days

ROOT = data_dir("odd")


def test_last_state_of_energy_is_net_charge(spark):
    inverter = read_table(spark, ROOT, "inverter_telemetry")
    soe = energy.state_of_energy(inverter)
    last = (soe.groupBy("site_id", "date").agg(F.max_by("state_of_energy_MWh", "timestamp").alias("last")))
    totals = energy.energy_and_rte(inverter)
    joined = last.join(totals, ["site_id", "date"]).collect()
    assert joined
    for r in joined:
        assert r.last == pytest.approx(r.total_charged_MWh - r.total_discharged_MWh, abs=1e-9)


def test_gap_filling_is_idempotent(spark):
    decoded = forecast.decode_forecast_json(read_table(spark, ROOT, "forecast_payloads"))
    cols, by = list(WEATHER_COLUMNS), ["payload_id"]
    once = timeseries.interpolate_linear(decoded, cols, by, "hour_index")
    twice = timeseries.interpolate_linear(once, cols, by, "hour_index")
    assert_same_rows(twice.select("payload_id", "hour_index", *cols), ["payload_id", "hour_index", *cols],
                     [tuple(r) for r in once.select("payload_id", "hour_index", *cols).collect()])


def broken_copy(spark, column, new_type=None):
    """A table folder whose battery table lacks ``column`` or stores it as ``new_type`` (made up for the test)."""
    root = tempfile.mkdtemp(prefix="voltfleet-broken-")
    for name in ("environment_telemetry", "inverter_telemetry", "battery_telemetry", "market_prices",
                 "forecast_payloads", "sites", "module_specs"):
        frame = read_table(spark, ROOT, name)
        if name == "battery_telemetry":
            frame = frame.drop(column) if new_type is None else frame.withColumn(column, F.col(column).cast(new_type))
        frame.write.parquet(f"{root}/{name}.parquet")
    return root


def test_missing_table_fails_the_scan(spark):
    root = tempfile.mkdtemp(prefix="voltfleet-missing-")
    read_table(spark, ROOT, "environment_telemetry").write.parquet(f"{root}/environment_telemetry.parquet")
    with pytest.raises(Exception):
        scan_telemetry_days(spark, root, "2026-06-01", "2026-06-14")
    assert jobs.available_dates_job(spark, root).count() > 0
    assert jobs.scan_latest_snapshot_job(spark, root).count() == 0


def test_hardware_choice_narrows_battery_figures_only(spark):
    t = {n: read_table(spark, ROOT, n) for n in ("environment_telemetry", "inverter_telemetry", "battery_telemetry",
                                                 "market_prices", "forecast_payloads")}
    args = (t["environment_telemetry"], t["inverter_telemetry"], t["battery_telemetry"], t["market_prices"],
            t["forecast_payloads"])
    whole = {(r.site_id, r.date): r for r in reports.site_day_report(*args).collect()}
    narrow = {(r.site_id, r.date): r for r in reports.site_day_report(*args, racks=["rack_01"]).collect()}
    assert whole.keys() == narrow.keys() and whole
    for key, w in whole.items():
        n = narrow[key]
        assert (n.total_discharged_MWh, n.total_charged_MWh, n.rte_percent, n.max_ambient_temp_C) == \
               (w.total_discharged_MWh, w.total_charged_MWh, w.rte_percent, w.max_ambient_temp_C)
        assert n.high_current_samples <= w.high_current_samples
        assert n.energy_series == w.energy_series and len(n.module_series or []) <= len(w.module_series or [])


def test_report_series_follow_the_readings(spark):
    """Each day's series against a plain loop over the stored rows."""
    t = {n: read_table(spark, ROOT, n) for n in ("environment_telemetry", "inverter_telemetry", "battery_telemetry",
                                                 "market_prices", "forecast_payloads")}
    report = reports.site_day_report(*t.values()).collect()
    slots: dict = {}
    for r in {tuple(r): r for r in t["battery_telemetry"].where("timestamp IS NOT NULL").collect()}.values():
        mark = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=10) * round((r.timestamp - dt.datetime(2026, 1, 1)) / dt.timedelta(minutes=10))
        slots.setdefault((r.site_id, mark.date()), {}).setdefault(mark, {}).setdefault(r.rack_id, []).append(r)
    assert any(r.module_series for r in report)
    for day in report:
        wanted = []
        for mark, racks in sorted(slots.get((day.site_id, day.date), {}).items()):
            volts = [r.module_voltage_V for rows in racks.values() for r in rows if r.module_voltage_V is not None]
            temps = [[r.module_temperature_C for r in rows if r.module_temperature_C is not None] for rows in racks.values()]
            wanted.append((mark, min(volts, default=None), max(volts, default=None), max((max(x) for x in temps if x), default=None),
                           max((max(x) - min(x) for x in temps if x), default=None)))
        assert [tuple(s) for s in day.module_series or []] == wanted
        times = [s.timestamp for s in day.energy_series if s.timestamp]
        assert times == sorted(times)
        if day.energy_series[0].timestamp:
            assert day.energy_series[-1].state_of_energy_MWh == pytest.approx(day.total_charged_MWh - day.total_discharged_MWh, abs=1e-6)
