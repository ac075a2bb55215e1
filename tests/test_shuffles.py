"""Readings move between tasks once, and no task holds a hash table of them all."""

import datetime as dt
import re

import pytest

from voltfleet import schemas
from voltfleet.operators import diagnostics, health, quality, thermal

NOON = dt.datetime(2026, 6, 1, 12, 0)


def reading(module: str, temperature: float | None, time=NOON, current: float = 1.0) -> dict:
    return {"site_id": "s", "date": NOON.date(), "timestamp": time, "rack_id": "r", "battery_module_id": module,
            "module_voltage_V": 3.5, "rack_total_current_A": current, "module_temperature_C": temperature, "soc_percent": 50.0}


@pytest.fixture
def battery(spark):
    """Made-up readings: a repeat, one that differs only in the sign of zero, one without a time and one without a temperature."""
    rows = [reading("a", 20.0), reading("a", 20.0), reading("b", 22.0, current=0.0), reading("b", 22.0, current=-0.0),
            reading("c", 27.0), reading("c", 21.0, time=None), reading("d", None)]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.BATTERY.fields) for r in rows], schemas.BATTERY)


def test_statistics_of_distinct_readings(battery):
    rows = {(r.battery_module_id, r.timestamp): r for r in thermal.attach_spatial_stats(battery).collect()}
    assert len(rows) == 5
    assert rows["a", NOON].spatial_median == rows["d", NOON].spatial_median == 22.0
    assert rows["a", NOON].spatial_std == pytest.approx(13 ** 0.5)
    assert rows["c", None].spatial_median is None and rows["c", None].spatial_std is None
    assert str(rows["b", NOON].rack_total_current_A) == "0.0"


def test_missing_slots_at_every_bit(battery):
    """A day with one reading lacks the other 143 slots, whichever one it is."""
    missing = quality.missing_slots({"battery": battery}).where("battery_module_id = 'a'").collect()
    midnight = dt.datetime.combine(NOON.date(), dt.time())
    assert {r.slot_ts for r in missing} == {midnight + dt.timedelta(minutes=10 * i) for i in range(144)} - {NOON}


def test_readings_meet_ambient_temperatures_in_one_shuffle(spark, battery):
    environment = spark.createDataFrame([], schemas.ENVIRONMENT)
    plan = diagnostics.module_days(battery, environment)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange[^\n]*REPARTITION_BY_COL", plan)) == 1


def test_health_report_moves_readings_once(spark, battery):
    specs = spark.createDataFrame([], schemas.MODULE_SPECS)
    plan = health.module_health_report(battery, specs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"REPARTITION_BY_COL", plan)) == 1
    assert len(re.findall(r"Scan ExistingRDD[^\n]*module_temperature_C", plan)) == 1


def test_charge_steps_cross_blocks_but_not_days(spark):
    """Made-up charge that falls by a point at each mark from 03:40 to 04:10 and from 23:40 to 00:10."""
    times = [dt.datetime(2026, 6, 1, hour, 40) + i * dt.timedelta(minutes=10) for hour in (3, 23) for i in range(4)]
    rows = [reading("a", 20.0, time) | {"soc_percent": 50.0 - i} for i, time in enumerate(times)]
    battery = spark.createDataFrame([tuple(r[f.name] for f in schemas.BATTERY.fields) for r in rows], schemas.BATTERY)
    steps = health.charge_steps(health.block_readings(battery)).where("x IS NOT NULL").collect()
    assert sorted((r.timestamp, r.x) for r in steps) == [(t, 1.0) for t in (*times[1:4], times[5], times[7])]
