"""Incidents, module health and forecast errors against plain loops."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from voltfleet import schemas
from voltfleet.operators import accuracy, health, incidents
from voltfleet.plans import jobs
from voltfleet.sources.tables import read_table

STEP = dt.timedelta(minutes=10)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_incidents_equal_a_plain_loop(spark, scale):
    root = data_dir(scale)
    marks = defaultdict(set)
    for r in jobs.missing_slots_job(spark, root).collect():
        marks[f"{r['table_name']}_outage", r["site_id"], r["rack_id"], r["battery_module_id"]].add(r["slot_ts"])
    for r in read_table(spark, root, "environment_telemetry").collect():
        if r["grid_condition_ok"] == 0 and r["timestamp"]:
            moved = r["timestamp"] + STEP / 2
            marks["grid_fault", r["site_id"], None, None].add(moved.replace(minute=moved.minute // 10 * 10, second=0, microsecond=0))
    for r in jobs.stream_thermal_alerts_job(spark, root).collect():
        marks["thermal_alert", r["site_id"], r["rack_id"], r["battery_module_id"]].add(r["slot_ts"])
    want = set()
    for asset, slots in marks.items():
        for first in (s for s in slots if s - STEP not in slots):
            last = first
            while last + STEP in slots:
                last += STEP
            want.add((*asset, first, last, int((last - first) / STEP) * 10 + 10))
    got = jobs.incident_log_job(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r["kind"] for r in got} == {"environment_outage", "inverter_outage", "battery_outage", "grid_fault", "thermal_alert"}


def test_events_join_across_midnight_and_count_once(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 6, day, hour, minute)
    slots = [at(1, 23, 40), at(1, 23, 50), at(1, 23, 50), at(2, 0, 0), at(2, 0, 20)]
    events = spark.createDataFrame([("grid_fault", "s", None, None, t) for t in slots],
                                   "kind string, site_id string, rack_id string, battery_module_id string, slot_ts timestamp_ntz")
    assert sorted((r["first_slot"], r["duration_minutes"]) for r in incidents.join_events(events).collect()) == [(at(1, 23, 40), 30), (at(2, 0, 20), 10)]


def test_planted_capacity_and_fade_are_found(spark):
    """A made-up module of 50 Ah that loses 1 Ah a day, one that never moves, and one with a single reading."""
    rows, day = [], dt.date(2026, 6, 1)
    for number in range(4):
        date, charge = day + dt.timedelta(days=number), 90.0
        for slot in range(40):
            current = 6.0 if slot % 7 else -3.0
            charge -= 100 * current / 6 / (50 - number)
            time = dt.datetime.combine(date, dt.time(8)) + slot * STEP + dt.timedelta(seconds=slot % 9 - 4)
            rows.append(("s", date, time, "r", "fades", 3.7, current, 25.0, charge))
            rows.append(("s", date, time, "r", "rests", 3.7, 0.0, 25.0, 50.0))
    rows += [("s", day, dt.datetime(2026, 6, 1, 8), "r", "new", 3.7, 1.0, 25.0, 50.0), ("s", day, None, "r", "clockless", 3.7, 1.0, 25.0, 50.0)]
    specs = [("s", "r", m, 0.01, 0.01, 0.01, 100.0, "x") for m in ("fades", "rests", "new")]
    report = health.module_health_report(spark.createDataFrame(rows + rows[:5], schemas.BATTERY), spark.createDataFrame(specs, schemas.MODULE_SPECS))
    got = {r["battery_module_id"]: r for r in report.collect()}
    assert got["fades"]["fade_points_per_day"] == pytest.approx(1.0) and 47 < got["fades"]["capacity_percent"] < 50
    for module in ("rests", "new", "clockless"):
        assert tuple(got[module])[3:] == (None, None, None, 0)
    assert len(got) == 4


def test_health_report_agrees_with_the_reports_it_joins(spark):
    root = data_dir("odd")
    report = {tuple(r)[:3]: r for r in jobs.module_health_report_job(spark, root).collect()}
    latest = {}
    for r in sorted((r for r in jobs.internal_resistance_daily_job(spark, root).collect() if r["change_ohm"] is not None), key=lambda r: r["date"]):
        latest[tuple(r)[:3]] = r["change_ohm"]
    assert {k: r["resistance_change_ohm"] for k, r in report.items() if r["resistance_change_ohm"] is not None} == pytest.approx(latest)
    for r in jobs.hottest_modules_job(spark, root).collect():
        assert report[tuple(r)[:3]]["thermal_alerts"] == r["alerts"]


def test_forecast_errors_equal_a_plain_loop(spark):
    """Made-up payloads, two of them fetched at one time, and measurements with gaps and repeats."""
    start = dt.datetime(2026, 6, 1)
    rows, spoken = [], {}
    for number, (minute, shift) in enumerate([(15, 1.0), (15, 2.0), (135, -3.0)]):
        hours = [start + dt.timedelta(hours=h) for h in range(6)]
        hourly = {"time": [f"{t:%Y-%m-%dT%H:%M}" for t in hours], "temperature_2m": [20 + h + shift for h in range(6)],
                  "cloudcover": [0] * 6, "direct_radiation": [100 * h for h in range(6)], "diffuse_radiation": [10] * 6}
        fetched = start + dt.timedelta(minutes=minute)
        rows.append((number, "s", fetched, 0.0, 0.0, json.dumps({"hourly": hourly})))
        spoken[fetched] = [(t, 20 + h + shift, 100 * h + 10) for h, t in enumerate(hours)]  # the later payload replaces the first
    measured = {start + dt.timedelta(hours=h): (21.0 + h, None if h == 3 else 90.0 * h) for h in range(5)}
    environment = [("s", t.date(), t, temperature, 0.0, 0.0, 0.0, 0.0, radiation, 1) for t, (temperature, radiation) in measured.items()]
    errors = defaultdict(lambda: ([], []))
    for fetched, hours in spoken.items():
        for t, temperature, radiation in hours:
            if t >= fetched and t in measured:
                lead = errors[int((t - fetched).total_seconds() // 3600)]
                lead[0].append(temperature - measured[t][0])
                if measured[t][1] is not None:
                    lead[1].append(radiation - measured[t][1])
    mean = lambda values: sum(values) / len(values) if values else None
    want = {lead: tuple(f(part) for part in parts for f in (len, mean, lambda v: mean([abs(x) for x in v]))) for lead, parts in errors.items()}
    got = accuracy.forecast_accuracy(spark.createDataFrame(rows, schemas.FORECAST_PAYLOADS), spark.createDataFrame(environment + environment[:2], schemas.ENVIRONMENT))
    assert {r["lead_hours"]: tuple(r)[2:] for r in got.collect()} == want
