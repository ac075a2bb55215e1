"""Label, text and side-by-side jobs against plain Python over the same tables."""

import re
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.test_forecast_bruteforce import MEASURES, fill, hourly_of, number, parse_time, reason
from tests.test_strategy_bruteforce import market_sides, weather_sides
from voltfleet.plans import jobs
from voltfleet.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def title(text):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


@pytest.mark.parametrize("scale", SCALES)
def test_format_kpis(spark, scale):
    root = data_dir(scale)
    kpis = {(r.site_id, r.date): r for r in jobs.kpi_summary_job(spark, root).collect()}

    def text(v, d, unit):
        return None if v is None else f"{v:.{d}f}{unit}"

    for r in jobs.format_kpis_job(spark, root).collect():
        k = kpis[(r.site_id, r.date)]
        assert r.max_ambient_text == text(k.max_ambient_temp_C, 1, " °C")
        assert r.rte_text == text(k.rte_percent, 1, " %")
        assert r.charged_text == text(k.total_charged_MWh, 2, " MWh")
        assert r.discharged_text == text(k.total_discharged_MWh, 2, " MWh")


@pytest.mark.parametrize("scale", SCALES)
def test_global_module_id(spark, scale):
    root = data_dir(scale)
    pairs = {(r.rack_id, r.battery_module_id) for r in read_table(spark, root, "battery_telemetry").collect()
             if r.rack_id is not None and r.battery_module_id is not None}
    want = {(rack, mod): title(rack.replace("_", " ")) + mod.replace("battery_module_0", "bat").replace(
        "battery_module_", "bat") for rack, mod in pairs}
    got = {(r.rack_id, r.battery_module_id): r.global_module_id for r in jobs.global_module_id_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_market_weather_summary(spark, scale):
    root = data_dir(scale)
    market = market_sides(read_table(spark, root, "market_prices").collect(), by_day=False)
    weather = weather_sides(read_table(spark, root, "forecast_payloads").collect(), by_day=False)
    got = {r.site_id: (r.min_price, r.max_price, r.max_global_radiation, r.max_temperature_2m)
           for r in jobs.market_weather_summary_job(spark, root).collect()}
    assert got == {s: (*market[s], *weather[s]) for s in market.keys() & weather.keys()}


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_series(spark, scale):
    root = data_dir(scale)
    prices = read_table(spark, root, "market_prices").distinct().collect()
    newest = {}
    for r in prices:
        newest[r.site_id] = max(newest.get(r.site_id, r.snapshot_ts), r.snapshot_ts)
    curve = defaultdict(list)
    for r in prices:
        if r.snapshot_ts == newest[r.site_id]:
            curve[(r.site_id, r.timestamp)].append(r.price_eur_mwh)
    best = {}
    for r in read_table(spark, root, "forecast_payloads").collect():
        if reason(r.body) is None and (r.site_id not in best or (r.snapshot_ts, r.payload_id) > best[r.site_id][0]):
            best[r.site_id] = ((r.snapshot_ts, r.payload_id), r.body)
    hours = defaultdict(list)
    for site, (_, body) in best.items():
        h = hourly_of(body)
        f = {m: fill([number(x) for x in h[m]]) for m in MEASURES}
        for i, t in enumerate(h["time"]):
            d, g, c = f["direct_radiation"][i], f["diffuse_radiation"][i], f["cloudcover"][i]
            power = None if d is None or g is None or c is None else (d + g) * 0.1 * (1 - c / 100)
            hours[(site, parse_time(t))].append((f["temperature_2m"][i], power))
    want = []
    for key in curve.keys() | hours.keys():
        for price in curve.get(key, [None]):
            for temp, power in hours.get(key, [(None, None)]):
                want.append((*key, price, None if price is None else price < 0, temp, power))
    got = [(r.site_id, r.timestamp, r.price_eur_mwh, r.negative_price, r.temperature_2m, r.estimated_power_kw)
           for r in jobs.forecast_series_job(spark, root).collect()]

    def norm(rows):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows), key=repr)

    assert norm(got) == norm(want)
