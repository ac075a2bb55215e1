"""Approximate quantiles stay within the promised rank error, checked against every stored value."""

import bisect
import math
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from voltfleet.operators import quantiles
from voltfleet.sources.tables import read_table


def within_rank(values, estimate, q, tolerance=0.01):
    """True if ``estimate`` is one of ``values`` and one of its ranks (1-based, ties spanning) is near q*n.

    Near means within ``tolerance * n`` of q*n or of the nearest-rank position ceil(q*n); the
    latter matters only for groups so small that no rank lies within the tolerance of q*n.
    """
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate) + 1, bisect.bisect_right(values, estimate)
    if lo > hi:
        return False
    return any(lo - tolerance * n <= target <= hi + tolerance * n for target in (q * n, math.ceil(q * n)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, scale):
    market = read_table(spark, data_dir(scale), "market_prices")
    prices = defaultdict(list)
    for r in market.distinct().where("price_eur_mwh IS NOT NULL").collect():
        prices[r.site_id].append(r.price_eur_mwh)
    for r in quantiles.approx_price_thresholds(market).collect():
        assert r.prices == len(prices[r.site_id])
        if r.prices:
            assert within_rank(prices[r.site_id], r.low_threshold, 0.2)
            assert within_rank(prices[r.site_id], r.high_threshold, 0.8)


@pytest.mark.parametrize("scale", ["odd"])
def test_temperature_quantiles_within_rank_error(spark, scale):
    battery = read_table(spark, data_dir(scale), "battery_telemetry")
    temps = defaultdict(list)
    for r in battery.distinct().where("module_temperature_C IS NOT NULL").collect():
        temps[(r.site_id, r.rack_id, r.battery_module_id, r.date)].append(r.module_temperature_C)
    out = quantiles.approx_module_temperature_quantiles(battery).collect()
    assert len(out) == len(temps)
    for r in out:
        values = temps[(r.site_id, r.rack_id, r.battery_module_id, r.date)]
        assert r.readings == len(values) and r.max_temperature_C == max(values)
        for q, v in ((0.5, r.p50_C), (0.95, r.p95_C), (0.99, r.p99_C)):
            assert within_rank(values, v, q)
