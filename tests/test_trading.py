"""Best schedules, trading reports and label replays against exhaustive searches and plain loops, on made-up prices."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from voltfleet import schemas
from voltfleet.operators import trading
from voltfleet.plans import jobs

DAY = dt.datetime(2026, 6, 2)


def exhaustive(prices, power, capacity, efficiency):
    """Greatest revenue over all sequences of whole stored amounts."""
    best = 0.0
    for levels in itertools.product(range(capacity + 1), repeat=len(prices)):
        revenue = 0.0
        for before, after, price in zip((0, *levels), levels, prices):
            if abs(after - before) > power or (price is None and after != before):
                break
            if price is not None:
                revenue += price * (before - after) * (efficiency if after < before else 1)
        else:
            best = max(best, revenue)
    return best


@pytest.mark.parametrize("power, capacity", [(1, 3), (2, 3), (2, 5), (3, 4), (4, 3), (1, 9)])
def test_schedules_earn_as_much_as_an_exhaustive_search(power, capacity):
    draw = random.Random(power * 10 + capacity)
    days = [[draw.choice([None, *range(-20, 60)]) for _ in range(5)] for _ in range(12)]
    top = min(capacity, 5 * power)
    prices = np.array([[np.nan if p is None else p for p in day] for day in days])
    stored = trading.best_schedules(prices, np.full(12, float(power)), np.full(12, float(capacity)), 0.8)
    change = np.diff(stored, axis=1, prepend=0)
    assert (np.abs(change) <= power + 1e-9).all() and (stored >= 0).all() and (stored <= capacity).all()
    revenue = np.nansum(prices * np.where(change > 0, -change, -0.8 * change), axis=1)
    assert np.allclose(revenue, [exhaustive(day, power, top, 0.8) for day in days])
    assert (change[np.isnan(prices)] == 0).all()


@pytest.fixture
def tables(spark):
    """Two snapshots a day, the later one counts; a repeated hour, a missing price, and sites without limits."""
    hour = lambda h: DAY + dt.timedelta(hours=h)
    early = [("a", hour(0.25), hour(h), 500.0) for h in range(4)]
    late = [("a", hour(9.25), hour(h), p) for h, p in enumerate([10.0, -5.0, None, 80.0, 60.0])] + [("a", hour(9.25), hour(3), 90.0), ("b", hour(9), hour(0), 7.0)]
    sites = [("a", None, 0.0, 0.0, "UTC", None, 2.0, 3.0), ("b", None, 0.0, 0.0, "UTC", None, 2.0, None), ("c", None, 0.0, 0.0, "UTC", None, 0.0, 1.0)]
    return spark.createDataFrame(sites, schemas.SITES), spark.createDataFrame(early + late + late[:2], schemas.MARKET)


def test_schedule_takes_the_last_snapshot_of_a_day(tables):
    rows = sorted(trading.dispatch_schedule(*tables).collect(), key=lambda r: r["timestamp"])
    assert [(r["site_id"], r["timestamp"].hour, r["price_eur_mwh"]) for r in rows] == [("a", 0, 10.0), ("a", 1, -5.0), ("a", 2, None), ("a", 3, 80.0), ("a", 4, 60.0)]
    # 1 MWh at 10 and 2 at -5 (or less bought first), sold as 2 at 80 and 1 at 60
    assert {round(r["day_revenue_eur"], 6) for r in rows} == {round(-10 + 10 + 0.9 * (2 * 80 + 60), 6)}
    assert round(sum(r["revenue_eur"] for r in rows), 6) == round(rows[0]["day_revenue_eur"], 6)


def test_trades_are_priced_by_the_hour_of_the_last_snapshot(spark, tables):
    sites, market = tables
    at = lambda h, m: DAY + dt.timedelta(hours=h, minutes=m)
    readings = [("a", DAY.date(), at(0, 10), 99.0, 6.0, 0.0), ("a", DAY.date(), at(0, 10), 99.0, 6.0, 0.0), ("a", DAY.date(), at(1, 50), 99.0, -12.0, 0.0),
                ("a", DAY.date(), at(2, 0), 99.0, -6.0, 0.0), ("a", DAY.date(), at(9, 0), 99.0, 3.0, 0.0), ("a", DAY.date(), at(3, 0), 99.0, None, 0.0), ("b", DAY.date(), at(0, 0), 99.0, -6.0, 0.0)]
    got = {r["site_id"]: r for r in trading.trading_report(spark.createDataFrame(readings, schemas.INVERTER), market, sites).collect()}
    a, b = got["a"], got["b"]
    assert (a["sales_eur"], a["purchases_eur"], a["net_revenue_eur"], a["unpriced_MWh"]) == pytest.approx((10.0, -10.0, 20.0, 1.5))
    assert a["missed_revenue_eur"] == pytest.approx(a["best_revenue_eur"] - 20)
    assert (b["purchases_eur"], b["best_revenue_eur"], b["missed_revenue_eur"]) == (7.0, None, None)


def test_labels_count_only_once_they_are_known(spark):
    root = data_dir("odd")
    prices = [tuple(r) for r in jobs.refresh_market_analytics_job(spark, root).collect()]
    limits = {r["site_id"]: (r["power"], r["capacity"]) for r in trading.site_limits(spark.read.parquet(f"{root}/sites.parquet")).collect()}
    taken = {}
    for site, snapshot, _, _, _ in prices:
        taken.setdefault(site, set()).add(snapshot)
    offers = {}
    for site, snapshot, hour, price, label in prices:
        offers.setdefault((site, snapshot, hour), []).append((price is None, price or 0.0, label))
    want = {}
    for site, (power, capacity) in limits.items():
        for day in {s.date() for s in taken.get(site, ())}:
            last = max(s for s in taken[site] if s.date() == day)
            stored = charged = discharged = revenue = 0.0
            for hour in sorted(h for s, t, h in offers if s == site and t == last):
                missing, price, _ = min(offers[site, last, hour])
                by_then = [s for s in taken[site] if s <= hour]
                known = offers.get((site, max(by_then), hour)) if by_then else None
                label = min(known)[2] if known and not min(known)[0] else "HOLD"
                c = min(power, capacity - stored) if label == "CHARGE" and not missing else 0.0
                d = min(power, stored) if label == "DISCHARGE" and not missing else 0.0
                stored, charged, discharged, revenue = stored + c - d, charged + c, discharged + d, revenue + price * (0.9 * d - c)
            want[site, day] = (charged, discharged, stored, revenue)
    got = {(r["site_id"], r["day"]): r for r in jobs.label_backtest_job(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, figures in want.items():
        assert tuple(got[key])[2:6] == pytest.approx(figures)
        assert got[key]["missed_revenue_eur"] > -1e-6
