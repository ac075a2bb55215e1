"""Strategy rules per site and per site-day against a plain Python evaluation of the raw tables."""

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.test_forecast_bruteforce import MEASURES, fill, hourly_of, number, reason
from voltfleet.plans import jobs
from voltfleet.sources.tables import read_table

SEVERITY = {"REC_01": "success", "REC_02": "success", "REC_03": "info", "REC_05": "info", "REC_06": "warning",
            "REC_08": "success"}


def rules(min_p, max_p, rad, temp):
    def gt(a, b):
        return a is not None and a > b

    def lt(a, b):
        return a is not None and a < b

    fired = [code for code, cond in (
        ("REC_01", lt(min_p, 0)), ("REC_02", gt(max_p, 300)), ("REC_03", gt(rad, 700) and lt(min_p, 50)),
        ("REC_06", gt(temp, 30)),
        ("REC_08", min_p is not None and max_p is not None and max_p - min_p > 200)) if cond]
    return fired or ["REC_05"]


def market_sides(rows, by_day):
    snaps = defaultdict(list)
    for r in rows:
        snaps[(r.site_id, r.snapshot_ts)].append(r.price_eur_mwh)
    latest = {}
    for (site, ts), prices in snaps.items():
        key = (site, ts.date()) if by_day else site
        if key not in latest or ts > latest[key][0]:
            vals = [p for p in prices if p is not None]
            latest[key] = (ts, min(vals) if vals else None, max(vals) if vals else None)
    return {k: v[1:] for k, v in latest.items()}


def weather_sides(rows, by_day):
    best = {}
    for r in rows:
        if reason(r.body) is not None:
            continue
        key = (r.site_id, r.snapshot_ts.date()) if by_day else r.site_id
        if key not in best or (r.snapshot_ts, r.payload_id) > best[key][0]:
            best[key] = ((r.snapshot_ts, r.payload_id), r.body)
    out = {}
    for key, (_, body) in best.items():
        h = hourly_of(body)
        filled = {m: fill([number(x) for x in h[m]]) for m in MEASURES}
        temps = [t for t in filled["temperature_2m"] if t is not None]
        rads = [d + f for d, f in zip(filled["direct_radiation"], filled["diffuse_radiation"])
                if d is not None and f is not None]
        out[key] = (max(rads) if rads else None, max(temps) if temps else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("by_day", [False, True])
def test_strategy(spark, scale, by_day):
    root = data_dir(scale)
    market = market_sides(read_table(spark, root, "market_prices").collect(), by_day)
    weather = weather_sides(read_table(spark, root, "forecast_payloads").collect(), by_day)
    want = {}
    for key in market.keys() & weather.keys():
        for rank, code in enumerate(rules(*market[key], *weather[key]), 1):
            want[(key if by_day else (key,)) + (rank,)] = (code, SEVERITY[code])
    job = jobs.strategy_history_job if by_day else jobs.strategy_rules_job
    got = {}
    for r in job(spark, root).collect():
        head = (r.site_id, r.day) if by_day else (r.site_id,)
        got[head + (r.rule_rank,)] = (r.rule_code, r.severity)
    assert got == want
