"""Forecast validation, decoding and filling against a plain Python reading of each payload."""

import datetime as dt
import json
import re

import pytest

from tests.conftest import data_dir
from voltfleet.sources import forecast
from voltfleet.sources.tables import read_table

ARRAYS = ("time", "temperature_2m", "cloudcover", "direct_radiation", "diffuse_radiation")
MEASURES = ("temperature_2m", "cloudcover", "direct_radiation", "diffuse_radiation")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$")


def parse_time(text):
    if not isinstance(text, str):
        return None
    for fmt in ("%Y-%m-%dT%H:%M", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def number(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def hourly_of(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("hourly"), dict):
        return None
    return obj["hourly"]


def reason(body):
    if body is None or body.strip() == "":
        return "empty_payload"
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    h = obj.get("hourly")
    if not isinstance(h, dict) or not h:
        return "no_hourly"
    lengths = [len(h[a]) if isinstance(h.get(a), list) else 0 for a in ARRAYS]
    if max(lengths) == 0:
        return "no_rows"
    if len(set(lengths)) > 1:
        return "unequal_lengths"
    if any(t is None or not isinstance(t, str) or not TIME.match(t) or parse_time(t) is None for t in h["time"]):
        return "bad_time"
    return None


def fill(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        before = [j for j in known if j <= i]
        after = [j for j in known if j >= i]
        if v is not None:
            out.append(v)
        elif before and after:
            a, b = before[-1], after[0]
            out.append(values[a] + (values[b] - values[a]) * (i - a) / (b - a))
        elif before:
            out.append(values[before[-1]])
        elif after:
            out.append(values[after[0]])
        else:
            out.append(None)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def payloads(spark, request):
    frame = read_table(spark, data_dir(request.param), "forecast_payloads")
    return frame, frame.select("payload_id", "body").collect()


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(a)))


def test_validation_reasons(spark, payloads):
    frame, rows = payloads
    got = {r.payload_id: r.reject_reason for r in forecast.validate_forecast(frame).collect()}
    assert got == {r.payload_id: reason(r.body) for r in rows}


def test_decoded_rows(spark, payloads):
    frame, rows = payloads
    want = {}
    for r in rows:
        h = hourly_of(r.body)
        if h is None:
            continue
        arrays = {a: h.get(a) if isinstance(h.get(a), list) else [] for a in ARRAYS}
        for i in range(max(len(v) for v in arrays.values())):
            at = {a: (arrays[a][i] if i < len(arrays[a]) else None) for a in ARRAYS}
            want[(r.payload_id, i)] = (parse_time(at["time"]), *[number(at[m]) for m in MEASURES])
    got = {(r.payload_id, r.hour_index): (r.timestamp, r.temperature_2m, r.cloudcover_percent, r.direct_radiation_w_m2,
                                          r.diffuse_radiation_w_m2)
           for r in forecast.decode_forecast_json(frame).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][0] == values[0]
        assert all(close(a, b) for a, b in zip(got[key][1:], values[1:])), key
