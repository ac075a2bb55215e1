"""Reruns of landed days, old files and typed forecast elements, on rows made up for the test."""

import datetime as dt
import json
import os

import pytest

from voltfleet import schemas
from voltfleet.plans.jobs import refresh_market_analytics
from voltfleet.sources import forecast
from voltfleet.streaming import common
from voltfleet.streaming.live import stream_thermal_alerts

DAY = dt.date(2026, 6, 2)


def _land(spark, root, days):
    for name in schemas.TELEMETRY_TABLES.values():
        schema = schemas.TABLES[name]
        for landed, time in days:
            known = {"site_id": "s", "date": landed, "timestamp": time, "rack_id": "r", "battery_module_id": "m"}
            row = spark.createDataFrame([tuple(known.get(c) for c in schema.names)], schema)
            row.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _counts(report):
    return {(r["table_name"], r["date"].day): r["rows_written"] for r in report.collect()}


def test_forecast_elements_keep_their_json_type(spark):
    def body(values, times=("2026-06-01T00:00",)):
        return json.dumps({"hourly": {n: list(times) if n == "time" else list(values) for n in schemas.FORECAST_ARRAYS}})

    bodies = [body([v]) for v in (21.5, "21.5", "12d", "NaN", None, 3)] + [body([1], ["2026"]), body([1]) + " x", "   "]
    rows = [(k, "s", dt.datetime(2026, 6, 1), 0.0, 0.0, b) for k, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, schemas.TABLES["forecast_payloads"])
    got = {r["payload_id"]: r for r in forecast.decode_forecast_json(payloads).collect()}
    assert [got[k]["temperature_2m"] for k in range(6)] == [21.5, None, None, None, None, 3.0]
    assert got[6]["timestamp"] is None and 7 not in got
    reasons = {r["payload_id"]: r["reject_reason"] for r in forecast.validate_forecast(payloads).collect()}
    assert [reasons[k] for k in range(6, 9)] == ["bad_time", "not_json", "empty_payload"]


def test_late_readings_clear_the_only_alert_of_a_day(spark, tmp_path):
    slot = dt.datetime(2026, 6, 2, 12)

    def land(temperatures, first):
        rows = [("s", DAY, slot, "r", f"m{first + k}", 3.7, 1.0, float(t), 50.0) for k, t in enumerate(temperatures)]
        spark.createDataFrame(rows, schemas.BATTERY).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/battery_telemetry.parquet")

    land([20, 21] * 10 + [40], 0)
    assert [r["battery_module_id"] for r in stream_thermal_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()] == ["m20"]
    land([0, 40] * 20, 100)  # the site's spread is now so wide that 40 degrees are no alert
    assert stream_thermal_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/work").count() == 0


def test_failed_publish_keeps_the_earlier_result(spark, tmp_path):
    path = f"{tmp_path}/latest"
    result = common.VersionedResult(path)
    frame = lambda *rows: spark.createDataFrame(list(rows), "site_id string, price int")

    def fail(rows):
        return rows.selectExpr("site_id", "cast(raise_error('no space') as int) as price")

    common.republish_latest(frame(("a", 1), ("b", 1)), result, 0, ["site_id"], lambda rows: rows)
    with pytest.raises(Exception, match="no space"):
        common.republish_latest(frame(("a", 2)), result, 1, ["site_id"], fail)
    read = lambda: sorted(map(tuple, common.published(spark, path, frame(("a", 1)).schema).collect()))
    assert read() == [("a", 1), ("b", 1)]
    for _ in range(2):  # the batch is repeated after a restart
        common.republish_latest(frame(("a", 2)), result, 1, ["site_id"], lambda rows: rows)
        assert read() == [("a", 2), ("b", 1)]


def test_sites_fetched_in_one_minute_are_all_kept(spark, tmp_path):
    minute = dt.datetime(2026, 6, 2, 12, 15)
    prices = lambda *rows: spark.createDataFrame([(site, minute, minute, float(p)) for site, p in rows], schemas.MARKET)
    refresh_market_analytics(prices(("a", 1), ("b", 5)), str(tmp_path))
    result = refresh_market_analytics(prices(("b", 7), ("c", 9)), str(tmp_path))
    expected = [("a", 1), ("b", 7), ("c", 9)]
    assert sorted((r["site_id"], r["price_eur_mwh"]) for r in result.collect()) == expected
    for table in ("market_raw", "market_analytics_latest"):
        assert sorted((r["site_id"], r["price_eur_mwh"]) for r in spark.read.parquet(f"{tmp_path}/{table}").collect()) == expected
    assert [f for f in os.listdir(f"{tmp_path}/market_raw") if "=" in f] == ["snapshot_day=2026-06-02"]
