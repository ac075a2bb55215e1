"""The status stream gives one result however its input is split, and forgets old versions of its own."""

import datetime as dt
import os
import time

import pytest

from tests.conftest import data_dir
from voltfleet import schemas
from voltfleet.sources.tables import read_table
from voltfleet.streaming.common import VersionedResult, published
from voltfleet.streaming.status import current_site_status, start_site_status, stream_site_status

ROOT = data_dir("odd")


def plain_status(tables):
    """The status by plain loops over all rows."""
    sites = {r["site_id"] for rows in tables.values() for r in rows}
    mark = lambda t: (t + dt.timedelta(minutes=5)).replace(minute=(t + dt.timedelta(minutes=5)).minute // 10 * 10, second=0, microsecond=0)
    mean = lambda values: (lambda v: sum(v) / len(v) if v else None)([x for x in values if x is not None])
    out = {}
    for site in sites:
        battery = {tuple(r): r for r in tables["battery_telemetry"] if r["site_id"] == site and r["timestamp"]}.values()
        slot = max((mark(r["timestamp"]) for r in battery), default=None)
        last = [r for r in battery if mark(r["timestamp"]) == slot]
        newest = {}
        for name, column in (("inverter_telemetry", "active_power_output_MW"), ("environment_telemetry", "grid_condition_ok")):
            known = [(r["timestamp"], r[column]) for r in tables[name] if r["site_id"] == site and r["timestamp"] and r[column] is not None]
            newest[name] = min((v for t, v in known if t == max(known)[0]), default=None)
        grid = newest["environment_telemetry"]
        out[site] = (slot, len({(r["rack_id"], r["battery_module_id"]) for r in last}), mean([r["soc_percent"] for r in last]),
                     mean([r["module_voltage_V"] for r in last]), mean([r["rack_total_current_A"] for r in last]), newest["inverter_telemetry"],
                     None if grid is None else grid == 1)
    return out


def assert_status(result, want):
    got = {r["site_id"]: tuple(r)[1:] for r in result.collect()}
    assert got.keys() == want.keys()
    for site, figures in want.items():
        assert got[site] == tuple(pytest.approx(f) if isinstance(f, float) else f for f in figures)


def test_any_split_of_the_input_gives_the_same_status(spark, tmp_path):
    tables = {name: read_table(spark, ROOT, name) for name in schemas.TELEMETRY_TABLES.values()}
    want = plain_status({name: rows.collect() for name, rows in tables.items()})
    assert_status(stream_site_status(spark, ROOT, f"{tmp_path}/whole"), want)
    shuffled = {name: rows.repartition(7, "timestamp") for name, rows in tables.items()}  # newest rows come in any batch
    for round_number in range(2):  # the second half lands after the stream has stopped
        for name, rows in shuffled.items():
            part = rows.where(f"pmod(xxhash64(timestamp), 2) = {round_number}")
            part.write.mode("append").parquet(f"{tmp_path}/landed/{name}.parquet")
        result = stream_site_status(spark, f"{tmp_path}/landed", f"{tmp_path}/split", max_files=2)
    assert_status(result, want)
    assert_status(stream_site_status(spark, f"{tmp_path}/landed", f"{tmp_path}/split"), want)  # nothing new


def test_stream_refreshes_at_its_interval(spark, tmp_path):
    """Made-up readings that land while the stream runs."""
    def land(power, minute):
        row = ("s", dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 8, minute), 99.0, power, 0.0)
        spark.createDataFrame([row], schemas.INVERTER).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/inverter_telemetry.parquet")

    for name in schemas.TELEMETRY_TABLES.values():
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    land(1.0, 0)
    query = start_site_status(spark, f"{tmp_path}/in", f"{tmp_path}/work", interval="1 second")
    try:
        for power, minute in ((1.0, 0), (2.0, 10)):
            if minute:
                land(power, minute)
            until = time.monotonic() + 60
            while [r["power_MW"] for r in current_site_status(spark, f"{tmp_path}/work").collect()] != [power]:
                assert time.monotonic() < until and query.isActive
                time.sleep(0.5)
    finally:
        query.stop()


def test_only_own_old_versions_go(spark, tmp_path):
    path = f"{tmp_path}/result"
    frame = lambda n: spark.createDataFrame([(n,)], "n int")
    VersionedResult(path).publish(frame(0), 0)  # of an earlier run
    result = VersionedResult(path, keep=2)
    for batch in (1, 2, 3, 3, 4):
        result.publish(frame(batch), batch)
        assert [r["n"] for r in published(spark, path, frame(0).schema).collect()] == [batch]
    assert sorted(f for f in os.listdir(path) if "=" in f) == ["batch_id=0", "batch_id=3", "batch_id=4"]
