"""The thermal model jobs against a plain pandas loop over the same dirty tables."""

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from voltfleet.operators import diagnostics
from voltfleet.sources.tables import read_table

KEY = ["site_id", "rack_id", "battery_module_id"]


def slot_of(ts: pd.Series) -> pd.Series:
    return (ts + pd.Timedelta(minutes=5)).dt.floor("10min")


@pytest.fixture(scope="module")
def inputs(spark):
    root = data_dir("odd")
    battery = read_table(spark, root, "battery_telemetry")
    env = read_table(spark, root, "environment_telemetry")
    specs = read_table(spark, root, "module_specs")
    b = battery.toPandas().drop_duplicates()
    b = b[b["timestamp"].notna()].copy()
    b["slot_ts"] = slot_of(b["timestamp"])
    slots = b.groupby(KEY + ["slot_ts"], dropna=False).agg(T=("module_temperature_C", "mean"),
                                                           I=("rack_total_current_A", "mean")).reset_index()
    e = env.toPandas().drop_duplicates()
    e = e[e["timestamp"].notna()].copy()
    e["slot_ts"] = slot_of(e["timestamp"])
    amb = e.groupby(["site_id", "slot_ts"]).agg(A=("ambient_temp_sensor_01_C", "mean")).reset_index()
    slots = slots.merge(amb, on=["site_id", "slot_ts"], how="left")
    spec = specs.toPandas().drop_duplicates(KEY)[KEY + ["internal_resistance_ohm", "thermal_loss_factor",
                                                          "heating_coefficient"]]
    slots = slots.merge(spec, on=KEY, how="left")
    prev = slots[KEY + ["slot_ts", "T"]].copy()
    prev["slot_ts"] = prev["slot_ts"] + pd.Timedelta(minutes=10)
    slots = slots.merge(prev.rename(columns={"T": "T_prev"}), on=KEY + ["slot_ts"], how="left")
    return battery, env, specs, slots


def close(a, b):
    if pd.isna(a) or pd.isna(b):
        return pd.isna(a) and pd.isna(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_one_step_residual(spark, inputs):
    battery, env, specs, slots = inputs
    s = slots
    expected = (s["T_prev"] + s["heating_coefficient"] * s["I"] ** 2 * s["internal_resistance_ohm"]
                - s["thermal_loss_factor"] * (s["T_prev"] - s["A"]))
    want = {(r.site_id, r.rack_id, r.battery_module_id, r.slot_ts): e for r, e in zip(s.itertuples(), expected)}
    got = diagnostics.module_thermal_residual(battery, specs, env).collect()
    assert len(got) == len(want)
    for r in got:
        assert close(r.expected_temperature_C, want[(r.site_id, r.rack_id, r.battery_module_id, pd.Timestamp(r.slot_ts))])


def test_rollout(spark, inputs):
    battery, env, specs, slots = inputs
    want = {}
    for _, g in slots.assign(day=slots["slot_ts"].dt.date).groupby(KEY + ["day"]):
        g = g.sort_values("slot_ts")
        p = None
        spec_ok = g[["internal_resistance_ohm", "thermal_loss_factor", "heating_coefficient"]].notna().all(axis=None)
        for r in g.itertuples():
            if p is None or pd.isna(p):
                p = r.T
            elif not pd.isna(r.I) and not pd.isna(r.A):
                p = p + r.heating_coefficient * r.I ** 2 * r.internal_resistance_ohm - r.thermal_loss_factor * (p - r.A)
            if not pd.isna(r.T):
                want[(r.site_id, r.rack_id, r.battery_module_id, r.slot_ts)] = p if spec_ok else np.nan
    got = diagnostics.thermal_model_rollout(battery, specs, env).collect()
    assert len(got) == len(want)
    for r in got:
        assert close(r.predicted_temperature_C, want[(r.site_id, r.rack_id, r.battery_module_id, pd.Timestamp(r.slot_ts))])


def test_coefficient_fit(spark, inputs):
    battery, env, specs, slots = inputs
    pairs = slots.dropna(subset=["T", "T_prev", "I", "A"])
    got = {(r.site_id, r.rack_id, r.battery_module_id): r for r in
           diagnostics.fit_thermal_coefficients(battery, env).collect()}
    assert len(got) == pairs.groupby(KEY).ngroups
    for key, g in pairs.groupby(KEY):
        x = np.column_stack([g["I"] ** 2, g["A"] - g["T_prev"]])
        y = (g["T"] - g["T_prev"]).to_numpy()
        r = got[key]
        assert r.pairs == len(g)
        if len(g) >= 3 and np.linalg.matrix_rank(x) == 2:
            coef = np.linalg.lstsq(x, y, rcond=None)[0]
            assert r.heating_a == pytest.approx(coef[0], rel=1e-6, abs=1e-12)
            assert r.loss_lambda == pytest.approx(coef[1], rel=1e-6, abs=1e-12)
            assert r.rmse == pytest.approx(float(np.sqrt(np.mean((y - x @ coef) ** 2))), rel=1e-6, abs=1e-12)
