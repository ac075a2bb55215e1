"""Small hand-built inputs with answers worked out by hand, including odd rows."""

import datetime as dt
import json
import math

import pytest

from voltfleet import functions as fx
from voltfleet.operators import assets, diagnostics, energy, market, strategy, thermal, timeseries
from voltfleet.plans import reports
from voltfleet.schemas import BATTERY, FORECAST_PAYLOADS, INVERTER, MARKET
from voltfleet.sources import forecast

T0 = dt.datetime(2026, 6, 10, 12, 0)


def inverter_rows(spark, powers, step_minutes=60):
    rows = [("s1", T0.date(), T0 + dt.timedelta(minutes=step_minutes * i), 97.0, p, 0.0) for i, p in enumerate(powers)]
    return spark.createDataFrame(rows, INVERTER)


def battery_rows(spark, rows):
    """rows: (timestamp, rack, module, temperature, current, voltage)."""
    data = [("s1", T0.date(), ts, rack, mod, v, i, t, 50.0) for ts, rack, mod, t, i, v in rows]
    return spark.createDataFrame(data, BATTERY)


def test_energy_and_rte_reference_case(spark):
    out = energy.energy_and_rte(inverter_rows(spark, [-2.0, 1.8]), step_hours=1.0).first()
    assert out.total_charged_MWh == pytest.approx(2.0)
    assert out.total_discharged_MWh == pytest.approx(1.8)
    assert out.rte_percent == pytest.approx(90.0)


def test_energy_null_power_and_no_charge(spark):
    out = energy.energy_and_rte(inverter_rows(spark, [1.0, None, 0.0]), step_hours=1.0).first()
    assert (out.total_discharged_MWh, out.total_charged_MWh, out.rte_percent) == (1.0, 0.0, 0.0)


def test_energy_counts_exact_repeats_once(spark):
    frame = inverter_rows(spark, [-2.0, 1.8])
    out = energy.energy_and_rte(frame.unionByName(frame), step_hours=1.0).first()
    assert out.total_charged_MWh == pytest.approx(2.0)


def test_state_of_energy_running_sum(spark):
    out = energy.state_of_energy(inverter_rows(spark, [-2.0, 1.8, 1.0]), step_hours=1.0)
    values = [r.state_of_energy_MWh for r in out.orderBy("timestamp").collect()]
    assert values == pytest.approx([2.0, 0.2, -0.8])


def test_temperature_delta_reference_case(spark):
    frame = battery_rows(spark, [(T0, "rack_01", f"battery_module_0{i}", t, 0.0, 3.5)
                                 for i, t in enumerate([25.0, 28.5, 24.0], 1)])
    assert thermal.temperature_delta(frame).first().delta_t_C == pytest.approx(4.5)


def test_temperature_delta_jitter_and_grid(spark):
    frame = battery_rows(spark, [(dt.datetime(2026, 6, 10, 11, 59, 57), "rack_01", "battery_module_01", 25.0, 0.0, 3.5),
                                 (dt.datetime(2026, 6, 10, 12, 0, 4), "rack_01", "battery_module_02", 28.5, 0.0, 3.5)])
    exact = thermal.temperature_delta(frame).collect()
    assert sorted(r.delta_t_C for r in exact) == [0.0, 0.0]
    gridded = thermal.temperature_delta(frame, grid=True).collect()
    assert len(gridded) == 1 and gridded[0].delta_t_C == pytest.approx(3.5)


def test_thermal_anomaly_outlier_score(spark):
    rows = [(T0, "rack_01", f"m{i:02d}", 25.0, 0.0, 3.5) for i in range(20)] + [(T0, "rack_01", "hot", 42.0, 0.0, 3.5)]
    out = {r.battery_module_id: r for r in thermal.thermal_anomalies(battery_rows(spark, rows)).collect()}
    assert out["hot"].temperature_z_score == pytest.approx(math.sqrt(21), rel=1e-9)
    assert out["hot"].is_thermal_anomaly and not out["m00"].is_thermal_anomaly


def test_thermal_anomaly_equal_and_single(spark):
    rows = [(T0, "rack_01", f"m{i}", 25.0, 0.0, 3.5) for i in range(3)]
    rows.append((T0 + dt.timedelta(minutes=10), "rack_01", "alone", 30.0, 0.0, 3.5))
    rows.append((None, "rack_01", "no_time", 30.0, 0.0, 3.5))
    out = {r.battery_module_id: r for r in thermal.thermal_anomalies(battery_rows(spark, rows)).collect()}
    assert out["m0"].temperature_z_score == 0.0 and not out["m0"].is_thermal_anomaly
    assert out["alone"].temperature_z_score is None and not out["alone"].is_thermal_anomaly
    assert out["no_time"].temperature_z_score is None and not out["no_time"].is_thermal_anomaly


def test_high_current_filter_is_strict(spark):
    rows = [(T0, "rack_01", f"m{i}", 25.0, cur, 3.5) for i, cur in enumerate([-5.1, -5.0, 5.0, 5.1, None])]
    kept = sorted(r.rack_total_current_A for r in assets.high_current_samples(battery_rows(spark, rows)).collect())
    assert kept == [-5.1, 5.1]


def test_price_thresholds_and_labels(spark):
    rows = [("s1", T0, T0 + dt.timedelta(hours=i), p) for i, p in enumerate([-10.0, 50.0, 350.0])]
    frame = spark.createDataFrame(rows, MARKET)
    th = market.price_thresholds(frame).first()
    assert (th.low_threshold, th.high_threshold) == (pytest.approx(14.0), pytest.approx(230.0))
    labels = [r.recommendation for r in market.label_prices(frame).orderBy("timestamp").collect()]
    assert labels == ["CHARGE", "HOLD", "DISCHARGE"]


def test_flat_prices_are_charge_and_null_is_hold(spark):
    rows = [("s1", T0, T0 + dt.timedelta(hours=i), p) for i, p in enumerate([40.0, 40.0, None])]
    labels = [r.recommendation for r in market.label_prices(spark.createDataFrame(rows, MARKET)).orderBy("timestamp").collect()]
    assert labels == ["CHARGE", "CHARGE", "HOLD"]


SERIES = [None, 10.0, None, None, 16.0, None]


def series_frame(spark):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(SERIES)], "payload_id long, hour_index int, x double")


@pytest.mark.parametrize("fill, expected", [
    (timeseries.interpolate_linear, [None, 10.0, 12.0, 14.0, 16.0, None]),
    (timeseries.forward_fill, [None, 10.0, 10.0, 10.0, 16.0, 16.0]),
    (timeseries.backward_fill, [10.0, 10.0, 16.0, 16.0, 16.0, None]),
    (timeseries.fill_gaps, [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]),
])
def test_row_fills(spark, fill, expected):
    out = fill(series_frame(spark), ["x"], ["payload_id"], "hour_index").orderBy("hour_index").collect()
    assert [r.x for r in out] == pytest.approx(expected)


def payloads(spark, bodies):
    rows = [(i, "s1", T0, 52.0, 21.0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FORECAST_PAYLOADS)


def good_body(n=3, temps=None):
    times = [f"2026-06-10T{h:02d}:00" for h in range(n)]
    return json.dumps({"latitude": 52.0, "hourly": {
        "time": times, "temperature_2m": temps or [20.0] * n, "cloudcover": [0.0] * n,
        "direct_radiation": [100.0] * n, "diffuse_radiation": [50.0] * n}})


def test_validate_forecast_reasons(spark):
    # Deliberately broken payload bodies, made up for this test.
    bodies = [None, "   ", '{"a": ', "[1, 2]", '{"latitude": 1}', '{"hourly": {}}',
              json.dumps({"hourly": {"time": [], "temperature_2m": []}}),
              json.dumps({"hourly": {"time": ["2026-06-10T00:00"], "temperature_2m": [1.0, 2.0]}}),
              good_body().replace("2026-06-10T01:00", "2026-06-10T24:00"),
              good_body().replace("2026-06-10T01:00", "2026-06-10 01:00"),
              good_body()]
    out = {r.payload_id: r for r in forecast.validate_forecast(payloads(spark, bodies)).collect()}
    reasons = [out[i].reject_reason for i in range(len(bodies))]
    assert reasons == ["empty_payload", "empty_payload", "not_json", "not_json", "no_hourly", "no_hourly", "no_rows",
                       "unequal_lengths", "bad_time", "bad_time", None]
    assert out[10].is_valid and not out[0].is_valid


def test_decode_pads_and_nulls_non_numbers(spark):
    body = json.dumps({"hourly": {"time": ["2026-06-10T00:00", "bad"], "temperature_2m": [1.5, "x", 3.0]}})
    out = forecast.decode_forecast_json(payloads(spark, [body])).orderBy("hour_index").collect()
    assert [r.temperature_2m for r in out] == [1.5, None, 3.0]
    assert out[0].timestamp == dt.datetime(2026, 6, 10) and out[1].timestamp is None and out[2].timestamp is None


def summary(spark, min_price, max_price, radiation, temperature):
    return spark.createDataFrame([("s1", min_price, max_price, radiation, temperature)],
                                 "site_id string, min_price double, max_price double, "
                                 "max_global_radiation double, max_temperature_2m double")


def test_all_rules_fire_in_order(spark):
    out = strategy.strategy_rules(summary(spark, -10.0, 350.0, 800.0 + 8.0, 35.0)).orderBy("rule_rank").collect()
    assert [r.rule_code for r in out] == ["REC_01", "REC_02", "REC_03", "REC_06", "REC_08"]
    assert [r.severity for r in out] == ["success", "success", "info", "warning", "success"]
    top = strategy.top_recommendations(strategy.strategy_rules(summary(spark, -10.0, 350.0, 808.0, 35.0))).collect()
    assert sorted((r.action_number, r.rule_code) for r in top) == [(1, "REC_01"), (2, "REC_02")]


def test_fallback_rule(spark):
    out = strategy.strategy_rules(summary(spark, 0.0, 200.0, 700.0, 30.0)).collect()
    assert [(r.rule_rank, r.rule_code, r.severity) for r in out] == [(1, "REC_05", "info")]


def test_null_inputs_never_fire(spark):
    out = strategy.strategy_rules(summary(spark, None, None, None, None)).collect()
    assert [r.rule_code for r in out] == ["REC_05"]


def test_module_labels(spark):
    frame = spark.createDataFrame([("rack_01", "battery_module_03"), ("rack_01", "battery_module_10"),
                                   ("rack_105", "battery_module_02"), ("rack_1a", "x")], "r string, m string")
    out = frame.select(fx.short_module_id("m").alias("s"), fx.global_module_id("r", "m").alias("g")).collect()
    assert [r.s for r in out] == ["bat3", "battery_module_10", "bat2", "x"]
    assert [r.g for r in out] == ["Rack 01bat3", "Rack 01bat10", "Rack 105bat2", "Rack 1Ax"]


def test_sensor_labels(spark):
    frame = spark.createDataFrame([("ambient_temp_sensor_01_C",), ("ambient_temp_sensor_04_C_HIGH_ANOMALY",)], "s string")
    assert [r.l for r in frame.select(fx.sensor_label("s").alias("l")).collect()] == ["S_01", "S_04_HIGH_ANOMALY"]


def test_asset_ids(spark):
    frame = spark.createDataFrame([("rack_1",), ("rack_105",), ("rack_x1",), ("rack_",)], "r string")
    out = frame.select(fx.asset_number("r", "rack_").alias("n")).select(
        "n", fx.canonical_asset_id("n", "rack_").alias("c")).collect()
    assert [(r.n, r.c) for r in out] == [(1, "rack_01"), (105, "rack_105"), (None, None), (None, None)]


def test_slot_edges(spark):
    times = [dt.datetime(2026, 6, 1, 23, 59, 57), dt.datetime(2026, 6, 1, 12, 5), dt.datetime(2026, 6, 1, 12, 4, 59, 999999),
             None]
    frame = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    out = frame.select(fx.slot_start("t").alias("m"), fx.slot_date("t").alias("d")).collect()
    assert [r.m for r in out] == [dt.datetime(2026, 6, 2), dt.datetime(2026, 6, 1, 12, 10), dt.datetime(2026, 6, 1, 12, 0), None]
    assert out[0].d == dt.date(2026, 6, 2)


def test_slot_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        # 02:30 on the spring-forward day does not exist in Warsaw local time.
        frame = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 31),)], "t timestamp_ntz")
        out = frame.select(fx.slot_start("t").alias("m"), *[v.alias(k) for k, v in fx.time_parts("t").items()]).first()
        assert out.m == dt.datetime(2026, 3, 29, 2, 30)
        assert out.hour_start == dt.datetime(2026, 3, 29, 2, 0) and out.decimal_hour == pytest.approx(2 + 31 / 60)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clamp_keeps_null(spark):
    frame = spark.createDataFrame([(v,) for v in [-1.0, 50.0, 101.0, None]], "v double")
    assert [r.c for r in frame.select(fx.clamp("v", 0.0, 100.0).alias("c")).collect()] == [0.0, 50.0, 100.0, None]


def test_format_rounds_the_stored_value(spark):
    frame = spark.createDataFrame([(24.96,), (1.005,), (2.675,), (-0.04,), (None,)], "v double")
    out = [r.t for r in frame.select(fx.format_fixed("v", 2, " MWh").alias("t")).collect()]
    assert out == ["24.96 MWh", "1.00 MWh", "2.67 MWh", "-0.04 MWh", None]
    one = [r.t for r in frame.select(fx.format_fixed("v", 1, " °C").alias("t")).collect()]
    assert one[0] == "25.0 °C"


def test_internal_resistance_recovered(spark):
    rows = [(T0 + dt.timedelta(minutes=10 * k), "rack_01", "m1", 25.0, cur, 3.6 - 0.01 * cur) for k, cur in
            enumerate([10.0, 20.0, -15.0, 30.0, 5.0])]
    rows.append((T0, "rack_01", "flat", 25.0, 10.0, 3.5))
    rows.append((T0 + dt.timedelta(minutes=10), "rack_01", "flat", 25.0, 10.0, 3.4))
    out = {r.battery_module_id: r for r in diagnostics.internal_resistance(battery_rows(spark, rows)).collect()}
    assert out["m1"].resistance_ohm == pytest.approx(0.01) and out["m1"].samples == 4
    assert out["m1"].r_squared == pytest.approx(1.0)
    assert out["flat"].resistance_ohm is None and out["flat"].r_squared is None and out["flat"].samples == 2


def test_thermal_rollout_and_fit_recover_model(spark):
    r, lam, h = 0.012, 0.012, 0.05
    temps, currents, ambient = [30.0], [((7 * k) % 40) - 20.0 for k in range(30)], [20.0 + (k % 5) for k in range(30)]
    for k in range(1, 30):
        prev = temps[-1]
        temps.append(prev + h * currents[k] ** 2 * r - lam * (prev - ambient[k]))
    rows = [(T0 + dt.timedelta(minutes=10 * k), "rack_01", "m1", temps[k], currents[k], 3.5) for k in range(30)]
    battery = battery_rows(spark, rows)
    env = spark.createDataFrame([("s1", T0.date(), T0 + dt.timedelta(minutes=10 * k), ambient[k], 0.0, 0.0, 0.0, 0.0, 0.0, 1)
                                 for k in range(30)], "site_id string, date date, timestamp timestamp_ntz, "
                                "ambient_temp_sensor_01_C double, ambient_temp_sensor_02_C double, ambient_temp_sensor_03_C double, "
                                "ambient_temp_sensor_04_C_HIGH_ANOMALY double, ambient_temp_sensor_05_C_LOW_ANOMALY double, "
                                "max_solar_radiation_W_m2 double, grid_condition_ok long")
    specs = spark.createDataFrame([("s1", "rack_01", "m1", r, lam, h, 100.0, "LFP")],
                                  "site_id string, rack_id string, battery_module_id string, internal_resistance_ohm double, "
                                  "thermal_loss_factor double, heating_coefficient double, nominal_capacity_ah double, chemistry string")
    roll = diagnostics.thermal_model_rollout(battery, specs, env).collect()
    assert max(abs(x.rollout_residual) for x in roll) < 1e-9
    step = diagnostics.module_thermal_residual(battery, specs, env).collect()
    assert max(abs(x.thermal_residual) for x in step if x.thermal_residual is not None) < 1e-9
    fit = diagnostics.fit_thermal_coefficients(battery, env).first()
    assert fit.heating_a == pytest.approx(h * r, rel=1e-6) and fit.loss_lambda == pytest.approx(lam, rel=1e-6)
    assert fit.pairs == 29 and fit.rmse < 1e-9


def test_fleet_ranking_ties_share_rank(spark):
    rows = [(s, T0.date(), T0 + dt.timedelta(minutes=10 * i), 97.0, p, 0.0) for s, ps in
            {"a": [-1.0, 0.9], "b": [-1.0, 0.9], "c": [-1.0, 0.5], "d": [1.0]}.items() for i, p in enumerate(ps)]
    # Made-up site names for the test, with blanks around one of them.
    sites = spark.createDataFrame([("a", "  Zielona Góra  "), ("b", "B")], "site_id string, site_name string")
    out = {r.site_id: r for r in reports.fleet_rte_ranking(spark.createDataFrame(rows, INVERTER), sites, k=2).collect()}
    assert sorted(out) == ["a", "b"] and out["a"].rte_rank == 1 and out["b"].rte_rank == 1
    assert out["a"].site_name == "Zielona Góra"


def test_filter_modules_needs_rack_choice(spark):
    rows = [(T0, rack, mod, 25.0, 0.0, 3.5) for rack in ("rack_01", "rack_02") for mod in ("m1", "m2")]
    frame = battery_rows(spark, rows)
    out = assets.filter_modules(frame, ["rack_01"], [("rack_01", "m1"), ("rack_02", "m1"), ("rack_01", "m1")]).collect()
    assert [(r.rack_id, r.battery_module_id) for r in out] == [("rack_01", "m1")]
    assert assets.filter_racks(frame, []).count() == 0
    assert assets.filter_racks(frame, ["rack_1"]).count() == 0


def test_resistance_drift_against_datasheet(spark):
    rows = [(T0 + dt.timedelta(minutes=10 * k), "rack_01", "m1", 25.0, cur, 3.6 - 0.012 * cur) for k, cur in
            enumerate([10.0, 20.0, -15.0, 30.0])]
    rows.append((T0 + dt.timedelta(minutes=50), "rack_01", "m1", 25.0, 40.0, 2.5))  # clipped at the limit
    specs = spark.createDataFrame([("s1", "rack_01", "m1", 0.010, 0.012, 0.05, 100.0, "LFP")],
                                  "site_id string, rack_id string, battery_module_id string, internal_resistance_ohm double, "
                                  "thermal_loss_factor double, heating_coefficient double, nominal_capacity_ah double, chemistry string")
    out = diagnostics.resistance_drift(battery_rows(spark, rows), specs).first()
    assert out.fitted_resistance_ohm == pytest.approx(0.012) and out.samples == 4
    assert out.drift_ohm == pytest.approx(0.002) and out.drift_percent == pytest.approx(20.0)


def test_grid_fault_summary(spark):
    from voltfleet.operators import quality
    cols = ("site_id string, date date, timestamp timestamp_ntz, ambient_temp_sensor_01_C double, "
            "ambient_temp_sensor_02_C double, ambient_temp_sensor_03_C double, ambient_temp_sensor_04_C_HIGH_ANOMALY double, "
            "ambient_temp_sensor_05_C_LOW_ANOMALY double, max_solar_radiation_W_m2 double, grid_condition_ok long")
    rows = [("s1", T0.date(), T0 + dt.timedelta(minutes=10 * k), 20.0, 20.0, 20.0, 28.0, -6.5, 0.0, flag)
            for k, flag in enumerate([1, 0, 0, None])]
    rows.append(rows[1])  # an exact re-sent row counts once
    out = quality.grid_fault_summary(spark.createDataFrame(rows, cols)).first()
    assert (out.readings, out.fault_readings, out.fault_percent) == (4, 2, 50.0)
    assert out.first_fault_ts == T0 + dt.timedelta(minutes=10) and out.last_fault_ts == T0 + dt.timedelta(minutes=20)


def test_daily_risk_bands(spark):
    rows = [(T0 + dt.timedelta(seconds=s), "rack_01", m, t, 0.0, 3.5) for s, m, t in
            [(-3, "m1", 20.0), (4, "m2", 31.0),                      # one slot, spread 11: high risk
             (600, "m1", 20.0), (601, "m2", 27.0),                   # next slot, spread 7: concern
             (1200, "m1", 20.0)]]                                    # single reading, spread 0: normal
    out = thermal.daily_risk_bands(battery_rows(spark, rows)).first()
    assert (out.rack_slots, out.normal_slots, out.concern_slots, out.high_risk_slots) == (3, 1, 1, 1)
    assert out.max_delta_t_C == pytest.approx(11.0)


def test_day_from_file_name(spark):
    frame = spark.createDataFrame([("env_20260601.parquet",), ("market_20260612_0915.parquet",), ("x.parquet",)],
                                  "n string")
    assert [r.d for r in frame.select(fx.day_from_file_name("n").alias("d")).collect()] == [dt.date(2026, 6, 1), None, None]


def test_anomaly_fallback_without_value_column(spark):
    frame = spark.createDataFrame([("s1", T0, 25.0)], "site_id string, timestamp timestamp_ntz, t double")
    out = thermal.thermal_anomalies(frame, value_col="temperature").first()
    assert out.temperature_z_score == 0.0 and not out.is_thermal_anomaly
    with pytest.raises(ValueError):
        thermal.thermal_anomalies(frame, value_col="temperature", strict=True)


def test_resistance_with_charge_term_removed(spark):
    rows = [("s1", T0.date(), T0 + dt.timedelta(minutes=10 * k), "rack_01", "m1", 3.2 + 0.8 * soc / 100 - 0.01 * cur, cur,
             25.0, soc) for k, (cur, soc) in enumerate([(10.0, 40.0), (20.0, 45.0), (-15.0, 60.0), (30.0, 30.0)])]
    frame = spark.createDataFrame(rows, BATTERY)
    plain = diagnostics.internal_resistance(frame).first().resistance_ohm
    fixed = diagnostics.internal_resistance(frame, remove_charge_term=True).first()
    assert fixed.resistance_ohm == pytest.approx(0.01) and fixed.intercept_V == pytest.approx(3.2)
    assert plain != pytest.approx(0.01)


def test_module_cycles_daily(spark):
    socs = [50.0, 40.0, None, 60.0, 60.0]
    data = [("s1", T0.date(), T0 + dt.timedelta(minutes=10 * k), "rack_01", "m1", 3.5, 0.0, 25.0, soc)
            for k, soc in enumerate(socs)]
    data.append(data[0])  # an exact re-sent row counts once
    out = diagnostics.module_cycles_daily(spark.createDataFrame(data, BATTERY)).first()
    assert (out.slots, out.soc_min_percent, out.soc_max_percent) == (4, 40.0, 60.0)
    assert out.soc_throughput_percent == pytest.approx(30.0) and out.equivalent_full_cycles == pytest.approx(0.15)


def test_site_report_views(spark):
    from tests.conftest import data_dir
    from voltfleet.sources.tables import read_table
    root = data_dir("odd")
    t = {n: read_table(spark, root, n) for n in ("environment_telemetry", "inverter_telemetry", "battery_telemetry",
                                                 "market_prices", "forecast_payloads")}
    views = reports.site_report(t["environment_telemetry"], t["inverter_telemetry"], t["battery_telemetry"],
                                t["market_prices"], t["forecast_payloads"], sites=["site_hub_001"],
                                racks=["rack_01"])
    assert set(views) == {"kpis", "energy", "sensors", "rack_spread", "high_current", "module_series", "advice"}
    assert {r.site_id for r in views["kpis"].collect()} <= {"site_hub_001"}
    assert {r.rack_id for r in views["high_current"].select("rack_id").distinct().collect()} <= {"rack_01"}
