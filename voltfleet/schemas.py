"""Declared schemas of the fleet tables.

Every scan reads with one of these schemas instead of inferring types, so a file with a missing
column or a different type is caught before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SITES = _struct(
    ("site_id", _S), ("site_name", _S), ("latitude", _D), ("longitude", _D), ("timezone", _S),
    ("commissioned_on", T.DateType()), ("rated_power_mw", _D), ("energy_capacity_mwh", _D),
)

MODULE_SPECS = _struct(
    ("site_id", _S), ("rack_id", _S), ("battery_module_id", _S), ("internal_resistance_ohm", _D),
    ("thermal_loss_factor", _D), ("heating_coefficient", _D), ("nominal_capacity_ah", _D),
    ("chemistry", _S),
)

# The five ambient temperature sensors of the environment table, in stored column order.
AMBIENT_SENSORS = (
    "ambient_temp_sensor_01_C",
    "ambient_temp_sensor_02_C",
    "ambient_temp_sensor_03_C",
    "ambient_temp_sensor_04_C_HIGH_ANOMALY",
    "ambient_temp_sensor_05_C_LOW_ANOMALY",
)

ENVIRONMENT = _struct(
    ("site_id", _S), ("date", T.DateType()), ("timestamp", _NTZ),
    *[(c, _D) for c in AMBIENT_SENSORS],
    ("max_solar_radiation_W_m2", _D), ("grid_condition_ok", T.LongType()),
)

INVERTER = _struct(
    ("site_id", _S), ("date", T.DateType()), ("timestamp", _NTZ),
    ("inverter_efficiency_percent", _D), ("active_power_output_MW", _D), ("reactive_power_MVAR", _D),
)

BATTERY = _struct(
    ("site_id", _S), ("date", T.DateType()), ("timestamp", _NTZ), ("rack_id", _S),
    ("battery_module_id", _S), ("module_voltage_V", _D), ("rack_total_current_A", _D),
    ("module_temperature_C", _D), ("soc_percent", _D),
)

MARKET = _struct(
    ("site_id", _S), ("snapshot_ts", _NTZ), ("timestamp", _NTZ), ("price_eur_mwh", _D),
)

FORECAST_PAYLOADS = _struct(
    ("payload_id", T.LongType()), ("site_id", _S), ("snapshot_ts", _NTZ), ("latitude", _D),
    ("longitude", _D), ("body", _S),
)

# Table name as stored -> declared schema.
TABLES: dict[str, T.StructType] = {
    "sites": SITES,
    "module_specs": MODULE_SPECS,
    "environment_telemetry": ENVIRONMENT,
    "inverter_telemetry": INVERTER,
    "battery_telemetry": BATTERY,
    "market_prices": MARKET,
    "forecast_payloads": FORECAST_PAYLOADS,
}

# Short subsystem name used in reports -> stored telemetry table.
TELEMETRY_TABLES: dict[str, str] = {
    "environment": "environment_telemetry",
    "inverter": "inverter_telemetry",
    "battery": "battery_telemetry",
}

# Forecast payload layout: the hourly block holds five parallel arrays.
FORECAST_ARRAYS = ("time", "temperature_2m", "cloudcover", "direct_radiation", "diffuse_radiation")

# Output name of each forecast measurement array.
FORECAST_MEASURES = {
    "temperature_2m": "temperature_2m",
    "cloudcover": "cloudcover_percent",
    "direct_radiation": "direct_radiation_w_m2",
    "diffuse_radiation": "diffuse_radiation_w_m2",
}

WEATHER_COLUMNS = tuple(FORECAST_MEASURES.values())
