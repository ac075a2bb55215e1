"""Named jobs: each reads the fleet tables under a folder and returns one result DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` for each table of
:mod:`voltfleet.schemas`. Jobs that store results (ingestion, refresh, quarantine) write into a new
folder under the session's shared ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet import functions as fx
from voltfleet.operators import (accuracy, assets, diagnostics, energy, health, incidents, market, quality, quantiles, strategy,
                                 thermal, timeseries, trading, weather)
from voltfleet.operators.common import distinct_rows
from voltfleet.plans import reports
from voltfleet.schemas import TABLES, TELEMETRY_TABLES, WEATHER_COLUMNS
from voltfleet.session import run_dir
from voltfleet.sources import forecast, sinks, tables
from voltfleet.streaming.feeds import stream_refresh_market, stream_refresh_weather
from voltfleet.streaming.ingest import stream_ingest_telemetry
from voltfleet.streaming.live import stream_live_energy, stream_live_rack_delta, stream_thermal_alerts
from voltfleet.streaming.status import stream_site_status

BATTERY_COLUMNS = ["site_id", "date", "timestamp", "rack_id", "battery_module_id", "module_voltage_V",
                   "rack_total_current_A", "module_temperature_C", "soc_percent"]
MARKET_COLUMNS = ["site_id", "snapshot_ts", "timestamp", "price_eur_mwh"]

# Default choices of the selection jobs: the first two racks and their first two modules.
DEFAULT_RACKS = ("rack_01", "rack_02")
DEFAULT_MODULES = (("rack_01", "battery_module_01"), ("rack_01", "battery_module_02"),
                   ("rack_02", "battery_module_01"), ("rack_02", "battery_module_02"))


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def _battery(spark, root):
    return _read(spark, root, "battery_telemetry")


def _inverter(spark, root):
    return _read(spark, root, "inverter_telemetry")


def _environment(spark, root):
    return _read(spark, root, "environment_telemetry")


def _market(spark, root):
    return _read(spark, root, "market_prices")


def _payloads(spark, root):
    return _read(spark, root, "forecast_payloads")


def _telemetry(spark, root) -> dict[str, DataFrame]:
    return {short: _read(spark, root, name) for short, name in TELEMETRY_TABLES.items()}


# --- energy -----------------------------------------------------------------------------------

def energy_and_rte_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily discharged and charged energy and round-trip efficiency of every site."""
    return energy.energy_and_rte(_inverter(spark, root))


def split_energy_job(spark: SparkSession, root: str) -> DataFrame:
    """Discharged and charged MWh of every stored inverter reading."""
    return energy.split_energy(_inverter(spark, root))


def state_of_energy_job(spark: SparkSession, root: str) -> DataFrame:
    """Running state of energy of each site through each day."""
    return energy.state_of_energy(_inverter(spark, root))


def power_vs_irradiance_job(spark: SparkSession, root: str) -> DataFrame:
    """Inverter power beside measured solar radiation on one time axis."""
    return energy.power_vs_irradiance(_environment(spark, root), _inverter(spark, root))


# --- thermal ----------------------------------------------------------------------------------

def temperature_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Rack temperature spread at each exact timestamp."""
    return thermal.temperature_delta(_battery(spark, root))


def spatial_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Median and deviation of module temperatures across each site at each exact timestamp."""
    return thermal.spatial_stats(_battery(spark, root))


def attach_spatial_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct battery reading with its site's temperature statistics at the same time."""
    return thermal.attach_spatial_stats(_battery(spark, root))


def thermal_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Thermal anomaly score and flag of every distinct battery reading."""
    return thermal.thermal_anomalies(_battery(spark, root))


def thermal_risk_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Risk band of every rack spread."""
    return thermal.thermal_risk_band(thermal.temperature_delta(_battery(spark, root)))


def hottest_modules_job(spark: SparkSession, root: str) -> DataFrame:
    """Modules with the most thermal alerts over the whole period."""
    return thermal.hottest_modules(_battery(spark, root))


def snap_to_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct battery readings with their nearest 10-minute slot."""
    return thermal.snap_to_grid(_battery(spark, root))


# --- assets -----------------------------------------------------------------------------------

def asset_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Sorted racks and modules of each site."""
    return assets.asset_catalog(_battery(spark, root))


def filter_racks_job(spark: SparkSession, root: str) -> DataFrame:
    """Battery readings of the default rack choice."""
    return assets.filter_racks(_battery(spark, root), DEFAULT_RACKS)


def filter_modules_job(spark: SparkSession, root: str) -> DataFrame:
    """Battery readings of the default rack and module choice."""
    return assets.filter_modules(_battery(spark, root), DEFAULT_RACKS, DEFAULT_MODULES)


def high_current_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Battery readings taken under more than 5 A of current either way."""
    return assets.high_current_samples(_battery(spark, root))


def module_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Voltage and temperature series of every module."""
    return assets.module_series(_battery(spark, root))


def sort_by_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Battery telemetry in time order."""
    return assets.sort_by_time(_battery(spark, root))


def unpivot_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    """Ambient sensor columns as one row per reading and sensor."""
    return assets.unpivot_sensors(_environment(spark, root))


# --- labels and keys --------------------------------------------------------------------------

def short_module_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Display ids of every stored module id."""
    ids = _battery(spark, root).select("battery_module_id").where(F.col("battery_module_id").isNotNull()).distinct()
    return ids.select("battery_module_id", fx.short_module_id("battery_module_id").alias("short_module_id"))


def global_module_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-readable label of every stored rack and module pair."""
    pairs = (_battery(spark, root).select("rack_id", "battery_module_id")
             .where(F.col("rack_id").isNotNull() & F.col("battery_module_id").isNotNull()).distinct())
    return pairs.select("rack_id", "battery_module_id",
                        fx.global_module_id("rack_id", "battery_module_id").alias("global_module_id"))


def sensor_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Legend labels of the ambient sensors that report in the environment table (one row per sensor column)."""
    # a global aggregate has one row even if the table has none
    sensors = assets.unpivot_sensors(_environment(spark, root).agg(*(
        F.first(c).alias(c) for c in TABLES["environment_telemetry"].names))).select("sensor").distinct()
    return sensors.select("sensor", fx.sensor_label("sensor").alias("sensor_label"))


def asset_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rack and module ids rebuilt from the numbers in the datasheet ids."""
    specs = _read(spark, root, "module_specs").select("rack_id", "battery_module_id").distinct()
    numbered = specs.select("rack_id", "battery_module_id",
                            fx.asset_number("rack_id", "rack_").alias("rack_number"),
                            fx.asset_number("battery_module_id", "battery_module_").alias("module_number"))
    numbered = numbered.where(F.col("rack_number").isNotNull() & F.col("module_number").isNotNull())
    return numbered.select("*", fx.canonical_asset_id("rack_number", "rack_").alias("canonical_rack_id"),
                           fx.canonical_asset_id("module_number", "battery_module_").alias("canonical_module_id"))


def date_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """File-name day and minute keys of every market snapshot time."""
    snaps = _market(spark, root).select("snapshot_ts").where(F.col("snapshot_ts").isNotNull()).distinct()
    keys = fx.date_keys("snapshot_ts")
    return snaps.select("snapshot_ts", *[keys[k].alias(k) for k in ("minute_key", "day_key", "iso_day", "parsed_day")])


def time_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Day, hour and minute starts and decimal hour of every battery reading time."""
    times = _battery(spark, root).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    parts = fx.time_parts("timestamp")
    return times.select("timestamp", *[parts[k].alias(k) for k in ("day_start", "hour_start", "minute_start",
                                                                    "decimal_hour")])


def clamp_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct battery readings with charge state clamped to 0-100 % and voltage to 2.5-4.2 V."""
    rows = distinct_rows(_battery(spark, root), thermal.SITE_TIME)
    return rows.select(*BATTERY_COLUMNS, fx.clamp("soc_percent", 0.0, 100.0).alias("soc_clamped"),
                       fx.clamp("module_voltage_V", 2.5, 4.2).alias("voltage_clamped"))


# --- market -----------------------------------------------------------------------------------

def price_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """20 % and 80 % price quantiles of every snapshot."""
    return market.price_thresholds(_market(spark, root))


def price_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest price and spread of every snapshot."""
    return market.price_extremes(_market(spark, root))


def scan_latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each site's most recent market snapshot."""
    return tables.scan_latest_snapshot(tables.read_table_or_empty(spark, root, "market_prices"))


def scan_raw_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of the hub site's newest market snapshot."""
    return tables.scan_raw_snapshot(_market(spark, root), "site_hub_001")


def scan_telemetry_days_job(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Battery rows of a range of landed days (all by default), read with all three telemetry tables verified."""
    return tables.scan_telemetry_days(spark, root, date_from, date_to)["battery"]


def available_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Days with environment telemetry, ascending."""
    return tables.available_dates(tables.read_table_or_empty(spark, root, "environment_telemetry"))


def approx_price_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 20 % and 80 % price quantiles over each site's whole history."""
    return quantiles.approx_price_thresholds(_market(spark, root))


def approx_module_temperature_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated temperature percentiles of every module and day."""
    return quantiles.approx_module_temperature_quantiles(_battery(spark, root))


def refresh_market_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """Label every landed price, store the snapshots by day and publish each site's latest snapshot."""
    out = run_dir(spark, "refresh_market_analytics")
    return refresh_market_analytics(_market(spark, root), out)


def refresh_market_analytics(prices: DataFrame, out: str) -> DataFrame:
    """Store raw snapshots with their fetch minute and labelled snapshots under ``out``; publish the latest per site."""
    spark = prices.sparkSession
    sinks.store_snapshots(prices.distinct().withColumn("fetch_minute", sinks.fetch_minute(F.col("snapshot_ts"))), f"{out}/market_raw")
    labelled = market.label_prices(prices)
    sinks.store_snapshots(labelled, f"{out}/market_analytics")
    stored = sinks.read_stored(spark, f"{out}/market_analytics", labelled.withColumn("snapshot_day", F.to_date("snapshot_ts")).schema)
    sinks.publish(tables.latest_snapshot(stored).drop("snapshot_day"), f"{out}/market_analytics_latest")
    return stored.select(*MARKET_COLUMNS, "recommendation")


# --- weather ----------------------------------------------------------------------------------

def decode_forecast_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours of every payload with an hourly block, unvalidated and unfilled."""
    return forecast.decode_forecast_json(_payloads(spark, root))


def validate_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Usability verdict of every payload; rejected ones are written to a quarantine table."""
    payloads = _payloads(spark, root)
    out = run_dir(spark, "validate_forecast")
    rejected = forecast.rejected_payloads(forecast.checked_payloads(payloads)).withColumn("snapshot_day", F.to_date("snapshot_ts"))
    sinks.write_partitioned(rejected, f"{out}/forecast_quarantine", "snapshot_day")
    return forecast.validate_forecast(payloads)


def _decoded_fill(spark, root, fill) -> DataFrame:
    decoded = forecast.decode_forecast_json(_payloads(spark, root))
    filled = fill(decoded, list(WEATHER_COLUMNS), ["payload_id"], "hour_index")
    return filled.select("payload_id", "hour_index", *WEATHER_COLUMNS)


def interpolate_linear_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours with interior gaps filled linearly by position."""
    return _decoded_fill(spark, root, timeseries.interpolate_linear)


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours with gaps filled from the last known value."""
    return _decoded_fill(spark, root, timeseries.forward_fill)


def backward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours with gaps filled from the next known value."""
    return _decoded_fill(spark, root, timeseries.backward_fill)


def estimate_pv_power_job(spark: SparkSession, root: str) -> DataFrame:
    """Solar output estimate of every decoded forecast hour."""
    rows = weather.estimate_pv_power(forecast.decode_forecast_json(_payloads(spark, root)))
    return rows.select("payload_id", "site_id", "hour_index", "timestamp", "global_radiation", "estimated_power_kw")


def refresh_weather_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode, validate, fill and enrich every payload; store hours, quarantine and warnings; publish latest."""
    out = run_dir(spark, "refresh_weather_analytics")
    return refresh_weather_analytics(_payloads(spark, root), out)


def refresh_weather_analytics(payloads: DataFrame, out: str) -> DataFrame:
    """Store enriched forecast hours, rejected payloads and range warnings under ``out``; publish latest per site."""
    spark = payloads.sparkSession
    # Both outputs come from one parse of each body: the checked payloads are kept for the
    # two writes and released once the results are stored.
    checked = forecast.checked_payloads(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = weather.enrich_rows(forecast.explode_filled(forecast.filled_payloads(checked)))
        rejected = forecast.rejected_payloads(checked)
        sinks.write_partitioned(rejected.withColumn("snapshot_day", F.to_date("snapshot_ts")),
                                f"{out}/forecast_quarantine", "snapshot_day")
        hourly = rows.select(*weather.WEATHER_ROW_COLUMNS).withColumn("snapshot_day", F.to_date("snapshot_ts"))
        sinks.write_partitioned(hourly, f"{out}/weather_analytics", "snapshot_day")
        stored = sinks.read_stored(spark, f"{out}/weather_analytics", hourly.schema)
        sinks.write_partitioned(weather.flag_temperature_range(stored).where(F.col("temperature_warning"))
                                .withColumn("snapshot_day", F.to_date("snapshot_ts")),
                                f"{out}/temperature_warnings", "snapshot_day")
        newest = stored.groupBy("site_id").agg(F.max(F.struct("snapshot_ts", "payload_id"))["payload_id"].alias("payload_id"))
        sinks.publish(stored.join(newest.select("payload_id"), "payload_id", "left_semi").drop("snapshot_day"),
                      f"{out}/weather_analytics_latest")
    finally:
        checked.unpersist()
    return stored.select(*weather.WEATHER_ROW_COLUMNS)


def _payload_figures(spark, root) -> DataFrame:
    return weather.payload_figures(forecast.filled_payloads(forecast.checked_payloads(_payloads(spark, root))))


def weather_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Peak temperature, radiation and solar output of every accepted forecast."""
    return _payload_figures(spark, root).drop("out_of_range_hours")


def flag_temperature_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range temperature warning of every accepted forecast."""
    return _payload_figures(spark, root).select("payload_id", "site_id", "snapshot_ts", "out_of_range_hours",
                                                (F.col("out_of_range_hours") > 0).alias("temperature_warning"))


# --- strategy ---------------------------------------------------------------------------------

def market_weather_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest price extremes beside latest forecast peaks of every site."""
    return strategy.market_weather_summary(_market(spark, root), _payloads(spark, root))


def strategy_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Fired strategy rules of every site from its latest snapshot and forecast."""
    return strategy.strategy_rules(strategy.market_weather_summary(_market(spark, root), _payloads(spark, root)))


def top_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """First two fired strategy rules of every site."""
    return strategy.top_recommendations(strategy_rules_job(spark, root))


def strategy_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Fired strategy rules of every site and day."""
    return strategy.strategy_history(_market(spark, root), _payloads(spark, root))


def forecast_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest price curve beside latest forecast, hour by hour, per site."""
    return strategy.forecast_series(_market(spark, root), _payloads(spark, root))


# --- reports ----------------------------------------------------------------------------------

def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every site and day."""
    return reports.kpi_summary(_environment(spark, root), _inverter(spark, root))


def format_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every site and day as text with units."""
    return reports.format_kpis(kpi_summary_job(spark, root))


def daily_fleet_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per site and day of the whole fleet."""
    return reports.daily_fleet_report(_inverter(spark, root), _environment(spark, root), _battery(spark, root))


def fleet_rte_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Best ten sites per day by round-trip efficiency."""
    return reports.fleet_rte_ranking(_inverter(spark, root), _read(spark, root, "sites"))


def site_day_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring report of every site and day with all racks and modules."""
    return reports.site_day_report(_environment(spark, root), _inverter(spark, root), _battery(spark, root),
                                   _market(spark, root), _payloads(spark, root))


# --- quality ----------------------------------------------------------------------------------

def check_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    """Presence of each telemetry table per site and day, after a schema check."""
    sinks.verify_inputs(spark, root, TELEMETRY_TABLES.values())
    t = _telemetry(spark, root)
    return quality.check_inputs(t["environment"], t["inverter"], t["battery"])


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per telemetry column, site and day."""
    out = None
    for short, frame in _telemetry(spark, root).items():
        prof = quality.null_profile(frame, short)
        out = prof if out is None else out.unionByName(prof)
    return out


def missing_slots_job(spark: SparkSession, root: str) -> DataFrame:
    """Slots of each reporting day at which an asset sent nothing."""
    return quality.missing_slots(_telemetry(spark, root))


def telemetry_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of expected readings per table, site and day."""
    return quality.telemetry_coverage(_telemetry(spark, root))


def sensor_offset_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Offset of each ambient sensor from the site's sensor median, per site and day."""
    return quality.sensor_offset_daily(_environment(spark, root))


# --- model checks -----------------------------------------------------------------------------

def internal_resistance_job(spark: SparkSession, root: str) -> DataFrame:
    """Internal resistance of every module over the whole period."""
    return diagnostics.internal_resistance(_battery(spark, root))


def internal_resistance_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Internal resistance of every module per day and its change."""
    return diagnostics.internal_resistance_daily(_battery(spark, root))


def inverter_efficiency_residual_job(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency residual of every distinct inverter reading."""
    return diagnostics.inverter_efficiency_residual(_inverter(spark, root))


def module_voltage_residual_job(spark: SparkSession, root: str) -> DataFrame:
    """Voltage residual of every distinct battery reading."""
    return diagnostics.module_voltage_residual(_battery(spark, root), _read(spark, root, "module_specs"))


def module_thermal_residual_job(spark: SparkSession, root: str) -> DataFrame:
    """One-step thermal model residual of every module slot."""
    return diagnostics.module_thermal_residual(_battery(spark, root), _read(spark, root, "module_specs"),
                                               _environment(spark, root))


def thermal_model_rollout_job(spark: SparkSession, root: str) -> DataFrame:
    """Thermal model run through each module day, against measurements."""
    return diagnostics.thermal_model_rollout(_battery(spark, root), _read(spark, root, "module_specs"),
                                             _environment(spark, root))


def fit_thermal_coefficients_job(spark: SparkSession, root: str) -> DataFrame:
    """Fitted heating and cooling coefficients of every module."""
    return diagnostics.fit_thermal_coefficients(_battery(spark, root), _environment(spark, root))


def fit_inverter_efficiency_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Fitted part-load efficiency curve of every site."""
    return diagnostics.fit_inverter_efficiency_curve(_inverter(spark, root))


def resistance_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Fitted internal resistance of every module against its datasheet value."""
    return diagnostics.resistance_drift(_battery(spark, root), _read(spark, root, "module_specs"))


def grid_fault_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Grid fault readings per site and day."""
    return quality.grid_fault_summary(_environment(spark, root))


def module_cycles_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Charge-state throughput and equivalent full cycles of every module and day."""
    return diagnostics.module_cycles_daily(_battery(spark, root))


def daily_risk_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Rack spread risk-band counts per site and day on the 10-minute grid."""
    return thermal.daily_risk_bands(_battery(spark, root))


def module_health_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable capacity, fade, change of resistance and thermal alerts of every module."""
    return health.module_health_report(_battery(spark, root), _read(spark, root, "module_specs"))


def incident_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry outages, grid faults and thermal alerts as incidents with start, end and length."""
    return incidents.incident_log(_environment(spark, root), _inverter(spark, root), _battery(spark, root))


def forecast_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Errors of temperature and radiation forecasts by site and lead time."""
    return accuracy.forecast_accuracy(_payloads(spark, root), _environment(spark, root))


# --- trading ----------------------------------------------------------------------------------

def dispatch_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """The schedule of charging and discharging that earns most, for every site and day."""
    return trading.dispatch_schedule(_read(spark, root, "sites"), _market(spark, root))


def trading_report_job(spark: SparkSession, root: str) -> DataFrame:
    """What every site earned per day at market prices, beside its best schedule."""
    return trading.trading_report(_inverter(spark, root), _market(spark, root), _read(spark, root, "sites"))


def label_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """What following the price labels would have earned every site per day, beside its best schedule."""
    return trading.label_backtest(_read(spark, root, "sites"), _market(spark, root))


# --- ingestion --------------------------------------------------------------------------------

def ingest_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the telemetry tables partitioned by slot day and report rows stored."""
    return sinks.ingest_telemetry(spark, root, run_dir(spark, "ingest_telemetry"))


# --- streams ----------------------------------------------------------------------------------
# ``progress`` names the folder that holds a stream's results and how far it has read; a job that is
# given the folder of an earlier run reads only what has landed since. The live jobs also share the
# store of readings in it. Without it each run starts anew in the session's shared folder.

def stream_ingest_telemetry_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Stream the landed telemetry into day-partitioned tables and report rows stored."""
    work = progress or run_dir(spark, "stream_ingest_telemetry")
    return stream_ingest_telemetry(spark, root, f"{work}/store", f"{work}/checkpoints")


def stream_refresh_market_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Stream-label landed market prices and keep the latest snapshot per site published."""
    work = progress or run_dir(spark, "stream_refresh_market")
    return stream_refresh_market(spark, root, f"{work}/market", f"{work}/checkpoints/market")


def stream_refresh_weather_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Stream-refresh forecast analytics and keep the latest forecast per site published."""
    work = progress or run_dir(spark, "stream_refresh_weather")
    return stream_refresh_weather(spark, root, f"{work}/weather", f"{work}/checkpoints/weather")


def stream_live_energy_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Daily energy and efficiency per site, kept current by a stream."""
    return stream_live_energy(spark, root, progress or run_dir(spark, "stream_live_energy"))


def stream_live_rack_delta_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Rack temperature spread per 10-minute slot, kept current by a stream."""
    return stream_live_rack_delta(spark, root, progress or run_dir(spark, "stream_live_rack_delta"))


def stream_thermal_alerts_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Thermal alerts per site and 10-minute slot, kept current by a stream."""
    return stream_thermal_alerts(spark, root, progress or run_dir(spark, "stream_thermal_alerts"))


def stream_site_status_job(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The current charge, voltage, current, power and grid condition of every site, kept current by a stream."""
    return stream_site_status(spark, root, f"{progress or run_dir(spark, 'stream_site_status')}/site_status")
