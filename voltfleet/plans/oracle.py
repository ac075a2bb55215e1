"""DuckDB statements of what jobs return, written independently of the Spark code.

Each statement runs over the fleet tables registered as views under their stored names
(``battery_telemetry``, ``market_prices``, ...). Tests run the job and its statement over the
same tables and compare the rows; the statements are not used by the library itself.
"""

_SLOT = "time_bucket(INTERVAL '10 minutes', {ts} + INTERVAL '5 minutes')"


def _slot(ts: str) -> str:
    return _SLOT.format(ts=ts)


ENERGY_AND_RTE_SQL = """
WITH r AS (SELECT DISTINCT * FROM inverter_telemetry),
t AS (
  SELECT site_id, date,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) > 0 THEN active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS total_discharged_MWh,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) < 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS total_charged_MWh
  FROM r GROUP BY site_id, date)
SELECT *, CASE WHEN total_charged_MWh > 0 THEN 100.0e0 * total_discharged_MWh / total_charged_MWh ELSE 0.0e0 END AS rte_percent
FROM t
"""

TEMPERATURE_DELTA_SQL = """
SELECT site_id, timestamp, rack_id, max(module_temperature_C) AS max_temperature_C,
       min(module_temperature_C) AS min_temperature_C,
       max(module_temperature_C) - min(module_temperature_C) AS delta_t_C
FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE timestamp IS NOT NULL
GROUP BY site_id, timestamp, rack_id
"""

SPATIAL_STATS_SQL = """
SELECT site_id, timestamp, count(module_temperature_C) AS readings,
       quantile_cont(module_temperature_C, 0.5) AS spatial_median,
       stddev_samp(module_temperature_C) AS spatial_std
FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE timestamp IS NOT NULL
GROUP BY site_id, timestamp
"""

ATTACH_SPATIAL_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
s AS (SELECT site_id, timestamp, quantile_cont(module_temperature_C, 0.5) AS spatial_median,
             stddev_samp(module_temperature_C) AS spatial_std
      FROM d WHERE timestamp IS NOT NULL GROUP BY site_id, timestamp)
SELECT d.*, s.spatial_median, s.spatial_std
FROM d LEFT JOIN s ON d.site_id = s.site_id AND d.timestamp = s.timestamp
"""

THERMAL_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
s AS (SELECT site_id, timestamp, quantile_cont(module_temperature_C, 0.5) AS med,
             stddev_samp(module_temperature_C) AS sd
      FROM d WHERE timestamp IS NOT NULL GROUP BY site_id, timestamp),
z AS (SELECT d.*, (d.module_temperature_C - s.med) / CASE WHEN s.sd = 0 THEN 1e-6 ELSE s.sd END AS temperature_z_score
      FROM d LEFT JOIN s ON d.site_id = s.site_id AND d.timestamp = s.timestamp)
SELECT *, coalesce(abs(temperature_z_score) > 3.0e0, false) AS is_thermal_anomaly FROM z
"""

PRICE_THRESHOLDS_SQL = """
SELECT site_id, snapshot_ts, count(price_eur_mwh) AS prices,
       quantile_cont(price_eur_mwh, 0.2) AS low_threshold, quantile_cont(price_eur_mwh, 0.8) AS high_threshold
FROM (SELECT DISTINCT * FROM market_prices) GROUP BY site_id, snapshot_ts
"""

PRICE_EXTREMES_SQL = """
SELECT site_id, snapshot_ts, min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price,
       max(price_eur_mwh) - min(price_eur_mwh) AS price_spread
FROM market_prices GROUP BY site_id, snapshot_ts
"""

PRICE_LABELS_SQL = """
WITH d AS (SELECT DISTINCT * FROM market_prices),
q AS (SELECT site_id, snapshot_ts, quantile_cont(price_eur_mwh, 0.2) AS lo, quantile_cont(price_eur_mwh, 0.8) AS hi
      FROM d GROUP BY site_id, snapshot_ts)
SELECT d.site_id, d.snapshot_ts, d.timestamp, d.price_eur_mwh,
       CASE WHEN d.price_eur_mwh IS NULL THEN 'HOLD' WHEN d.price_eur_mwh <= q.lo THEN 'CHARGE'
            WHEN d.price_eur_mwh >= q.hi THEN 'DISCHARGE' ELSE 'HOLD' END AS recommendation
FROM d JOIN q ON d.site_id = q.site_id AND d.snapshot_ts = q.snapshot_ts
"""

KPI_SUMMARY_SQL = """
WITH e AS (SELECT site_id, date, max(ambient_temp_sensor_01_C) AS max_ambient_temp_C FROM environment_telemetry GROUP BY 1, 2),
r AS (SELECT DISTINCT * FROM inverter_telemetry),
t AS (
  SELECT site_id, date,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) > 0 THEN active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS d,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) < 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS c
  FROM r GROUP BY site_id, date)
SELECT e.site_id, e.date, e.max_ambient_temp_C, t.d AS total_discharged_MWh, t.c AS total_charged_MWh,
       CASE WHEN t.c > 0 THEN 100.0e0 * t.d / t.c ELSE 0.0e0 END AS rte_percent
FROM e JOIN t ON e.site_id = t.site_id AND e.date = t.date
"""

ASSET_CATALOG_SQL = """
SELECT site_id, list_sort(list(DISTINCT rack_id) FILTER (WHERE rack_id IS NOT NULL)) AS racks,
       count(DISTINCT rack_id) AS rack_count,
       list_sort(list(DISTINCT battery_module_id) FILTER (WHERE battery_module_id IS NOT NULL)) AS modules
FROM battery_telemetry GROUP BY site_id
"""

INTERNAL_RESISTANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
h AS (SELECT * FROM d WHERE module_voltage_V IS NOT NULL AND rack_total_current_A IS NOT NULL
      AND (rack_total_current_A > 5.0e0 OR rack_total_current_A < -5.0e0))
SELECT site_id, rack_id, battery_module_id,
       CASE WHEN min(rack_total_current_A) < max(rack_total_current_A) THEN -regr_slope(module_voltage_V, rack_total_current_A) END AS resistance_ohm,
       CASE WHEN min(rack_total_current_A) < max(rack_total_current_A) THEN regr_intercept(module_voltage_V, rack_total_current_A) END AS intercept_V,
       CASE WHEN min(rack_total_current_A) < max(rack_total_current_A) AND min(module_voltage_V) < max(module_voltage_V)
            THEN power(corr(module_voltage_V, rack_total_current_A), 2) END AS r_squared,
       count(*) AS samples
FROM h GROUP BY site_id, rack_id, battery_module_id
"""

STATE_OF_ENERGY_SQL = """
WITH d AS (SELECT DISTINCT * FROM inverter_telemetry)
SELECT site_id, date, timestamp, active_power_output_MW,
       SUM(CASE WHEN coalesce(active_power_output_MW, 0) < 0 THEN -active_power_output_MW * (10.0e0/60.0e0)
                WHEN coalesce(active_power_output_MW, 0) > 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END)
         OVER (PARTITION BY site_id, date ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state_of_energy_MWh
FROM d
"""

SPLIT_ENERGY_SQL = """
SELECT site_id, date, timestamp, active_power_output_MW,
       CASE WHEN active_power_output_MW > 0 THEN active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END AS discharged_MWh,
       CASE WHEN active_power_output_MW < 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END AS charged_MWh
FROM inverter_telemetry
"""

HIGH_CURRENT_SAMPLES_SQL = """
SELECT * FROM battery_telemetry WHERE rack_total_current_A > 5.0e0 OR rack_total_current_A < -5.0e0
"""

UNPIVOT_SENSORS_SQL = """
SELECT site_id, timestamp, s.sensor, s.temperature FROM environment_telemetry,
  (SELECT unnest([
     {'sensor': 'ambient_temp_sensor_01_C', 'temperature': ambient_temp_sensor_01_C},
     {'sensor': 'ambient_temp_sensor_02_C', 'temperature': ambient_temp_sensor_02_C},
     {'sensor': 'ambient_temp_sensor_03_C', 'temperature': ambient_temp_sensor_03_C},
     {'sensor': 'ambient_temp_sensor_04_C_HIGH_ANOMALY', 'temperature': ambient_temp_sensor_04_C_HIGH_ANOMALY},
     {'sensor': 'ambient_temp_sensor_05_C_LOW_ANOMALY', 'temperature': ambient_temp_sensor_05_C_LOW_ANOMALY}]) AS s)
"""

CHECK_INPUTS_SQL = """
WITH e AS (SELECT site_id, date, count(*) AS n FROM (SELECT DISTINCT * FROM environment_telemetry) GROUP BY 1, 2),
i AS (SELECT site_id, date, count(*) AS n FROM (SELECT DISTINCT * FROM inverter_telemetry) GROUP BY 1, 2),
b AS (SELECT site_id, date, count(*) AS n FROM (SELECT DISTINCT * FROM battery_telemetry) GROUP BY 1, 2),
k AS (SELECT site_id, date FROM e UNION SELECT site_id, date FROM i UNION SELECT site_id, date FROM b)
SELECT k.site_id, k.date, coalesce(e.n, 0) AS environment_rows, coalesce(i.n, 0) AS inverter_rows,
       coalesce(b.n, 0) AS battery_rows, coalesce(e.n, 0) > 0 AND coalesce(i.n, 0) > 0 AND coalesce(b.n, 0) > 0 AS ready
FROM k LEFT JOIN e USING (site_id, date) LEFT JOIN i USING (site_id, date) LEFT JOIN b USING (site_id, date)
"""

SNAP_TO_GRID_SQL = f"""
SELECT *, {_slot('timestamp')} AS slot_ts, CAST({_slot('timestamp')} AS DATE) AS slot_date
FROM (SELECT DISTINCT * FROM battery_telemetry)
"""

HOTTEST_MODULES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
r AS (SELECT *, {_slot('timestamp')} AS slot_ts FROM d WHERE timestamp IS NOT NULL AND module_temperature_C IS NOT NULL),
s AS (SELECT site_id, slot_ts, quantile_cont(module_temperature_C, 0.5) AS med, stddev_samp(module_temperature_C) AS sd
      FROM r GROUP BY 1, 2),
z AS (SELECT r.*, (r.module_temperature_C - s.med) / CASE WHEN s.sd = 0 THEN 1e-6 ELSE s.sd END AS z
      FROM r JOIN s USING (site_id, slot_ts)),
a AS (SELECT site_id, rack_id, battery_module_id, count(*) AS alerts, max(abs(z)) AS max_abs_z
      FROM z WHERE abs(z) > 3.0e0 GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(rank() OVER (ORDER BY alerts DESC) AS INTEGER) AS alert_rank FROM a)
SELECT * FROM k WHERE alert_rank <= 20
"""

FLEET_RTE_RANKING_SQL = """
WITH r AS (SELECT DISTINCT * FROM inverter_telemetry),
t AS (
  SELECT site_id, date,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) > 0 THEN active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS d,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) < 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS c
  FROM r GROUP BY site_id, date),
e AS (SELECT site_id, date, c, d, 100.0e0 * d / c AS rte FROM t WHERE c > 0),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY rte DESC) AS INTEGER) AS rte_rank FROM e)
SELECT k.date, k.site_id, trim(s.site_name, ' \t\n\r') AS site_name, k.rte_rank, k.rte AS rte_percent,
       k.c AS total_charged_MWh, k.d AS total_discharged_MWh
FROM k LEFT JOIN sites s USING (site_id) WHERE k.rte_rank <= 10
"""

INVERTER_EFFICIENCY_RESIDUAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM inverter_telemetry),
x AS (SELECT *, CASE WHEN active_power_output_MW IS NOT NULL THEN
        least(greatest(99.2e0 - 2.0e0 * power(active_power_output_MW / 5.0e0, 2), 95.0e0), 99.5e0) END AS e FROM d)
SELECT site_id, date, timestamp, active_power_output_MW, inverter_efficiency_percent,
       e AS expected_efficiency_percent, inverter_efficiency_percent - e AS efficiency_residual FROM x
"""

MODULE_VOLTAGE_RESIDUAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
s AS (SELECT DISTINCT site_id, rack_id, battery_module_id, internal_resistance_ohm FROM module_specs),
x AS (SELECT d.*, s.internal_resistance_ohm AS r FROM d LEFT JOIN s USING (site_id, rack_id, battery_module_id)),
y AS (SELECT *, CASE WHEN soc_percent IS NOT NULL AND rack_total_current_A IS NOT NULL AND r IS NOT NULL THEN
        least(greatest(3.2e0 + 0.8e0 * soc_percent / 100.0e0 - rack_total_current_A * r, 2.5e0), 4.2e0) END AS e FROM x)
SELECT site_id, rack_id, battery_module_id, timestamp, module_voltage_V, e AS expected_voltage_V,
       module_voltage_V - e AS voltage_residual FROM y
"""

SENSOR_OFFSET_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM environment_telemetry),
m AS (SELECT *, list_median(list_filter([ambient_temp_sensor_01_C, ambient_temp_sensor_02_C, ambient_temp_sensor_03_C,
                 ambient_temp_sensor_04_C_HIGH_ANOMALY, ambient_temp_sensor_05_C_LOW_ANOMALY], lambda x: x IS NOT NULL)) AS med FROM d),
l AS (SELECT site_id, date, med, unnest([
        {'sensor': 'ambient_temp_sensor_01_C', 'v': ambient_temp_sensor_01_C},
        {'sensor': 'ambient_temp_sensor_02_C', 'v': ambient_temp_sensor_02_C},
        {'sensor': 'ambient_temp_sensor_03_C', 'v': ambient_temp_sensor_03_C},
        {'sensor': 'ambient_temp_sensor_04_C_HIGH_ANOMALY', 'v': ambient_temp_sensor_04_C_HIGH_ANOMALY},
        {'sensor': 'ambient_temp_sensor_05_C_LOW_ANOMALY', 'v': ambient_temp_sensor_05_C_LOW_ANOMALY}]) AS s FROM m)
SELECT site_id, date, s.sensor AS sensor, count(*) AS readings, avg(s.v - med) AS mean_offset_C,
       max(abs(s.v - med)) AS max_abs_offset_C
FROM l WHERE s.v IS NOT NULL GROUP BY 1, 2, 3
"""

TELEMETRY_COVERAGE_SQL = f"""
WITH p AS (
  SELECT 'environment' AS table_name, site_id, site_id AS asset, {_slot('timestamp')} AS m FROM environment_telemetry WHERE timestamp IS NOT NULL
  UNION SELECT 'inverter', site_id, site_id, {_slot('timestamp')} FROM inverter_telemetry WHERE timestamp IS NOT NULL
  UNION SELECT 'battery', site_id, site_id || '|' || rack_id || '|' || battery_module_id, {_slot('timestamp')}
        FROM battery_telemetry WHERE timestamp IS NOT NULL)
SELECT table_name, site_id, CAST(m AS DATE) AS date, count(DISTINCT asset) AS assets, count(*) AS slots_present,
       100.0e0 * count(*) / (144.0e0 * count(DISTINCT asset)) AS coverage_percent
FROM p GROUP BY 1, 2, 3
"""

MISSING_SLOTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT 'environment' AS table_name, site_id, NULL::VARCHAR AS rack_id, NULL::VARCHAR AS battery_module_id, {_slot('timestamp')} AS m
  FROM environment_telemetry WHERE timestamp IS NOT NULL
  UNION SELECT DISTINCT 'inverter', site_id, NULL, NULL, {_slot('timestamp')} FROM inverter_telemetry WHERE timestamp IS NOT NULL
  UNION SELECT DISTINCT 'battery', site_id, rack_id, battery_module_id, {_slot('timestamp')} FROM battery_telemetry WHERE timestamp IS NOT NULL),
days AS (SELECT DISTINCT table_name, site_id, rack_id, battery_module_id, CAST(m AS DATE) AS day FROM p),
grid AS (SELECT table_name, site_id, rack_id, battery_module_id,
                CAST(day AS TIMESTAMP) + to_minutes(10 * g.i) AS slot_ts
         FROM days, (SELECT unnest(range(0, 144)) AS i) g)
SELECT g.* FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.table_name = g.table_name AND p.site_id = g.site_id
                  AND p.rack_id IS NOT DISTINCT FROM g.rack_id AND p.battery_module_id IS NOT DISTINCT FROM g.battery_module_id
                  AND p.m = g.slot_ts)
"""

SHORT_MODULE_ID_SQL = """
SELECT DISTINCT battery_module_id, replace(battery_module_id, 'battery_module_0', 'bat') AS short_module_id
FROM battery_telemetry WHERE battery_module_id IS NOT NULL
"""

DATE_KEYS_SQL = """
SELECT DISTINCT snapshot_ts, strftime(snapshot_ts, '%Y%m%d_%H%M') AS minute_key, strftime(snapshot_ts, '%Y%m%d') AS day_key,
       strftime(snapshot_ts, '%Y-%m-%d') AS iso_day, CAST(snapshot_ts AS DATE) AS parsed_day
FROM market_prices WHERE snapshot_ts IS NOT NULL
"""

TIME_PARTS_SQL = """
SELECT DISTINCT timestamp, date_trunc('day', timestamp) AS day_start, date_trunc('hour', timestamp) AS hour_start,
       date_trunc('minute', timestamp) AS minute_start,
       hour(timestamp) + minute(timestamp) / 60.0e0 + second(timestamp) / 3600.0e0 AS decimal_hour
FROM battery_telemetry WHERE timestamp IS NOT NULL
"""

CLAMP_VALUES_SQL = """
SELECT *, CASE WHEN soc_percent IS NOT NULL THEN least(greatest(soc_percent, 0.0e0), 100.0e0) END AS soc_clamped,
       CASE WHEN module_voltage_V IS NOT NULL THEN least(greatest(module_voltage_V, 2.5e0), 4.2e0) END AS voltage_clamped
FROM (SELECT DISTINCT * FROM battery_telemetry)
"""

POWER_VS_IRRADIANCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM environment_telemetry), i AS (SELECT DISTINCT * FROM inverter_telemetry)
SELECT coalesce(i.site_id, e.site_id) AS site_id, coalesce(i.timestamp, e.timestamp) AS timestamp,
       i.active_power_output_MW, e.max_solar_radiation_W_m2
FROM i FULL OUTER JOIN e ON i.site_id = e.site_id AND i.timestamp = e.timestamp
"""

THERMAL_RISK_BAND_SQL = """
WITH t AS (SELECT site_id, timestamp, rack_id, max(module_temperature_C) - min(module_temperature_C) AS delta_t_C
           FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN delta_t_C < 5 THEN 'normal' WHEN delta_t_C <= 10 THEN 'concern' WHEN delta_t_C > 10 THEN 'high_risk' END AS risk_band
FROM t
"""

SCAN_LATEST_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM market_prices)
SELECT d.* FROM d JOIN (SELECT site_id, max(snapshot_ts) AS s FROM d GROUP BY 1) l
  ON d.site_id = l.site_id AND d.snapshot_ts = l.s
"""

AVAILABLE_DATES_SQL = "SELECT DISTINCT date FROM environment_telemetry WHERE date IS NOT NULL"

APPROX_MODULE_TEMPERATURE_COUNTS_SQL = """
SELECT site_id, rack_id, battery_module_id, date, count(*) AS readings, max(module_temperature_C) AS max_temperature_C
FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE module_temperature_C IS NOT NULL GROUP BY 1, 2, 3, 4
"""

NULL_PROFILE_SQL = """
WITH e AS (UNPIVOT (SELECT site_id, date, count(*) AS rows,
             count(*) FILTER (WHERE timestamp IS NULL) AS "timestamp",
             count(*) FILTER (WHERE ambient_temp_sensor_01_C IS NULL) AS ambient_temp_sensor_01_C,
             count(*) FILTER (WHERE ambient_temp_sensor_02_C IS NULL) AS ambient_temp_sensor_02_C,
             count(*) FILTER (WHERE ambient_temp_sensor_03_C IS NULL) AS ambient_temp_sensor_03_C,
             count(*) FILTER (WHERE ambient_temp_sensor_04_C_HIGH_ANOMALY IS NULL) AS ambient_temp_sensor_04_C_HIGH_ANOMALY,
             count(*) FILTER (WHERE ambient_temp_sensor_05_C_LOW_ANOMALY IS NULL) AS ambient_temp_sensor_05_C_LOW_ANOMALY,
             count(*) FILTER (WHERE max_solar_radiation_W_m2 IS NULL) AS max_solar_radiation_W_m2,
             count(*) FILTER (WHERE grid_condition_ok IS NULL) AS grid_condition_ok
           FROM environment_telemetry GROUP BY 1, 2)
           ON COLUMNS(* EXCLUDE (site_id, date, rows)) INTO NAME column_name VALUE null_values),
i AS (UNPIVOT (SELECT site_id, date, count(*) AS rows,
             count(*) FILTER (WHERE timestamp IS NULL) AS "timestamp",
             count(*) FILTER (WHERE inverter_efficiency_percent IS NULL) AS inverter_efficiency_percent,
             count(*) FILTER (WHERE active_power_output_MW IS NULL) AS active_power_output_MW,
             count(*) FILTER (WHERE reactive_power_MVAR IS NULL) AS reactive_power_MVAR
           FROM inverter_telemetry GROUP BY 1, 2)
           ON COLUMNS(* EXCLUDE (site_id, date, rows)) INTO NAME column_name VALUE null_values),
b AS (UNPIVOT (SELECT site_id, date, count(*) AS rows,
             count(*) FILTER (WHERE timestamp IS NULL) AS "timestamp",
             count(*) FILTER (WHERE rack_id IS NULL) AS rack_id,
             count(*) FILTER (WHERE battery_module_id IS NULL) AS battery_module_id,
             count(*) FILTER (WHERE module_voltage_V IS NULL) AS module_voltage_V,
             count(*) FILTER (WHERE rack_total_current_A IS NULL) AS rack_total_current_A,
             count(*) FILTER (WHERE module_temperature_C IS NULL) AS module_temperature_C,
             count(*) FILTER (WHERE soc_percent IS NULL) AS soc_percent
           FROM battery_telemetry GROUP BY 1, 2)
           ON COLUMNS(* EXCLUDE (site_id, date, rows)) INTO NAME column_name VALUE null_values)
SELECT 'environment' AS table_name, site_id, date, column_name, rows, null_values, null_values > 0 AS has_nulls FROM e
UNION ALL SELECT 'inverter', site_id, date, column_name, rows, null_values, null_values > 0 FROM i
UNION ALL SELECT 'battery', site_id, date, column_name, rows, null_values, null_values > 0 FROM b
"""

DAILY_FLEET_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM inverter_telemetry),
t AS (
  SELECT site_id, date,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) > 0 THEN active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS d,
         SUM(CASE WHEN coalesce(active_power_output_MW, 0) < 0 THEN -active_power_output_MW * (10.0e0/60.0e0) ELSE 0.0e0 END) AS c,
         count(DISTINCT {_slot('timestamp')}) FILTER (WHERE CAST({_slot('timestamp')} AS DATE) = date) AS present
  FROM r GROUP BY site_id, date),
e AS (SELECT site_id, date, max(ambient_temp_sensor_01_C) AS amb FROM environment_telemetry GROUP BY 1, 2),
b AS (SELECT *, {_slot('timestamp')} AS m FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE timestamp IS NOT NULL),
spread AS (SELECT site_id, CAST(m AS DATE) AS date, max(dt) AS max_rack_delta_C FROM
            (SELECT site_id, rack_id, m, max(module_temperature_C) - min(module_temperature_C) AS dt FROM b GROUP BY 1, 2, 3)
           GROUP BY 1, 2),
s AS (SELECT site_id, m, quantile_cont(module_temperature_C, 0.5) AS med, stddev_samp(module_temperature_C) AS sd
      FROM b WHERE module_temperature_C IS NOT NULL GROUP BY 1, 2),
al AS (SELECT b.site_id, CAST(b.m AS DATE) AS date, count(*) AS n FROM b JOIN s USING (site_id, m)
       WHERE b.module_temperature_C IS NOT NULL
         AND abs((b.module_temperature_C - s.med) / CASE WHEN s.sd = 0 THEN 1e-6 ELSE s.sd END) > 3.0e0
       GROUP BY 1, 2)
SELECT t.site_id, t.date, t.d AS total_discharged_MWh, t.c AS total_charged_MWh,
       CASE WHEN t.c > 0 THEN 100.0e0 * t.d / t.c ELSE 0.0e0 END AS rte_percent,
       e.amb AS max_ambient_temp_C, spread.max_rack_delta_C, coalesce(al.n, 0) AS thermal_alerts,
       144 - t.present AS missing_inverter_slots
FROM t LEFT JOIN e USING (site_id, date) LEFT JOIN spread USING (site_id, date) LEFT JOIN al USING (site_id, date)
"""

INTERNAL_RESISTANCE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM battery_telemetry),
h AS (SELECT * FROM d WHERE module_voltage_V IS NOT NULL AND rack_total_current_A IS NOT NULL
      AND (rack_total_current_A > 5.0e0 OR rack_total_current_A < -5.0e0)),
f AS (SELECT site_id, rack_id, battery_module_id, date,
       CASE WHEN min(rack_total_current_A) < max(rack_total_current_A) THEN -regr_slope(module_voltage_V, rack_total_current_A) END AS resistance_ohm,
       CASE WHEN min(rack_total_current_A) < max(rack_total_current_A) AND min(module_voltage_V) < max(module_voltage_V)
            THEN power(corr(module_voltage_V, rack_total_current_A), 2) END AS r_squared,
       count(*) AS samples
      FROM h GROUP BY 1, 2, 3, 4),
b AS (SELECT site_id, rack_id, battery_module_id, arg_min(resistance_ohm, date) AS base
      FROM f WHERE resistance_ohm IS NOT NULL GROUP BY 1, 2, 3)
SELECT f.*, f.resistance_ohm - b.base AS change_ohm FROM f LEFT JOIN b USING (site_id, rack_id, battery_module_id)
"""

FILTER_RACKS_SQL = "SELECT * FROM battery_telemetry WHERE rack_id IN ('rack_01', 'rack_02')"

FILTER_MODULES_SQL = """
SELECT * FROM battery_telemetry WHERE rack_id IN ('rack_01', 'rack_02')
  AND battery_module_id IN ('battery_module_01', 'battery_module_02')
"""

SORT_BY_TIME_SQL = "SELECT * FROM battery_telemetry"

MODULE_SERIES_SQL = """
SELECT site_id, rack_id, battery_module_id, timestamp, module_voltage_V, module_temperature_C
FROM (SELECT DISTINCT * FROM battery_telemetry)
"""

SCAN_TELEMETRY_DAYS_SQL = "SELECT * FROM battery_telemetry"

GRID_FAULT_SUMMARY_SQL = """
SELECT site_id, date, count(*) AS readings, count(*) FILTER (WHERE grid_condition_ok = 0) AS fault_readings,
       100.0e0 * count(*) FILTER (WHERE grid_condition_ok = 0) / count(*) AS fault_percent,
       min(timestamp) FILTER (WHERE grid_condition_ok = 0) AS first_fault_ts,
       max(timestamp) FILTER (WHERE grid_condition_ok = 0) AS last_fault_ts
FROM (SELECT DISTINCT * FROM environment_telemetry) GROUP BY 1, 2
"""

DAILY_RISK_BANDS_SQL = f"""
WITH s AS (SELECT site_id, rack_id, {_slot('timestamp')} AS m,
                  max(module_temperature_C) - min(module_temperature_C) AS d
           FROM battery_telemetry WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT site_id, CAST(m AS DATE) AS date, count(*) AS rack_slots,
       count(*) FILTER (WHERE d < 5) AS normal_slots, count(*) FILTER (WHERE d >= 5 AND d <= 10) AS concern_slots,
       count(*) FILTER (WHERE d > 10) AS high_risk_slots, max(d) AS max_delta_t_C
FROM s WHERE d IS NOT NULL GROUP BY 1, 2
"""

RESISTANCE_DRIFT_SQL = """
WITH h AS (SELECT * FROM (SELECT DISTINCT * FROM battery_telemetry)
           WHERE module_voltage_V IS NOT NULL AND rack_total_current_A IS NOT NULL
             AND (rack_total_current_A > 5.0e0 OR rack_total_current_A < -5.0e0)
             AND module_voltage_V > 2.5e0 AND module_voltage_V < 4.2e0),
f AS (SELECT site_id, rack_id, battery_module_id,
             CASE WHEN min(rack_total_current_A) < max(rack_total_current_A)
                  THEN -regr_slope(module_voltage_V, rack_total_current_A) END AS fitted_resistance_ohm,
             count(*) AS samples FROM h GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT site_id, rack_id, battery_module_id, internal_resistance_ohm AS nominal_resistance_ohm FROM module_specs)
SELECT f.site_id, f.rack_id, f.battery_module_id, s.nominal_resistance_ohm, f.fitted_resistance_ohm, f.samples,
       f.fitted_resistance_ohm - s.nominal_resistance_ohm AS drift_ohm,
       CASE WHEN s.nominal_resistance_ohm > 0
            THEN 100.0e0 * (f.fitted_resistance_ohm - s.nominal_resistance_ohm) / s.nominal_resistance_ohm END AS drift_percent
FROM f LEFT JOIN s USING (site_id, rack_id, battery_module_id)
"""

FIT_INVERTER_EFFICIENCY_CURVE_SQL = """
WITH r AS (SELECT inverter_efficiency_percent AS e, power(active_power_output_MW / 5.0e0, 2) AS x, site_id
           FROM (SELECT DISTINCT * FROM inverter_telemetry)
           WHERE active_power_output_MW IS NOT NULL AND inverter_efficiency_percent IS NOT NULL
             AND inverter_efficiency_percent > 95.0e0 AND inverter_efficiency_percent < 99.5e0)
SELECT site_id,
       CASE WHEN min(x) < max(x) THEN regr_intercept(e, x) END AS c0,
       CASE WHEN min(x) < max(x) THEN -regr_slope(e, x) END AS c2,
       count(*) AS samples,
       CASE WHEN min(x) < max(x) AND min(e) < max(e) THEN power(corr(e, x), 2) END AS r_squared
FROM r GROUP BY site_id
"""

ASSET_ID_SQL = """
WITH p AS (SELECT DISTINCT rack_id, battery_module_id FROM module_specs
           WHERE regexp_full_match(rack_id, 'rack_[0-9]+') AND regexp_full_match(battery_module_id, 'battery_module_[0-9]+'))
SELECT rack_id, battery_module_id, CAST(substr(rack_id, 6) AS BIGINT) AS rack_number,
       CAST(substr(battery_module_id, 16) AS BIGINT) AS module_number,
       'rack_' || lpad(CAST(CAST(substr(rack_id, 6) AS BIGINT) AS VARCHAR), 2, '0') AS canonical_rack_id,
       'battery_module_' || lpad(CAST(CAST(substr(battery_module_id, 16) AS BIGINT) AS VARCHAR), 2, '0') AS canonical_module_id
FROM p
"""

MODULE_CYCLES_DAILY_SQL = f"""
WITH r AS (SELECT *, {_slot('timestamp')} AS m FROM (SELECT DISTINCT * FROM battery_telemetry) WHERE timestamp IS NOT NULL),
s AS (SELECT site_id, rack_id, battery_module_id, m, CAST(m AS DATE) AS day, avg(soc_percent) AS soc
      FROM r GROUP BY 1, 2, 3, 4, 5 HAVING avg(soc_percent) IS NOT NULL),
d AS (SELECT *, abs(soc - lag(soc) OVER (PARTITION BY site_id, rack_id, battery_module_id, day ORDER BY m)) AS moved FROM s)
SELECT site_id, rack_id, battery_module_id, day AS date, count(*) AS slots, min(soc) AS soc_min_percent,
       max(soc) AS soc_max_percent, coalesce(sum(moved), 0.0e0) AS soc_throughput_percent,
       coalesce(sum(moved), 0.0e0) / 200.0e0 AS equivalent_full_cycles
FROM d GROUP BY 1, 2, 3, 4
"""

# Job name -> statement of its full result.
ORACLE_SQL: dict[str, str] = {
    "energy_and_rte": ENERGY_AND_RTE_SQL,
    "temperature_delta": TEMPERATURE_DELTA_SQL,
    "spatial_stats": SPATIAL_STATS_SQL,
    "attach_spatial_stats": ATTACH_SPATIAL_STATS_SQL,
    "thermal_anomalies": THERMAL_ANOMALIES_SQL,
    "price_thresholds": PRICE_THRESHOLDS_SQL,
    "price_extremes": PRICE_EXTREMES_SQL,
    "refresh_market_analytics": PRICE_LABELS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "asset_catalog": ASSET_CATALOG_SQL,
    "internal_resistance": INTERNAL_RESISTANCE_SQL,
    "state_of_energy": STATE_OF_ENERGY_SQL,
    "split_energy": SPLIT_ENERGY_SQL,
    "high_current_samples": HIGH_CURRENT_SAMPLES_SQL,
    "unpivot_sensors": UNPIVOT_SENSORS_SQL,
    "check_inputs": CHECK_INPUTS_SQL,
    "snap_to_grid": SNAP_TO_GRID_SQL,
    "hottest_modules": HOTTEST_MODULES_SQL,
    "fleet_rte_ranking": FLEET_RTE_RANKING_SQL,
    "inverter_efficiency_residual": INVERTER_EFFICIENCY_RESIDUAL_SQL,
    "module_voltage_residual": MODULE_VOLTAGE_RESIDUAL_SQL,
    "sensor_offset_daily": SENSOR_OFFSET_DAILY_SQL,
    "telemetry_coverage": TELEMETRY_COVERAGE_SQL,
    "missing_slots": MISSING_SLOTS_SQL,
    "short_module_id": SHORT_MODULE_ID_SQL,
    "date_keys": DATE_KEYS_SQL,
    "time_parts": TIME_PARTS_SQL,
    "clamp_values": CLAMP_VALUES_SQL,
    "power_vs_irradiance": POWER_VS_IRRADIANCE_SQL,
    "thermal_risk_band": THERMAL_RISK_BAND_SQL,
    "scan_latest_snapshot": SCAN_LATEST_SNAPSHOT_SQL,
    "available_dates": AVAILABLE_DATES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "daily_fleet_report": DAILY_FLEET_REPORT_SQL,
    "internal_resistance_daily": INTERNAL_RESISTANCE_DAILY_SQL,
    "filter_racks": FILTER_RACKS_SQL,
    "filter_modules": FILTER_MODULES_SQL,
    "sort_by_time": SORT_BY_TIME_SQL,
    "module_series": MODULE_SERIES_SQL,
    "scan_telemetry_days": SCAN_TELEMETRY_DAYS_SQL,
    "grid_fault_summary": GRID_FAULT_SUMMARY_SQL,
    "daily_risk_bands": DAILY_RISK_BANDS_SQL,
    "resistance_drift": RESISTANCE_DRIFT_SQL,
    "fit_inverter_efficiency_curve": FIT_INVERTER_EFFICIENCY_CURVE_SQL,
    "asset_id": ASSET_ID_SQL,
    "module_cycles_daily": MODULE_CYCLES_DAILY_SQL,
}
