"""Rack temperature spread, site-wide temperature statistics and thermal anomaly scores.

Groups use either the exact reading time (``timestamp``), as the dashboard did, or the nearest
10-minute slot (``slot_ts``), which undoes the per-reading clock jitter. A site-wide group holds
every module of a site at one instant, so a hub site that gains racks makes its groups grow with
the fleet. Readings are therefore dealt out by site and time together, which spreads a hub site over
as many groups as it has times. That one shuffle serves the removal of repeats, the statistics of
each group and their way back to its readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import slot_date, slot_start
from voltfleet.operators.common import distinct_rows

TEMP = "module_temperature_C"
ZERO_STD_REPLACEMENT = 1e-6
#: A site at one time and at one sampling mark. The time comes first because rows sort faster by it.
SITE_TIME = ("timestamp", "site_id")
SITE_SLOT = ("slot_ts", "site_id")


def with_slot(battery: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``slot_ts`` (nearest 10-minute mark) and ``slot_date`` (its day); NULL time gives NULL."""
    return battery.withColumn("slot_ts", slot_start(ts)).withColumn("slot_date", slot_date(ts))


def snap_to_grid(battery: DataFrame) -> DataFrame:
    """Distinct readings with their nearest sampling slot and the slot's day."""
    return with_slot(distinct_rows(battery, SITE_TIME))


def temperature_delta(battery: DataFrame, time_col: str = "timestamp", grid: bool = False) -> DataFrame:
    """Hottest, coldest and spread of module temperature per site, time and rack; repeats cannot change them.

    ``grid=True`` groups by the nearest 10-minute slot instead of the exact time, so jittered
    readings of one slot share a group; the time column is then ``slot_ts``.
    """
    frame = battery.where(F.col("timestamp").isNotNull())
    if grid:
        frame = frame.withColumn("slot_ts", slot_start("timestamp"))
        time_col = "slot_ts"
    return (frame.groupBy("site_id", time_col, "rack_id")
            .agg(F.max(TEMP).alias("max_temperature_C"), F.min(TEMP).alias("min_temperature_C"))
            .withColumn("delta_t_C", F.col("max_temperature_C") - F.col("min_temperature_C")))


def thermal_risk_band(delta: DataFrame) -> DataFrame:
    """Classify each rack spread: under 5 degC normal, 5 to 10 concern, over 10 high risk."""
    d = F.col("delta_t_C")
    band = (F.when(d < 5, "normal").when(d <= 10, "concern").when(d > 10, "high_risk"))
    time_col = "timestamp" if "timestamp" in delta.columns else "slot_ts"
    return delta.select("site_id", time_col, "rack_id", "delta_t_C", band.alias("risk_band"))


def with_group_stats(rows: DataFrame, by: Sequence[str], value: str = TEMP) -> DataFrame:
    """Add the count, exact median and sample deviation of ``value`` over each row's group of ``by``.

    Rows with a NULL key belong to no group and get NULL statistics.
    """
    group = Window.partitionBy(*by)
    complete = reduce(and_, [F.col(k).isNotNull() for k in by])
    stats = {"readings": F.count(value), "spatial_median": F.median(value), "spatial_std": F.stddev_samp(value)}
    return rows.withColumns({name: F.when(complete, stat.over(group)) for name, stat in stats.items()})


def spatial_stats(battery: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Number, median and sample standard deviation of module temperatures per site and time."""
    by = [time_col, "site_id"]
    rows = with_group_stats(distinct_rows(battery.dropna(subset=by), by), by)
    return rows.select("site_id", time_col, "readings", "spatial_median", "spatial_std").distinct()


def attach_spatial_stats(battery: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Every distinct reading with the median and deviation of its site's temperatures at its time.

    A reading without a time belongs to no group and gets NULL statistics.
    """
    by = [time_col, "site_id"]
    return with_group_stats(distinct_rows(battery, by), by).drop("readings")


def z_score(value: Column, median: Column, std: Column) -> Column:
    """Score against a median and deviation; a deviation of exactly 0 becomes 1e-6."""
    safe = F.when(std == 0, F.lit(ZERO_STD_REPLACEMENT)).otherwise(std)
    return (value - median) / safe


def thermal_anomalies(battery: DataFrame, threshold_sigma: float = 3.0, value_col: str = TEMP,
                      by: Sequence[str] = SITE_TIME, strict: bool = False) -> DataFrame:
    """Score each distinct reading against the median and sample deviation of its group.

    ``temperature_z_score`` is NULL for a group of one, a NULL value or a NULL time;
    ``is_thermal_anomaly`` is true when the absolute score is strictly above ``threshold_sigma``.
    Without a ``value_col`` column every row scores 0 and is not an anomaly, as the dashboard
    did; ``strict=True`` raises instead.
    """
    if value_col not in battery.columns:
        if strict:
            raise ValueError(f"no column {value_col!r} to score")
        return battery.select("*", F.lit(0.0).alias("temperature_z_score"), F.lit(False).alias("is_thermal_anomaly"))
    rows = with_group_stats(distinct_rows(battery, by), by, value_col)
    z = z_score(F.col(value_col), F.col("spatial_median"), F.col("spatial_std"))
    scored = rows.select(*battery.columns, z.alias("temperature_z_score"))
    flag = F.coalesce(F.abs(F.col("temperature_z_score")) > F.lit(float(threshold_sigma)), F.lit(False))
    return scored.withColumn("is_thermal_anomaly", flag)


def slot_readings(battery: DataFrame) -> DataFrame:
    """Distinct readings that have a time, with ``slot_ts`` and ``slot_date`` added, partitioned by site and slot."""
    rows = battery.where(F.col("timestamp").isNotNull()).withColumn("slot_ts", slot_start("timestamp"))
    return distinct_rows(rows, SITE_SLOT).withColumn("slot_date", F.to_date("slot_ts"))


def slot_thermal_scores(battery: DataFrame) -> DataFrame:
    """Every distinct reading with a time, scored against its site and slot; a missing temperature has no score."""
    return score_slots(slot_readings(battery))


def score_slots(readings: DataFrame, by: Sequence[str] = SITE_SLOT) -> DataFrame:
    """Add ``temperature_z_score`` to readings without repeats that know their slot; ``by`` names site and slot."""
    return (with_group_stats(readings, by)
            .withColumn("temperature_z_score", z_score(F.col(TEMP), F.col("spatial_median"), F.col("spatial_std")))
            .drop("readings", "spatial_median", "spatial_std"))


def slot_thermal_alerts(battery: DataFrame, threshold_sigma: float = 3.0) -> DataFrame:
    """Readings whose temperature is more than ``threshold_sigma`` deviations from the site's median at their slot."""
    return alerting(slot_thermal_scores(battery.where(F.col(TEMP).isNotNull())), threshold_sigma)


def is_alert(threshold_sigma: float = 3.0) -> Column:
    """Whether a scored reading is more than ``threshold_sigma`` deviations from the median; NULL without a score."""
    return F.abs(F.col("temperature_z_score")) > F.lit(float(threshold_sigma))


def alerting(scored: DataFrame, threshold_sigma: float = 3.0) -> DataFrame:
    """The alerts among scored readings."""
    alerts = scored.where(is_alert(threshold_sigma))
    return alerts.select("site_id", "slot_ts", "rack_id", "battery_module_id", "timestamp", TEMP,
                         "temperature_z_score", "slot_date")


def slot_rack_delta(battery: DataFrame) -> DataFrame:
    """Spread of module temperature per site, rack and 10-minute slot, with the number of readings."""
    rows = slot_readings(battery)
    return (rows.groupBy("site_id", "rack_id", "slot_ts")
            .agg(F.max(TEMP).alias("max_temperature_C"), F.min(TEMP).alias("min_temperature_C"),
                 F.count(TEMP).alias("readings"))
            .withColumn("delta_t_C", F.col("max_temperature_C") - F.col("min_temperature_C")))


def slot_rack_spread(battery: DataFrame) -> DataFrame:
    """Largest minus smallest module temperature per site, rack and 10-minute slot (NULL without temperatures).

    Max and min cannot change with repeated rows, so the readings are reduced with map-side partial
    aggregation straight from the scan.
    """
    rows = with_slot(battery.where(F.col("timestamp").isNotNull()))
    return rows.groupBy("site_id", "rack_id", "slot_ts").agg((F.max(TEMP) - F.min(TEMP)).alias("delta_t_C"))


def slot_module_range(battery: DataFrame) -> DataFrame:
    """Per site and 10-minute slot: lowest and highest module voltage, highest temperature and widest rack spread.

    Readings are reduced by rack first, so the slots of a site with many racks are combined in many tasks.
    """
    racks = with_slot(battery.where(F.col("timestamp").isNotNull())).groupBy("site_id", "rack_id", "slot_ts").agg(
        F.min("module_voltage_V").alias("low"), F.max("module_voltage_V").alias("high"), F.min(TEMP).alias("cold"), F.max(TEMP).alias("hot"))
    return racks.groupBy("site_id", "slot_ts").agg(
        F.min("low").alias("min_voltage_V"), F.max("high").alias("max_voltage_V"), F.max("hot").alias("max_temperature_C"),
        F.max(F.col("hot") - F.col("cold")).alias("max_rack_delta_C"))


def hottest_modules(battery: DataFrame, k: int = 20, threshold_sigma: float = 3.0) -> DataFrame:
    """Modules with the most slot alerts over the whole period, best ``k`` ranks with ties kept."""
    alerts = slot_thermal_alerts(battery, threshold_sigma)
    per_module = (alerts.groupBy("site_id", "rack_id", "battery_module_id")
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.max(F.abs("temperature_z_score")).alias("max_abs_z")))
    # A rank filter lets Spark keep only each partition's top ranks (ties included) before the
    # single ordered partition, so the global ranking never gathers every module in one task.
    ranked = per_module.withColumn("alert_rank", F.rank().over(Window.orderBy(F.col("alerts").desc())).cast("int"))
    return ranked.where(F.col("alert_rank") <= k).select("site_id", "rack_id", "battery_module_id", "alerts",
                                                         "max_abs_z", "alert_rank")


def daily_risk_bands(battery: DataFrame) -> DataFrame:
    """Per site and slot day, how many rack spreads (per 10-minute slot) fall in each risk band.

    Spreads are taken on the nearest-slot grid, so jittered readings of one slot are compared
    with each other; rack-slots without any temperature are not counted.
    """
    spreads = slot_rack_delta(battery).where(F.col("delta_t_C").isNotNull())
    banded = thermal_risk_band(spreads.select("site_id", "slot_ts", "rack_id", "delta_t_C"))
    counts = banded.groupBy("site_id", F.to_date("slot_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rack_slots"),
        *[F.count_if(F.col("risk_band") == band).alias(f"{band}_slots") for band in ("normal", "concern", "high_risk")],
        F.max("delta_t_C").alias("max_delta_t_C"))
    return counts
