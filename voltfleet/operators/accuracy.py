"""How far weather forecasts miss what sites then measure, by hours of lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfleet.operators.weather import refresh_weather

#: Forecast figure, the sensor that measures it, and the names of its count and errors.
FIGURES = (("temperature_2m", "ambient_temp_sensor_01_C", "temperature", "C"),
           ("global_radiation", "max_solar_radiation_W_m2", "radiation", "W_m2"))


def seconds_since_epoch(ts: str) -> Column:
    """Wall-clock seconds with their fraction, free of any time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)")
    return days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), F.col(ts))


def measured_weather(environment: DataFrame) -> DataFrame:
    """Mean measured temperature and radiation of each site and exact time, over distinct rows."""
    return environment.where(F.col("timestamp").isNotNull()).distinct().groupBy("site_id", "timestamp").agg(
        *(F.avg(sensor).alias(f"measured_{name}") for _, sensor, name, _ in FIGURES))


def newest_of_snapshot(hourly: DataFrame) -> DataFrame:
    """Forecast hours without those of payloads that another payload of the same site and snapshot time replaced."""
    newest = hourly.groupBy("site_id", "snapshot_ts").agg(F.max("payload_id").alias("payload_id"))
    return hourly.join(newest, ["site_id", "snapshot_ts", "payload_id"], "left_semi")


def forecast_accuracy(payloads: DataFrame, environment: DataFrame) -> DataFrame:
    """Per site and whole hours of lead time: number, mean and mean size of the errors of temperature and radiation."""
    hourly = newest_of_snapshot(refresh_weather(payloads)[0]).select("site_id", "snapshot_ts", "timestamp", *(f for f, *_ in FIGURES))
    ahead = seconds_since_epoch("timestamp") - seconds_since_epoch("snapshot_ts")
    paired = hourly.withColumn("lead_hours", F.floor(ahead / 3_600).cast("int")).where("lead_hours >= 0").join(measured_weather(environment), ["site_id", "timestamp"])
    errors = paired.select("site_id", "lead_hours", *((F.col(f) - F.col(f"measured_{name}")).alias(name) for f, _, name, _ in FIGURES))
    figures = [figure for _, _, name, unit in FIGURES for figure in (
        F.count(name).alias(f"{name}_pairs"), F.avg(name).alias(f"{name}_bias_{unit}"), F.avg(F.abs(name)).alias(f"{name}_mae_{unit}"))]
    return errors.groupBy("site_id", "lead_hours").agg(*figures).where("temperature_pairs > 0 OR radiation_pairs > 0")
