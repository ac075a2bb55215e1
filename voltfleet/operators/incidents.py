"""Outages, grid faults and thermal alerts as incidents with a start and an end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import STEP_MINUTES, slot_number, slot_start
from voltfleet.operators.quality import missing_slots
from voltfleet.operators.thermal import slot_thermal_alerts

ASSET = ("kind", "site_id", "rack_id", "battery_module_id")


def incident_events(environment: DataFrame, inverter: DataFrame, battery: DataFrame) -> DataFrame:
    """Everything that goes wrong at a 10-minute mark: kind, site_id, rack_id, battery_module_id, slot_ts."""
    outages = missing_slots({"environment": environment, "inverter": inverter, "battery": battery}).select(
        F.concat("table_name", F.lit("_outage")).alias("kind"), "site_id", "rack_id", "battery_module_id", "slot_ts")
    faults = environment.where((F.col("grid_condition_ok") == 0) & F.col("timestamp").isNotNull()).select(
        F.lit("grid_fault").alias("kind"), "site_id", slot_start("timestamp").alias("slot_ts"))
    alerts = slot_thermal_alerts(battery).select(F.lit("thermal_alert").alias("kind"), "site_id", "rack_id", "battery_module_id", "slot_ts")
    return outages.unionByName(faults, allowMissingColumns=True).unionByName(alerts)


def join_events(events: DataFrame) -> DataFrame:
    """Events of one kind and asset at consecutive marks as one incident, across midnight too.

    Within a run of consecutive marks the mark's number grows as fast as its rank, so their
    difference names the run. An asset's marks are bounded by the time span, not by the fleet.
    """
    marks = events.distinct().withColumn("number", slot_number("slot_ts"))
    rank = F.row_number().over(Window.partitionBy(*ASSET).orderBy("number"))
    runs = marks.withColumn("run", F.col("number") - rank).groupBy(*ASSET, "run")
    return runs.agg(F.min("slot_ts").alias("first_slot"), F.max("slot_ts").alias("last_slot"),
                    (F.count(F.lit(1)) * STEP_MINUTES).alias("duration_minutes")).drop("run")


def incident_log(environment: DataFrame, inverter: DataFrame, battery: DataFrame) -> DataFrame:
    """Incidents of the fleet: kind, asset, first and last mark and length. Incidents of one asset and kind never touch."""
    return join_events(incident_events(environment, inverter, battery))
