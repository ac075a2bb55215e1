"""Asset selection, catalogues and per-module series of battery telemetry."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfleet.operators.common import first_of_equals
from voltfleet.schemas import AMBIENT_SENSORS

CURRENT = "rack_total_current_A"
#: About 10 MB of rack and module ids.
BROADCAST_PAIRS = 100_000


def filter_racks(battery: DataFrame, racks: Iterable[str]) -> DataFrame:
    """Rows whose ``rack_id`` equals one of ``racks`` exactly; an empty choice gives no rows."""
    chosen = sorted(set(racks))
    if not chosen:
        return battery.where(F.lit(False))
    return battery.where(F.col("rack_id").isin(chosen))


def filter_modules(battery: DataFrame, racks: Iterable[str], modules: Iterable[Sequence[str]]) -> DataFrame:
    """Rows of the chosen (rack, module) pairs whose rack is also among ``racks``.

    The pairs become a frame for a left semi join, which keeps every matching row (repeats
    included). Up to ``BROADCAST_PAIRS`` of them are broadcast, so the readings stay where they are;
    longer lists are joined as Spark sees fit.
    """
    chosen_racks = set(racks)
    pairs = sorted({(r, m) for r, m in modules if r in chosen_racks})
    if not pairs:
        return battery.where(F.lit(False))
    spark = battery.sparkSession
    wanted = spark.createDataFrame(pairs, "rack_id string, battery_module_id string")
    if len(pairs) <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    return (filter_racks(battery, chosen_racks)
            .join(wanted, ["rack_id", "battery_module_id"], "left_semi")
            .select(*battery.columns))


def high_current_samples(battery: DataFrame, threshold_a: float = 5.0) -> DataFrame:
    """Rows with current strictly above ``threshold_a`` or below its negative.

    Written as two comparisons rather than ``abs`` so the filter is pushed into the Parquet scan.
    """
    return battery.where(is_high_current(threshold_a))


def is_high_current(threshold_a: float = 5.0) -> Column:
    """Whether a reading's current is strictly above ``threshold_a`` or below its negative."""
    i = F.col(CURRENT)
    return (i > F.lit(threshold_a)) | (i < F.lit(-threshold_a))


def asset_catalog(battery: DataFrame) -> DataFrame:
    """Sorted distinct racks and modules of each site and the number of racks.

    Sets are collected with partial aggregation, so a site holding a large share of all rows
    is combined on the map side before the shuffle.
    """
    return (battery.groupBy("site_id")
            .agg(F.sort_array(F.collect_set("rack_id")).alias("racks"),
                 F.sort_array(F.collect_set("battery_module_id")).alias("modules"))
            .select("site_id", "racks", F.size("racks").cast("bigint").alias("rack_count"), "modules"))


def module_series(battery: DataFrame) -> DataFrame:
    """Voltage and temperature of each module over time, ordered by module and then time.

    Readings are dealt out in ranges of the final order, which bring equal ones together too, so
    removing repeats and ordering take one shuffle.
    """
    order = ["site_id", "rack_id", "battery_module_id", F.col("timestamp").asc_nulls_last()]
    shown = ["site_id", "rack_id", "battery_module_id", "timestamp", "module_voltage_V", "module_temperature_C"]
    rows = first_of_equals(battery.repartitionByRange(*order), shown)
    return rows.select(*shown).orderBy(*order)


def sort_by_time(battery: DataFrame) -> DataFrame:
    """All stored rows in time order, missing times last, asset ids breaking ties."""
    return battery.orderBy(F.col("timestamp").asc_nulls_last(), "site_id", "rack_id", "battery_module_id")


def unpivot_sensors(environment: DataFrame, sensors: Sequence[str] = AMBIENT_SENSORS) -> DataFrame:
    """One row per stored reading and ambient sensor; missing values stay as NULL rows."""
    return environment.unpivot(["site_id", "timestamp"], list(sensors), "sensor", "temperature")
