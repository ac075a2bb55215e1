"""Data-quality checks: input presence, NULL profiles, sampling-grid coverage and sensor offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfleet.functions.columns import SLOTS_PER_DAY, STEP_MINUTES, at_minute, slot_date, slot_number
from voltfleet.operators.common import distinct_rows
from voltfleet.schemas import AMBIENT_SENSORS

# A day's slots are kept as bits of numbers that hold so many each.
WORD = 48

# Columns that identify an asset in each telemetry table.
ASSET_KEYS = {
    "environment": ("site_id",),
    "inverter": ("site_id",),
    "battery": ("site_id", "rack_id", "battery_module_id"),
}


def check_inputs(environment: DataFrame, inverter: DataFrame, battery: DataFrame) -> DataFrame:
    """Distinct row counts of each telemetry table per site and landed day, and whether all three exist.

    Counts are computed per table, tagged and unioned, then folded into one row per site and day
    by a single small aggregation instead of a chain of outer joins.
    """
    parts = []
    for name, frame in (("environment", environment), ("inverter", inverter), ("battery", battery)):
        parts.append(distinct_rows(frame, ("timestamp", "site_id")).groupBy("site_id", "date")
                     .agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name)))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def rows_of(name: str):
        return F.coalesce(F.sum(F.when(F.col("table_name") == name, F.col("n"))), F.lit(0)).cast("bigint")

    out = counts.groupBy("site_id", "date").agg(rows_of("environment").alias("environment_rows"),
                                                rows_of("inverter").alias("inverter_rows"),
                                                rows_of("battery").alias("battery_rows"))
    return out.withColumn("ready", (F.col("environment_rows") > 0) & (F.col("inverter_rows") > 0)
                          & (F.col("battery_rows") > 0))


def null_profile(frame: DataFrame, table_name: str, keys: tuple[str, ...] = ("site_id", "date")) -> DataFrame:
    """Per key group and column: stored rows, NULL values and whether any are NULL.

    One aggregation counts every column at once; the result is unpivoted to one row per column.
    """
    columns = [c for c in frame.columns if c not in keys]
    agg = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                   *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
    stacked = agg.select(*keys, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_values"))
        for i, c in enumerate(columns)])).alias("_c"))
    return stacked.select(F.lit(table_name).alias("table_name"), *keys, "_c.column_name", "rows",
                          F.col("_c.null_values").cast("bigint").alias("null_values"),
                          (F.col("_c.null_values") > 0).alias("has_nulls"))


def _slots(frame: DataFrame, table_name: str) -> DataFrame:
    """Asset, slot index and slot day of the readings that have a time."""
    keys = ASSET_KEYS[table_name]
    n = slot_number("timestamp")
    return (frame.where(F.col("timestamp").isNotNull())
            .select(*keys, slot_date("timestamp").alias("day"), (n % SLOTS_PER_DAY).cast("int").alias("slot_index")))


def missing_slots(tables: dict[str, DataFrame]) -> DataFrame:
    """Slots of each asset's reporting days at which it sent no reading.

    Per asset and day the present slots are bits of three numbers, which tasks combine before
    the shuffle, and the missing ones are the bits not set: no join against a generated grid.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot_index") % WORD).cast("int"))
    words = [F.bit_or(F.when(F.floor(F.col("slot_index") / WORD) == w, bit).otherwise(F.lit(0).cast("long"))) for w in range(SLOTS_PER_DAY // WORD)]
    absent = lambda i: F.call_function("getbit", F.get("_have", F.floor(i / WORD).cast("int")), i % WORD) == 0
    out = None
    for name, frame in tables.items():
        keys = ASSET_KEYS[name]
        per_day = _slots(frame, name).groupBy(*keys, "day").agg(F.array(*words).alias("_have"))
        missing = per_day.select(*keys, "day", F.explode(
            F.filter(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)), absent)).alias("slot_index"))
        rows = missing.select(
            F.lit(name).alias("table_name"), "site_id",
            (F.col("rack_id") if "rack_id" in keys else F.lit(None).cast("string")).alias("rack_id"),
            (F.col("battery_module_id") if "battery_module_id" in keys else F.lit(None).cast("string"))
            .alias("battery_module_id"),
            at_minute(F.col("day"), F.col("slot_index") * STEP_MINUTES).alias("slot_ts"))
        out = rows if out is None else out.unionByName(rows)
    return out


def telemetry_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of expected 10-minute readings that arrived, per table, site and slot day."""
    out = None
    for name, frame in tables.items():
        keys = ASSET_KEYS[name]
        present = _slots(frame, name).distinct()
        per_asset = present.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("_slots"))
        per_site = per_asset.groupBy("site_id", "day").agg(
            F.count(F.lit(1)).alias("assets"), F.sum("_slots").alias("slots_present"))
        rows = per_site.select(
            F.lit(name).alias("table_name"), "site_id", F.col("day").alias("date"),
            F.col("assets").cast("bigint").alias("assets"),
            F.col("slots_present").cast("bigint").alias("slots_present"),
            (F.lit(100.0) * F.col("slots_present") / (F.lit(float(SLOTS_PER_DAY)) * F.col("assets")))
            .alias("coverage_percent"))
        out = rows if out is None else out.unionByName(rows)
    return out


def row_median(values: list) -> F.Column:
    """Median of the non-NULL values among columns of one row (mean of the middle two for an even count)."""
    arr = F.array_sort(F.filter(F.array(*values), lambda x: x.isNotNull()))
    n = F.size(arr)
    mid = (n / 2).cast("int")
    odd = F.get(arr, mid)
    even = (F.get(arr, mid - 1) + F.get(arr, mid)) / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def sensor_offset_daily(environment: DataFrame, sensors=AMBIENT_SENSORS) -> DataFrame:
    """How far each ambient sensor reads from the median of the site's sensors, per site and day."""
    rows = distinct_rows(environment).withColumn("_median", row_median([F.col(c) for c in sensors]))
    long = rows.select("site_id", "date", "_median", F.explode(F.array(*[
        F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in sensors])).alias("_s"))
    offsets = long.where(F.col("_s.value").isNotNull()).select(
        "site_id", "date", F.col("_s.sensor").alias("sensor"), (F.col("_s.value") - F.col("_median")).alias("offset"))
    return offsets.groupBy("site_id", "date", "sensor").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("offset").alias("mean_offset_C"),
        F.max(F.abs("offset")).alias("max_abs_offset_C"))


def grid_fault_summary(environment: DataFrame) -> DataFrame:
    """Per site and landed day: readings, readings reporting a grid fault, their share, first and last fault time.

    A fault is a distinct environment reading with ``grid_condition_ok = 0``; readings without the
    flag count as readings but not as faults.
    """
    rows = distinct_rows(environment)
    fault = F.col("grid_condition_ok") == 0
    out = rows.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(fault).alias("fault_readings"),
        F.min(F.when(fault, F.col("timestamp"))).alias("first_fault_ts"),
        F.max(F.when(fault, F.col("timestamp"))).alias("last_fault_ts"))
    return out.select("site_id", "date", "readings", "fault_readings",
                      (F.lit(100.0) * F.col("fault_readings") / F.col("readings")).alias("fault_percent"),
                      "first_fault_ts", "last_fault_ts")
