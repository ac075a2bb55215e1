"""Energy throughput, round-trip efficiency and state of energy from inverter power.

Sign convention: positive active power is discharging, negative is charging. The sampling step
``step_hours`` is a constant; energy never depends on the gaps between readings (gaps are
reported separately by :func:`voltfleet.operators.quality.missing_slots`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.operators.common import distinct_rows

STEP_HOURS = 10.0 / 60.0
POWER = "active_power_output_MW"


def _power() -> Column:
    return F.coalesce(F.col(POWER), F.lit(0.0))


def discharged(step_hours: float = STEP_HOURS) -> Column:
    p = _power()
    return F.when(p > 0, p * F.lit(step_hours)).otherwise(F.lit(0.0))


def charged(step_hours: float = STEP_HOURS) -> Column:
    p = _power()
    return F.when(p < 0, -p * F.lit(step_hours)).otherwise(F.lit(0.0))


def split_energy(inverter: DataFrame, step_hours: float = STEP_HOURS) -> DataFrame:
    """Discharged and charged MWh of every stored reading (NULL or zero power gives 0 and 0)."""
    return inverter.select("site_id", "date", "timestamp", POWER,
                           discharged(step_hours).alias("discharged_MWh"),
                           charged(step_hours).alias("charged_MWh"))


def rte(discharged_col: Column, charged_col: Column) -> Column:
    """Round-trip efficiency in percent; 0 when nothing was charged; never capped."""
    return F.when(charged_col > 0, F.lit(100.0) * discharged_col / charged_col).otherwise(F.lit(0.0))


def energy_and_rte(inverter: DataFrame, by: Sequence[str] = ("site_id", "date"),
                   step_hours: float = STEP_HOURS) -> DataFrame:
    """Discharged and charged MWh and round-trip efficiency per group of distinct readings."""
    keys = list(by)
    # Exact repeats go first (map-side partial de-duplication), then partial sums per group:
    # both shuffles stay balanced however many rows a single site holds.
    totals = (distinct_rows(inverter)
              .groupBy(*keys)
              .agg(F.sum(discharged(step_hours)).alias("total_discharged_MWh"),
                   F.sum(charged(step_hours)).alias("total_charged_MWh")))
    return totals.withColumn("rte_percent", rte(F.col("total_discharged_MWh"), F.col("total_charged_MWh")))


def state_of_energy(inverter: DataFrame, by: Sequence[str] = ("site_id", "date"),
                    step_hours: float = STEP_HOURS) -> DataFrame:
    """Running charged-minus-discharged MWh through each group, in time order.

    Rows with equal timestamps share one value (a RANGE frame), the sum restarts with each group
    and may go negative. The last value of a day equals charged minus discharged of
    :func:`energy_and_rte`.
    """
    keys = list(by)
    w = (Window.partitionBy(*keys).orderBy(F.col("timestamp").asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = distinct_rows(inverter, cluster_by=keys)
    net = charged(step_hours) - discharged(step_hours)
    return rows.select(*keys, "timestamp", POWER, F.sum(net).over(w).alias("state_of_energy_MWh"))


def power_vs_irradiance(environment: DataFrame, inverter: DataFrame) -> DataFrame:
    """Inverter power and measured solar radiation of each site on one time axis (full outer join).

    Both sides are de-duplicated and joined on the same hash partitioning of
    (``site_id``, ``timestamp``), so the plan has one shuffle per side.
    """
    keys = ["site_id", "timestamp"]
    env = distinct_rows(environment, cluster_by=keys).select(*keys, "max_solar_radiation_W_m2")
    inv = distinct_rows(inverter, cluster_by=keys).select(*keys, POWER)
    joined = inv.alias("i").join(env.alias("e"),
                                 (F.col("i.site_id") == F.col("e.site_id"))
                                 & (F.col("i.timestamp") == F.col("e.timestamp")), "full")
    return joined.select(F.coalesce("i.site_id", "e.site_id").alias("site_id"),
                         F.coalesce("i.timestamp", "e.timestamp").alias("timestamp"),
                         F.col(f"i.{POWER}").alias(POWER),
                         F.col("e.max_solar_radiation_W_m2").alias("max_solar_radiation_W_m2"))
