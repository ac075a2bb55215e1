"""What a site can earn by storing energy: best schedules, actual trades and the replay of price labels.

A day's prices are those of the last market snapshot taken on that day, one per hour. Prices of one
site-day are a few dozen values, so they are gathered into one row, and every schedule is worked out
inside its own row; the work spreads over sites and days.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import at_minute
from voltfleet.operators.energy import POWER, STEP_HOURS
from voltfleet.operators.market import PRICE, label_prices

#: Share of the energy taken from the store that reaches the market.
EFFICIENCY = 0.9
#: Site-days whose schedules are computed side by side.
TOGETHER = 256

_PLANNED = ("site_id string, day date, steps array<struct<timestamp: timestamp_ntz, price_eur_mwh: double>>, "
            "plan array<struct<charged_MWh: double, discharged_MWh: double, stored_MWh: double, revenue_eur: double>>")


def day_prices(market: DataFrame) -> DataFrame:
    """Per site and day, the hours of the day's last snapshot in order with their least known price: site_id, day, steps."""
    keys = ["site_id", "snapshot_ts"]
    hours = market.where("snapshot_ts IS NOT NULL AND timestamp IS NOT NULL").repartition(*keys).groupBy(*keys, "timestamp").agg(F.min(PRICE).alias(PRICE))
    snapshots = hours.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("timestamp", PRICE))).alias("steps"))
    return snapshots.groupBy("site_id", F.to_date("snapshot_ts").alias("day")).agg(F.max_by("steps", "snapshot_ts").alias("steps"))


def site_limits(sites: DataFrame) -> DataFrame:
    """Sites that can store energy: site_id, power (MWh an hour) and capacity (MWh)."""
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("rated_power_mw", "energy_capacity_mwh")]
    return sites.where(usable[0] & usable[1]).groupBy("site_id").agg(F.max("rated_power_mw").alias("power"), F.max("energy_capacity_mwh").alias("capacity"))


def best_schedules(prices: np.ndarray, power: np.ndarray, capacity: np.ndarray, efficiency: float = EFFICIENCY) -> np.ndarray:
    """Energy stored after each step of the schedules that earn most; rows are site-days, NaN prices mean idling.

    Some best schedule only ever holds a whole number of full steps, or the capacity less a whole
    number of them: between such levels revenue is linear. So the best revenue from each of these
    levels on follows from those of the next step, from the last step back to the first.
    """
    days, steps = prices.shape
    capacity = np.minimum(capacity, steps * power)
    full = np.arange(steps + 1) * power[:, None]
    level = np.concatenate([full, capacity[:, None] - full], axis=1)
    level[(level < 0) | (level > capacity[:, None])] = np.nan
    change = level[:, None, :] - level[:, :, None]  # from the second index to the third
    allowed = np.abs(change) <= power[:, None, None] * (1 + 1e-12)
    stay = np.broadcast_to(np.eye(level.shape[1], dtype=bool), change.shape)
    worth = np.where(change > 0, -change, -change * efficiency)
    future = np.zeros(level.shape)
    choice = np.empty((steps, *level.shape), np.int32)
    for step in range(steps - 1, -1, -1):
        price = prices[:, step, None, None]
        gain = np.where(stay, 0.0, np.where(allowed & ~np.isnan(price), np.nan_to_num(price) * worth, -np.inf)) + future[:, None, :]
        choice[step] = gain.argmax(axis=2)
        future = gain.max(axis=2)
    at, stored = np.zeros(days, np.int64), np.empty((days, steps))
    for step in range(steps):
        at = choice[step][np.arange(days), at]
        stored[:, step] = level[np.arange(days), at]
    return stored


def _plans(batches: Iterator[pa.RecordBatch], efficiency: float) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low in range(0, whole.num_rows, TOGETHER):
            batch = whole.slice(low, TOGETHER)
            steps = batch.column("steps")
            sizes = steps.value_lengths().to_numpy()
            there = np.arange(sizes.max()) < sizes[:, None]
            prices = np.full(there.shape, np.nan)
            prices[there] = steps.flatten().field(PRICE).to_numpy(zero_copy_only=False)
            power = batch.column("power").to_numpy()
            stored = best_schedules(prices, power, batch.column("capacity").to_numpy(), efficiency)
            change = np.diff(stored, axis=1, prepend=0.0)
            charged, discharged = (np.minimum(np.maximum(part, 0.0), power[:, None]) for part in (change, -change))
            revenue = np.nan_to_num(prices) * (efficiency * discharged - charged)
            plan = pa.StructArray.from_arrays([pa.array(part[there]) for part in (charged, discharged, stored, revenue)],
                                              ["charged_MWh", "discharged_MWh", "stored_MWh", "revenue_eur"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("site_id"), batch.column("day"), steps, pa.ListArray.from_arrays(offsets, plan)],
                                             ["site_id", "day", "steps", "plan"])


def daily_plans(sites: DataFrame, market: DataFrame, efficiency: float = EFFICIENCY) -> DataFrame:
    """One row per site and day with its hours, the best plan for them and day_revenue_eur."""
    rows = day_prices(market).join(site_limits(sites), "site_id")
    planned = rows.mapInArrow(partial(_plans, efficiency=efficiency), _PLANNED)
    return planned.withColumn("day_revenue_eur", F.aggregate("plan.revenue_eur", F.lit(0.0), lambda total, r: total + r))


def dispatch_schedule(sites: DataFrame, market: DataFrame, efficiency: float = EFFICIENCY) -> DataFrame:
    """The schedule of charging and discharging that earns most, one row per site, day and hour.

    Each hour a site charges or discharges at most its rated power, or idles; it idles without a
    price. The store starts each day empty and never exceeds the site's capacity. Energy taken out
    sells at ``efficiency``. Sites without power or capacity have no schedule.
    """
    zipped = F.arrays_zip("steps", "plan")
    hours = daily_plans(sites, market, efficiency).select("site_id", "day", F.explode(zipped).alias("h"), "day_revenue_eur")
    return hours.select("site_id", "day", "h.steps.*", "h.plan.*", "day_revenue_eur")


def hour_start(ts: str = "timestamp") -> Column:
    return at_minute(F.to_date(ts), F.hour(ts) * 60)


def trading_report(inverter: DataFrame, market: DataFrame, sites: DataFrame, efficiency: float = EFFICIENCY,
                   step_hours: float = STEP_HOURS) -> DataFrame:
    """What each site earned and paid per day at the prices of the day's last snapshot, beside its best schedule.

    Distinct readings are summed by hour before they meet the hour's price. Energy in hours without
    a price counts as ``unpriced_MWh`` only.
    """
    moved = F.col(POWER) * F.lit(step_hours)
    readings = inverter.distinct().where(F.col(POWER).isNotNull() & F.col("timestamp").isNotNull())
    hours = readings.groupBy("site_id", hour_start().alias("timestamp")).agg(
        F.sum(F.greatest(moved, F.lit(0.0))).alias("sold"), F.sum(F.greatest(-moved, F.lit(0.0))).alias("bought"))
    hours = hours.withColumn("day", F.to_date("timestamp"))
    prices = day_prices(market).select("site_id", "day", F.inline("steps"))
    priced = hours.join(prices, ["site_id", "day", "timestamp"], "left")
    known = F.col(PRICE).isNotNull()
    days = priced.groupBy("site_id", "day").agg(
        F.coalesce(F.sum(F.col("sold") * F.col(PRICE)), F.lit(0.0)).alias("sales_eur"),
        F.coalesce(F.sum(F.col("bought") * F.col(PRICE)), F.lit(0.0)).alias("purchases_eur"),
        F.sum(F.when(known, 0.0).otherwise(F.col("sold") + F.col("bought"))).alias("unpriced_MWh"))
    best = daily_plans(sites, market, efficiency).select("site_id", "day", F.col("day_revenue_eur").alias("best_revenue_eur"))
    net = F.col("sales_eur") - F.col("purchases_eur")
    return days.join(best, ["site_id", "day"], "left").select(
        "site_id", "day", "sales_eur", "purchases_eur", net.alias("net_revenue_eur"), "unpriced_MWh", "best_revenue_eur",
        (F.col("best_revenue_eur") - net).alias("missed_revenue_eur"))


def _labels_in_force(hours: DataFrame, market: DataFrame) -> DataFrame:
    """Hours (site_id, day, timestamp) with the label that the site's last snapshot by then gives them."""
    snapshots = market.where("snapshot_ts IS NOT NULL").select("site_id", F.col("snapshot_ts").alias("at")).distinct()
    line = (hours.withColumns({"at": F.col("timestamp"), "known": F.lit(None).cast("timestamp_ntz")})
            .unionByName(snapshots.withColumn("known", F.col("at")), allowMissingColumns=True))
    # a site's snapshots and hours grow with time only, not with the fleet
    by_then = Window.partitionBy("site_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = line.withColumn("snapshot_ts", F.max("known").over(by_then)).where("day IS NOT NULL").drop("at", "known")
    labels = (label_prices(market).groupBy("site_id", "snapshot_ts", "timestamp")
              .agg(F.min_by("recommendation", PRICE).alias("label")))
    return asked.join(labels, ["site_id", "snapshot_ts", "timestamp"], "left").drop("snapshot_ts")


def label_backtest(sites: DataFrame, market: DataFrame, efficiency: float = EFFICIENCY) -> DataFrame:
    """What following the CHARGE, HOLD and DISCHARGE labels as they were known would have earned, per site and day.

    CHARGE stores and DISCHARGE takes out as much as the site's limits allow. What is left in the
    store at the end of a day earns nothing.
    """
    plans = daily_plans(sites, market, efficiency).join(site_limits(sites), "site_id")
    hours = _labels_in_force(plans.select("site_id", "day", F.inline("steps")), market)
    days = hours.groupBy("site_id", "day").agg(F.sort_array(F.collect_list(F.struct("timestamp", PRICE, "label"))).alias("hours"))

    def follow(state: Column, hour: Column) -> Column:
        trades = hour[PRICE].isNotNull()
        c = F.when(trades & (hour["label"] == "CHARGE"), F.least("power", F.col("capacity") - state["left"])).otherwise(0.0)
        d = F.when(trades & (hour["label"] == "DISCHARGE"), F.least("power", state["left"])).otherwise(0.0)
        earned = F.coalesce(hour[PRICE] * (F.lit(efficiency) * d - c), F.lit(0.0))
        return F.struct((state["left"] + c - d).alias("left"), (state["charged"] + c).alias("charged"),
                        (state["discharged"] + d).alias("discharged"), (state["revenue"] + earned).alias("revenue"))

    start = F.struct(*(F.lit(0.0).alias(c) for c in ("left", "charged", "discharged", "revenue")))
    rows = days.join(plans.select("site_id", "day", "power", "capacity", "day_revenue_eur"), ["site_id", "day"])
    ended = rows.select("site_id", "day", F.aggregate("hours", start, follow).alias("s"), "day_revenue_eur")
    return ended.select("site_id", "day", F.col("s.charged").alias("charged_MWh"), F.col("s.discharged").alias("discharged_MWh"),
                        F.col("s.left").alias("left_MWh"), F.col("s.revenue").alias("label_revenue_eur"),
                        F.col("day_revenue_eur").alias("best_revenue_eur"), (F.col("day_revenue_eur") - F.col("s.revenue")).alias("missed_revenue_eur"))
