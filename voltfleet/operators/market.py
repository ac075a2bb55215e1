"""Price quantiles, extremes and charge/hold/discharge labels of market snapshots.

A snapshot is one site's fetch (``site_id``, ``snapshot_ts``): at most a few dozen hourly prices.
Quantiles are exact (``percentile`` interpolates linearly between order statistics) because the
groups are small; :mod:`voltfleet.operators.quantiles` has the sketch-based form for long
histories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.operators.common import distinct_rows

PRICE = "price_eur_mwh"
SNAPSHOT = ("site_id", "snapshot_ts")
LOW_Q = 0.2
HIGH_Q = 0.8


def price_thresholds(market: DataFrame, by: Sequence[str] = SNAPSHOT,
                     low_q: float = LOW_Q, high_q: float = HIGH_Q) -> DataFrame:
    """Number of prices and the linearly interpolated low and high quantiles per group of distinct rows."""
    keys = list(by)
    rows = distinct_rows(market, cluster_by=keys)
    q = F.percentile(PRICE, F.array(F.lit(low_q), F.lit(high_q)))
    return (rows.groupBy(*keys).agg(F.count(PRICE).alias("prices"), q.alias("_q"))
            .select(*keys, "prices", F.col("_q")[0].alias("low_threshold"), F.col("_q")[1].alias("high_threshold")))


def price_extremes(market: DataFrame, by: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Lowest and highest non-NULL price and their spread per group."""
    keys = list(by)
    return (market.groupBy(*keys).agg(F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"))
            .withColumn("price_spread", F.col("max_price") - F.col("min_price")))


def recommendation(price: Column, low: Column, high: Column) -> Column:
    """``CHARGE`` at or below the low threshold, else ``DISCHARGE`` at or above the high one, else ``HOLD``."""
    return (F.when(price.isNull(), "HOLD")
            .when(price <= low, "CHARGE")
            .when(price >= high, "DISCHARGE")
            .otherwise("HOLD"))


def label_prices(market: DataFrame, by: Sequence[str] = SNAPSHOT,
                 low_q: float = LOW_Q, high_q: float = HIGH_Q) -> DataFrame:
    """Every distinct price row with its ``recommendation`` from its snapshot's quantiles.

    The quantiles are window aggregates over the snapshot, so the thresholds are never collected
    to the driver and the rows are labelled in the same pass.
    """
    keys = list(by)
    w = Window.partitionBy(*keys)
    rows = distinct_rows(market, cluster_by=keys)
    q = F.percentile(PRICE, F.array(F.lit(low_q), F.lit(high_q))).over(w)
    labelled = rows.withColumn("_q", q)
    return labelled.select(*market.columns,
                           recommendation(F.col(PRICE), F.col("_q")[0], F.col("_q")[1]).alias("recommendation"))


def latest_snapshot_extremes(market: DataFrame, by: Sequence[str] = ("site_id",),
                             snapshot_col: str = "snapshot_ts") -> DataFrame:
    """Per group, the greatest snapshot time and the min and max price of that snapshot."""
    keys = list(by)
    per_snapshot = price_extremes(market, by=[*keys, snapshot_col])
    return per_snapshot.groupBy(*keys).agg(
        F.max(snapshot_col).alias("market_snapshot_ts"),
        F.max_by("min_price", snapshot_col).alias("min_price"),
        F.max_by("max_price", snapshot_col).alias("max_price"))
