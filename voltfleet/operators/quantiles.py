"""Quantile estimates over long histories with a stated rank error.

``percentile_approx`` keeps a mergeable summary per group, so each group is summarised on the
map side and only summaries cross the shuffle: a site that holds a third of all rows costs no
more memory in any one task than a small one. With ``accuracy`` a, the returned value is a
stored value whose rank is within n / a of the requested one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfleet.operators.common import distinct_rows

# Rank error of 1/10000 of the group size; the promised bound is 1/100.
ACCURACY = 10_000


def approx_price_thresholds(market: DataFrame, low_q: float = 0.2, high_q: float = 0.8,
                            accuracy: int = ACCURACY) -> DataFrame:
    """Per site, the number of distinct priced rows and estimated low and high price quantiles."""
    rows = distinct_rows(market)
    q = F.percentile_approx("price_eur_mwh", [low_q, high_q], accuracy)
    return (rows.groupBy("site_id").agg(F.count("price_eur_mwh").alias("prices"), q.alias("_q"))
            .select("site_id", "prices", F.col("_q")[0].alias("low_threshold"), F.col("_q")[1].alias("high_threshold")))


def approx_module_temperature_quantiles(battery: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per module and landed day: readings, exact maximum and estimated 50/95/99th percentile temperature."""
    # One module's rows are bounded by the time span, so clustering on the module is skew-safe and
    # serves both the de-duplication and the per-module-day aggregation.
    rows = distinct_rows(battery, cluster_by=["site_id", "rack_id", "battery_module_id"]).where(
        F.col("module_temperature_C").isNotNull())
    q = F.percentile_approx("module_temperature_C", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("site_id", "rack_id", "battery_module_id", "date")
            .agg(F.count(F.lit(1)).alias("readings"), F.max("module_temperature_C").alias("max_temperature_C"),
                 q.alias("_q"))
            .select("site_id", "rack_id", "battery_module_id", "date", "readings", "max_temperature_C",
                    F.col("_q")[0].alias("p50_C"), F.col("_q")[1].alias("p95_C"), F.col("_q")[2].alias("p99_C")))
