"""Operating strategy rules from price extremes and forecast peaks.

Rules, in priority order, all strict comparisons (a comparison with NULL is false):

* ``REC_01`` charge from the grid: min price < 0
* ``REC_02`` discharge at the peak: max price > 300
* ``REC_03`` store solar output: max radiation > 700 and min price < 50
* ``REC_06`` heat warning: max temperature > 30
* ``REC_08`` intraday arbitrage: max price - min price > 200
* ``REC_05`` stand by: none of the above fired
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfleet.functions.columns import rule_severity
from voltfleet.operators.market import PRICE, latest_snapshot_extremes
from voltfleet.operators.weather import latest_accepted_payloads, payload_figures, refresh_weather
from voltfleet.sources.forecast import checked_payloads, filled_payloads
from voltfleet.sources.tables import scan_latest_snapshot

# Rule thresholds, as used by the dashboard.
NEGATIVE_PRICE = 0.0
PEAK_PRICE = 300.0
SOLAR_RADIATION = 700.0
CHEAP_PRICE = 50.0
HEAT_TEMPERATURE = 30.0
ARBITRAGE_SPREAD = 200.0


def fired_rules(min_price: Column, max_price: Column, max_radiation: Column, max_temperature: Column) -> Column:
    """Array of the rule codes that fire, in priority order; ``REC_05`` alone when none does."""
    def rule(code: str, cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))

    fired = F.array_compact(F.array(
        rule("REC_01", min_price < NEGATIVE_PRICE),
        rule("REC_02", max_price > PEAK_PRICE),
        rule("REC_03", (max_radiation > SOLAR_RADIATION) & (min_price < CHEAP_PRICE)),
        rule("REC_06", max_temperature > HEAT_TEMPERATURE),
        rule("REC_08", (max_price - min_price) > ARBITRAGE_SPREAD),
    ))
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit("REC_05")))


def strategy_rules(summary: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """One row per group and fired rule: ``rule_rank`` from 1, ``rule_code`` and ``severity``."""
    rules = fired_rules(F.col("min_price"), F.col("max_price"), F.col("max_global_radiation"),
                        F.col("max_temperature_2m"))
    exploded = summary.select(*keys, F.posexplode(rules).alias("_pos", "rule_code"))
    return exploded.select(*keys, (F.col("_pos") + 1).cast("int").alias("rule_rank"), "rule_code",
                           rule_severity(F.col("rule_code")).alias("severity"))


def top_recommendations(rules: DataFrame, k: int = 2, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The first ``k`` fired rules of each group, numbered as actions."""
    return rules.where(F.col("rule_rank") <= k).select(
        *keys, F.col("rule_rank").alias("action_number"), "rule_code", "severity")


def latest_weather_peaks(payloads: DataFrame) -> DataFrame:
    """Per site, the peaks of its newest accepted forecast."""
    latest = latest_accepted_payloads(payloads)
    peaks = payload_figures(filled_payloads(checked_payloads(latest)))
    return peaks.select("site_id", F.col("snapshot_ts").alias("weather_snapshot_ts"),
                        "max_temperature_2m", "max_global_radiation")


def market_weather_summary(market: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each site's latest price extremes beside the peaks of its latest accepted forecast.

    The sides are paired by site only, never by hour or snapshot time. Both sides are one row per
    site before the join.
    """
    market_side = latest_snapshot_extremes(market)
    weather_side = latest_weather_peaks(payloads)
    return market_side.join(weather_side, "site_id", "inner").select(
        "site_id", "market_snapshot_ts", "weather_snapshot_ts", "min_price", "max_price",
        "max_temperature_2m", "max_global_radiation")


def daily_market_weather(market: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per site and calendar day: that day's latest price extremes and latest accepted forecast peaks."""
    market_day = market.withColumn("day", F.to_date("snapshot_ts"))
    market_side = latest_snapshot_extremes(market_day, by=("site_id", "day"))
    payload_day = payloads.withColumn("day", F.to_date("snapshot_ts"))
    latest = latest_accepted_payloads(payload_day, by=("site_id", "day"))
    peaks = payload_figures(filled_payloads(checked_payloads(latest.drop("day"))))
    weather_side = (peaks.withColumn("day", F.to_date("snapshot_ts"))
                    .select("site_id", "day", "max_temperature_2m", "max_global_radiation"))
    return market_side.join(weather_side, ["site_id", "day"], "inner")


def strategy_history(market: DataFrame, payloads: DataFrame) -> DataFrame:
    """Strategy rules for every site and day from that day's latest snapshot and forecast."""
    return strategy_rules(daily_market_weather(market, payloads), keys=("site_id", "day"))


def forecast_series(market: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each site's latest price curve beside its latest accepted forecast, hour by hour."""
    prices = scan_latest_snapshot(market).select("site_id", "timestamp", PRICE)
    rows, _ = refresh_weather(latest_accepted_payloads(payloads))
    weather = rows.select("site_id", "timestamp", "temperature_2m", "estimated_power_kw")
    joined = prices.alias("p").join(
        weather.alias("w"),
        (F.col("p.site_id") == F.col("w.site_id")) & (F.col("p.timestamp") == F.col("w.timestamp")), "full")
    return joined.select(F.coalesce("p.site_id", "w.site_id").alias("site_id"),
                         F.coalesce("p.timestamp", "w.timestamp").alias("timestamp"),
                         F.col(f"p.{PRICE}").alias(PRICE),
                         (F.col(f"p.{PRICE}") < 0).alias("negative_price"),
                         F.col("w.temperature_2m").alias("temperature_2m"),
                         F.col("w.estimated_power_kw").alias("estimated_power_kw"))
