"""Fleet and site reports composed from the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import SLOTS_PER_DAY, format_fixed, slot_start
from voltfleet.operators.assets import (filter_modules, filter_racks, high_current_samples, module_series,
                                        unpivot_sensors)
from voltfleet.operators.common import distinct_rows
from voltfleet.operators.energy import POWER, STEP_HOURS, energy_and_rte, state_of_energy
from voltfleet.operators.strategy import (daily_market_weather, strategy_rules, top_recommendations)
from voltfleet.operators.thermal import TEMP, slot_module_range, slot_rack_spread, slot_thermal_scores, thermal_risk_band

SITE_DAY = ["site_id", "date"]


def strip_blanks(text):
    """Remove leading and trailing white space of any kind (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def peak_ambient(environment: DataFrame, sensor: str = "ambient_temp_sensor_01_C") -> DataFrame:
    """Greatest non-NULL reading of one ambient sensor per site and landed day."""
    return environment.groupBy(*SITE_DAY).agg(F.max(sensor).alias("max_ambient_temp_C"))


def kpi_summary(environment: DataFrame, inverter: DataFrame, step_hours: float = STEP_HOURS) -> DataFrame:
    """Peak ambient of sensor 01 with discharged, charged and round-trip efficiency per site and day."""
    energy = energy_and_rte(inverter, step_hours=step_hours)
    return peak_ambient(environment).join(energy, SITE_DAY, "inner").select(
        *SITE_DAY, "max_ambient_temp_C", "total_discharged_MWh", "total_charged_MWh", "rte_percent")


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Headline figures as fixed-decimal text with units."""
    return kpis.select(*SITE_DAY,
                       format_fixed("max_ambient_temp_C", 1, " °C").alias("max_ambient_text"),
                       format_fixed("rte_percent", 1, " %").alias("rte_text"),
                       format_fixed("total_charged_MWh", 2, " MWh").alias("charged_text"),
                       format_fixed("total_discharged_MWh", 2, " MWh").alias("discharged_text"))


def daily_fleet_report(inverter: DataFrame, environment: DataFrame, battery: DataFrame,
                       threshold_sigma: float = 3.0, step_hours: float = STEP_HOURS) -> DataFrame:
    """One row per site and inverter day: energy, efficiency, peak ambient, worst rack spread,
    thermal alerts and missing inverter slots.

    Battery figures are first reduced per site, rack and slot and only then
    rolled up to the day, so the hub site's rows are combined in many tasks before any per-day
    group is formed.
    """
    energy = energy_and_rte(inverter, step_hours=step_hours)
    slots = (inverter.where(F.col("timestamp").isNotNull())
             .select(*SITE_DAY, slot_start("timestamp").alias("_slot"))
             .where(F.to_date("_slot") == F.col("date"))
             .groupBy(*SITE_DAY).agg(F.count_distinct("_slot").alias("_present")))
    # the scored readings of a site and slot lie together, so its racks are reduced where they are
    alert = F.abs(F.col("temperature_z_score")) > F.lit(float(threshold_sigma))
    racks = slot_thermal_scores(battery).groupBy("slot_ts", "site_id", "rack_id").agg(
        (F.max(TEMP) - F.min(TEMP)).alias("delta_t_C"), F.count_if(alert).alias("alerts"))
    thermal = racks.groupBy("site_id", F.to_date("slot_ts").alias("date")).agg(
        F.max("delta_t_C").alias("max_rack_delta_C"), F.sum("alerts").alias("_alerts"))
    report = (energy.join(peak_ambient(environment), SITE_DAY, "left")
              .join(thermal, SITE_DAY, "left").join(slots, SITE_DAY, "left"))
    return report.select(
        *SITE_DAY, "total_discharged_MWh", "total_charged_MWh", "rte_percent", "max_ambient_temp_C",
        "max_rack_delta_C", F.coalesce("_alerts", F.lit(0)).cast("bigint").alias("thermal_alerts"),
        (F.lit(SLOTS_PER_DAY) - F.coalesce("_present", F.lit(0))).cast("bigint").alias("missing_inverter_slots"))


def fleet_rte_ranking(inverter: DataFrame, sites: DataFrame, k: int = 10,
                      step_hours: float = STEP_HOURS) -> DataFrame:
    """Best ``k`` sites per day by round-trip efficiency (ties share a rank, boundary ties kept).

    The rank window is partitioned by day, so each day's sites are ranked in their own task.
    """
    energy = energy_and_rte(inverter, step_hours=step_hours).where(F.col("total_charged_MWh") > 0)
    w = Window.partitionBy("date").orderBy(F.col("rte_percent").desc())
    ranked = energy.withColumn("rte_rank", F.rank().over(w).cast("int")).where(F.col("rte_rank") <= k)
    names = sites.select("site_id", strip_blanks(F.col("site_name")).alias("site_name")).dropDuplicates(["site_id"])
    return ranked.join(names, "site_id", "left").select(
        "date", "site_id", "site_name", "rte_rank", "rte_percent", "total_charged_MWh", "total_discharged_MWh")


def site_report(environment: DataFrame, inverter: DataFrame, battery: DataFrame, market: DataFrame,
                payloads: DataFrame, sites: Iterable[str] | None = None, dates: Sequence | None = None,
                racks: Iterable[str] | None = None, modules: Iterable[Sequence[str]] | None = None,
                k: int = 2, step_hours: float = STEP_HOURS) -> dict[str, DataFrame]:
    """The monitoring views of chosen sites, days, racks and modules, as named lazy DataFrames.

    ``kpis``, ``energy`` (state of energy through each day) and ``sensors`` (ambient sensors as
    rows) cover whole sites; ``rack_spread`` (jitter-corrected, with risk band), ``high_current``
    and ``module_series`` cover only the chosen racks and modules, as the dashboard's hardware
    filter does; ``advice`` holds the first ``k`` strategy actions of each day. Nothing runs until
    an action is called on one of them.
    """
    env, inv, bat = (_scope(f, sites, dates) for f in (environment, inverter, battery))
    if racks is not None:
        bat = filter_racks(bat, racks) if modules is None else filter_modules(bat, racks, modules)
    mkt = _scope(market, sites, None)
    pay = _scope(payloads, sites, None)
    advice = top_recommendations(strategy_rules(daily_market_weather(mkt, pay), keys=("site_id", "day")), k,
                                 keys=("site_id", "day"))
    if dates is not None:
        advice = advice.where(F.col("day").isin([F.lit(d).cast("date") for d in dates]))
    return {
        "kpis": kpi_summary(env, inv, step_hours),
        "energy": state_of_energy(inv, step_hours=step_hours),
        "sensors": unpivot_sensors(env),
        "rack_spread": thermal_risk_band(slot_rack_spread(bat)),
        "high_current": high_current_samples(bat),
        "module_series": module_series(bat),
        "advice": advice,
    }


def _scope(frame: DataFrame, sites, dates) -> DataFrame:
    if sites is not None:
        frame = frame.where(F.col("site_id").isin(list(sites)))
    if dates is not None:
        frame = frame.where(F.col("date").isin([F.lit(d).cast("date") for d in dates]))
    return frame


def site_day_report(environment: DataFrame, inverter: DataFrame, battery: DataFrame, market: DataFrame,
                    payloads: DataFrame, sites: Iterable[str] | None = None, dates: Sequence | None = None,
                    racks: Iterable[str] | None = None, modules: Iterable[Sequence[str]] | None = None,
                    k: int = 2, step_hours: float = STEP_HOURS) -> DataFrame:
    """The monitoring report of chosen sites, days, racks and modules, one row per site and day.

    KPIs and energy cover the whole site; thermal spread, high-current sample counts and the module
    series cover only the chosen racks and modules, as the dashboard's hardware filter does; strategy
    advice is the first ``k`` rules from that day's latest market snapshot and accepted forecast.

    ``energy_series`` follows power and state of energy through the day, ``module_series`` the range
    of module voltages, the hottest module and the widest rack spread of each 10-minute slot. Both are
    in time order and as long as a day has slots, however many modules a site has.
    """
    env, inv, bat = (_scope(f, sites, dates) for f in (environment, inverter, battery))
    if racks is not None:
        bat = filter_racks(bat, racks) if modules is None else filter_modules(bat, racks, modules)
    kpis = kpi_summary(env, inv, step_hours)
    energy = (state_of_energy(inv, step_hours=step_hours).groupBy(*SITE_DAY)
              .agg(F.sort_array(F.collect_list(F.struct("timestamp", POWER, "state_of_energy_MWh"))).alias("energy_series")))
    slots = slot_module_range(bat)
    modules = (slots.groupBy("site_id", F.to_date("slot_ts").alias("date"))
               .agg(F.max("max_rack_delta_C").alias("max_rack_delta_C"),
                    F.sort_array(F.collect_list(F.struct(*slots.columns[1:]))).alias("module_series")))
    samples = (high_current_samples(distinct_rows(bat)).groupBy(*SITE_DAY)
               .agg(F.count(F.lit(1)).alias("high_current_samples")))
    mkt = market if sites is None else market.where(F.col("site_id").isin(list(sites)))
    pay = payloads if sites is None else payloads.where(F.col("site_id").isin(list(sites)))
    advice = (top_recommendations(strategy_rules(daily_market_weather(mkt, pay), keys=("site_id", "day")), k,
                                  keys=("site_id", "day"))
              .groupBy("site_id", F.col("day").alias("date"))
              .agg(F.sort_array(F.collect_list(F.struct("action_number", "rule_code", "severity"))).alias("advice")))
    return (kpis.join(energy, SITE_DAY, "left").join(modules, SITE_DAY, "left").join(samples, SITE_DAY, "left").join(advice, SITE_DAY, "left")
            .select(*SITE_DAY, "max_ambient_temp_C", "total_discharged_MWh", "total_charged_MWh", "rte_percent",
                    "max_rack_delta_C",
                    F.coalesce("high_current_samples", F.lit(0)).cast("bigint").alias("high_current_samples"),
                    "advice", "energy_series", "module_series"))
