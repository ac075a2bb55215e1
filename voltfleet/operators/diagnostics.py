"""Model checks on measured telemetry: expected values, residuals and fitted coefficients.

Each check compares measured rows with a physical model of the plant:

* inverter part-load efficiency ``clamp(99.2 - 2 (P/5)^2, 95, 99.5)`` percent;
* module voltage ``clamp(3.2 + 0.8 soc/100 - I R, 2.5, 4.2)`` volts;
* one-step module heating and cooling ``T_prev + h I^2 R - lambda (T_prev - ambient)``.

Regressions use Spark's aggregate functions (``regr_*`` or sums for the normal equations), so a
fit is a partial aggregation per module or site and never gathers a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import clamp, slot_number, slot_start
from voltfleet.operators.assets import high_current_samples
from voltfleet.operators.common import distinct_rows
from voltfleet.operators.thermal import with_slot

MODULE = ("site_id", "rack_id", "battery_module_id")

# Nominal inverter part-load efficiency curve and its reporting limits, in percent.
EFFICIENCY_PEAK = 99.2
EFFICIENCY_DROP = 2.0
RATED_POWER_MW = 5.0
EFFICIENCY_MIN = 95.0
EFFICIENCY_MAX = 99.5

# Module voltage model: open-circuit voltage from charge state, limited to the cell range.
VOLTAGE_EMPTY = 3.2
VOLTAGE_SPAN = 0.8
VOLTAGE_MIN = 2.5
VOLTAGE_MAX = 4.2


def expected_efficiency(power: Column) -> Column:
    return clamp(F.lit(EFFICIENCY_PEAK) - F.lit(EFFICIENCY_DROP) * F.pow(power / F.lit(RATED_POWER_MW), 2),
                 EFFICIENCY_MIN, EFFICIENCY_MAX)


def inverter_efficiency_residual(inverter: DataFrame) -> DataFrame:
    """Measured minus expected part-load efficiency for every distinct inverter reading."""
    rows = distinct_rows(inverter)
    expected = expected_efficiency(F.col("active_power_output_MW"))
    return rows.select("site_id", "date", "timestamp", "active_power_output_MW", "inverter_efficiency_percent",
                       expected.alias("expected_efficiency_percent"),
                       (F.col("inverter_efficiency_percent") - expected).alias("efficiency_residual"))


def module_specs_unique(specs: DataFrame) -> DataFrame:
    """One datasheet row per module (landed copies removed)."""
    return specs.dropDuplicates(list(MODULE))


def module_voltage_residual(battery: DataFrame, specs: DataFrame) -> DataFrame:
    """Measured minus expected module voltage, with resistance from the module datasheet.

    The datasheet table has one row per module; the join is a plain equi-join that adaptive
    execution turns into a broadcast when its measured size is small, and a shuffle join otherwise.
    """
    rows = module_rows(battery)
    spec = module_specs_unique(specs).select(*MODULE, "internal_resistance_ohm")
    joined = rows.join(spec, list(MODULE), "left")
    ocv = F.lit(VOLTAGE_EMPTY) + F.lit(VOLTAGE_SPAN) * F.col("soc_percent") / F.lit(100.0)
    raw = ocv - F.col("rack_total_current_A") * F.col("internal_resistance_ohm")
    expected = clamp(raw, VOLTAGE_MIN, VOLTAGE_MAX)
    return joined.select(*MODULE, "timestamp", "module_voltage_V", expected.alias("expected_voltage_V"),
                         (F.col("module_voltage_V") - expected).alias("voltage_residual"))


def module_rows(battery: DataFrame) -> DataFrame:
    """Distinct battery rows, hash-partitioned by module.

    One module's rows are bounded by the time span, not by the size of the fleet, so the module
    is a safe clustering key: this one shuffle serves the de-duplication and every later
    per-module aggregate, window and datasheet join.
    """
    return distinct_rows(battery, cluster_by=list(MODULE))


def ambient_slots(environment: DataFrame, sensor: str = "ambient_temp_sensor_01_C") -> DataFrame:
    """Per site and 10-minute slot: mean ambient temperature ``A`` of distinct environment rows."""
    rows = distinct_rows(environment.where(F.col("timestamp").isNotNull()))
    return rows.groupBy("site_id", slot_start("timestamp").alias("slot_ts")).agg(F.avg(sensor).alias("A"))


def module_days(battery: DataFrame, environment: DataFrame) -> DataFrame:
    """Per module and slot day its ``steps`` in time order: slot_ts, mean temperature T, mean current I and ambient temperature A.

    Readings are dealt out by site and day. That one shuffle serves the removal of repeats, the means and
    the join with the site's ambient temperatures of the day, of which there are at most 144.
    """
    by = ["slot_date", "site_id"]
    rows = distinct_rows(with_slot(battery.where(F.col("timestamp").isNotNull())), by)
    slots = rows.groupBy("slot_date", *MODULE, "slot_ts").agg(
        F.avg("module_temperature_C").alias("T"), F.avg("rack_total_current_A").alias("I"))
    days = slots.groupBy("slot_date", *MODULE).agg(F.sort_array(F.collect_list(F.struct("slot_ts", "T", "I"))).alias("steps"))
    ambient = ambient_slots(environment).groupBy(F.to_date("slot_ts").alias("slot_date"), "site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot_ts", "A"))).alias("ambient"))
    steps = F.transform("steps", lambda x: x.withField("A", F.try_element_at("ambient", x["slot_ts"])))
    return days.join(ambient, by, "left").select(*MODULE, "slot_date", steps.alias("steps"))


def _with_previous(slots: DataFrame, minutes: int = 10) -> DataFrame:
    """Add ``T_prev``: the module's ``T`` at the slot exactly ``minutes`` earlier, else NULL."""
    w = Window.partitionBy(*MODULE).orderBy("slot_ts")
    number = slot_number("slot_ts", minutes)
    gap_ok = F.lag(number).over(w) == number - 1
    return slots.withColumn("T_prev", F.when(gap_ok, F.lag("T").over(w)))


def thermal_inputs(battery: DataFrame, environment: DataFrame) -> DataFrame:
    """Module slots with the previous slot's temperature and the site's ambient temperature."""
    return _with_previous(module_days(battery, environment).select(*MODULE, F.inline("steps")))


def one_step_temperature(t_prev: Column, current: Column, ambient: Column, r: Column, loss: Column,
                         heating: Column) -> Column:
    """Heating by ``h I^2 R`` and cooling by ``lambda (T_prev - ambient)`` over one step."""
    return t_prev + heating * current * current * r - loss * (t_prev - ambient)


def module_thermal_residual(battery: DataFrame, specs: DataFrame, environment: DataFrame) -> DataFrame:
    """Measured slot temperature minus the one-step model from the previous slot."""
    spec = module_specs_unique(specs).select(*MODULE, "internal_resistance_ohm", "thermal_loss_factor",
                                             "heating_coefficient")
    rows = thermal_inputs(battery, environment).join(spec, list(MODULE), "left")
    expected = one_step_temperature(F.col("T_prev"), F.col("I"), F.col("A"), F.col("internal_resistance_ohm"),
                                    F.col("thermal_loss_factor"), F.col("heating_coefficient"))
    return rows.select(*MODULE, "slot_ts", F.col("T").alias("measured_temperature_C"),
                       expected.alias("expected_temperature_C"), (F.col("T") - expected).alias("thermal_residual"))


def thermal_model_rollout(battery: DataFrame, specs: DataFrame, environment: DataFrame) -> DataFrame:
    """Run the one-step model forward through each module's day and compare it with measurements.

    A module-day has at most 144 slots, so its slots are gathered into one ordered array and the
    recursion runs as a sequential fold (``aggregate``) inside the JVM: exact, and bounded per
    group whatever the size of the fleet. The prediction starts at the first measured slot and is
    carried unchanged through slots that lack current or ambient temperature.
    """
    spec = module_specs_unique(specs).select(*MODULE, F.col("internal_resistance_ohm").alias("R"),
                                             F.col("thermal_loss_factor").alias("L"),
                                             F.col("heating_coefficient").alias("H"))
    days = module_days(battery, environment).join(spec, list(MODULE), "left")

    def step(acc: Column, x: Column) -> Column:
        prev = F.when(F.size(acc) > 0, F.element_at(acc, -1))
        moved = one_step_temperature(prev, x["I"], x["A"], F.col("R"), F.col("L"), F.col("H"))
        nxt = (F.when(prev.isNull(), x["T"])
               .when(x["I"].isNotNull() & x["A"].isNotNull(), moved)
               .otherwise(prev))
        return F.array_append(acc, nxt)

    predicted = F.aggregate("steps", F.array().cast("array<double>"), step)
    has_spec = F.col("R").isNotNull() & F.col("L").isNotNull() & F.col("H").isNotNull()
    paired = days.select(*MODULE, F.explode(F.arrays_zip(F.col("steps").alias("s"), predicted.alias("p")))
                         .alias("z"), has_spec.alias("_spec"))
    out = paired.where(F.col("z.s.T").isNotNull()).select(
        *MODULE, F.col("z.s.slot_ts").alias("slot_ts"), F.col("z.s.T").alias("measured_temperature_C"),
        F.when(F.col("_spec"), F.col("z.p")).alias("predicted_temperature_C"))
    return out.withColumn("rollout_residual", F.col("measured_temperature_C") - F.col("predicted_temperature_C"))


def fit_thermal_coefficients(battery: DataFrame, environment: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Least-squares heating and cooling coefficients of each module, without intercept.

    ``T_t - T_prev = heating_a * I_t^2 - loss_lambda * (T_prev - A_t)`` over every pair of
    consecutive slots. The 2x2 normal equations come from window sums over the module, which
    reuse the partitioning of the previous-slot window, so each pair gets its residual in the same
    pass and one aggregation gives the coefficients and the RMSE.
    """
    rows = thermal_inputs(battery, environment)
    pairs = rows.where(F.col("T").isNotNull() & F.col("T_prev").isNotNull() & F.col("I").isNotNull()
                       & F.col("A").isNotNull())
    pairs = pairs.select(*MODULE, (F.col("T") - F.col("T_prev")).alias("y"),
                         (F.col("I") * F.col("I")).alias("x1"), (F.col("A") - F.col("T_prev")).alias("x2"))
    w = Window.partitionBy(*MODULE)
    sums = {"n": F.count(F.lit(1)), "s11": F.sum(F.col("x1") * F.col("x1")), "s12": F.sum(F.col("x1") * F.col("x2")),
            "s22": F.sum(F.col("x2") * F.col("x2")), "s1y": F.sum(F.col("x1") * F.col("y")),
            "s2y": F.sum(F.col("x2") * F.col("y"))}
    pairs = pairs.select("*", *[agg.over(w).alias(name) for name, agg in sums.items()])
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("n") >= min_pairs) & (det != 0) & (F.abs(det) > F.lit(1e-12) * F.col("s11") * F.col("s22"))
    pairs = pairs.select(*MODULE, "x1", "x2", "y", "n",
                         F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("a"),
                         F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("b"))
    error = F.col("y") - F.col("a") * F.col("x1") - F.col("b") * F.col("x2")
    fit = pairs.groupBy(*MODULE).agg(F.first("a").alias("heating_a"), F.first("b").alias("loss_lambda"),
                                     F.count(F.lit(1)).alias("pairs"), F.avg(error * error).alias("_mse"))
    return fit.select(*MODULE, "heating_a", "loss_lambda", F.col("pairs").cast("bigint").alias("pairs"),
                      F.sqrt("_mse").alias("rmse"))


def _varies(c: str) -> Column:
    return F.min(c) < F.max(c)


def internal_resistance(battery: DataFrame, by: Sequence[str] = MODULE, threshold_a: float = 5.0,
                        drop_clamped: bool = False, remove_charge_term: bool = False) -> DataFrame:
    """Resistance as minus the least-squares slope of voltage on current over high-current readings.

    ``drop_clamped`` leaves out readings at the voltage limits (clipped by the cell range);
    ``remove_charge_term`` first subtracts the model's charge-state term ``0.8 soc/100`` from the
    voltage. Both reduce the bias of the plain slope when the data follow the voltage model.
    """
    keys = list(by)
    rows = distinct_rows(battery, cluster_by=list(MODULE) if set(MODULE) <= set(keys) else None)
    rows = high_current_samples(rows, threshold_a).where(
        F.col("module_voltage_V").isNotNull() & F.col("rack_total_current_A").isNotNull())
    if drop_clamped:
        rows = rows.where((F.col("module_voltage_V") > VOLTAGE_MIN) & (F.col("module_voltage_V") < VOLTAGE_MAX))
    if remove_charge_term:
        rows = rows.where(F.col("soc_percent").isNotNull()).withColumn(
            "module_voltage_V", F.col("module_voltage_V") - F.lit(VOLTAGE_SPAN) * F.col("soc_percent") / F.lit(100.0))
    return fit_resistance(rows, keys)


def fit_resistance(samples: DataFrame, keys: Sequence[str], **also: Column) -> DataFrame:
    """Resistance of each group of ``samples`` by ``keys``; ``also`` names further aggregates of the same groups.

    Rows whose voltage and current are both NULL are no samples and count only for the further aggregates.
    """
    v, i = "module_voltage_V", "rack_total_current_A"
    fit = samples.groupBy(*keys).agg(
        F.regr_slope(v, i).alias("_slope"), F.regr_intercept(v, i).alias("_icpt"), F.regr_r2(v, i).alias("_r2"),
        F.count(v).alias("samples"), _varies(v).alias("_vv"), _varies(i).alias("_vi"), *(c.alias(name) for name, c in also.items()))
    return fit.select(*keys, *also,
                      F.when(F.col("_vi"), -F.col("_slope")).alias("resistance_ohm"),
                      F.when(F.col("_vi"), F.col("_icpt")).alias("intercept_V"),
                      F.when(F.col("_vi") & F.col("_vv"), F.col("_r2")).alias("r_squared"),
                      F.col("samples").cast("bigint").alias("samples"))


def resistance_drift(battery: DataFrame, specs: DataFrame, threshold_a: float = 5.0) -> DataFrame:
    """Fitted internal resistance of each module beside its datasheet value, and the drift between them.

    The fit is the high-current slope of :func:`internal_resistance`, leaving out readings at the
    voltage limits, where the measured voltage is clipped and would flatten the slope. Modules age
    towards higher resistance, so a growing positive drift marks modules to inspect.
    """
    v = F.col("module_voltage_V")
    rows = high_current_samples(module_rows(battery), threshold_a).where(
        v.isNotNull() & F.col("rack_total_current_A").isNotNull() & (v > VOLTAGE_MIN) & (v < VOLTAGE_MAX))
    rows = rows.select(*MODULE, F.col("rack_total_current_A").alias("i"), v.alias("y"))
    fit = rows.groupBy(*MODULE).agg(F.regr_slope("y", "i").alias("_slope"), F.count(F.lit(1)).alias("samples"),
                                     _varies("i").alias("_vi"))
    spec = module_specs_unique(specs).select(*MODULE, F.col("internal_resistance_ohm").alias("nominal_resistance_ohm"))
    fitted = F.when(F.col("_vi"), -F.col("_slope"))
    out = fit.join(spec, list(MODULE), "left").select(*MODULE, "nominal_resistance_ohm",
                                                      fitted.alias("fitted_resistance_ohm"),
                                                      F.col("samples").cast("bigint").alias("samples"))
    drift = F.col("fitted_resistance_ohm") - F.col("nominal_resistance_ohm")
    return out.select("*", drift.alias("drift_ohm"),
                      F.when(F.col("nominal_resistance_ohm") > 0,
                             F.lit(100.0) * drift / F.col("nominal_resistance_ohm")).alias("drift_percent"))


def internal_resistance_daily(battery: DataFrame, threshold_a: float = 5.0) -> DataFrame:
    """Per module and landed day resistance, and its change from the module's earliest fitted day."""
    daily = internal_resistance(battery, by=(*MODULE, "date"), threshold_a=threshold_a)
    return with_resistance_change(daily).select(*MODULE, "date", "resistance_ohm", "r_squared", "samples", "change_ohm")


def with_resistance_change(daily: DataFrame) -> DataFrame:
    """Add ``change_ohm``: each day's resistance minus that of the module's earliest fitted day."""
    w = (Window.partitionBy(*MODULE).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = F.first("resistance_ohm", ignorenulls=True).over(w)
    return daily.withColumn("change_ohm", F.col("resistance_ohm") - first)


def module_cycles_daily(battery: DataFrame) -> DataFrame:
    """Per module and slot day: state-of-charge range, throughput and equivalent full cycles.

    Charge state per 10-minute slot is the mean of the module's distinct readings; the throughput
    is the sum of absolute changes between consecutive slots of the day that have a charge state,
    and one equivalent full cycle is 200 percentage points (a full discharge and a full charge).
    Cycle counts are the usual basis for tracking capacity fade.
    """
    rows = with_slot(module_rows(battery.where(F.col("timestamp").isNotNull())))
    slots = (rows.groupBy(*MODULE, "slot_ts", "slot_date").agg(F.avg("soc_percent").alias("soc"))
             .where(F.col("soc").isNotNull()))
    w = Window.partitionBy(*MODULE, "slot_date").orderBy("slot_ts")
    moved = F.abs(F.col("soc") - F.lag("soc").over(w))
    daily = slots.withColumn("_moved", moved).groupBy(*MODULE, F.col("slot_date").alias("date")).agg(
        F.count(F.lit(1)).alias("slots"), F.min("soc").alias("soc_min_percent"), F.max("soc").alias("soc_max_percent"),
        F.coalesce(F.sum("_moved"), F.lit(0.0)).alias("soc_throughput_percent"))
    return daily.withColumn("equivalent_full_cycles", F.col("soc_throughput_percent") / F.lit(200.0))


def fit_inverter_efficiency_curve(inverter: DataFrame) -> DataFrame:
    """Per site, least-squares ``c0`` and ``c2`` of efficiency = c0 - c2 (P/5)^2 on unclipped readings."""
    rows = distinct_rows(inverter).where(
        F.col("active_power_output_MW").isNotNull() & F.col("inverter_efficiency_percent").isNotNull()
        & (F.col("inverter_efficiency_percent") > EFFICIENCY_MIN)
        & (F.col("inverter_efficiency_percent") < EFFICIENCY_MAX))
    rows = rows.select("site_id", F.col("inverter_efficiency_percent").alias("e"),
                       F.pow(F.col("active_power_output_MW") / F.lit(RATED_POWER_MW), 2).alias("x"))
    fit = rows.groupBy("site_id").agg(
        F.regr_slope("e", "x").alias("_slope"), F.regr_intercept("e", "x").alias("_icpt"),
        F.regr_r2("e", "x").alias("_r2"), F.count(F.lit(1)).alias("samples"),
        _varies("x").alias("_vx"), _varies("e").alias("_ve"))
    return fit.select("site_id", F.when(F.col("_vx"), F.col("_icpt")).alias("c0"),
                      F.when(F.col("_vx"), -F.col("_slope")).alias("c2"),
                      F.col("samples").cast("bigint").alias("samples"),
                      F.when(F.col("_vx") & F.col("_ve"), F.col("_r2")).alias("r_squared"))
