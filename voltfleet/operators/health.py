"""State of health of battery modules, from counted charge, resistance and thermal alerts.

Alerts compare all modules of a site at one mark, while charge is counted along the marks of one module. Readings
are therefore dealt out by site and blocks of four hours, which hold both. Only the last mark of a block
is also dealt to the next one, where the first step begins. So readings move once, and the rest are daily sums.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.functions.columns import slot_number
from voltfleet.operators.assets import is_high_current
from voltfleet.operators.common import first_of_equals
from voltfleet.operators.diagnostics import MODULE, fit_resistance, module_specs_unique, with_resistance_change
from voltfleet.operators.thermal import is_alert, score_slots

#: Hours between two sampling marks.
STEP = 1 / 6
#: Marks of a day and of a block.
DAY, BLOCK = 144, 24
#: A site at one mark. The number comes first because rows sort faster by it.
MARK = ("number", "site_id", "block")


def block_readings(battery: DataFrame) -> DataFrame:
    """Distinct readings with the ``number`` of their mark, partitioned by site and ``block``; ``repeated`` ones belong to the block before."""
    ends = f"number % {BLOCK} = {BLOCK - 1} AND number % {DAY} != {DAY - 1}"
    landed = F.unix_date("date").cast("long") * (DAY // BLOCK)  # places readings without a time
    dealt = (battery.withColumn("number", slot_number("timestamp"))
             .withColumn("block", F.coalesce(F.floor(F.col("number") / BLOCK), landed))
             .withColumn("block", F.explode(F.when(F.expr(ends), F.array("block", F.col("block") + 1)).otherwise(F.array("block"))))
             .drop("number").repartition("block", "site_id"))
    rows = first_of_equals(dealt.withColumn("number", slot_number("timestamp")), [*MARK, "rack_id", "battery_module_id", "timestamp"])
    return rows.withColumn("repeated", F.coalesce(F.floor(F.col("number") / BLOCK) != F.col("block"), F.lit(False)))


def charge_steps(readings: DataFrame) -> DataFrame:
    """Add the charge step to each mark with known current and charge state, here and 10 minutes before: q (Ah out) and x (points lost).

    The first reading of a mark in its own block has them, all other readings have NULL.
    """
    mark = Window.partitionBy(*MARK, "rack_id", "battery_module_id")
    marks = readings.select("*", F.avg("rack_total_current_A").over(mark).alias("I"), F.avg("soc_percent").over(mark).alias("S"),
                            F.row_number().over(mark.orderBy("timestamp")).alias("place"), F.xxhash64("block", *MODULE).alias("hash"))
    # rows sort faster by a hash than by names that begin alike
    before = Window.partitionBy("hash", "block", *MODULE).orderBy("number").rangeBetween(-1, -1)
    steps = marks.withColumns({"q": F.col("I") * STEP, "x": F.max("S").over(before) - F.col("S")})
    counts = F.expr("place = 1 AND NOT repeated AND number IS NOT NULL AND q IS NOT NULL AND x IS NOT NULL")
    return steps.withColumns({c: F.when(counts, F.col(c)) for c in ("q", "x")}).drop("I", "S", "place", "hash")


def capacity_ah(qx: Column, xx: Column) -> Column:
    """Charge per full range of charge state: the slope through the origin of charge on points, times 100."""
    return F.when(xx > 0, 100 * qx / xx)


def health_days(readings: DataFrame) -> DataFrame:
    """Per module and day: sums of its charge steps, thermal alerts, and resistance with its change.

    Steps and alerts count for the day of their mark, resistance samples for the day they landed. A reading
    around midnight can have two days and then comes twice, once for each.
    """
    rows = (readings.where("NOT repeated").withColumnRenamed("date", "landed")
            .withColumn("slot_date", F.date_from_unix_date(F.floor(F.col("number") / DAY).cast("int"))))
    rows = rows.withColumn("date", F.explode(F.array_distinct(F.array("slot_date", "landed"))))
    marked, landed = F.col("date").eqNullSafe(F.col("slot_date")), F.col("date").eqNullSafe(F.col("landed"))
    sample = landed & is_high_current() & F.col("module_voltage_V").isNotNull()
    alert = marked & is_alert()
    q, x = F.when(marked, F.col("q")), F.when(marked, F.col("x"))
    rows = rows.select(*MODULE, "date", q.alias("q"), x.alias("x"), alert.alias("alert"),
                       *(F.when(sample, F.col(c)).alias(c) for c in ("module_voltage_V", "rack_total_current_A")))
    return with_resistance_change(fit_resistance(rows, [*MODULE, "date"], qx=F.sum(F.col("q") * F.col("x")),
                                                 xx=F.sum(F.col("x") * F.col("x")), alerts=F.count_if("alert")))


def module_health_report(battery: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per module: usable capacity in percent of the datasheet, its daily fade, change of resistance and thermal alerts.

    Daily sums give both the capacity over all days and that of each single day, whose trend is the fade.
    """
    daily = health_days(charge_steps(score_slots(block_readings(battery), MARK)))
    nominal = module_specs_unique(specs).where("nominal_capacity_ah > 0").select(*MODULE, "nominal_capacity_ah")
    percent = lambda qx, xx: 100 * capacity_ah(qx, xx) / F.col("nominal_capacity_ah")
    days = daily.join(nominal, list(MODULE), "left").withColumns({
        "percent": percent(F.col("qx"), F.col("xx")), "number": F.unix_date("date")})
    report = days.groupBy(*MODULE, "nominal_capacity_ah").agg(
        F.sum("qx").alias("qx"), F.sum("xx").alias("xx"), F.regr_slope("percent", "number").alias("slope"), F.count("percent").alias("days"),
        F.max_by("change_ohm", F.when(F.col("change_ohm").isNotNull(), F.col("date"))).alias("change"), F.sum("alerts").alias("alerts"))
    named = reduce(and_, [F.col(c).isNotNull() for c in MODULE])  # readings of unnamed modules can't be told apart
    return report.select(*MODULE, percent(F.col("qx"), F.col("xx")).alias("capacity_percent"),
                         F.when(F.col("days") > 1, -F.col("slope")).alias("fade_points_per_day"),
                         F.when(named, F.col("change")).alias("resistance_change_ohm"),
                         F.when(named, F.col("alerts")).otherwise(0).cast("long").alias("thermal_alerts"))
