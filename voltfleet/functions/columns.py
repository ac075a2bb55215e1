"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation. Times are ``TIMESTAMP_NTZ`` wall-clock values. Spark's ``timestampdiff``,
``timestampadd`` and ``date_trunc`` pass such values through the session time zone, which shifts readings inside a
daylight-saving gap, so the helpers here build times from date and clock fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sampling step of all telemetry, in minutes.
STEP_MINUTES = 10
# Number of sampling slots in one day.
SLOTS_PER_DAY = 24 * 60 // STEP_MINUTES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_minute(day: Column, minute_of_day: Column) -> Column:
    """Wall-clock time ``minute_of_day`` minutes after midnight of ``day`` (built from fields, zone-free)."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (minute_of_day / 60).cast("int"), minute_of_day % 60, F.lit(0))


def _seconds_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def slot_number(ts: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Count of sampling marks since 1970-01-01 of the nearest mark; consecutive marks differ by 1.

    Computed from the date and the clock fields, so no session time zone or daylight-saving gap
    can shift it. Fractions of a second are ignored, which never moves a reading across a
    half-step boundary because those fall on whole seconds.
    """
    t = _col(ts)
    step_s = step_minutes * 60
    per_day = 24 * 60 // step_minutes
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    within = F.floor((_seconds_of_day(t) + F.lit(step_s // 2)) / F.lit(step_s)).cast("long")
    return days * per_day + within


def slot_start(ts: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Nearest sampling mark: the mark m with ``ts`` in [m - step/2, m + step/2).

    With a 10-minute step, 23:59:57 goes to 00:00 of the next day and 12:05:00 to 12:10.
    A NULL time gives NULL.
    """
    per_day = 24 * 60 // step_minutes
    n = slot_number(ts, step_minutes)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(n / per_day).cast("int"))
    return at_minute(day, ((n % per_day) * step_minutes).cast("int"))


def slot_date(ts: Column | str, step_minutes: int = STEP_MINUTES) -> Column:
    """Calendar day of the nearest sampling mark."""
    per_day = 24 * 60 // step_minutes
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(slot_number(ts, step_minutes) / per_day).cast("int"))


def short_module_id(module: Column | str) -> Column:
    """Display id: the literal text ``battery_module_0`` becomes ``bat`` (``battery_module_03`` -> ``bat3``)."""
    return F.replace(_col(module), F.lit("battery_module_0"), F.lit("bat"))


def title_case(text: Column | str) -> Column:
    """In each run of letters, upper-case the first letter and lower-case the rest."""
    pieces = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p),
    )
    return F.when(_col(text).isNotNull(), F.array_join(titled, ""))


def global_module_id(rack: Column | str, module: Column | str) -> Column:
    """Fleet label: title-cased rack name with spaces, then the short module id, no separator.

    ``rack_01`` with ``battery_module_03`` gives ``Rack 01bat3``; ``battery_module_10`` gives
    ``Rack 01bat10``.
    """
    rack_part = title_case(F.replace(_col(rack), F.lit("_"), F.lit(" ")))
    module_part = F.replace(short_module_id(module), F.lit("battery_module_"), F.lit("bat"))
    return F.concat(rack_part, module_part)


def sensor_label(sensor: Column | str) -> Column:
    """Legend label of an ambient sensor column: ``ambient_temp_sensor_01_C`` -> ``S_01``."""
    return F.replace(F.replace(_col(sensor), F.lit("ambient_temp_sensor_"), F.lit("S_")), F.lit("_C"), F.lit(""))


def asset_number(asset_id: Column | str, prefix: str) -> Column:
    """Integer after ``prefix`` when the id is the prefix followed only by decimal digits, else NULL."""
    digits = F.regexp_extract(_col(asset_id), f"^{prefix}([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)").try_cast("bigint"))


def canonical_asset_id(number: Column | str, prefix: str) -> Column:
    """``prefix`` and the number with at least two digits; longer numbers are never truncated."""
    return F.when(_col(number).isNotNull(), F.format_string(f"{prefix}%02d", _col(number)))


def date_keys(ts: Column | str) -> dict[str, Column]:
    """File-name keys of a wall-clock time: ``YYYYMMDD_HHMM``, ``YYYYMMDD``, ``YYYY-MM-DD``, and the day read back."""
    t = _col(ts)
    day_key = F.format_string("%04d%02d%02d", F.year(t), F.month(t), F.dayofmonth(t))
    return {
        "minute_key": F.format_string("%04d%02d%02d_%02d%02d", F.year(t), F.month(t), F.dayofmonth(t),
                                      F.hour(t), F.minute(t)),
        "day_key": day_key,
        "iso_day": F.format_string("%04d-%02d-%02d", F.year(t), F.month(t), F.dayofmonth(t)),
        "parsed_day": F.to_date(F.try_to_timestamp(day_key, F.lit("yyyyMMdd")).cast("timestamp_ntz")),
    }


def day_from_file_name(name: Column | str) -> Column:
    """Day encoded as ``_YYYYMMDD`` before the extension of a landed file name, else NULL.

    Use it on ``_metadata.file_name`` selected at the scan, e.g.
    ``spark.read.parquet(p).select("*", day_from_file_name("_metadata.file_name"))``.
    """
    digits = F.regexp_extract(_col(name), r"_([0-9]{8})\.[A-Za-z0-9]+$", 1)
    return F.when(digits != "", F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("timestamp_ntz")))


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Starts of the day, hour and minute, and the decimal hour of day (fractions of a second ignored)."""
    t = _col(ts)
    day = F.to_date(t)
    day_start = at_minute(day, F.lit(0))
    hour_start = at_minute(day, F.hour(t) * 60)
    minute_start = at_minute(day, F.hour(t) * 60 + F.minute(t))
    decimal_hour = F.hour(t) + F.minute(t) / F.lit(60.0) + F.second(t) / F.lit(3600.0)
    return {"day_start": day_start, "hour_start": hour_start, "minute_start": minute_start,
            "decimal_hour": decimal_hour.cast("double")}


def clamp(value: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit a value to [lo, hi] (either bound optional); NULL stays NULL."""
    v = _col(value)
    out = v
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    return F.when(v.isNotNull(), out)


def format_fixed(value: Column | str, decimals: int, unit: str = "") -> Column:
    """Fixed-decimal text with a unit suffix, rounded half to even on the exact stored binary value."""
    return F.concat(F.call_function("format_number", _col(value).cast("double"), F.lit("0." + "0" * decimals)), F.lit(unit))


# Severity class of each strategy rule code.
RULE_SEVERITY = {
    "REC_01": "success",
    "REC_02": "success",
    "REC_03": "info",
    "REC_05": "info",
    "REC_06": "warning",
    "REC_08": "success",
}


def rule_severity(code: Column | str) -> Column:
    """``warning``, ``success`` or ``info`` for a rule code."""
    c = _col(code)
    expr = None
    for rule, severity in RULE_SEVERITY.items():
        expr = (F.when(c == rule, severity) if expr is None else expr.when(c == rule, severity))
    return expr
