"""Decoding and validation of landed weather forecast payloads.

A payload's ``body`` is JSON text with an ``hourly`` object of five parallel arrays. Both steps
run per payload row with built-in JSON and array functions, so they need no shuffle. Measurements
keep the type that each element has in the JSON text, so a text among the numbers becomes NULL,
even one that reads like a number, and does not spoil the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfleet.functions.arrays import fill_array
from voltfleet.schemas import FORECAST_ARRAYS, FORECAST_MEASURES


def _layout(measure: str) -> str:
    return "struct<hourly: struct<{}>>".format(", ".join(
        f"{name}: array<{measure if name in FORECAST_MEASURES else 'string'}>" for name in FORECAST_ARRAYS))


_NUMBERS, _ANY = _layout("double"), _layout("variant")

# Accepted form of a forecast time: ISO date, 'T', hours and minutes, optional seconds.
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"

REJECT_REASONS = ("empty_payload", "not_json", "no_hourly", "no_rows", "unequal_lengths", "bad_time")


def _arrays(hourly: Column) -> dict[str, Column]:
    return {name: hourly[name] for name in FORECAST_ARRAYS}


def _length(arr: Column) -> Column:
    return F.coalesce(F.array_size(arr), F.lit(0))


def parse_time(text: Column) -> Column:
    """Forecast time text as a wall-clock ``TIMESTAMP_NTZ``; NULL if it is not a valid date-time."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def keep_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``frame`` where ``condition`` is true, decided inside a generator.

    A plain ``where`` on a column derived from the parsed body is pushed below the projection
    that parses it, and the optimizer then copies the whole ``from_json`` into each reference of
    the predicate. A generator is not rewritten that way, so the body is parsed once per row.
    """
    marker = "_keep"
    return frame.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker)).drop(marker)


def with_hourly(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_hourly`` (the parsed block) to each payload row.

    Measurements are parsed as plain numbers. Only a body in which that fails, or that spells out a
    non-number, is parsed again with the type of each element.
    """
    body = F.col(body_col)
    fast = payloads.withColumn("_fast", F.when(is_single_value(body), F.from_json(body, _NUMBERS)["hourly"]))
    plain = F.col("_fast").isNull()
    if_all = F.lit(True)
    for name in FORECAST_MEASURES:
        if_all = if_all & F.coalesce(F.forall(F.col("_fast")[name], lambda x: x.isNull() | (F.abs(x) < float("inf"))), F.lit(False))
    typed = F.from_json(body, _ANY)["hourly"]
    careful = F.when(typed.isNotNull(), F.struct(*(
        (_numbers(typed[name]) if name in FORECAST_MEASURES else typed[name]).alias(name) for name in FORECAST_ARRAYS)))
    hourly = F.when(plain & ~is_single_value(body), None).when(if_all, F.col("_fast")).otherwise(careful)
    return fast.withColumn("_hourly", hourly).drop("_fast")


def is_single_value(body: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    Spark's readers stop at the end of the first value; as the only item of a list, whatever follows
    it is an error or another item.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def reject_reason(body: Column, hourly: Column) -> Column:
    """First failing rule for a payload, or NULL when it can be used.

    Rules in order: ``empty_payload`` (NULL or blank body), ``not_json`` (not a JSON object),
    ``no_hourly`` (no ``hourly`` object, or one without fields), ``no_rows`` (all five arrays
    empty or absent), ``unequal_lengths`` (an absent array counts as empty) and ``bad_time``
    (a NULL or malformed time element).
    """
    arrays = _arrays(hourly)
    lengths = [_length(a) for a in arrays.values()]
    # a block with any element needs no closer look at the text
    filled = F.greatest(*lengths) > 0
    hourly_keys = F.json_object_keys(F.get_json_object(body, "$.hourly"))
    times = F.coalesce(arrays["time"], F.array().cast("array<string>"))
    bad_time = F.exists(times, lambda t: parse_time(t).isNull())
    return (F.when(body.isNull() | body.rlike(r"^[\s\p{Z}]*$"), "empty_payload")
            .when(~filled & (F.json_object_keys(body).isNull() | ~is_single_value(body)), "not_json")
            .when(~filled & (hourly.isNull() | hourly_keys.isNull() | (F.size(hourly_keys) == 0)), "no_hourly")
            .when(F.greatest(*lengths) == 0, "no_rows")
            .when(F.greatest(*lengths) != F.least(*lengths), "unequal_lengths")
            .when(bad_time, "bad_time"))


def validate_forecast(payloads: DataFrame) -> DataFrame:
    """One row per payload: ``payload_id``, ``site_id``, ``snapshot_ts``, ``is_valid``, ``reject_reason``."""
    parsed = with_hourly(payloads)
    reason = reject_reason(F.col("body"), F.col("_hourly"))
    return parsed.select("payload_id", "site_id", "snapshot_ts",
                         reason.isNull().alias("is_valid"), reason.alias("reject_reason"))


def _numbers(arr: Column) -> Column:
    """The elements that are JSON numbers; NULL for all others."""
    return F.transform(arr, lambda x: F.when(F.schema_of_variant(x).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(x, "$", "double")))


def _measured(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<double>"))


def _explode_hourly(frame: DataFrame, measures: dict[str, Column], times: Column) -> DataFrame:
    """One row per array position across the time and measurement arrays (shorter arrays pad NULL)."""
    names = list(measures)
    zipped = F.arrays_zip(times.alias("time"), *[measures[n].alias(n) for n in names])
    exploded = frame.select("payload_id", "site_id", "snapshot_ts",
                            F.posexplode(zipped).alias("hour_index", "_h"))
    return exploded.select(
        "payload_id", "site_id", "snapshot_ts",
        F.col("hour_index").cast("int").alias("hour_index"),
        parse_time(F.col("_h.time")).alias("timestamp"),
        *[F.col(f"_h.{n}").cast("double").alias(FORECAST_MEASURES[n]) for n in names],
    )


def decode_forecast_json(payloads: DataFrame) -> DataFrame:
    """One row per forecast hour of every payload whose body has an ``hourly`` object.

    Nothing is validated or filled: arrays of unequal length pad with NULL, and elements that
    are not numbers or valid times become NULL.
    """
    parsed = with_hourly(payloads)
    arrays = _arrays(F.col("_hourly"))
    measures = {name: _measured(arrays[name]) for name in FORECAST_MEASURES}
    times = F.coalesce(arrays["time"], F.array().cast("array<string>"))
    return _explode_hourly(parsed, measures, times)


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed block (``_hourly``) and the rejection reason (``_reason``)."""
    return with_hourly(payloads).withColumn("_reason", reject_reason(F.col("body"), F.col("_hourly")))


def filled_payloads(checked: DataFrame) -> DataFrame:
    """One row per accepted payload with its time array and gap-filled measurement arrays.

    Measurements are filled as whole arrays (linear inside a gap, last value after, first value
    before), so the fill never leaves the payload's row. Array columns take the output names
    (``temperature_2m``, ``cloudcover_percent``, ...).
    """
    accepted = keep_where(checked, F.col("_reason").isNull())
    arrays = _arrays(F.col("_hourly"))
    return accepted.select("payload_id", "site_id", "snapshot_ts", arrays["time"].alias("time"),
                           *[fill_array(_measured(arrays[name])).alias(FORECAST_MEASURES[name])
                             for name in FORECAST_MEASURES])


def rejected_payloads(checked: DataFrame) -> DataFrame:
    """Rejected payloads with their ``reject_reason`` and original body, for quarantine."""
    return keep_where(checked, F.col("_reason").isNotNull()).select(
        "payload_id", "site_id", "snapshot_ts", F.col("_reason").alias("reject_reason"), "body")


def explode_filled(filled: DataFrame) -> DataFrame:
    """Forecast hours of accepted payloads from their filled arrays."""
    measures = {name: F.col(out) for name, out in FORECAST_MEASURES.items()}
    return _explode_hourly(filled, measures, F.col("time"))


def decode_valid_filled(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into (filled hourly rows of accepted payloads, rejected payloads with reason)."""
    checked = checked_payloads(payloads)
    return explode_filled(filled_payloads(checked)), rejected_payloads(checked)
