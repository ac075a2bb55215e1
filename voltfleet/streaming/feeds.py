"""Streaming refresh of market price labels and weather forecast analytics.

Market snapshots may arrive over several batches, and a snapshot's labels depend on all of its
prices, so each batch stores its new raw rows and then relabels the snapshot days it touched from
the stored rows. Forecast payloads are self-contained, so each batch is decoded, validated and
filled on its own and written under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltfleet import schemas
from voltfleet.operators import market, weather
from voltfleet.sources.sinks import read_stored, write_partitioned
from voltfleet.sources.tables import latest_snapshot, table_path
from voltfleet.streaming.common import (VersionedResult, append_new_rows, bind, overwrite_batch, read_stream, republish_latest,
                                       run_to_completion)

MARKET_COLUMNS = ["site_id", "snapshot_ts", "timestamp", "price_eur_mwh"]
WEATHER_ROW_SCHEMA = ("payload_id bigint, site_id string, snapshot_ts timestamp_ntz, hour_index int, "
                      "timestamp timestamp_ntz, temperature_2m double, cloudcover_percent double, "
                      "direct_radiation_w_m2 double, diffuse_radiation_w_m2 double, global_radiation double, "
                      "estimated_power_kw double, temperature_out_of_range boolean, batch_id long")


def market_batch(batch: DataFrame, batch_id: int, out: str, latest: VersionedResult) -> None:
    """Store new price rows, relabel the snapshot days they touch and republish the latest per site."""
    spark = batch.sparkSession
    raw_path, labels_path = f"{out}/market_raw", f"{out}/market_analytics"
    rows = batch.distinct().withColumn("snapshot_day", F.to_date("snapshot_ts"))
    append_new_rows(rows, raw_path, "snapshot_day")
    days = rows.select("snapshot_day").distinct()
    stored = read_stored(spark, raw_path, rows.schema).join(days, "snapshot_day", "left_semi")
    labelled = market.label_prices(stored.select(*MARKET_COLUMNS)).withColumn("snapshot_day", F.to_date("snapshot_ts"))
    write_partitioned(labelled, labels_path, "snapshot_day")
    # The new latest snapshot of a site is either the published one or one of the relabelled days.
    fresh = read_stored(spark, labels_path, labelled.schema).join(days, "snapshot_day", "left_semi").drop("snapshot_day")
    republish_latest(fresh, latest, batch_id, ["site_id", "snapshot_ts"], latest_snapshot)


def stream_refresh_market(spark: SparkSession, source_root: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Label landed market prices as they arrive; return every stored labelled row."""
    stream = read_stream(spark, table_path(source_root, "market_prices"), schemas.MARKET, max_files=max_files)
    run_to_completion(stream, checkpoint, bind(market_batch, out=out, latest=VersionedResult(f"{out}/market_analytics_latest")), "refresh_market")
    schema = T.StructType([*schemas.MARKET.fields, T.StructField("recommendation", T.StringType()),
                           T.StructField("snapshot_day", T.DateType())])
    return read_stored(spark, f"{out}/market_analytics", schema).select(*MARKET_COLUMNS, "recommendation")


def weather_batch(batch: DataFrame, batch_id: int, out: str, latest: VersionedResult) -> None:
    """Decode, validate, fill and enrich one batch of payloads; write rows, quarantine and latest."""
    spark = batch.sparkSession
    rows, rejected = weather.refresh_weather(batch)
    hourly = rows.select(*weather.WEATHER_ROW_COLUMNS)
    overwrite_batch(hourly, f"{out}/weather_analytics", batch_id)
    overwrite_batch(rejected, f"{out}/forecast_quarantine", batch_id)
    # The new latest forecast of a site is either the published one or one stored by this batch.
    fresh = (read_stored(spark, f"{out}/weather_analytics", WEATHER_ROW_SCHEMA)
             .where(F.col("batch_id") == batch_id).drop("batch_id"))
    republish_latest(fresh, latest, batch_id, ["payload_id"], newest_forecast)


def newest_forecast(rows: DataFrame) -> DataFrame:
    """Rows of each site's newest forecast (greatest ``snapshot_ts``, then greatest ``payload_id``)."""
    newest = rows.groupBy("site_id").agg(F.max(F.struct("snapshot_ts", "payload_id"))["payload_id"].alias("payload_id"))
    return rows.join(newest.select("payload_id"), "payload_id", "left_semi")


def stream_refresh_weather(spark: SparkSession, source_root: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Refresh forecast analytics as payloads land; return every stored forecast hour.

    A payload landed twice under one id (a replayed batch) is stored once, because each batch
    replaces only its own batch partition.
    """
    stream = read_stream(spark, table_path(source_root, "forecast_payloads"), schemas.FORECAST_PAYLOADS,
                         max_files=max_files)
    run_to_completion(stream, checkpoint, bind(weather_batch, out=out, latest=VersionedResult(f"{out}/weather_analytics_latest")), "refresh_weather")
    return read_stored(spark, f"{out}/weather_analytics", WEATHER_ROW_SCHEMA).select(*weather.WEATHER_ROW_COLUMNS)
