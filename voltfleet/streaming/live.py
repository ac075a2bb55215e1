"""Live monitoring streams over de-duplicated stored telemetry.

Each job first runs the ingestion stream of its table (exact repeats stored once, late rows
kept), then a second stream reads only the files that stage adds, so every distinct reading
reaches the monitoring stage exactly once:

* daily energy is a stateful streaming aggregation per site and calendar day (its state holds
  one row per site-day, whatever the number of readings);
* rack spread is appended as per-batch partial aggregates (max, min, count) that merge exactly;
* thermal alerts depend on a whole slot's median and deviation, so each batch recomputes the
  slot days it touched from the stored readings; each day counts as its newest batch left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet import schemas
from voltfleet.operators.energy import STEP_HOURS, charged, discharged, rte
from voltfleet.operators.thermal import TEMP, alerting, score_slots, with_slot
from voltfleet.sources.sinks import read_stored
from voltfleet.sources.tables import table_path
from voltfleet.streaming.common import bind, overwrite_batch, read_stream, run_to_completion, unique_name
from voltfleet.streaming.ingest import ingest_table_stream


def _stored_stream(spark: SparkSession, store: str, table: str) -> DataFrame:
    return read_stream(spark, store, schemas.TABLES[table], verify=False).select(*schemas.TABLES[table].names)


def _ingest(spark, source_root, work, table, max_files):
    store = f"{work}/store/{table}"
    ingest_table_stream(spark, table_path(source_root, table), store, f"{work}/checkpoints/ingest_{table}",
                        table, max_files)
    return store


def energy_updates_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    overwrite_batch(batch, out, batch_id)


def stream_live_energy(spark: SparkSession, source_root: str, work: str, max_files: int | None = None,
                       step_hours: float = STEP_HOURS) -> DataFrame:
    """Daily discharged and charged energy and efficiency per site, kept current as readings land.

    The aggregation state is one row per site and day; each batch writes the days it changed,
    and the current result is the newest version of every site-day.
    """
    store = _ingest(spark, source_root, work, "inverter_telemetry", max_files)
    readings = _stored_stream(spark, store, "inverter_telemetry").where(F.col("timestamp").isNotNull())
    daily = (readings.groupBy("site_id", F.window("timestamp", "1 day").alias("w"))
             .agg(F.sum(discharged(step_hours)).alias("total_discharged_MWh"),
                  F.sum(charged(step_hours)).alias("total_charged_MWh"))
             .select("site_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "total_discharged_MWh", "total_charged_MWh"))
    updates = f"{work}/energy_updates"
    query = (daily.writeStream.queryName(unique_name("live_energy")).outputMode("update")
             .option("checkpointLocation", f"{work}/checkpoints/live_energy")
             .foreachBatch(bind(energy_updates_batch, out=updates)).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_energy(spark, updates)


def current_energy(spark: SparkSession, updates: str) -> DataFrame:
    """Newest version of every site-day from the update log."""
    cols = "site_id string, window_start timestamp_ntz, window_end timestamp_ntz, " \
           "total_discharged_MWh double, total_charged_MWh double, batch_id long"
    log = read_stored(spark, updates, cols)
    w = Window.partitionBy("site_id", "window_start").orderBy(F.col("batch_id").desc())
    newest = log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return newest.select("site_id", "window_start", "window_end", "total_discharged_MWh", "total_charged_MWh",
                         rte(F.col("total_discharged_MWh"), F.col("total_charged_MWh")).alias("rte_percent"))


def rack_partials_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Partial spread figures of the newly stored readings of one batch, which hold no repeats."""
    parts = (with_slot(batch.where(F.col("timestamp").isNotNull())).groupBy("site_id", "rack_id", "slot_ts")
             .agg(F.max("module_temperature_C").alias("max_t"), F.min("module_temperature_C").alias("min_t"),
                  F.count("module_temperature_C").alias("n")))
    overwrite_batch(parts, out, batch_id)


def stream_live_rack_delta(spark: SparkSession, source_root: str, work: str,
                           max_files: int | None = None) -> DataFrame:
    """Temperature spread per site, rack and 10-minute slot, kept current as readings land."""
    store = _ingest(spark, source_root, work, "battery_telemetry", max_files)
    partials = f"{work}/rack_partials"
    run_to_completion(_stored_stream(spark, store, "battery_telemetry"), f"{work}/checkpoints/live_rack_delta",
                      bind(rack_partials_batch, out=partials), "live_rack_delta")
    return merge_rack_partials(spark, partials)


RACK_PARTIALS = ("site_id string, rack_id string, slot_ts timestamp_ntz, max_t double, min_t double, n long, "
                 "batch_id long")


def merge_rack_partials(spark: SparkSession, partials: str) -> DataFrame:
    merged = (read_stored(spark, partials, RACK_PARTIALS).groupBy("site_id", "rack_id", "slot_ts")
              .agg(F.max("max_t").alias("max_temperature_C"), F.min("min_t").alias("min_temperature_C"),
                   F.sum("n").alias("readings")))
    return merged.select("site_id", "rack_id", "slot_ts", "max_temperature_C", "min_temperature_C",
                         (F.col("max_temperature_C") - F.col("min_temperature_C")).alias("delta_t_C"),
                         F.col("readings").cast("bigint").alias("readings"))


def alerts_batch(batch: DataFrame, batch_id: int, store: str, out: str, threshold_sigma: float) -> None:
    """Recompute the alerts of every slot day the batch touched, from all stored readings of those days.

    The store holds no repeats and keeps a reading with the day of its slot, so a day's slots are whole.
    A row without a slot marks each recomputed day, so that a day whose alerts have all cleared is known too.
    """
    spark = batch.sparkSession
    days = batch.where(F.col("timestamp").isNotNull()).select("date").distinct()
    stored = spark.read.schema(schemas.BATTERY).parquet(store).join(F.broadcast(days), "date", "left_semi")
    readings = with_slot(stored.where(F.col("timestamp").isNotNull() & F.col(TEMP).isNotNull()))
    alerts = alerting(score_slots(readings), threshold_sigma)
    marks = days.select(F.col("date").alias("slot_date"))
    overwrite_batch(alerts.unionByName(marks, allowMissingColumns=True), out, batch_id)


ALERT_LOG = ("site_id string, slot_ts timestamp_ntz, rack_id string, battery_module_id string, timestamp timestamp_ntz, "
             "module_temperature_C double, temperature_z_score double, slot_date date, batch_id long")


def current_alerts(spark: SparkSession, log: str) -> DataFrame:
    """Alerts of every slot day as its newest batch found them."""
    rows = read_stored(spark, log, ALERT_LOG)
    newest = rows.where(F.col("slot_ts").isNull()).groupBy("slot_date").agg(F.max("batch_id").alias("batch_id"))
    return (rows.where(F.col("slot_ts").isNotNull()).join(newest, ["slot_date", "batch_id"], "left_semi")
            .drop("slot_date", "batch_id"))


def stream_thermal_alerts(spark: SparkSession, source_root: str, work: str, threshold_sigma: float = 3.0,
                          max_files: int | None = None) -> DataFrame:
    """Module temperatures more than ``threshold_sigma`` deviations from the site's slot median, kept current."""
    store = _ingest(spark, source_root, work, "battery_telemetry", max_files)
    out = f"{work}/thermal_alerts"
    run_to_completion(_stored_stream(spark, store, "battery_telemetry"), f"{work}/checkpoints/thermal_alerts",
                      bind(alerts_batch, store=store, out=out, threshold_sigma=threshold_sigma), "thermal_alerts")
    return current_alerts(spark, out)
