"""The current status of every site, kept up to date from three telemetry streams.

One stream reads all three tables. What it remembers is small: the battery readings of each site's
newest 10-minute mark, and each site's newest inverter and environment values. A batch adds its rows
to what the last one left, keeps the newest and publishes the status that follows. The outcome depends
on the rows alone, not on their order or on how batches, stops and restarts divide them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltfleet import schemas
from voltfleet.functions.columns import slot_start
from voltfleet.sources.sinks import read_stored
from voltfleet.sources.tables import table_path
from voltfleet.streaming.common import VersionedResult, bind, published, read_stream, unique_name

#: Tables with one newest value a site, and the column that holds it.
NEWEST_VALUE = {"inverter_telemetry": "active_power_output_MW", "environment_telemetry": "grid_condition_ok"}

STATE = ("source string, site_id string, at timestamp_ntz, value double, "
         + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.BATTERY.fields if f.name != "site_id"))
STATUS = ("site_id string, battery_slot timestamp_ntz, modules bigint, avg_soc_percent double, avg_voltage_V double, "
          "avg_current_A double, power_MW double, grid_ok boolean")


def telemetry_stream(spark: SparkSession, source_root: str, max_files: int | None = None) -> DataFrame:
    """Rows of the three telemetry tables in the form of the state: ``at`` is the mark or time that decides which is newest."""
    def table(name: str) -> DataFrame:
        return read_stream(spark, table_path(source_root, name), schemas.TABLES[name], max_files).withColumn("source", F.lit(name))

    rows = table("battery_telemetry").withColumn("at", slot_start("timestamp"))
    for name, column in NEWEST_VALUE.items():
        value = F.col(column).cast("double")
        values = table(name).select("source", "site_id", F.when(value.isNotNull(), F.col("timestamp")).alias("at"), value.alias("value"))
        rows = rows.unionByName(values, allowMissingColumns=True)
    return rows


def newest(rows: DataFrame) -> DataFrame:
    """What the status needs of state rows: all distinct battery readings of a site's newest mark, its newest values, and its name."""
    dated = rows.where("at IS NOT NULL")
    battery = dated.where("source = 'battery_telemetry'")
    last = battery.groupBy("source", "site_id").agg(F.max("at").alias("at"))
    values = dated.where("source != 'battery_telemetry'").groupBy("source", "site_id").agg(
        F.max(F.struct("at", -F.col("value"))).alias("last")).select("source", "site_id", "last.at", (-F.col("last")["col2"]).alias("value"))
    sites = rows.select(F.lit("site").alias("source"), "site_id").distinct()
    # one row per site goes to the readings, so that only those of the newest marks move
    kept = battery.join(F.broadcast(last), ["source", "site_id", "at"], "left_semi").distinct()
    return kept.unionByName(values, allowMissingColumns=True).unionByName(sites, allowMissingColumns=True)


def site_status(state: DataFrame) -> DataFrame:
    """One row per site: its newest battery mark with module count and means, newest power, and whether the grid is in order."""
    source = F.col("source")
    battery = source == "battery_telemetry"
    module = F.when(battery, F.struct("rack_id", "battery_module_id"))
    value = {name: F.max(F.when(source == name, F.col("value"))) for name in NEWEST_VALUE}
    return state.groupBy("site_id").agg(
        F.max(F.when(battery, F.col("at"))).alias("battery_slot"), F.count_distinct(module).alias("modules"),
        F.avg("soc_percent").alias("avg_soc_percent"), F.avg("module_voltage_V").alias("avg_voltage_V"),
        F.avg("rack_total_current_A").alias("avg_current_A"), value["inverter_telemetry"].alias("power_MW"),
        (value["environment_telemetry"] == 1).alias("grid_ok"))


def status_batch(batch: DataFrame, batch_id: int, state: VersionedResult, status: VersionedResult) -> None:
    """Bring the state up to date with one batch and publish the status that follows from it."""
    spark = batch.sparkSession
    before = published(spark, state.path, spark.createDataFrame([], STATE).schema, before=batch_id)
    state.publish(newest(batch.unionByName(before)), batch_id)
    status.publish(site_status(read_stored(spark, f"{state.path}/batch_id={batch_id}", STATE)), batch_id)


def start_site_status(spark: SparkSession, source_root: str, progress: str, interval: str | None = "60 seconds",
                      max_files: int | None = None) -> StreamingQuery:
    """Start the stream; it goes on from where the last one with the same ``progress`` folder stopped.

    With an ``interval`` it looks for new files that often until it is stopped; with None it ends once
    it has read those that are there. ``current_site_status`` reads what it publishes.
    """
    state, status = VersionedResult(f"{progress}/state"), VersionedResult(f"{progress}/status")
    writer = telemetry_stream(spark, source_root, max_files).writeStream.queryName(unique_name("site_status"))
    writer = writer.option("checkpointLocation", f"{progress}/checkpoint").foreachBatch(bind(status_batch, state=state, status=status))
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def current_site_status(spark: SparkSession, progress: str) -> DataFrame:
    """The status as last published below ``progress``; no rows before the first batch."""
    return published(spark, f"{progress}/status", spark.createDataFrame([], STATUS).schema)


def stream_site_status(spark: SparkSession, source_root: str, progress: str, max_files: int | None = None) -> DataFrame:
    """Bring the status up to date with all present files and return it."""
    query = start_site_status(spark, source_root, progress, None, max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_site_status(spark, progress)
