"""Continuous telemetry ingestion into day-partitioned, de-duplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltfleet import schemas
from voltfleet.sources.sinks import LANDED, storage_order, stored_row_counts, telemetry_day
from voltfleet.sources.tables import table_path
from voltfleet.streaming.common import bind, not_stored, read_stream, run_to_completion


def ingest_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store one micro-batch: exact repeats once, slot day as ``date``, rows already stored skipped."""
    rows = storage_order(not_stored(telemetry_day(batch), store, "date"))
    rows.write.mode("append").partitionBy("date", LANDED).parquet(store)


def ingest_table_stream(spark: SparkSession, source: str, store: str, checkpoint: str, table: str,
                        max_files: int | None = None) -> None:
    """Run the ingestion stream of one telemetry table until all landed files are stored."""
    stream = read_stream(spark, source, schemas.TABLES[table], max_files=max_files)
    run_to_completion(stream, checkpoint, bind(ingest_batch, store=store), f"ingest_{table}")


def stream_ingest_telemetry(spark: SparkSession, source_root: str, store_root: str, checkpoint_root: str,
                            max_files: int | None = None) -> DataFrame:
    """Ingest all three telemetry tables as streams, then report rows stored per table, site and day.

    ``source_root`` holds the landed tables (a folder or file per table name), ``store_root`` the
    stored tables and ``checkpoint_root`` the stream progress. Rerunning with the same folders
    resumes where the last run stopped.
    """
    for name in schemas.TELEMETRY_TABLES.values():
        ingest_table_stream(spark, table_path(source_root, name), table_path(store_root, name),
                            f"{checkpoint_root}/{name}", name, max_files)
    return stored_row_counts(spark, store_root)
