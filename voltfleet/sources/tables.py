"""Scans of the fleet tables with declared schemas.

A table lives at ``<root>/<name>.parquet``, either one Parquet file or a folder of files (for
example a ``date=`` partitioned table written by :mod:`voltfleet.sources.sinks`). Reads always use
the declared schema from :mod:`voltfleet.schemas`, so Catalyst prunes columns and pushes filters
into the scan, and a file whose columns differ from the declaration fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltfleet import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or typed differently."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read ``name`` under ``root`` with its declared schema.

    ``verify`` first compares the stored footer schema with the declaration (a metadata-only
    read) and raises :class:`SchemaMismatch` instead of returning NULL-filled columns.
    """
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    if verify:
        check_schema(_stored_schema(spark, path), declared, name)
    return spark.read.schema(declared).parquet(path)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as an empty typed frame."""
    if not table_exists(spark, root, name):
        return empty_table(spark, name)
    return read_table(spark, root, name)


def scan_telemetry_days(spark: SparkSession, root: str, date_from=None, date_to=None) -> dict[str, DataFrame]:
    """Read the three telemetry tables for landed days ``date_from`` to ``date_to`` inclusive; None leaves that end open.

    All three schemas are verified before any frame is returned, so a broken table fails the
    whole scan. The ``date`` filter is pushed into the Parquet scan (or prunes ``date=``
    partitions of a partitioned table). Rows come back exactly as stored, repeats included.
    """
    frames = {}
    for short, name in schemas.TELEMETRY_TABLES.items():
        frame = read_table(spark, root, name, verify=True)
        if date_from is not None:
            frame = frame.where(F.col("date") >= F.lit(date_from).cast("date"))
        if date_to is not None:
            frame = frame.where(F.col("date") <= F.lit(date_to).cast("date"))
        frames[short] = frame
    return frames


def available_dates(environment: DataFrame, site_id: str | None = None) -> DataFrame:
    """Ascending distinct landed days with at least one environment row (optionally of one site)."""
    frame = environment
    if site_id is not None:
        frame = frame.where(F.col("site_id") == F.lit(site_id))
    return frame.select("date").where(F.col("date").isNotNull()).distinct().orderBy("date")


def latest_snapshot(frame: DataFrame, key: str = "site_id", snapshot_col: str = "snapshot_ts",
                    as_of=None) -> DataFrame:
    """Rows of each key's greatest snapshot time (not after ``as_of`` when given).

    The per-key maximum is a small aggregate joined back with a left semi join, so the big side
    is read once and never sorted.
    """
    if as_of is not None:
        frame = frame.where(F.col(snapshot_col) <= F.lit(as_of).cast("timestamp_ntz"))
    newest = frame.groupBy(key).agg(F.max(snapshot_col).alias(snapshot_col))
    return frame.join(newest, [key, snapshot_col], "left_semi")


def scan_latest_snapshot(market: DataFrame, as_of=None) -> DataFrame:
    """Distinct market rows of each site's most recent snapshot, optionally as of a time."""
    return latest_snapshot(market, as_of=as_of).distinct()


def scan_raw_snapshot(market: DataFrame, site_id: str, snapshot_ts=None) -> DataFrame:
    """Every stored row of one site's snapshot, repeats included; without a time, of its newest one."""
    site = market.where(F.col("site_id") == F.lit(site_id))
    if snapshot_ts is None:
        return latest_snapshot(site)
    return site.where(F.col("snapshot_ts") == F.lit(snapshot_ts).cast("timestamp_ntz"))
