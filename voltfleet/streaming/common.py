"""Stream sources and replay-safe batch writers shared by the streaming jobs."""

from __future__ import annotations

import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltfleet.sources.sinks import read_stored
from voltfleet.sources.tables import check_schema


def _path_kind(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return "missing"
    return "dir" if fs.getFileStatus(jpath).isDirectory() else "file"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                verify: bool = True) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of landed files, or one file) with ``schema``.

    A single file is streamed as its folder filtered to that file name. ``verify`` checks the
    files present now against the declared schema before the stream starts.
    """
    kind = _path_kind(spark, path)
    if verify and kind != "missing":
        check_schema(spark.read.parquet(path).schema, schema, path)
    # the file source skips files much older than the newest one unless told otherwise
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if kind == "file":
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    return _path_kind(spark, path) != "missing"


def null_safe_match(left: DataFrame, right: DataFrame, columns) -> F.Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def not_stored(rows: DataFrame, store: str, partition_col: str) -> DataFrame:
    """The rows of ``rows`` not yet in the partitioned ``store``.

    Stored rows are matched on every column with NULL-safe equality (a hash join on all columns). The
    store is first cut to the partitions the batch touches with a left semi join on the partition
    column, which dynamic partition pruning turns into a partition filter (it does not prune the right
    side of an anti join), so a batch reads only its own days of history.
    """
    spark = rows.sparkSession
    if not exists(spark, store):
        return rows
    touched = F.broadcast(rows.select(partition_col).distinct())
    stored = spark.read.schema(rows.schema).parquet(store).join(touched, partition_col, "left_semi")
    return rows.join(stored, null_safe_match(rows, stored, rows.columns), "left_anti")


def append_new_rows(rows: DataFrame, store: str, partition_col: str) -> None:
    """Append the rows of ``rows``, which must be free of exact repeats, that ``store`` lacks.

    Replaying a batch after its append committed appends nothing.
    """
    rows = not_stored(rows, store, partition_col)
    rows.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(store)


def overwrite_batch(frame: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write ``frame`` as the output of batch ``batch_id``, replacing any earlier attempt of that batch."""
    out = frame.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    cols = [partition_col, "batch_id"] if partition_col else ["batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def published(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The current result at ``path``: the version of its newest batch, or of the newest one ``before`` a batch."""
    versions = read_stored(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    return versions.join(versions.agg(F.max("batch_id").alias("batch_id")), "batch_id", "left_semi").drop("batch_id")


class VersionedResult:
    """A published result with one version for each batch that changed it.

    Readers take the newest version, so none sees a half-written one. Versions that this object wrote
    are removed once ``keep`` newer ones exist; a reader has that many batches to finish. Those of
    earlier runs stay.
    """

    def __init__(self, path: str, keep: int = 5) -> None:
        self.path, self.keep, self.written = path, keep, []

    def publish(self, frame: DataFrame, batch_id: int) -> None:
        """Write ``frame`` as the version of ``batch_id`` and remove the oldest of this object's versions."""
        spark = frame.sparkSession
        overwrite_batch(frame, self.path, batch_id)
        self.written = [b for b in self.written if b != batch_id] + [batch_id]
        while len(self.written) > self.keep:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={self.written.pop(0)}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def republish_latest(fresh: DataFrame, result: VersionedResult, batch_id: int, keys: list[str], newest) -> None:
    """Publish ``newest`` of the ``fresh`` rows and the previous version's rows whose ``keys`` they do not replace.

    Each batch writes a version of its own and reads only earlier ones, so a failed or repeated
    batch leaves the versions before it whole.
    """
    previous = published(fresh.sparkSession, result.path, fresh.schema, before=batch_id)
    kept = previous.join(fresh.select(*keys).distinct(), keys, "left_anti")
    result.publish(newest(fresh.unionByName(kept)), batch_id)


def unique_name(name: str) -> str:
    """A query name no other active stream of the session uses (names must be unique while running)."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def run_to_completion(query_builder, checkpoint: str, batch_fn, name: str) -> None:
    """Start ``query_builder`` with ``batch_fn`` in ``foreachBatch``, process everything available, then stop."""
    query = (query_builder.writeStream.queryName(unique_name(name)).option("checkpointLocation", checkpoint)
             .foreachBatch(batch_fn).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bind(fn, **kwargs):
    """A ``foreachBatch`` function with fixed keyword arguments."""
    return functools.partial(fn, **kwargs)
