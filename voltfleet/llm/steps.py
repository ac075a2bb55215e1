"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and return them as read back, which cuts lineage.

    The shuffle files that the write needed are removed at its end, not whenever the driver next
    collects garbage, so the disk holds those of one step at a time.
    """
    spark = rows.sparkSession
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


#: Groups that hold more than this share of all rows; there are at most its reciprocal of them.
LARGE_GROUP = 1 / 500


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``groups`` has for each ``key``.

    ``size`` names the column of ``groups`` with the number of rows that join, of ``total`` in all. The few
    groups with a large share are broadcast, so that none of them meets in one task.
    """
    large = F.broadcast(groups.where(F.col(size) > total * LARGE_GROUP))
    small = groups.where(F.col(size) <= total * LARGE_GROUP)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))
