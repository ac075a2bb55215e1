"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(frame: DataFrame, cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats (rows equal in every column; NULLs compare equal).

    With ``cluster_by`` the rows are hash-partitioned on those columns first. Because they are a
    subset of the row, that one shuffle also satisfies the de-duplication and any later
    aggregation, window or join on the same keys, instead of a shuffle on all columns followed by
    another on the keys. Use it only with fine-grained keys (a timestamp or an asset and day),
    never with a key that can hold a large share of all rows such as a site alone.
    """
    return first_of_equals(frame.repartition(*cluster_by), cluster_by) if cluster_by else frame.distinct()


def first_of_equals(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """One of each set of equal rows, which must share a partition, sorted by ``order`` and then the other columns.

    Telemetry has few repeats, so a hash table of distinct rows would hold nearly all rows of a task. A
    sort holds them once, can spill, and gives later windows on ``order`` the order that they need.
    Zero and minus zero are equal and become zero.
    """
    columns = [*order, *(c for c in rows.columns if c not in order)]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))
    zeros = {c: F.when(F.col(c) == 0, F.lit(0).cast(kind)).otherwise(F.col(c)) for c, kind in rows.dtypes if kind in ("double", "float")}
    return rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy").withColumns(zeros)
