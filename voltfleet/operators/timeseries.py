"""Gap filling of row-shaped series: linear by position, forward and backward.

Each series is a group of rows (``by``) ordered by a position column. All columns are filled in
one ``select`` so they share the window sorts; the frames are running frames (from the start of
the group to the current row, ascending or descending), which Spark evaluates incrementally.
For series that arrive as arrays, :func:`voltfleet.functions.arrays.fill_array` fills in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _windows(by: Sequence[str], order: str) -> tuple[Window, Window]:
    up = Window.partitionBy(*by).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*by).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    return up, down


def _known(col: str, order: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("pos"), F.col(col).alias("val")))


def forward_fill(frame: DataFrame, columns: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Each NULL takes the nearest earlier non-NULL value of its group and column."""
    up, _ = _windows(by, order)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(up)) for c in columns}
    return frame.withColumns(filled)


def backward_fill(frame: DataFrame, columns: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Each NULL takes the nearest later non-NULL value of its group and column."""
    _, down = _windows(by, order)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(down)) for c in columns}
    return frame.withColumns(filled)


def _neighbours(columns: Sequence[str], by: Sequence[str], order: str) -> dict[str, tuple[Column, Column]]:
    up, down = _windows(by, order)
    return {c: (F.last(_known(c, order), ignorenulls=True).over(up),
                F.last(_known(c, order), ignorenulls=True).over(down)) for c in columns}


def _linear(value: Column, before: Column, after: Column, pos: Column) -> Column:
    span = (after["pos"] - before["pos"]).cast("double")
    return (before["val"] + (after["val"] - before["val"]) * (pos - before["pos"]).cast("double") / span)


def interpolate_linear(frame: DataFrame, columns: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Fill interior NULLs linearly by position between the nearest known values; ends stay NULL."""
    near = _neighbours(columns, by, order)
    pos = F.col(order)
    filled = {c: F.when(F.col(c).isNotNull(), F.col(c))
              .when(before.isNotNull() & after.isNotNull(), _linear(F.col(c), before, after, pos))
              for c, (before, after) in near.items()}
    return frame.withColumns(filled)


def fill_gaps(frame: DataFrame, columns: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Linear inside gaps, then the last value after, then the first value before; all-NULL stays NULL."""
    near = _neighbours(columns, by, order)
    pos = F.col(order)
    filled = {c: F.when(F.col(c).isNotNull(), F.col(c))
              .when(before.isNotNull() & after.isNotNull(), _linear(F.col(c), before, after, pos))
              .when(before.isNotNull(), before["val"])
              .otherwise(after["val"])
              for c, (before, after) in near.items()}
    return frame.withColumns(filled)
