"""Whitening of embeddings with a covariance over their distinct vectors.

Vectors are quantised to whole steps, and rows with the same quantised vector form one group. The fit
sees each group once, weighted by its number of rows or by one. Sums are exact whole numbers, so
centring loses nothing; each task multiplies its centred vectors into one small matrix, and only the
sums of these matrices, of a size that the number of dimensions sets, reach the driver. Each distinct
vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.steps import join_groups, write_step
from voltfleet.session import run_dir

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Entries from here on would overflow exact sums.
LARGEST = 2.0**40
#: Variance below this share of the total is rounding error, not a component.
NO_VARIANCE = 1e-13

_ROWS = 4_096  # vectors that one matrix product takes


@dataclass
class Whitening:
    """Number of fitted vectors, their sums by dimension, and the components (rows) with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``: exact whole numbers."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ (self.components / np.sqrt(self.variances)[:, None]).T


def quantised(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, x) with each entry as a whole number; vectors with missing, non-finite or huge entries are left out."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # NaN sorts above infinity
    steps = F.transform(entries, lambda c: F.floor(c * STEPS_PER_UNIT) + OFFSET)
    return embeddings.select("vec_id", F.when(usable, steps).alias("x")).where("x IS NOT NULL")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            part = batch.slice(low, _ROWS)
            yield part.column("x").flatten().to_numpy().reshape(part.num_rows, -1), part


def _cells(values: np.ndarray, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], ["cell", name])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for x, part in _matrices(batches):
        weighted = part.column("weight").to_numpy() @ x
        total = weighted if total is None else total + weighted
    if total is not None:
        yield _cells(total, "value")


def _products(batches: Iterator[pa.RecordBatch], model: Whitening, whitened: bool) -> Iterator[pa.RecordBatch]:
    """Weighted products of one task's centred, or whitened, vectors with themselves."""
    total = None
    for x, part in _matrices(batches):
        rows = model.whitened(x) if whitened else model.centred(x) / model.n
        product = (rows * part.column("weight").to_numpy()[:, None]).T @ rows
        total = product if total is None else total + product
    if total is not None:
        yield _cells(total, "value")


def _collected(parts: DataFrame) -> np.ndarray:
    """Sums of the tasks' cells, in order: as many as a vector, or a square of it, has."""
    return parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()


def fit_whitening(groups: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the leading components to rows (x, weight); None without rows or without any variance."""
    n = groups.agg(F.sum("weight")).first()[0]
    if not n:
        return None
    sums = _collected(groups.mapInArrow(_sums, "cell long, value long"))
    model = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    products = _collected(groups.mapInArrow(partial(_products, model=model, whitened=False), "cell long, value double"))
    covariance = products.reshape(len(sums), -1) / n
    value, vector = np.linalg.eigh((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    top = [k for k in np.argsort(-value, kind="stable")[:components] if value[k] > NO_VARIANCE * total]
    return Whitening(n, sums, vector[:, top].T, value[top], total) if top else None


def _results(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for x, part in _matrices(batches):
        away = model.centred(x)
        # beyond a long the sum has no exact form in this column and stays empty
        fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63
        values = model.whitened(x)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([part.column("x"), part.column("copies"), pa.array((away * away).sum(axis=1), mask=~fits), lists],
                                         ["x", "copies", "deviation", "whitened"])


def whiten(embeddings: DataFrame, weigh_copies: bool = False, components: int = COMPONENTS, folder: str | None = None) -> DataFrame:
    """One row per usable row of ``embeddings`` and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the weight of the fit, ``deviation`` the squared distance of ``n`` times the vector from
    the sums, ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity. Components without variance are left
    out; so are vectors that are NULL, empty or hold missing, non-finite or huge (``LARGEST``)
    entries, and those of another length than most. Repeated rows give repeated results; other columns are ignored. An
    empty table, or one with a single distinct vector, gives no rows.
    """
    spark = embeddings.sparkSession
    folder = folder or run_dir(spark, "whitening")
    rows = quantised(embeddings).where(F.size("x") > 0)
    common = rows.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (common["length"] if common else 0))
    groups = write_step(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
                        .withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")), f"{folder}/groups")
    model = fit_whitening(groups, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    products = _collected(groups.mapInArrow(partial(_products, model=model, whitened=True), "cell long, value double"))
    error = float(np.abs(products.reshape(len(model.variances), -1) / model.n - np.eye(len(model.variances))).max())
    done = write_step(groups.mapInArrow(partial(_results, model=model), "x array<long>, copies long, deviation long, whitened array<double>"),
                      f"{folder}/whitened")
    total = groups.agg(F.sum("copies")).first()[0]
    return join_groups(rows, done, "x", "copies", total).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit((model.variances / model.total).tolist()), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table whitened by the covariance of its distinct vectors."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
