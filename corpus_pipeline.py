"""From raw documents to a training mix, stage by stage.

Each stage takes the rows its predecessor kept and writes its own, so a failed run can go on from the
last complete stage and no stage computes another one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltfleet.llm.decontamination import drop_contaminated
from voltfleet.llm.exact_dedup import drop_exact_duplicates
from voltfleet.llm.mixing import mixed_texts
from voltfleet.llm.near_dedup import drop_near_duplicates
from voltfleet.llm.toxicity import drop_toxic, train_toxicity, training_rows
from voltfleet.session import run_dir
from voltfleet.streaming.common import exists


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the labels table does not find toxic."""
    return drop_toxic(docs, train_toxicity(training_rows(docs, spark.read.parquet(f"{root}/labels.parquet"))))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix, one row for each pass over a document."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; their results lie in ``folder``.

    Without a folder the run takes a new one in the session's shared folder. A run that is given the
    folder of a failed one goes on after its last complete stage.
    """
    folder = folder or run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        if not exists(spark, f"{folder}/{name}/_SUCCESS"):
            stage(spark, docs, root).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
