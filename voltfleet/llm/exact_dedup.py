"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after every run of white space becomes one space. Each
distinct text is an entry of the index, filed under the leading bits of its 64-bit hash. The
directory starts with one bucket and doubles while a bucket holds too many entries, so buckets
follow the hashes that really occur. Entries are sorted into ranges of buckets, one owner task a
range. Texts are compared by their bytes when entries are made: equal hashes of different texts
give a chain of entries, told apart by their SHA-256.

All work is done by built-in DataFrame functions. Copies are combined before any shuffle, so a text
that fills a third of the table costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet.llm.words import SPACE_PATTERN
from voltfleet.session import run_dir

MAX_DEPTH = 16
BUCKET_ENTRIES = 50_000


def normalised(text: str = "text") -> F.Column:
    """The text with each run of white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_PATTERN, " ")


def split_directory(cells: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """Buckets as (first cell, last cell, depth), for entry counts of the ``2**max_depth`` cells.

    A bucket over ``capacity`` splits in two as often as its hash bits allow.
    """
    counts = [0] * (2**max_depth + 1)
    for cell, n in cells.items():
        counts[cell + 1] = n
    for cell in range(2**max_depth):
        counts[cell + 1] += counts[cell]
    done, open_buckets = [], [(0, 2**max_depth, 0)]
    while open_buckets:
        low, high, depth = open_buckets.pop()
        if counts[high] - counts[low] <= capacity or depth == max_depth:
            done.append((low, high - 1, depth))
        else:
            middle = (low + high) // 2
            open_buckets += [(middle, high, depth + 1), (low, middle, depth + 1)]
    return done


def _cell() -> F.Column:
    return F.shiftrightunsigned("fingerprint", 64 - MAX_DEPTH).cast("int")


def build_index(docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` below ``folder`` and return it.

    Columns: bucket, fingerprint, text_sha256, keep_id (smallest doc_id), group_size.
    """
    spark = docs.sparkSession
    entries = (
        docs.select("doc_id", normalised().alias("text"))
        .select("doc_id", "text", F.xxhash64("text").alias("fingerprint"))
        .groupBy("fingerprint", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    # at most 2**MAX_DEPTH counts reach the driver, whatever the size of the table
    cells = {r["cell"]: r["n"] for r in entries.groupBy(_cell().alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = split_directory(cells, bucket_entries)
    directory = spark.createDataFrame([(number, cell) for number, (low, high, _) in enumerate(buckets)
                                       for cell in range(low, high + 1) if cell in cells], "bucket int, cell int")
    filed = entries.withColumn("cell", _cell()).join(F.broadcast(directory), "cell").drop("cell")
    (filed.repartitionByRange(len(buckets), "bucket", "fingerprint").sortWithinPartitions("bucket", "fingerprint")
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def exact_duplicates(docs: DataFrame, folder: str | None = None, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id is kept; rows that repeat its doc_id as well
    share its flag. Empty and NULL texts are equal. A NULL doc_id is kept only in a group that has
    no other ids. Other columns are ignored.
    """
    index = build_index(docs, folder or run_dir(docs.sparkSession, "exact-dedup"), bucket_entries)
    found = docs.select("doc_id", normalised().alias("text")).select(
        "doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"))
    return found.join(index, ["fingerprint", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The rows of ``docs`` without exact copies, one row for each distinct text.

    Rows equal in doc_id and text count as one row, of which any stays.
    """
    kept = exact_duplicates(docs, folder).where("kept").select("doc_id", "text_sha256").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.sha2(normalised(), 256).alias("sha"))
    once = keyed.join(kept, keyed["id"].eqNullSafe(kept["doc_id"]) & (keyed["sha"] == kept["text_sha256"]), "left_semi")
    return first_rows(once, ["id", "sha"]).select("row.*")


def first_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``; ``rows`` has no column of the name _number."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    return rows.withColumn("_number", number).where("_number = 1").drop("_number")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
