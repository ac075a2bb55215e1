"""Benchmark passages in training documents, found with spaced seeds.

A mask of ones and zeros slides over a text's words; the words under its ones are hashed, those
under its zeros may differ. Hashes of the benchmark are joined to hashes of the documents, and each
hit fixes how the two texts align. The alignment is then checked over the whole passage, word by
word: a document holds a passage when at least ``min_match`` of its words stand in place, or when a
stretch of ``STRETCH`` words does with at most ``SUBSTITUTED`` of them replaced. So a long quotation
counts, however long the passage is, and so does a copy with words inserted or dropped.

All work is done by built-in DataFrame functions. The benchmark's hashes are broadcast in blocks of
``BLOCK_SEEDS``, each with its place in the benchmark but without any words (about 100 MB a block), so
documents are never shuffled and a larger benchmark only means more blocks. Its words are joined to
the hits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.words import SPACE_PATTERN

MASKS = ("1101011", "1110101", "11001011")
MIN_WORDS = 4
MIN_MATCH = 0.5
STRETCH = 13
SUBSTITUTED = 2
BLOCK_SEEDS = 1_000_000


def _word_hashes(text: str) -> F.Column:
    """Hashes of a text's lower-case words; white space around the text gives no word."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE_PATTERN)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, masks: list[str]) -> DataFrame:
    """One row for each position and mask that fits into ``words``: the position and the seed."""
    last = F.size("words") - min(map(len, masks))
    rows = rows.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    seeds = [
        F.when(F.col("at") + len(mask) <= F.size("words"),
               F.xxhash64(F.lit(number), *(F.get("words", F.col("at") + k) for k, one in enumerate(mask) if one == "1")))
        for number, mask in enumerate(masks)
    ]
    return rows.withColumn("seed", F.explode(F.array(*seeds))).where("seed IS NOT NULL")


def _overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...], min_match: float, block_seeds: int) -> DataFrame:
    """Each alignment that counts: doc_id, text_key (hash of the document's text), item_id, matched, item_words."""
    items = (benchmark.select("item_id", _word_hashes("text").alias("words")).where(F.size("words") > 0).distinct()
             .select("item_id", F.xxhash64("item_id", "words").alias("item"), "words"))
    long_items = items.where(F.size("words") >= MIN_WORDS)
    short = sorted(r["n"] for r in items.where(F.size("words") < max(map(len, masks))).select(F.size("words").alias("n")).distinct().collect())
    every = [*masks, *("1" * n for n in short if n >= MIN_WORDS)]
    seeds = sum(F.greatest(F.size("words") - len(mask) + 1, F.lit(0)).cast("long") for mask in every)
    count = math.ceil((long_items.agg(F.sum(seeds)).first()[0] or 0) / block_seeds) or 1
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _word_hashes("text").alias("words"))
    keys = _seeds(long_items, every).select("seed", "item", F.col("at").alias("item_at"), F.size("words").alias("item_words"))
    shift = F.col("at") - F.col("item_at")
    # only the stretch of the document that the passage covers goes on
    stretch = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_words") + F.least(shift, F.lit(0)))
    found = reduce(DataFrame.unionByName, (
        _seeds(texts, every).join(F.broadcast(keys.where(F.pmod(F.xxhash64("item", "item_at"), F.lit(count)) == block)), "seed")
        .select("doc_id", "text_key", "item", shift.alias("shift"), stretch.alias("stretch")) for block in range(count)))
    aligned = found.distinct().join(items, "item")
    in_place = F.transform("words", lambda word, k: F.coalesce(word == F.get("stretch", k + F.least("shift", F.lit(0))), F.lit(False)).cast("int"))
    dense = F.when(F.size("same") >= STRETCH, F.exists(F.sequence(F.lit(1), F.size("same") - STRETCH + 1), lambda k: F.aggregate(
        F.slice("same", k, STRETCH), F.lit(0), lambda n, one: n + one) >= STRETCH - SUBSTITUTED)).otherwise(False)
    passages = (
        aligned.select("doc_id", "text_key", "item_id", in_place.alias("same"))
        .withColumn("matched", F.aggregate("same", F.lit(0), lambda n, one: n + one)).withColumn("item_words", F.size("same"))
        .where((F.col("matched") >= min_match * F.col("item_words")) | ((F.col("matched") >= STRETCH - SUBSTITUTED) & dense)))
    passages = passages.select("doc_id", "text_key", "item_id", "matched", "item_words")
    if not short or short[0] >= MIN_WORDS:
        return passages
    whole = texts.where(F.size("words") < MIN_WORDS).join(items.where(F.size("words") < MIN_WORDS), "words")
    return passages.unionByName(whole.select("doc_id", "text_key", "item_id", F.size("words").alias("matched"), F.size("words").alias("item_words")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, min_match: float = MIN_MATCH,
                       block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, matched and item_words.

    ``matched`` counts the passage's words that stand in place in the best alignment. Case and the
    kind of white space don't matter. Passages with fewer words than a mask are found without
    substitutions; those under ``MIN_WORDS`` words say nothing about a longer text, so they match only a
    document that consists of them. NULL and empty texts match nothing; repeated rows give one result.
    Texts and passages of any length are compared whole, and other columns are ignored.
    """
    return (_overlaps(docs, benchmark, masks, min_match, block_seeds)
            .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("item_words").alias("item_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, all columns unchanged.

    Different texts under one doc_id are judged each; rows without a doc_id stay.
    """
    found = _overlaps(docs, benchmark, MASKS, MIN_MATCH, BLOCK_SEEDS).select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    return docs.join(found, (docs["doc_id"] == found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_key"]), "left_anti")


def benchmark_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
