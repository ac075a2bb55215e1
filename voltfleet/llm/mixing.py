"""Mixing of sources to target weights by capped water-filling.

Every source gets a share of all words in proportion to its weight, but at most ``max_epochs``
times its own words; what is cut off is dealt to the others by weight until no source is above its
cap. A source's target is then met by whole repetitions of all its documents and a last, partial
repetition over documents in a seeded random order. The document at the boundary is taken in part,
so the words taken differ from the target by less than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet.llm.words import WORD_PATTERN

SLICES = 4096


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3) -> DataFrame:
    """Water-filled targets for rows of (source, source_size), one row per source.

    Weights go to the sources by code point, NULL last, and repeat. The level that all uncapped
    sources share per unit of weight follows from running sums over the sources in the order in
    which they reach their caps.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        sizes.withColumn("rank", rank)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1))
        .withColumn("cap", cap)
        .withColumn("left", F.sum("source_size").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    )
    # once a source in this order stays below its cap, all later ones share its level
    below = F.first(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")), ignorenulls=True)
    rows = rows.withColumn("shared", below.over(by_cap.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.select("source", "source_size", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 17,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """What the mix takes of each row: doc_id, source, size, source_size, target, taken, and ``carry``.

    ``taken`` counts words with repetitions: whole passes over the text, then its first words. Rows
    with a NULL text have size 0; NULL is a source of its own. The same rows and seed always give
    the same mix, whatever the partitioning.
    """
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*carry).alias("carried") if carry else F.lit(None).alias("carried"))
    rows = rows.withColumn("order", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    # sums of slices first: no task ever orders all documents of a source
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    whole = Window.partitionBy("source")
    slices = slices.select("source", "slice", F.sum("slice_size").over(whole).alias("source_size"), F.coalesce(F.sum("slice_size").over(
        whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("slice_start"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    slices = slices.drop("source_size").alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("slice").alias("part"), "slice_start", "source_size", "target")
    placed = rows.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("slice_start") + F.sum("size").over(within) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (
        placed.withColumn("start", start).withColumn("epochs", epochs)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part - F.col("start"))))
        .select("doc_id", "source", "size", "source_size", "target", "taken", *(F.col(f"carried.{c}").alias(c) for c in carry))
    )


def mixed_texts(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``repetition``, one row for each pass over a text.

    The last pass over a document at the boundary holds its first words only, one space between. A
    column of ``docs`` that is called ``repetition`` gives way.
    """
    docs = docs.drop("repetition")
    others = tuple(c for c in docs.columns if c not in ("doc_id", "source"))
    mix = mix_sources(docs.withColumnsRenamed({c: f"own_{c}" for c in others}).withColumn("text", F.col("own_text")), seed=seed,
                      carry=tuple(f"own_{c}" for c in others))
    passes = mix.where("taken > 0").withColumn("repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    words = F.regexp_extract_all("own_text", F.lit(WORD_PATTERN), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("own_text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), " "))
    return passes.withColumn("own_text", text).withColumnsRenamed({f"own_{c}": c for c in others}).select(*docs.columns, "repetition")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix of all sources of the documents table."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
