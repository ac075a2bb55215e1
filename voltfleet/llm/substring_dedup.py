"""Passages that repeat across documents, found by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Its minimiser is the run of ``MINIMISER`` words in it that
comes first in a fixed random order. Neighbouring windows mostly share their minimiser, so they
travel together as one packed string to the bucket of that minimiser, where equal windows always
meet. Each bucket sorts its windows, compares their words and marks those that a document with a
smaller id has too. The marks return to the documents, which drop the marked words.

Runs of words that are common in the corpus come last in the order, so a frequent line does not draw
all of its surroundings into one bucket. Packed strings that repeat within a block of documents are
settled there: only the one with the smallest id travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.words import Words, blocks, equal_ranges, gather, joined_by_space, run_hashes, split_words, text_array, word_hashes
from voltfleet.llm.steps import write_step
from voltfleet.session import run_dir

WINDOW = 13
MINIMISER = 3
PACKED_WINDOWS = 16
#: Packed strings take about 4.5 times the room of the input. Buckets are done in so many turns, each
#: with its share of them on disk.
TURNS = 3
#: A run of words is common from this share of all runs on; so there are at most 10,000 of them.
COMMON = 1e-4
CHUNK_BYTES = 4_000_000
PACKED = "bucket long, doc_id long, text_key long, start int, marks long, packed binary"
MARKS = "doc_id long, text_key long, start int, marks long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        texts = text_array(batch.column("text"))
        for low, high in blocks(texts, CHUNK_BYTES):
            yield batch.slice(low, high - low), joined_by_space(split_words(texts.slice(low, high - low)))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that are common in a block, with their counts, and the number of runs as run 0."""
    for _, words in _blocks(batches):
        runs, counts = np.unique(run_hashes(word_hashes(words), MINIMISER), return_counts=True)
        often = counts >= max(2, COMMON / 2 * counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.append(runs[often], np.uint64(0)).view(np.int64)),
                                          pa.array(np.append(counts[often], counts.sum()))], ["run", "n"])


def common_runs(docs: DataFrame) -> np.ndarray:
    """Hashes of the runs of words that fill more than the share ``COMMON`` of the corpus."""
    counts = docs.select("text").mapInArrow(_frequent, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    total = counts.where("run = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counts.where((F.col("run") != 0) & (F.col("n") > COMMON * total)).select("run").collect()
    return np.sort(np.array([r["run"] for r in often], np.int64).view(np.uint64))


def _minimisers(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hash of the minimiser of the window at each word, over the whole block."""
    runs = run_hashes(hashes, MINIMISER) >> np.uint64(1)
    if len(common):
        known = common >> np.uint64(1)
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        runs |= (known[at] == runs).astype(np.uint64) << np.uint64(63)
    n = max(len(hashes) - WINDOW + 1, 0)
    least = runs[:n].copy()
    for k in range(1, WINDOW - MINIMISER + 1):
        np.minimum(least, runs[k:k + n], out=least)
    return least


def _packed(batches: Iterator[pa.RecordBatch], common: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """Packed strings of each block for the buckets of one turn, without those settled in the block."""
    for batch, words in _blocks(batches):
        hashes, counts = word_hashes(words), words.counts
        windows = np.maximum(counts - WINDOW + 1, 0)
        owner = np.repeat(np.arange(len(counts)), windows)
        if not len(owner):
            continue
        at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[:-1][owner]
        bucket = _minimisers(hashes, common)[at]
        new = np.ones(len(at), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
        runs = np.flatnonzero(new)
        new |= (np.arange(len(at)) - runs[np.cumsum(new) - 1]) % PACKED_WINDOWS == 0
        first = np.flatnonzero(new)
        n_windows = np.diff(np.append(first, len(at)))
        mine = bucket[first] % np.uint64(TURNS) == turn
        first, n_windows = first[mine], n_windows[mine]
        if not len(first):
            continue
        word, text = at[first], owner[first]
        start = words.start[word]
        length = words.end[word + n_windows + WINDOW - 2] - start
        doc = batch.column("doc_id").to_numpy()[text]
        # equal strings of one block: all but those of the smallest id are repeats for certain
        ends = run_hashes(hashes, WINDOW)
        key = ends[word] + ends[word + n_windows - 1] * np.uint64(3) + length.astype(np.uint64)
        order = np.lexsort((doc, key))
        leads = np.ones(len(order), bool)
        leads[1:] = key[order][1:] != key[order][:-1]
        lead = np.empty(len(order), np.int64)
        lead[order] = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
        later = np.flatnonzero((doc > doc[lead]) & (length == length[lead]))
        settled = np.zeros(len(doc), bool)
        settled[later] = equal_ranges(words.data, start[later], start[lead[later]], length[later])
        data, offsets = gather(words.data, start, np.where(settled, 0, length))
        packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        marks = np.where(settled, (np.int64(1) << n_windows) - 1, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.view(np.int64)[first]), pa.array(doc), batch.column("text_key").take(pa.array(text)),
             pa.array((word - words.first[:-1][text]).astype(np.int32)), pa.array(marks), packed],
            ["bucket", "doc_id", "text_key", "start", "marks", "packed"])


def repeated_windows(doc: np.ndarray, words: Words) -> np.ndarray:
    """For packed strings and their doc ids: marks of the windows that a smaller id has too."""
    windows = words.counts - WINDOW + 1
    row = np.repeat(np.arange(len(windows)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = number + words.first[:-1][row]
    key = run_hashes(word_hashes(words), WINDOW)[at]
    start, length = words.start[at], words.end[at + WINDOW - 1] - words.start[at]
    order = np.lexsort((doc[row], key))
    leads = np.ones(len(order), bool)
    leads[1:] = key[order][1:] != key[order][:-1]
    lead = order[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = doc[row[order]] > doc[row[lead]]
    mine, lead = order[later], lead[later]
    same = length[mine] == length[lead]
    same[same] = equal_ranges(words.data, start[mine[same]], start[lead[same]], length[mine[same]])
    found = np.zeros(len(row), bool)
    found[mine[same]] = True
    for value in np.unique(key[mine[~same]]):  # different windows with one hash
        known: dict[bytes, int] = {}
        for k in order[np.searchsorted(key[order], value):np.searchsorted(key[order], value, side="right")]:
            least = known.setdefault(words.data[start[k]:start[k] + length[k]].tobytes(), doc[row[k]])
            found[k] = doc[row[k]] > least
    marks = np.zeros(len(windows), np.int64)
    np.bitwise_or.at(marks, row[found], np.int64(1) << number[found])
    return marks


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of packed strings sorted by bucket; whole buckets are taken together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0  # where the last bucket starts
        ends = last > 0 or (held and len(buckets) and held[-1].column("bucket")[-1].as_py() != buckets[0])
        if ends and sum(b.nbytes for b in held) >= CHUNK_BYTES:
            yield _marks_of([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _marks_of(held)


def _marks_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    marks = rows["marks"].to_numpy().copy()
    asked = np.flatnonzero(marks == 0)
    if len(asked):
        packed = rows["packed"].take(pa.array(asked)).combine_chunks().cast(pa.string(), safe=False)
        marks[asked] = repeated_windows(rows["doc_id"].to_numpy()[asked], split_words(text_array(packed)))
    found = np.flatnonzero(marks)
    return pa.RecordBatch.from_arrays([*(pa.array(rows[c].to_numpy()[found]) for c in ("doc_id", "text_key", "start")),
                                       pa.array(marks[found])], ["doc_id", "text_key", "start", "marks"])


def _without_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, starts, marks = text_array(batch.column("text")), batch.column("starts").to_pylist(), batch.column("marks").to_pylist()
        counts, removed, kept = [], [], []
        for low, high in blocks(texts):
            words = joined_by_space(split_words(texts.slice(low, high - low)))
            for k in range(high - low):
                first, last = words.first[k], words.first[k + 1]
                drop = np.zeros(last - first + 1, np.int64)
                if starts[low + k]:
                    bits = (np.array(marks[low + k])[:, None] >> np.arange(PACKED_WINDOWS)) & 1
                    window = (np.array(starts[low + k])[:, None] + np.arange(PACKED_WINDOWS))[bits == 1]
                    np.add.at(drop, window, 1), np.add.at(drop, window + WINDOW, -1)
                gone = np.cumsum(drop[:-1]) > 0
                stay = first + np.flatnonzero(~gone)
                text, _ = gather(words.data, words.start[stay], words.end[stay] - words.start[stay] + 1)
                counts.append(len(gone)), removed.append(int(gone.sum())), kept.append(text[:-1].tobytes().decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, text (the kept words, one space between).

    A word goes if a window of ``WINDOW`` words over it also occurs in a document with a smaller
    doc_id; windows are judged on the input. Texts with fewer words, NULL and empty texts lose
    nothing, nor do rows without a doc_id. Rows that share a doc_id don't affect each other.
    """
    folder = folder or run_dir(docs.sparkSession, "substring-dedup")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    common, turns = common_runs(docs), []
    for turn in range(TURNS):
        packed = rows.where("doc_id IS NOT NULL").mapInArrow(partial(_packed, common=common, turn=turn), PACKED)
        bucketed = packed.repartition("bucket").sortWithinPartitions("bucket")
        turns.append(write_step(bucketed.mapInArrow(_marked, MARKS), f"{folder}/marks-{turn}"))
    marks = reduce(DataFrame.unionByName, turns).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "marks")).alias("found")).select("doc_id", "text_key", "found.start", "found.marks")
    both = rows.join(marks.withColumnsRenamed({"start": "starts"}), ["doc_id", "text_key"], "left")
    return both.select("doc_id", "text", "starts", "marks").mapInArrow(
        _without_marked, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document: doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
