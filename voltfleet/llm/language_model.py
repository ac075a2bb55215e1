"""Log probabilities of texts under a hidden Markov language model.

A text is its lower-case words and an end mark. Each word comes from one of ``STATES`` hidden states,
which follow each other as a Markov chain, so the model learns which words go together in languages
and kinds of text. It is trained by Baum-Welch rounds over all training texts: every task adds up the
expected counts of its own texts, and only their sums over all tasks make the next model. The scaled
forward recursion then gives the exact probability of each whole text.

Words that make up at least ``SHARE`` of the training tokens have a probability of their own in each
state. There are at most ``1 / SHARE`` of these, however large the corpus, so the model stays small enough to
send to every task. All other words divide what their state leaves for rare words in proportion to
their counts, which never leave the cluster: rare words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.hidden_markov import Layout, expected_counts, forward
from voltfleet.llm.steps import write_step
from voltfleet.llm.words import blocks, mix, split_words, text_array, word_hashes
from voltfleet.session import run_dir

STATES = 4
ROUNDS = 3
SHARE = 1e-6
#: How many tokens' worth of the plain word shares each state's counts are smoothed with.
SMOOTHING = 10_000.0
#: Probability of staying in a state before the first round.
STAY = 0.99
#: Tokens that one recursion handles side by side, and distinct words a task holds before it passes counts on.
SLICE_TOKENS = 400_000
HELD_WORDS = 1_000_000
END = np.uint64(0)  # stands for the end mark among the hashes of words

_COUNTS = "word long, count long"
_ENCODED = ("docs array<struct<row: long, doc_id: long, learn: boolean, length: int>>, tokens binary, "
            "rare array<struct<row: long, word: long, times: int>>")
_EXPECTED = "place int, " + ", ".join(f"s{k} double" for k in range(STATES))


@dataclass
class Vocabulary:
    """Size of the training texts and their frequent words: hashes in rising order, each with its count."""

    tokens: int
    types: int
    word: np.ndarray
    count: np.ndarray

    @property
    def total(self) -> int:
        """What add-one smoothed counts are divided by; one more type stands for all unseen words."""
        return self.tokens + self.types + 1

    @property
    def rare_share(self) -> float:
        return (self.total - int(self.count.sum()) - len(self.count)) / self.total

    def shares(self) -> np.ndarray:
        """Smoothed shares of the frequent words, and of all others together."""
        return np.append((self.count + 1) / self.total, self.rare_share)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each frequent word; all others have the number after the last."""
        if not len(self.word):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        return np.where(self.word[at] == hashes, at, len(self.word)).astype(np.int32)


@dataclass
class HiddenMarkovModel:
    """First-state and transition probabilities, and the words' probabilities (states by words, rare ones last)."""

    first: np.ndarray
    move: np.ndarray
    emission: np.ndarray

    @staticmethod
    def before_training(vocabulary: Vocabulary) -> HiddenMarkovModel:
        """States that prefer different words, by the words' own hashes, and seldom change."""
        share = vocabulary.shares()
        seeds = mix(np.append(vocabulary.word, END) + np.arange(STATES, dtype=np.uint64)[:, None])
        emission = share * -np.log(((seeds >> np.uint64(11)) + np.uint64(1)) / 2**53 * 0.98 + 0.01)
        move = np.full((STATES, STATES), (1 - STAY) / STATES) + STAY * np.eye(STATES)
        return HiddenMarkovModel(np.full(STATES, 1 / STATES), move, emission / emission.sum(axis=1, keepdims=True))

    @staticmethod
    def of_counts(first: np.ndarray, moves: np.ndarray, words: np.ndarray, vocabulary: Vocabulary) -> HiddenMarkovModel:
        """The model that expected counts give."""
        words = words + SMOOTHING * vocabulary.shares()
        return HiddenMarkovModel((first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                                 words / words.sum(axis=1, keepdims=True))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and of its end mark, and the number of tokens of each text."""
    words = split_words(texts, lower=True)
    return np.insert(word_hashes(words), words.first[1:], END), words.counts + 1


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of words and counts from several."""
    words, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    distinct, number = np.unique(words, return_inverse=True)
    return distinct, np.bincount(number, counts, len(distinct)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of training texts, added up as far as one task's memory allows."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])

    word, count, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    for rows in batches:
        texts = text_array(rows.column("text").filter(rows.column("learn")))
        for low, high in blocks(texts):
            waiting.append(np.unique(token_hashes(texts.slice(low, high - low))[0], return_counts=True))
            if sum(len(new) for new, _ in waiting) > HELD_WORDS // 2:
                (word, count), waiting = _summed([(word, count), *waiting]), []
                if len(word) > HELD_WORDS:
                    yield batch()
                    word, count = word[:0], count[:0]
    word, count = _summed([(word, count), *waiting])
    yield batch()


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of frequent words, with the rare words of each text beside them."""
    row = TaskContext.get().partitionId() << 40
    for rows in batches:
        texts = text_array(rows.column("text"))
        for low, high in blocks(texts):
            hashes, lengths = token_hashes(texts.slice(low, high - low))
            places = vocabulary.places(hashes)
            rare = np.flatnonzero(places == len(vocabulary.word))
            owner = np.repeat(np.arange(high - low), lengths)[rare]
            order = np.lexsort((hashes[rare], owner))
            owner, word = owner[order], hashes[rare][order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
            start = np.flatnonzero(new)
            docs = pa.StructArray.from_arrays([pa.array(np.arange(row, row + high - low)), rows.column("doc_id").slice(low, high - low),
                                               rows.column("learn").slice(low, high - low), pa.array(lengths.astype(np.int32))],
                                              ["row", "doc_id", "learn", "length"])
            found = pa.StructArray.from_arrays([pa.array(owner[start] + row), pa.array(word[start].view(np.int64)),
                                                pa.array(np.diff(np.append(start, len(word))).astype(np.int32))], ["row", "word", "times"])
            whole = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part) for part in (docs, found)]
            yield pa.RecordBatch.from_arrays([whole[0], pa.array([places.tobytes()], pa.binary()), whole[1]], ["docs", "tokens", "rare"])
            row += high - low


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    """The texts (rows of docs) and tokens of several blocks together, up to about ``SLICE_TOKENS`` tokens."""
    docs, tokens, size = [], [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            docs.append(batch.column("docs")[k].values)
            tokens.append(np.frombuffer(batch.column("tokens")[k].as_buffer(), np.int32))
            size += len(tokens[-1])
            if size >= SLICE_TOKENS:
                yield pa.concat_arrays(docs), np.concatenate(tokens)
                docs, tokens, size = [], [], 0
    if size:
        yield pa.concat_arrays(docs), np.concatenate(tokens)


def _expected(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel) -> Iterator[pa.RecordBatch]:
    """Expected counts over the training texts of one task.

    Row ``place`` counts a frequent word by state; -1 holds the first states, and -2 - i the moves from state i.
    """
    n = model.emission.shape[1]
    words, first, moves = np.zeros((STATES, n)), np.zeros(STATES), np.zeros((STATES, STATES))
    for docs, tokens in _slices(batches):
        lengths, learn = docs.field("length").to_numpy(), docs.field("learn").to_numpy(zero_copy_only=False)
        if learn.any():
            layout = Layout.of(lengths[learn])
            places = tokens[np.repeat(learn, lengths)][layout.order]
            states, begun, moved, _ = expected_counts(layout, model.emission[:, places], model.first, model.move)
            words += [np.bincount(places, state, n) for state in states]
            first, moves = first + begun, moves + moved
    seen = np.flatnonzero(words.any(axis=0))
    table = np.column_stack([words[:, seen], first, moves.T])
    place = np.concatenate([seen, -1 - np.arange(STATES + 1)]).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, table)], ["place", *(f"s{k}" for k in range(STATES))])


def _scored(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """For each text the figures of its frequent words and the model's probability with all rare words as one."""
    counts = np.append(vocabulary.count, 0)
    for docs, tokens in _slices(batches):
        lengths = docs.field("length").to_numpy()
        owner = np.repeat(np.arange(len(lengths)), lengths)
        layout = Layout.of(lengths)
        _, given, _ = forward(layout, model.emission[:, tokens[layout.order]], model.first, model.move)
        rare = np.bincount(owner, tokens == len(vocabulary.word), len(lengths)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [docs.field("row"), docs.field("doc_id"), docs.field("learn"), pa.array(lengths.astype(np.int64)), pa.array(rare),
             pa.array(np.bincount(owner, np.log10(counts + 1)[tokens], len(lengths))),
             pa.array(np.bincount(owner[layout.order], np.log10(given), len(lengths)))],
            ["row", "doc_id", "learn", "n_tokens", "n_rare", "log_counts", "log_given"])


def _frequent(counts: DataFrame) -> Vocabulary:
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    found = counts.where(F.col("count") >= max(2.0, SHARE * size["tokens"])).toPandas()
    word, count = found["word"].to_numpy(np.int64).view(np.uint64), found["count"].to_numpy(np.int64)
    order = np.argsort(word)
    return Vocabulary(size["tokens"], size["types"], word[order], count[order])


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch rounds over all encoded texts that are marked for learning."""
    model = HiddenMarkovModel.before_training(vocabulary)
    for _ in range(rounds):
        sums = (encoded.select("docs", "tokens").mapInArrow(partial(_expected, model=model), _EXPECTED)
                .groupBy("place").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES))).toPandas())
        table = np.zeros((len(vocabulary.word) + STATES + 2, STATES))
        table[sums["place"].to_numpy()] = sums[[f"s{k}" for k in range(STATES)]].to_numpy()  # negative places count from the end
        model = HiddenMarkovModel.of_counts(table[-1], table[-2:-2 - STATES:-1], table[:len(vocabulary.word) + 1].T, vocabulary)
    return model


def score_texts(docs: DataFrame, learn: Column, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, learn, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``learn`` is true (NULL counts as true). ``base_score`` is the log10
    probability of the text under add-one smoothed word counts alone, ``score`` that of the hidden Markov
    model. ``n_known`` counts the tokens that training texts hold too. A text without words, or NULL, is
    its end mark; repeated rows are scored each; other columns are ignored. Texts of any length are
    scored whole. An empty table gives no rows, and without training texts all scores are 0.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "language-model")
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    counts = write_step(texts.select("text", "learn").mapInArrow(_word_counts, _COUNTS).groupBy("word").agg(F.sum("count").alias("count")),
                        f"{folder}/counts")
    vocabulary = _frequent(counts)
    encoded = write_step(texts.mapInArrow(partial(_encoded, vocabulary=vocabulary), _ENCODED), f"{folder}/encoded")
    model = train(encoded, vocabulary)
    scored = encoded.select("docs", "tokens").mapInArrow(
        partial(_scored, model=model, vocabulary=vocabulary),
        "row long, doc_id long, learn boolean, n_tokens long, n_rare long, log_counts double, log_given double")
    rare = (encoded.select(F.inline("rare")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("known_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("log_rare")))
    log_total, log_rare_share = np.log10(vocabulary.total), np.log10(vocabulary.rare_share)
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * float(log_total)).alias("base_score"),
        (F.col("log_given") + log_rare - F.col("n_rare") * float(log_total + log_rare_share)).alias("score"))


def held_out() -> Column:
    """Whether a document is kept from training, fixed by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the documents table under a model of six sevenths of it."""
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out())
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
