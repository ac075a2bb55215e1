"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the letters they share in order, gaps allowed: every three letters within a
span of ``SPAN`` count, the less the wider they lie apart. An insult with letters inserted or left out
therefore stays close to its plain form; punctuation and digits within a word don't count at all. The kernel between a sentence
and a landmark word is the sum of word similarities to the fourth power, so that only close words count. Landmarks (Nyström's method) turn it
into a short feature vector, on which a linear support vector machine is trained with sentences of
labelled documents. Only some sentences of a toxic document insult; training picks the most
suspicious ones of each document again after every turn.

A document scores as high as its worst sentence, mapped to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.words import Words, blocks, gather, split_words, text_array, word_hashes

SPAN = 5
DECAY = 0.8
LANDMARKS = 160
#: Documents of each label that training takes at most, and the length up to which it takes them.
TRAINING_DOCUMENTS = 1200
TRAINING_LENGTH = 10_000
#: Labelled documents of each label whose texts are looked up for that; some are too long or missing.
TRAINING_CANDIDATES = 4 * TRAINING_DOCUMENTS
NEGLIGIBLE = 0.6
#: Score from which a text counts as toxic; training puts it between the two labels.
THRESHOLD = 0.7

#: Letters are 1 to 26 in either case; of other alphabets the last bytes of a letter count, so that
#: they too ignore case; digits and punctuation are skipped. 59 marks the edges of a word.
_CODE = np.zeros(256, np.int32)
_CODE[ord("a"):ord("z") + 1] = _CODE[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODE[0x80:0xC0] = 27 + np.arange(64) % 32
_EDGE, _CODES = 59, 64
_STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def _letters(words: Words) -> Words:
    """The words as letter codes between edge marks, without digits and punctuation."""
    codes = _CODE[words.data]
    kept = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(codes > 0, out=kept[1:])
    start, length = kept[words.start], kept[words.end] - kept[words.start] + 2
    del kept
    edge = np.full(1, _EDGE, codes.dtype)
    data, offsets = gather(np.concatenate([edge, codes[codes > 0], edge]), start, length)
    data[offsets[:-1]] = data[offsets[1:] - 1] = _EDGE
    return Words(data, offsets[:-1], offsets[1:], words.first)


def _triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: numbers of the words, letter triples and their weight."""
    owner = np.repeat(np.arange(len(words.start)), words.end - words.start)
    codes, _ = gather(words.data, words.start, words.end - words.start)
    for a, b, weight in _STEPS:
        at = np.flatnonzero(owner[b:] == owner[:-b]) if len(owner) > b else np.zeros(0, np.int64)
        yield owner[at], (codes[at] * _CODES + codes[at + a]) * _CODES + codes[at + b], weight


@dataclass
class Landmarks:
    """Letter triples of the landmark words: those of triple t are entries first[t] to first[t + 1]."""

    count: int
    first: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(words: Words) -> Landmarks:
        n = len(words.start)
        parts = [(triple.astype(np.int64) * n + owner, np.full(len(owner), weight)) for owner, triple, weight in _triples(words)]
        keys, number = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        weight = np.bincount(number, np.concatenate([w for _, w in parts]), len(keys))
        norm = np.sqrt(np.bincount(keys % n, weight**2, n)) if n else np.ones(1)
        return Landmarks(n, np.searchsorted(keys, np.arange(_CODES**3 + 1) * n), keys % max(n, 1), weight / norm[keys % max(n, 1)])

    def similarities(self, words: Words) -> np.ndarray:
        """Kernel values between words and landmarks to the fourth power; small ones count as 0."""
        n, many = len(words.start), np.diff(self.first)
        norm, shared, unbroken, parts = np.zeros(n), np.zeros(n), np.zeros(n), []
        for owner, triple, weight in _triples(words):
            hit = many[triple] > 0
            norm += np.bincount(owner, minlength=n) * weight**2
            shared += np.bincount(owner[hit], minlength=n) * weight**2
            if weight == 1:
                unbroken += np.bincount(owner[hit], minlength=n)
            parts.append((owner[hit], triple[hit], weight))
        # by Cauchy-Schwarz no landmark is closer than the share of triples that any landmark has;
        # a close word also has two places at least where three letters stand together as in one
        likely = (shared > NEGLIGIBLE**2 * norm) & (unbroken >= 2)
        row = np.cumsum(likely) - 1
        close = np.zeros(int(likely.sum()) * self.count)
        for owner, triple, weight in parts:
            owner, triple = owner[likely[owner]], triple[likely[owner]]
            times = many[triple]
            entry = np.arange(times.sum()) + np.repeat(self.first[triple] - np.cumsum(times) + times, times)
            close += np.bincount(np.repeat(row[owner], times) * self.count + self.landmark[entry], self.weight[entry] * weight, len(close))
        out = np.zeros((n, self.count), np.float32)
        close = close.reshape(-1, self.count) / np.sqrt(norm[likely])[:, None]
        close[close <= NEGLIGIBLE] = 0
        out[likely] = np.square(np.square(close))
        return out


@dataclass
class ToxicityModel:
    """Landmarks, a weight for each, and the map from a sentence's margin to a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    middle: float

    def word_weights(self, words: Words, step: int = 1_000) -> np.ndarray:
        """What each word adds to the margin of its sentence."""
        parts = [Words(words.data, words.start[k:k + step], words.end[k:k + step], words.first) for k in range(0, len(words.start), step)]
        return np.concatenate([self.landmarks.similarities(part) @ self.weights for part in parts])


def _sentences(words: Words) -> np.ndarray:
    """Number of the sentence of each word; sentences end at . ! ? and at line ends."""
    ends = np.isin(words.data[words.end - 1], [ord(c) for c in ".!?"])
    ends[:-1] |= words.data[words.end[:-1]] == ord("\n")
    starts = np.zeros(len(ends), bool)
    starts[words.first[:-1][words.counts > 0]] = True
    starts[1:] |= ends[:-1]
    return np.cumsum(starts) - 1


def _distinct(words: Words) -> tuple[Words, np.ndarray]:
    """Distinct words, and for each word the number of its distinct form."""
    _, first, number = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    return Words(words.data, words.start[first], words.end[first], words.first), number


def _choose_landmarks(distinct: Words, number: np.ndarray, toxic: np.ndarray, count: int) -> np.ndarray:
    """Words that toxic documents use in several different surroundings, and others hardly ever.

    Counting surroundings, not occurrences, keeps passages that copies share from standing out.
    """
    around = number[:-1].astype(np.int64) * len(distinct.start) + number[1:]
    seen = np.zeros((2, len(distinct.start)))
    for label in (0, 1):
        pairs = np.unique(around[toxic[1:] == label])
        seen[label] = np.bincount(pairs % len(distinct.start), minlength=len(distinct.start))
    contrast = seen[1] / (1 + 3 * seen[0])
    contrast[distinct.end - distinct.start < 5] = 0
    top = np.argsort(-contrast, kind="stable")[:count]
    return top[contrast[top] >= min(4, max(contrast.max(), 1))]


def _support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        part = x[active] * share[active, None]
        new = np.linalg.solve(part.T @ x[active] + penalty * np.eye(len(w)), part.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, length: int = TRAINING_LENGTH) -> ToxicityModel:
    """Fit a model to rows of (text, toxic 0/1).

    At most ``documents`` texts of each label with up to ``length`` characters are taken, in an order
    that their own hashes fix. Without examples of both labels every score is 0.5 or below.
    """
    usable = labelled.where(F.col("toxic").isin(0, 1) & (F.length("text") <= length)).select("text", "toxic")
    rows = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("text"), "text").limit(documents).toPandas() for label in (0, 1)]
    return fit_toxicity([t for r in rows for t in r["text"]], np.repeat([0, 1], [len(r) for r in rows]))


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Landmarks, weights and threshold from texts and their labels."""
    none = Words(np.zeros(0, np.int32), *[np.zeros(0, np.int64)] * 3)
    if len(set(labels)) < 2:
        return ToxicityModel(Landmarks.of(none), np.zeros(0), 0.0, 1.0, 1.0)
    words = split_words(pa.array(texts, pa.large_string()), lower=True)
    distinct, number = _distinct(_letters(words))
    document = np.repeat(np.arange(len(texts)), words.counts)
    chosen = _choose_landmarks(distinct, number, labels[document], LANDMARKS)
    chosen_words = Words(distinct.data, distinct.start[chosen], distinct.end[chosen], distinct.first)
    landmarks = Landmarks.of(chosen_words)

    # few words are close to any landmark; only their rows are kept
    matters, close = np.zeros(len(distinct.start), bool), [np.zeros((0, landmarks.count), np.float32)]
    for low in range(0, len(matters), 1_000):
        part = landmarks.similarities(Words(distinct.data, distinct.start[low:low + 1_000], distinct.end[low:low + 1_000], distinct.first))
        matters[low:low + 1_000] = part.any(axis=1)
        close.append(part[part.any(axis=1)])
    sentence = _sentences(words)
    in_document = document[np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))]
    in_sentence, word = _once(sentence, number, matters)
    kept, at = np.unique(in_sentence, return_inverse=True)
    # besides its sentences with such words, each document has one that stands for all others
    of = np.concatenate([in_document[kept], np.arange(len(texts))])
    features = np.zeros((len(of), landmarks.count), np.float32)
    np.add.at(features, at, np.concatenate(close)[np.cumsum(matters)[word] - 1])
    # Nyström: in these coordinates the plain dot product is the kernel seen through the landmarks
    value, vector = np.linalg.eigh(landmarks.similarities(chosen_words))
    root = vector / np.sqrt(np.maximum(value, 1e-3))
    x, suspicious = features @ root, features.sum(axis=1)
    del features, close
    for _ in range(3):
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, of, suspicious)
        use = (labels[of] == 0) | (suspicious >= best[of])
        w = _support_vectors(x[use], np.where(labels[of[use]] == 1, 1.0, -1.0))
        suspicious = x @ w[:-1] + w[-1]
    best = np.full(len(texts), w[-1])
    np.maximum.at(best, of, suspicious)
    middle = _threshold(best, labels)
    return ToxicityModel(landmarks, root @ w[:-1], float(w[-1]), 2.0 / max(float(np.std(best)), 1e-3), middle)


def _once(sentence: np.ndarray, number: np.ndarray, matters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sentence and distinct word, each once, for the words that matter."""
    at = np.flatnonzero(matters[number])
    pairs = np.unique(sentence[at].astype(np.int64) * len(matters) + number[at])
    return pairs // len(matters), pairs % len(matters)


def _threshold(score: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that parts the labels with the fewest errors."""
    order = np.argsort(score, kind="stable")
    value, label = score[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((label == 0)[::-1])[::-1], [0]])
    bounds = np.concatenate([[value[0] - 1], value, [value[-1] + 1]])
    gaps = bounds[1:] - bounds[:-1]
    at = np.lexsort((-gaps, errors))[0]
    return float((bounds[at] + bounds[at + 1]) / 2)


def text_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Score of each text: the probability that its worst sentence gives."""
    worst = np.full(len(texts), model.bias)
    for low, high in blocks(texts):
        words = split_words(texts.slice(low, high - low), lower=True)
        if len(words.start):
            distinct, number = _distinct(_letters(words))
            weight, sentence = model.word_weights(distinct), _sentences(words)
            of = np.repeat(np.arange(low, high), words.counts)[np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))]
            in_sentence, word = _once(sentence, number, weight != 0)
            np.maximum.at(worst, of, np.bincount(in_sentence, weight[word], len(of)) + model.bias)
    return 1 / (1 + np.exp(-np.clip(model.slope * (worst - model.middle), -30, 30) - np.log(THRESHOLD / (1 - THRESHOLD))))


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = text_scores(text_array(batch.column("text")), model)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def _below(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(text_scores(text_array(batch.column("text")), model) < THRESHOLD))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``THRESHOLD`` on).

    Whole texts are scored, by their text alone. Texts without words, and NULL, score like a
    sentence without any suspicious word.
    """
    scored = docs.select("doc_id", "text").mapInArrow(partial(_scores, model=model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, all columns unchanged."""
    return docs.mapInArrow(partial(_below, model=model), docs.schema)


def held_out() -> F.Column:
    """Whether a document is kept from training, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, candidates: int = TRAINING_CANDIDATES) -> DataFrame:
    """Texts and labels of documents that training may see: at most ``candidates`` ids of each label, in hashed order.

    The bound lets the ids be broadcast, so that no text is shuffled.
    """
    usable = labels.select("doc_id", "toxic").where(~held_out()).distinct()
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(candidates) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents table, learnt from two thirds of its labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_toxicity(training_rows(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
