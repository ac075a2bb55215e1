"""Token counts of greedy longest-match tokenisation, without building the tokens.

The vocabulary is a trie over bytes. When a text leaves the trie, a failure link names the state that
remains after the longest tokens read so far are taken off, and the number of those tokens is stored
with the link. All links are followed when the automaton is built, so each byte of a text costs one
table look-up, whatever the vocabulary. Words of a block run through the automaton side by side.

A word is a run of bytes other than white space; one that follows white space starts with a space,
as byte-level vocabularies expect. Every single byte is a token, so every word can be split.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from voltfleet.llm.words import Words, blocks, split_words, text_array

VOCABULARY = "byte_bpe_50k.tiktoken"


@dataclass
class LongestMatch:
    """``move[state, byte]`` is the next state, ``taken`` the number of tokens finished on the way.

    ``rest[state]`` counts the tokens still to come when a word ends in ``state``. State 0 is empty.
    """

    move: np.ndarray
    taken: np.ndarray
    rest: np.ndarray

    def count(self, words: Words, after_space: np.ndarray) -> np.ndarray:
        """Tokens of each word; ``after_space`` marks those that start with a space."""
        state = np.where(after_space, self.move[0, 0x20], 0)
        tokens = np.where(after_space, self.taken[0, 0x20], 0).astype(np.int64)
        length, left, at = words.end - words.start, np.arange(len(words.start)), 0
        while len(left):
            byte, now = words.data[words.start[left] + at], state[left]
            tokens[left] += self.taken[now, byte]
            state[left] = self.move[now, byte]
            at += 1
            left = left[length[left] > at]
        return tokens + self.rest[state]


def build_automaton(tokens: list[bytes]) -> LongestMatch:
    """The automaton of a vocabulary; single bytes are added where they are missing.

    A trie node without children is a whole token: entering it is the same as taking the token and
    being back in state 0, so only inner nodes are states.
    """
    children: list[dict[int, int]] = [{}]
    origin, whole = [(0, 0)], [False]  # parent and last byte
    for token in [*(bytes([b]) for b in range(256)), *tokens]:
        node = 0
        for byte in token:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                origin.append((node, byte))
                whole.append(False)
            node = children[node][byte]
        whole[node] = True
    state, level = {0: 0}, [0]
    while level:  # shorter strings first
        level = [child for node in level for child in children[node].values() if children[child]]
        state.update(zip(level, range(len(state), len(state) + len(level)), strict=True))
    move, taken = np.zeros((len(state), 256), np.int32), np.zeros((len(state), 256), np.int32)
    rest, link, popped = np.zeros(len(state), np.int32), [0] * len(state), [0] * len(state)
    for node, row in state.items():
        if whole[node]:
            popped[row] = 1
        elif row:  # give up what the parent gives up, then read the last byte from there
            parent, byte = origin[node]
            back = link[state[parent]]
            link[row], popped[row] = int(move[back, byte]), popped[state[parent]] + int(taken[back, byte])
        if row:
            move[row], taken[row] = move[link[row]], taken[link[row]] + popped[row]
            rest[row] = rest[link[row]] + popped[row]
        for byte, child in children[node].items():
            move[row, byte], taken[row, byte] = (state[child], 0) if child in state else (0, 1)
    return LongestMatch(move, taken.astype(np.uint16), rest)


def read_vocabulary(path: str) -> bytes:
    """The tokens of a rank file, one base64 string a line."""
    with open(path, "rb") as lines:
        return b"\n".join(line.split()[0] for line in lines if line.strip())


@lru_cache(maxsize=2)
def _automaton(vocabulary: bytes) -> LongestMatch:
    """Built once in each Python worker."""
    return build_automaton([base64.b64decode(token) for token in vocabulary.split(b"\n") if token])


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(vocabulary)
    for batch in batches:
        texts, words_of, tokens_of = text_array(batch.column("text")), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in blocks(texts):
            part = texts.slice(low, high - low)
            words = split_words(part)
            after_space = np.ones(len(words.start), bool)
            some = words.counts > 0
            begins = np.concatenate([[0], np.cumsum(pc.binary_length(part).to_numpy())])[:-1]
            lead = words.first[:-1][some]
            after_space[lead] = words.start[lead] > begins[some]
            total = np.concatenate([[0], np.cumsum(automaton.count(words, after_space))])
            words_of.append(words.counts)
            tokens_of.append(total[words.first[1:]] - total[words.first[:-1]])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(words_of)), pa.array(np.concatenate(tokens_of))],
                                         ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and n_tokens; NULL and empty texts have none.

    The driver reads the vocabulary file and sends its tokens along, so executors need no copy.
    """
    counts = partial(_counts, vocabulary=read_vocabulary(vocabulary_file))
    return docs.select("doc_id", "text").mapInArrow(counts, "doc_id long, n_words long, n_tokens long")


def token_counts_job(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of the documents table; the vocabulary is looked up in ``TOKENIZER_DIR`` by default."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
