"""Language-model scores, whitened embeddings and the conversation trie against plain recomputations, on made-up rows."""

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltfleet.llm import language_model
from voltfleet.llm.conversation_trie import conversation_trie
from voltfleet.llm.hidden_markov import Layout, expected_counts
from voltfleet.llm.language_model import held_out, language_model_job, score_texts
from voltfleet.llm.parentheses import ParenthesisTrie
from voltfleet.llm.whitening import whiten


def plain_counts(tokens, first, move, emission):
    """Probability and expected counts of one sequence by the textbook recursions, without scaling."""
    alpha = [first * emission[:, tokens[0]]]
    for token in tokens[1:]:
        alpha.append(alpha[-1] @ move * emission[:, token])
    beta = [np.ones(len(first))]
    for token in tokens[:0:-1]:
        beta.append(move @ (emission[:, token] * beta[-1]))
    beta, whole = beta[::-1], alpha[-1].sum()
    moves = sum((np.outer(a, emission[:, t] * b) * move / whole for a, t, b in zip(alpha, tokens[1:], beta[1:])), np.zeros_like(move))
    return whole, np.array([a * b / whole for a, b in zip(alpha, beta)]), moves


@pytest.mark.parametrize("piece", [1, 3, 7, 100])
def test_recursions_equal_the_textbook_ones_however_sequences_are_cut(piece):
    rng = np.random.default_rng(3)
    first, move, emission = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.random((3, 6))
    lengths = np.array([5, 1, 12, 30, 2])
    tokens = rng.integers(0, 6, lengths.sum())
    layout = Layout.of(lengths, piece)
    found, begun, moved, given = expected_counts(layout, emission[:, tokens[layout.order]], first, move)
    states = np.empty((len(tokens), 3))
    states[layout.order] = found.T
    logs = np.bincount(np.repeat(np.arange(5), lengths)[layout.order], np.log(given))
    parts = np.split(np.arange(len(tokens)), np.cumsum(lengths)[:-1])
    plain = [plain_counts(tokens[at], first, move, emission) for at in parts]
    assert np.allclose(logs, [math.log(p) for p, _, _ in plain])
    assert np.allclose(states, np.concatenate([s for _, s, _ in plain]))
    assert np.allclose(begun, sum(s[0] for _, s, _ in plain)) and np.allclose(moved, sum(m for _, _, m in plain))


# made-up texts: none, empty, blank, repeated, of capitals, and a long one
TEXTS = [(1, "the red cat sat"), (1, "the red cat sat"), (2, None), (3, ""), (4, " \t\n"), (None, "The CAT sat down"), (5, "une Été noire"),
         (6, "the red dog sat " * 3_000), (7, "one unseen wordlet")]


def test_base_scores_and_counts_equal_plain_counting(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, word string").withColumn("row", F.lit(1))
    got = score_texts(docs, F.col("doc_id") != 7).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*filter(None, (t or "").translate(lower).replace("\t", " ").replace("\n", " ").split(" ")), None] for _, t in TEXTS]
    counts = collections.Counter(w for words in tokens[:-1] for w in words)
    total = sum(counts.values()) + len(counts) + 1
    want = [(i, len(w), sum(counts[x] > 0 for x in w), sum(counts.values()), round(sum(math.log10((counts[x] + 1) / total) for x in w), 6))
            for (i, _), w in zip(TEXTS, tokens)]
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert all(r["score"] < 0 for r in got)


def test_word_probabilities_add_up_to_one(spark):
    """All one-token continuations of the model, unseen words as one, share probability 1."""
    vocabulary = language_model.Vocabulary(10, 5, np.array([3, 9], np.uint64), np.array([4, 2]))
    model = language_model.HiddenMarkovModel.before_training(vocabulary)
    assert np.allclose(model.emission.sum(axis=1), 1) and math.isclose(vocabulary.shares().sum(), 1)
    assert vocabulary.places(np.array([9, 4, 3, 10], np.uint64)).tolist() == [1, 2, 0, 2]


def test_model_predicts_held_out_texts_better_than_word_counts(spark):
    scores = language_model_job(spark, data_dir("sf0.01")).where("held_out")
    tokens, base, model = scores.agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert (model - base) / tokens > 0.15


def test_scores_of_tables_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {(r["n_known"], r["train_tokens"], r["score"]) for r in score_texts(docs, F.lit(False)).collect()} == {(0, 0, 0.0)}
    assert docs.where(held_out()).count() < len(TEXTS)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    vectors = np.random.default_rng(5).normal(size=(60, 5)) * [3, 2, 1, 0.5, 0]
    rows = [(k, v.tolist(), k) for k, v in enumerate([*vectors, *[vectors[0]] * 20])]
    odd = [(90, None, 1), (91, [], 1), (92, [1.0, None, 0.0, 0.0, 0.0], 1), (93, [float("nan")] * 5, 1), (94, [float("inf")] * 5, 1), (96, [3e38] * 5, 1), (95, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, x int")
    got = whiten(table, weigh_copies).orderBy("vec_id", "component").toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]).astype(np.float32).astype(float) * 64) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    value, vector = value[:0:-1], vector[:, :0:-1]  # the last dimension does not vary
    want = (x - fit.mean(axis=0)) @ vector / np.sqrt(value)
    found = got["whitened"].to_numpy().reshape(len(rows), 4)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8) and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"][:4], value / value.sum()) and set(got["n"]) == {len(fit)}
    assert got["deviation"][::4].tolist() == np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1).astype(int).tolist()


def test_whitening_needs_two_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0


def test_parentheses_give_parents_ends_and_sums():
    rng = np.random.default_rng(0)
    for _ in range(100):
        words = sorted(tuple(rng.integers(0, 3, rng.integers(0, 6))) for _ in range(rng.integers(1, 30)))
        shared = [0] + [next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b))) for a, b in zip(words, words[1:])]
        trie = ParenthesisTrie(np.array([len(w) for w in words]), np.array(shared))
        nodes = sorted({w[:k] for w in words for k in range(len(w) + 1)})
        values = rng.integers(0, 9, len(nodes))
        under = [[k for k, m in enumerate(nodes) if m[:len(n)] == n] for n in nodes]
        assert trie.parent.tolist() == [nodes.index(n[:-1]) if n else -1 for n in nodes]
        assert trie.end.tolist() == [nodes.index(w) for w in words]
        assert trie.leaf.tolist() == [len(u) == 1 for u in under] and trie.below(values).tolist() == [values[u].sum() for u in under]


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = set()
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in under)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in under),
                 leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", ["3", "10000"])
def test_trie_equals_plain_nesting_wherever_shards_meet(spark, shard):
    rng = np.random.default_rng(8)
    pool = [("user", "hi"), ("user", "hé \U0001f600"), ("", ""), ("assistant", "ok ok")]  # made-up chat turns
    conversations = {int(i): [pool[k] for k in rng.integers(0, 4, rng.integers(1, 5))] for i in rng.permutation(90)}
    conversations |= {i: [pool[0], pool[3]] for i in range(100, 130)}  # one conversation fills whole shards
    rows = [(i, None if n == 0 else n, r or None, t or None, 1) for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, key int")
    conversations |= {200: [], 201: []}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        got = conversation_trie(turns, spark.createDataFrame([(200,), (201,), (100,)], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_trie(conversations)
    assert conversation_trie(turns.limit(0)).count() == 0
