"""Exact, near and passage de-duplication against brute force on texts built for the test."""

import random
import re
from collections import Counter

import pytest
from voltfleet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, split_directory
from voltfleet.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, source string, component long, bucket string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for k in range(40):
        words = [word() for _ in range(draw.randint(1, 120))]
        texts.append(" ".join(words))
        if k % 4 == 0:
            near = list(words)
            near[draw.randrange(len(near))] = "CHANGED"
            texts += ["\n ".join(words), " ".join(near), f"{' '.join(words[:20])}\t{passage}  {' '.join(words[20:])}"]
    texts += [None, "", " ", "one", "One two", "w " * 3000, "x" * 5000, texts[0], passage, f"{passage} end"]
    return [(i, t, "s", 0, "b") for i, t in enumerate(texts)] + [(3, texts[3], "s", 0, "b"), (7, "other text", None, None, None), (None, texts[0], "s", 1, "b")]


def test_exact_duplicates(spark, rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(norm(r[1]) for r in rows)
    least = {}
    for r in rows:
        if r[0] is not None:
            least[norm(r[1])] = min(least.get(norm(r[1]), r[0]), r[0])
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, bucket_entries=5).collect())
    assert got == Counter((i, least[norm(t)], groups[norm(t)], i == least[norm(t)]) for i, t, *_ in rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(norm(r["text"]) for r in kept.collect()) == Counter(set(groups))


def test_directory_splits_only_full_buckets():
    buckets = split_directory({0: 6, 1: 6, 12: 1}, capacity=10, max_depth=4)
    assert [(low, high) for low, high, _ in sorted(buckets)] == [(0, 0), (1, 1), (2, 3), (4, 7), (8, 15)]


def _components(rows):
    sets = {}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i, t] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {key: key[0] for key in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_repeated_passages(spark, rows):
    words = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k:k + 13])] = min(first.get(tuple(w[k:k + 13]), i), i)
    expected = Counter()
    for i, w in words:
        gone = set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        expected[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(tuple(r) for r in got) == expected
