"""Linked documents of nearly equal n-gram sets against brute force over all pairs."""

import os
import random
import re

import numpy as np
import pytest

from marketlens.llm import jaccard, queries


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(docs, n=3, percent=90):
    """docs: [(id, text)]; the expected (id, set size, smallest reachable id) rows."""
    sets = [(i, shingles(t, n)) for i, t in docs]
    root = {k: k for k in range(len(sets))}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if x and y and 10 * min(len(x), len(y)) >= 8 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    root[find(a)] = find(b)
    lowest = {}
    for k, (i, _) in enumerate(sets):
        lowest[find(k)] = min(i, lowest.get(find(k), i))
    return sorted((i, len(s), lowest[find(k)]) for k, (i, s) in enumerate(sets))


def made_up_documents(rng, groups=12, copies=14):
    """Copies with one to six changed words, chains of them, and a passage that many share."""
    words = [f"w{i}" for i in range(400)] + ["The", "the", "É", "é"]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(groups):
        text = rng.choices(words, k=rng.choice([5, 40, 120, 300]))
        for _ in range(copies):
            changed = list(text)
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\t "]).join(changed))
            if rng.random() < 0.3:
                text = changed
    texts += [f"{passage} {' '.join(rng.choices(words, k=rng.randrange(12)))}" for _ in range(30)]
    return texts


@pytest.mark.parametrize("block", [4_000, 9])
def test_copies_chains_and_shared_passages(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "CLUSTER_BLOCK", block)
    rng = random.Random(7)
    texts = made_up_documents(rng) + [None, None, "", "  \n", "one", "One ", "one two", "one two", "two one"]
    ids = rng.sample(range(-500, 5000), len(texts))
    docs = list(zip(ids, texts)) + [(ids[0], texts[0])]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = jaccard.similar_documents(df).collect()
    want = brute_force(docs)
    assert sorted(map(tuple, got)) == want
    assert len({c for _, _, c in want}) < len(want) - 60


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_segment(percent):
    """Sets that differ as much as they may, of sizes on both sides of every band's end."""
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 299, 2_000]:
        values = rng.permutation(np.unique(rng.integers(0, 2**64, 3 * size, dtype=np.uint64)))
        most = (100 - percent) * size // percent
        for gone in range(min(most, 9) + 1):
            one, other = values[:size], values[gone:size + most - gone]
            both = max(size - gone, 0)
            if most and 100 * both >= percent * (size + len(other) - both):
                places, keys = jaccard.segment_keys([np.sort(one), np.sort(other)], percent)
                assert set(keys[places == 0]) & set(keys[places == 1])


def test_no_links_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c d"), (2, "e f g h")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.similar_documents(df).collect())) == [(1, 2, 1), (2, 2, 2)]
    assert jaccard.similar_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = [(r.doc_id, r.text) for r in queries.read(spark, path, "documents").collect() if r.doc_id is not None]
    assert sorted(map(tuple, queries.similar_texts(spark, path).collect())) == brute_force(docs)
