"""Word differences between sources against brute force in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import divergence, queries, shared


def brute_force(docs, min_docs, top):
    """docs: [(text, lang, source)]."""
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        holding[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang, source in counts:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        sources = [s for x, s in counts if x == lang]

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in sources), Counter()))
        pairs = []
        for other in sources:
            if other != source:
                theirs = shares(counts[lang, other])
                pairs.append((other, sum(abs(own[t] - theirs[t]) for t in kept)))
        typical = [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items, limit in (("pair", pairs, None), ("term", typical, top)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, t, v, i) for i, (t, v) in enumerate(items[:limit], 1)]
    return sorted(out)


def test_words_in_several_chunks_and_missing_values(spark, monkeypatch):
    monkeypatch.setattr(shared, "BLOCK_BYTES", 400)
    rng = random.Random(6)
    words = ["the", "The,", "(the)", "Ärger", "ärger", "a-b", "x1y", "ünder-the", "42", "<p>", "e f"]
    spaces = [" ", "\n", "\t ", "\x0b", " "]
    docs = [
        ("".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.randrange(12))),
         rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]))
        for _ in range(150)
    ]
    docs += [(None, "en", "empty"), ("", "fr", "a"), ("  ", "fr", "b"), ("alone " * 3, "es", "a")] + docs[:5]
    df = spark.createDataFrame(docs, "text string, lang string, source string").repartition(3)
    got = divergence.source_divergence(df, min_docs=20, top_terms=3).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 20, 3)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string, n long")
    assert divergence.source_divergence(empty).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = [(r.text, r.lang, r.source) for r in queries.read(spark, path, "documents").collect()]
    assert sorted(map(tuple, queries.source_audit(spark, path).collect())) == brute_force(docs, 30, 50)
