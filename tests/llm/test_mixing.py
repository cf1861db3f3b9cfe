"""Source mixing against a plain-Python statement of its rules."""

import os
import random
import re

import pytest

from marketlens.llm import queries
from marketlens.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def docs(spark, rows):
    """rows: (doc_id, number of words or None, source); the texts are made up."""
    return spark.createDataFrame(
        [(i, None if n is None else " \t".join(["w"] * n), s, "clash") for i, n, s in rows], SCHEMA
    )


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def check(rows):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.copies in (0, 1, 2)
    for s in sizes:
        largest = max(r.size for r in rows if r.source == s)
        assert abs(taken[s] - want[s]) <= largest / 2 + 1e-6


def test_budgets_are_met_within_half_a_document(spark):
    rng = random.Random(5)
    sources = ["big"] * 6 + ["b", "é", "Z", None, "tiny"]
    rows = [(i, rng.choice([None, 0, 1, 7, 40, 300]), rng.choice(sources)) for i in range(900)]
    rows += [(901, 5000, "tiny"), (902, 0, "no words"), (902, 0, "no words")]
    df = docs(spark, rows)
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    check(got)
    again = mix_sources(df.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_the_mix_repeats_whole_documents(spark):
    df = docs(spark, [(i, 3, "a" if i % 3 else "b") for i in range(60)])
    copies = {r.doc_id: r.copies for r in mix_sources(df).collect()}
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    seen = [r.doc_id for r in mixed.collect()]
    assert {i: seen.count(i) for i in copies} == copies


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(docs(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = queries.mix(spark, path).collect()
    texts = queries.read(spark, path, "documents").select("text").collect()
    assert sorted(r.size for r in rows) == sorted(
        len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for (t,) in texts
    )
    assert all(r.taken <= 2 * r["size"] for r in rows)
