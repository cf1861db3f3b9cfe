"""SimHash groups against brute force over all pairs of fingerprints."""

import os
import random

import pytest
import xxhash

from marketlens.llm import queries
from marketlens.llm.components import connected_components
from marketlens.llm.simhash import (
    fingerprint, fingerprint_groups, keep_one_of_each_group, near_duplicates,
)

SCHEMA = "doc_id long, text string, component_id string"


def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\f\r":
        lowered = lowered.replace(white, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=4):
    """Smallest member index of each group, by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÉTÉ à la Mer", "a b c d", "x " * 70_000,
                                  "The same words\tin\x0bthe SAME order, the same words again."])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_every_close_pair_ends_up_in_one_group(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):  # chains, dense balls and lone fingerprints
        centre = rng.getrandbits(64)
        prints.add(centre)
        for _ in range(25):
            near = centre
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << bit
            prints.add(near)
            centre = near if rng.random() < 0.3 else centre
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    marked = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, bits long")
    got = {r.bits: r.component_id for r in fingerprint_groups(marked).collect()}
    assert [got[p] for p in signed] == groups_of(prints)


def test_documents_with_odd_rows(spark):
    base = "It is a made up text of a dozen words or so, more or less."
    rows = [(9, base), (3, base.upper()), (4, base), (4, base), (7, None), (8, ""), (5, "other words"),
            (None, "no id"), (None, "no id"), (None, None)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(df).collect())
    assert got == sorted([("9", "3"), ("3", "3"), ("4", "3"), ("4", "3"), ("7", "7"), ("8", "7"),
                          ("5", "5"), ("None", "None"), ("None", "None"), ("None", "7")])
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "7", "None"]
    assert near_duplicates(df.limit(0)).count() == keep_one_of_each_group(df.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 1)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.root for r in got} == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        range(101, 160), 100)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = sorted(queries.near_duplicates(spark, folder).collect())
    texts = {r.doc_id: r.text for r in queries.read(spark, folder, "documents").collect()}
    prints = [int(r.fingerprint, 16) for r in rows]
    assert prints == [slow_fingerprint(texts[r.doc_id]) for r in rows]
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in groups_of(prints)]
