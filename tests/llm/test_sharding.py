"""The shard lookup table: balance, stability and placement of odd rows."""

from collections import Counter

import pytest

from marketlens.llm.sharding import lookup_table, place_on_shards

NAMES = [f"s{i}" for i in range(10)]


def test_shards_own_equal_parts_of_the_table():
    counts = Counter(lookup_table(NAMES, 1009))
    assert set(counts) == set(range(10))
    assert max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_moves_few_other_slots():
    before = [NAMES[i] for i in lookup_table(NAMES, 5003)]
    rest = NAMES[:4] + NAMES[5:]
    after = [rest[i] for i in lookup_table(rest, 5003)]
    kept = [a == b for a, b in zip(before, after) if b is not None and a != "s4"]
    assert sum(kept) / len(kept) > 0.9


@pytest.mark.parametrize("shards, size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b"], 1)])
def test_bad_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_every_row_gets_the_shard_of_its_key(spark):
    rows = [(i % 500, "clash") for i in range(2000)] + [(None, None), (None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    got = place_on_shards(df, NAMES).collect()
    assert len(got) == len(rows)
    owner = {}
    assert all(owner.setdefault(r.doc_id, r.shard) == r.shard for r in got)
    assert {r.shard for r in got} == set(NAMES)
    assert place_on_shards(df.limit(0), NAMES).count() == 0
