"""The corpus pipeline: every stage's decisions take effect, on whole tables and odd rows."""

import os

import pytest

import corpus_pipeline
from marketlens.llm import queries
from marketlens.llm.decontamination import benchmark_overlap
from marketlens.llm.simhash import near_duplicates


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_pass_on_what_they_keep(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = queries.read(spark, path, "documents")
    out = corpus_pipeline.run(spark, path)
    assert out.columns == [*raw.columns, "slot", "shard"]
    texts = {r.text for r in raw.collect()}
    rows = out.collect()
    assert rows and {r.text for r in rows} <= texts
    assert all(r.text and any(map(str.isalpha, r.text)) for r in rows)
    left = out.select("doc_id", "text").distinct()
    groups = [r.component_id for r in near_duplicates(left).collect()]
    assert len(groups) == len(set(groups))
    assert benchmark_overlap(left, queries.read(spark, path, "benchmark")).where("n_hit > 0").count() == 0


def test_every_stage_takes_an_empty_table(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    docs = queries.read(spark, path, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, path).count() == 0
