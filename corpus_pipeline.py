"""From raw documents to shards that training workers read.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on.  ``run`` writes
every stage's result as Parquet below the shared checkpoint folder and reads it again, so a stage
never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.decontamination import remove_contaminated
from marketlens.llm.language import fit_language_model, keep_languages
from marketlens.llm.mixing import mixed_documents
from marketlens.llm.queries import SHARDS, read
from marketlens.llm.sharding import place_on_shards
from marketlens.llm.simhash import keep_one_of_each_group
from marketlens.session import run_dir


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_languages(docs, fit_language_model(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights want them."""
    return mixed_documents(docs)


def on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard."""
    return place_on_shards(docs, SHARDS)


STAGES = [
    ("language", with_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` of ``folder`` through all stages."""
    docs, out = read(spark, folder, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
