"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, folder)`` and returns one narrow row per document, vector or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, sharding, simhash
from marketlens.llm.centroids import cluster_vectors
from marketlens.llm.divergence import source_divergence
from marketlens.llm.jaccard import similar_documents
from marketlens.llm.language import fit_language_model, predict_language
from marketlens.llm.pii import STRICT, find_personal_data, spans_text
from marketlens.llm.token_planes import token_checksums, write_token_ids
from marketlens.llm.top_k import top_k
from marketlens.llm.toxicity import fit_toxicity_model, score_toxicity
from marketlens.session import run_dir
from marketlens.sources.tables import table_path

# A vocabulary whose ids fit a corpus of mixed languages; found in the folder TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2

# Shards that training workers read from.
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """The quarter of all documents that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, by source weight."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def shard(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place_on_shards(read(spark, folder, "documents").select("doc_id"), SHARDS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside a benchmark passage, and the passages' items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out()))
    found = predict_language(docs, model)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending places of every document, learnt from three quarters of the
    labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, read(spark, folder, "labels").where(~held_out()))
    found = score_toxicity(docs, model)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.places",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth vector id."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in STRICT],
        F.sha2(spans_text(of(*STRICT)), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, store the ids, and describe what is read back per document."""
    path = run_dir(spark, "token-ids")
    write_token_ids(
        read(spark, folder, "documents"), path,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT,
    )
    return token_checksums(spark, path)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with the summed distances and a digest of the cluster's centroid."""
    found = cluster_vectors(read(spark, folder, "embeddings"))
    digests = [
        (i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(found.centroids.tolist())
    ]
    inertia = found.rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.rows.agg(F.sum("distance").alias("inertia"))
    clusters = inertia.join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"
    ).join(F.broadcast(total))
    return found.rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in words, and each source's most typical words."""
    return source_divergence(read(spark, folder, "documents"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document with others of nearly the same word triples."""
    return similar_documents(read(spark, folder, "documents"))
