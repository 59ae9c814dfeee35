"""The text operators applied to a folder of stored tables.

Each query takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and its companions,
and covers every row and every whole text of its table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.bitplane_clusters import cluster_vectors
from transitflow.llm.bpe import decode_ids, encode_texts
from transitflow.llm.decontamination import find_benchmark_copies
from transitflow.llm.language import fit_language_model, predict_languages
from transitflow.llm.merge_replay import decode_by_ranks, encode_by_ranks
from transitflow.llm.near_duplicates import near_duplicates
from transitflow.llm.personal_data import KINDS, find_personal_data
from transitflow.llm.quality_model import fit_quality_model, with_statistics
from transitflow.llm.quality_rules import judge_measured, text_measures
from transitflow.llm.shared_passages import remove_shared_passages
from transitflow.llm.source_divergence import source_divergence
from transitflow.llm.staging import staged
from transitflow.plans.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def fold(key: str, folds: int) -> Column:
    """A fold from 0 to folds - 1 for each row, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(documents(spark, root), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learned from two of three folds."""
    docs = documents(spark, root).withColumn("held_out", fold("doc_id", 3) == 1)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return predict_languages(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from two of three folds of the labelled ones."""
    statistics = staged(with_statistics(documents(spark, root)), "text-statistics").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = spark.read.parquet(table_path(root, "labels"))
    model = fit_quality_model(statistics.where(~F.col("held_out")), labels)
    return statistics.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures of all documents and whether the rules keep them."""
    measured = staged(text_measures(documents(spark, root).select("doc_id", "text")).drop("text"), "text-measures")
    return judge_measured(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and digests of the personal data in all documents."""
    found = find_personal_data(documents(spark, root))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda span: span["kind"] == kind
    counts = [F.size(F.filter("seeds", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("seeds")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """All copies of benchmark passages in the documents."""
    return find_benchmark_copies(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    cut = remove_shared_passages(documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams have a Jaccard similarity of 0.85 or more."""
    return near_duplicates(documents(spark, root), words=4, percent=85)


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all."""
    found, centers = cluster_vectors(spark.read.parquet(table_path(root, "embeddings")))
    found = staged(found, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, center)).encode()).hexdigest()) for k, center in enumerate(centers)]
    own = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = found.agg(F.sum("distance").alias("inertia"))
    # One row for each cluster.
    clusters = own.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(whole))
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_encoded_by_ranks(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all documents by a file of token ranks, with digests of ids and decoded bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_by_ranks(encode_by_ranks(documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that mark them."""
    return source_divergence(documents(spark, root)).withColumnsRenamed({"within": "lang", "group": "source"})
