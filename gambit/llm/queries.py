"""Named corpus queries: each applies one operator to a whole stored table.

Every function takes ``(spark, folder)``; tables are read from ``<folder>/<table>.parquet``.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.llm.byte_pair_encoding import encode_documents
from gambit.llm.clustering import cluster_vectors
from gambit.llm.exact_duplicates import mark_exact_duplicates
from gambit.llm.main_text import extract_main_text, fit_weights
from gambit.llm.near_duplicates import near_duplicates
from gambit.llm.packing import pack_documents
from gambit.llm.quality_rules import judge_quality
from gambit.llm.repeated_passages import without_repeats
from gambit.llm.token_alignment import align_documents, rate_links
from gambit.llm.token_counts import count_tokens
from gambit.llm.toxicity import fit_toxicity, score_toxicity
from gambit.session import new_run_folder, stage

#: A document belongs to one of so many folds by the crc32 of its id; the first is held out.
FOLDS = 5
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 4096


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its equals stays."""
    return mark_exact_duplicates(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it occurred earlier, and a digest of the rest."""
    cut = without_repeats(_read(spark, folder, "documents").select("doc_id", "text"), min_bytes=100)
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its text statistics and whether the quality rules keep it."""
    judged = judge_quality(_read(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """For each piece of a tokenized document, its place in a training sequence."""
    packed = pack_documents(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each stored page."""
    pages = _read(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near-duplicates it belongs to."""
    grouped = near_duplicates(_read(spark, folder, "documents"), words=4, similarity_percent=80)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the probability that it is toxic, learned without the held-out fold."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = _read(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, digests of its token ids and of what they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = encode_documents(_read(spark, folder, "documents"), ranks, decode=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how the tokens of two tokenizers match, and how common its matches are."""
    docs = _read(spark, folder, "documents")
    aligned = align_documents(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = stage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return rate_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """For each document, its number of tokens, and whether it is longer than a model reads at once.

    With a folder for the ``cache``, later runs encode new texts only. Without one, each run starts anew.
    """
    cache = cache or new_run_folder(spark, "token_counts")
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, _tokenizer("piece_bpe_32k.model"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector, its cluster, how far it lies from the centroid, and how tight the clusters are."""
    clustered, centroids = cluster_vectors(_read(spark, folder, "embeddings"), dimensions=64, n_clusters=40, rounds=5, seed="2")
    clustered = stage(clustered, "clustered")
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    told = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each cluster.
    return clustered.join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
