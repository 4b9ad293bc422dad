"""A training corpus from raw documents: filtered, deduplicated and packed, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.exact_duplicates import drop_exact_duplicates
from gambit.llm.near_duplicates import near_duplicates
from gambit.llm.packing import pack_documents
from gambit.llm.repeated_passages import without_repeats
from gambit.llm.toxicity import fit_toxicity, score_toxicity
from gambit.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic; all of them if there is nothing to learn from."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not weights.any():
        return docs
    return score_toxicity(docs, weights).where("toxicity < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near-duplicates link."""
    dropped = near_duplicates(docs, words=5, similarity_percent=80).where("NOT kept").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred earlier; those with nothing left go."""
    cut = without_repeats(docs, min_bytes=100).where("n_removed < n_bytes OR n_bytes = 0")
    whole = F.col("kept").cast("string")
    # A cut may fall inside a character; its remaining bytes are no text.
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd")))
    cut = cut.withColumn("text", text)
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(made.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of the remaining documents, placed in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next stage.

    The tables stay in this run's own folder under ``spark.checkpoint.dir``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
