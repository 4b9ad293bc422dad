"""Token counts of texts, kept in a cache so that no text is encoded twice."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.key_totals import join_totals
from gambit.llm.spaced_text import piece_vocabulary, read_file, split_texts
from gambit.llm.text_batches import text_slices
from gambit.session import stage
from gambit.sources.tables import read_stored

#: Text bytes counted at once.
COUNT_BYTES = 2 << 20
#: Missing texts up to this number are looked up by broadcasting their digests, 32 bytes each.
BROADCAST_MISSES = 1 << 18
#: Texts with at least one in so many of all rows are broadcast with their counts.
FREQUENT_TEXTS = 1 << 16

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def _normalised(text: Column) -> Column:
    """The text as the tokenizer sees it: it reads its own sign for a space as a space."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("▁"), F.lit(" "))


def _unused_name(docs: DataFrame, name: str) -> str:
    """``name`` with underscores after it until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of the texts that one version of a tokenizer has counted.

    A digest that two jobs added at the same time counts once.
    """
    rows = read_stored(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == tokenizer)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_texts(texts: DataFrame, model: bytes) -> DataFrame:
    """``digest`` and ``n_tokens`` for rows of ``digest`` and ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=COUNT_BYTES):
            codes, offsets, found = split_texts(batch.column("text"))
            _, ends, _ = piece_vocabulary(shared.value).tokens(found)
            n_tokens = np.add.reduceat(np.diff(ends)[codes], offsets[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(n_tokens, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, piece_file: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens that a piece tokenizer makes of the whole ``text``.

    Begin and end tokens aren't counted, and special tokens in a text are ordinary text. Null
    and empty texts have none. Repeated rows stay. An input column ``n_tokens`` is replaced.

    Counts are stored at ``cache`` under the digests of the text, as the tokenizer sees it, and
    of the tokenizer file. Only texts that are not stored yet are encoded, each once, and
    added. Texts are moved between tasks only if they have to be encoded. The cache may serve
    any number of corpora and tokenizers; a table that doesn't exist yet is empty.
    """
    spark = docs.sparkSession
    model = read_file(piece_file)
    tokenizer = hashlib.sha256(model).hexdigest()
    digest = F.unhex(F.sha2(_normalised(F.col("text")), 256))

    digests = docs.select(digest.alias("digest")).groupBy("digest").agg(F.count("*").alias("n_rows"))
    known = digests.join(cached_counts(spark, cache, tokenizer), "digest", "left")
    known = stage(known, "digests")
    missing = known.where("n_tokens IS NULL").select("digest")

    texts = docs.select(digest.alias("digest"), _normalised(F.col("text")).alias("text"))
    n_missing = missing.count()
    if n_missing <= BROADCAST_MISSES:
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    # Copies of a text are dropped before it moves, however many there are.
    texts = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
    if n_missing > BROADCAST_MISSES:
        texts = texts.join(missing, "digest", "left_semi")
    if n_missing:
        count_texts(texts, model).withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = stage(known.select("digest", "n_rows").join(cached_counts(spark, cache, tokenizer), "digest"), "counts")
    docs = docs.drop("n_tokens")
    key, n_rows = _unused_name(docs, "digest"), _unused_name(docs, "n_rows")
    counts = counts.withColumnsRenamed({"digest": key, "n_rows": n_rows})
    return join_totals(docs.withColumn(key, digest), counts, key, n_rows, FREQUENT_TEXTS).drop(key, n_rows)
