"""Exact duplicates by two passes over a Bloom filter, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that two equal texts may differ in.
WHITE_SPACE = " \t\n\x0b\f\r"
#: The filter has a 64-bit word for every so many documents, and each document sets BITS of it.
DOCS_PER_WORD = 4
BITS = 3
#: Most words that the filter has, about 150 MB on each executor. Beyond
#: DOCS_PER_WORD * MAX_WORDS documents it lets fewer rows pass without a shuffle, and the
#: result stays the same.
MAX_WORDS = 1 << 22


def _bit(k: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64("_digest", F.lit(1)), 8 * k), F.lit(64)).cast("int")


def _with_digest(docs: DataFrame, words: int) -> DataFrame:
    """Add the digest of the text without white space, and its place in the filter."""
    text = F.coalesce("text", F.lit(""))
    solid = text
    for space in WHITE_SPACE:
        solid = F.replace(solid, F.lit(space))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(k)))
    return (
        docs.withColumn("_digest", F.sha2(solid.cast("binary"), 256))
        .withColumn("_length", F.length(text))
        .withColumn("_word", F.pmod(F.xxhash64("_digest"), F.lit(words)))
        .withColumn("_mask", mask)
    )


def _split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that are surely unlike all others, and rows that may have an equal."""
    words = min(MAX_WORDS, max(1, docs.count() // DOCS_PER_WORD))
    rows = _with_digest(docs, words)
    # First pass: the bits that two or more rows set. A row's own bits may coincide; they count once.
    bits = rows.select("_word", F.explode(F.array_distinct(F.array(*(_bit(k) for k in range(BITS))))).alias("bit"))
    twice = (
        bits.groupBy("_word", "bit")
        .count()
        .where("count > 1")
        .groupBy("_word")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("_twice"))
    )
    # Second pass: a row that has an equal finds all its bits set twice. At most MAX_WORDS rows are broadcast.
    tested = rows.join(F.broadcast(twice), "_word", "left").withColumn(
        "_maybe", F.coalesce(F.col("_twice").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False))
    )
    return tested.where("NOT _maybe"), tested.where("_maybe")


def _best(maybe: DataFrame) -> DataFrame:
    """Of each digest, the row that stays: the longest text, then the smallest doc_id."""
    order = F.struct((-F.col("_length")).alias("length"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    return maybe.groupBy("_digest").agg(F.min(order).alias("_best"), F.count("*").alias("_size"))


def _is_best() -> Column:
    return (F.col("_length") == -F.col("_best.length")) & F.col("doc_id").eqNullSafe(F.col("_best.id"))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are the same without ASCII white space. Of equal texts the one
    with the most characters stays, then the one with the smallest ``doc_id`` (rows without
    one come last).

    A first pass sets bits of a filter by the digest of each text and remembers the bits set
    more than once. A second pass tests every row: only rows whose bits were all set more than
    once may have an equal, and only these are shuffled; the others pass straight through.
    Large groups are counted before the shuffle and joined back, never gathered.

    Null and empty texts are equal to texts of white space only. Rows that repeat both
    doc_id and text get the same answer. An empty table gives an empty result.
    """
    alone, maybe = _split(docs.select("doc_id", "text"))
    told = maybe.join(_best(maybe), "_digest").select(
        "doc_id", F.col("_best.id").alias("keep_id"), F.col("_size").alias("group_size"), _is_best().alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )
    return told.union(
        alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long"), F.lit(True), "_digest")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row of each group of equal texts.

    The columns travel in a struct, so they may have any names.
    """
    alone, maybe = _split(docs.select("doc_id", "text", F.struct("*").alias("document")))
    best = maybe.join(_best(maybe), "_digest").where(_is_best()).dropDuplicates(["_digest"])
    return alone.select("document.*").union(best.select("document.*"))
