"""Landed capture files: whole NDJSON texts, one per captured game stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_SCHEMA = "capture_id bigint, landed_at timestamp_ntz, body string"


def scan_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read capture files as whole texts: capture_id from the number in the file
    name, landed_at from the file's modification time, body the whole text."""
    raw = spark.read.text(path, wholetext=True).select(
        "value", "_metadata.file_name", "_metadata.file_modification_time"
    )
    return raw.select(
        F.regexp_extract("file_name", r"(\d+)", 1).cast("long").alias("capture_id"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def ingest_landed_captures(captures: DataFrame) -> DataFrame:
    """The ordered message envelope of landed captures, one row per non-empty line.

    Bodies are split at line feeds; a carriage return just before a line feed is
    part of the break. Lines are numbered from 1 in body order, blank lines
    included, so ``seq`` is the line number. Each capture is its own feed.
    """
    lines = captures.select(
        F.col("capture_id").alias("feed_id"),
        F.col("landed_at").alias("ts"),
        F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "segment"),
        F.size(F.split(F.col("body"), "\n")).alias("n_segments"),
    )
    text = F.when(
        F.col("pos") < F.col("n_segments") - 1, F.regexp_replace("segment", r"\r\z", "")
    ).otherwise(F.col("segment"))
    return lines.select(
        "feed_id", (F.col("pos") + 1).cast("long").alias("seq"), "ts", text.alias("value")
    ).where(F.length("value") > 0)
