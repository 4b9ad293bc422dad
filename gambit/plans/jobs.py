"""Jobs: operators composed with the tables they read and write.

Every job takes its input DataFrames and an output root; it writes with
overwrite or idempotent per-batch partitions, so a rerun after a lost executor
or a failed attempt writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.operators import exports as X
from gambit.operators import feed as FD
from gambit.operators import quality as Q
from gambit.operators import stats as S
from gambit.operators.history import append_history, report_as_raw_data
from gambit.sources import exports as XS

BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a reader of what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int, within: tuple[str, ...] = ()) -> None:
    """Store ``df`` as batch ``batch_id`` of the table at ``path``, in the partitions ``within``.

    Each batch is its own partition and is written with dynamic partition
    overwrite, so writing the same batch again replaces it instead of adding it
    twice.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema + f", {BATCH_COLUMN} bigint")
    return reader.parquet(path).drop(BATCH_COLUMN)


RAW_DATA_SCHEMA = (
    "feed_id bigint, seq bigint, timestamp timestamp_ntz, game_id string, player string, rating int, "
    "last_move string, color string, wc double, bc double, status string, winner string"
)


def refresh_report_tables(new_rows: DataFrame, root: str, batch_id: int) -> dict[str, DataFrame]:
    """Append attributed rows to ``raw_data`` and republish both statistics tables.

    A first run starts from an empty history. The statistics are computed over
    the whole stored history after the append; rerunning the same batch id
    replaces that batch instead of appending it again.
    """
    spark = new_rows.sparkSession
    append_batch(new_rows.select(*FD.RAW_DATA_COLUMNS), f"{root}/raw_data", batch_id)
    history = read_batches(spark, f"{root}/raw_data", RAW_DATA_SCHEMA)
    players = write_table(S.player_stats(history), f"{root}/player_stats")
    games = write_table(S.game_stats(history), f"{root}/game_stats")
    return {"raw_data": history, "player_stats": players, "game_stats": games}


def refresh_with_stored_history(report_history: DataFrame, feed_rows: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the report history as batch 0, the attributed feed rows as batch 1,
    and republish statistics over both."""
    append_batch(report_as_raw_data(report_history), f"{root}/raw_data", 0)
    return refresh_report_tables(feed_rows, root, 1)


def enrich_feed_job(envelope: DataFrame, root: str, chunk_span: int = FD.DEFAULT_CHUNK_SPAN) -> dict[str, DataFrame]:
    """Attribute a message log into ``raw_data``, and keep the dropped messages,
    with their reason, in ``quarantine``, and their number for each reason in ``dropped``; returns all three."""
    # One decode and one shuffle serve both outputs: every position is
    # attributed, and the text is kept only for the messages that are dropped.
    att = FD.attributed_messages(envelope, chunk_span, keep_all=True, extra=("is_object", "bad_value"))
    raw = write_table(FD.raw_data_from_attributed(att.where(F.col("kind").isNotNull())), f"{root}/raw_data")
    reason = F.when(~F.col("is_object"), F.lit(Q.MALFORMED)).otherwise(F.lit(Q.UNCLASSIFIED))
    bad = att.where(F.col("kind").isNull()).select(
        "feed_id", "seq", "ts", F.col("bad_value").alias("value"), reason.alias("reason")
    )
    quarantined = write_table(bad, f"{root}/quarantine")
    return {"raw_data": raw, "quarantine": quarantined, "dropped": write_table(Q.quarantine_counts(quarantined), f"{root}/dropped")}


def batch_status_report(exports: DataFrame, out_root: str, work_folder: str, show: bool = True) -> dict[str, DataFrame]:
    """The batch report over exported records.

    Lands the lines, infers the record schema over all of them, shows it with
    five records, and overwrites ``games_by_status`` and, only if a ``moves``
    field exists, ``avg_moves`` as JSON folders under ``out_root``.
    """
    spark = exports.sparkSession
    XS.land_export_lines(exports, work_folder)
    landed = XS.read_landed_exports(spark, work_folder)
    records = X.export_fields(landed)
    if show:
        landed.printSchema()
        records.orderBy("export_id").show(5, truncate=False)
    by_status = X.games_by_status(records)
    by_status.write.mode("overwrite").json(f"{out_root}/games_by_status")
    out = {"records": records, "games_by_status": spark.read.schema("status string, nb_games bigint").json(f"{out_root}/games_by_status")}
    if X.has_field(landed, "moves"):
        X.avg_moves(records).write.mode("overwrite").json(f"{out_root}/avg_moves")
        out["avg_moves"] = spark.read.schema("avg_moves double").json(f"{out_root}/avg_moves")
    return out


def capture_pipeline(captures: DataFrame, root: str, chunk_span: int = FD.DEFAULT_CHUNK_SPAN) -> dict[str, DataFrame]:
    """Landed captures end to end: envelope, raw_data, player_stats, game_stats."""
    from gambit.sources.captures import ingest_landed_captures

    envelope = write_table(ingest_landed_captures(captures), f"{root}/envelope")
    raw = write_table(FD.enrich_feed(envelope, chunk_span), f"{root}/raw_data")
    players = write_table(S.player_stats(raw), f"{root}/player_stats")
    games = write_table(S.game_stats(raw), f"{root}/game_stats")
    return {"envelope": envelope, "raw_data": raw, "player_stats": players, "game_stats": games}


def stored_history(report_history: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The stored report rows followed by attributed feed rows."""
    return append_history(report_as_raw_data(report_history), feed_rows)
