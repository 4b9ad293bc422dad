"""Attribution of feed messages to games, colours and players.

A feed is one ordered sequence of messages (a topic partition or a capture),
ordered by ``seq``. A header message starts a game context (its id and players)
and makes the next move White's; each following move flips the colour. Moves
seen before any header alternate starting with Black. The history table these
operators build is ``raw_data``.

A single feed can be very long (a topic partition that never ends), so context
is not carried with one window over the whole feed, which would put the feed in
one task. Feeds are cut into spans of ``chunk_span`` positions; each span is
scanned on its own, a small per-span summary (its last header and its move
count) is carried across the spans of a feed, and the result seeds every span.
This is a two-level prefix scan: the messages are shuffled once, by
``(feed_id, chunk)``, one summary row per span crosses spans, and only rows
without a header earlier in their span are joined with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions import messages as M
from gambit.session import stage

# Positions per span of a feed. A span is the unit one task scans in order; at a
# few hundred bytes per message one span is a few hundred MB at most.
DEFAULT_CHUNK_SPAN = 1 << 20

RAW_DATA_COLUMNS = [
    "feed_id", "seq", "timestamp", "game_id", "player", "rating", "last_move",
    "color", "wc", "bc", "status", "winner",
]

_DECODED = [
    "is_object", "kind", "id", "white_name", "white_rating", "black_name",
    "black_rating", "status_name", "winner", "fen", "lm", "wc", "bc", "game_id",
]


def distinct_messages(envelope: DataFrame) -> DataFrame:
    """One row per (feed_id, seq): redelivered copies of a position are equal."""
    return envelope.dropDuplicates(["feed_id", "seq"])


def decode_messages(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope rows with typed message columns (see ``functions.messages``).

    ``keep`` lists the envelope columns to carry along (default: all). Decoding
    is per row; it needs no shuffle.
    """
    keep = list(envelope.columns) if keep is None else keep
    M.allow_repeated_keys(envelope.sparkSession)
    with_value = keep + ([] if "value" in keep else ["value"])
    listed = envelope.select(*with_value, M.parse_listed(F.col("value")).alias("_listed"))
    parsed = listed.select(*with_value, M.only_value(F.col("_listed")).alias("_v"))
    fields = parsed.select(*with_value, "_v", *[c.alias(n) for n, c in M.field_columns(F.col("_v")).items()])
    cols = M.typed_columns(F.col("value"), F.col("_v"))
    return fields.select(*keep, *[cols[c].alias(c) for c in _DECODED])


def classify_messages(envelope: DataFrame) -> DataFrame:
    """feed_id, seq, kind for every distinct header or move message."""
    d = decode_messages(envelope.select("feed_id", "seq", "value"), ["feed_id", "seq"])
    return distinct_messages(d.where(F.col("kind").isNotNull()).select("feed_id", "seq", "kind"))


def _context_struct() -> Column:
    return F.struct(
        F.col("id").alias("game_id"),
        F.col("white_name"), F.col("white_rating"),
        F.col("black_name"), F.col("black_rating"),
        F.col("status_name").alias("status"),
    )


def attributed_messages(
    envelope: DataFrame,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    keep_all: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    return attribute_with_state(envelope, None, chunk_span, keep_all, extra)[0]


# Span id of the carried-in state of a feed: before every real span.
_STATE_SPAN = -(1 << 62)

FEED_STATE_SCHEMA = (
    "feed_id bigint, last_seq bigint, header struct<game_id: string, white_name: string, "
    "white_rating: int, black_name: string, black_rating: int, status: string>, moves bigint, newest_ts timestamp_ntz"
)


def attribute_with_state(
    envelope: DataFrame,
    state: DataFrame | None,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    keep_all: bool = False,
    extra: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Messages of each feed with their carried game context.

    Returns the decoded header and move messages (distinct positions) plus
    ``ctx`` (struct of the latest header at or before the row: game_id, names,
    ratings, status; NULL before any header) and ``color`` for moves. With ``keep_all``
    every distinct position is returned, other messages with a NULL ``kind``;
    ``extra`` names decoded or envelope columns to carry along (``value``,
    ``game_id`` field, ``is_object``).

    ``state`` (``FEED_STATE_SCHEMA``) carries each feed's context from earlier
    input: the last position seen, the latest header's context (NULL if none),
    the moves seen since it (since the feed start without a header) and the newest time.
    Positions at or before ``last_seq`` were already attributed and are
    skipped. Returns the attributed rows and the state after them; the state
    enters the span scan as one extra span ordered before all others.
    """
    carried = ["feed_id", "seq", "ts"] + (["value"] if ("value" in extra or "bad_value" in extra) else [])
    msgs = decode_messages(envelope.select("feed_id", "seq", "ts", "value"), carried)
    if "bad_value" in extra:
        # The text of messages that are neither header nor move, for quarantine.
        msgs = msgs.withColumn("bad_value", F.when(F.col("kind").isNull(), F.col("value")))
        if "value" not in extra:
            msgs = msgs.drop("value")
    drop = [c for c in ("is_object", "fen", "game_id") if c not in extra]
    msgs = msgs.drop(*drop).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_span)).cast("long"))
    # One shuffle: spans are the unit of parallelism; duplicate positions share a
    # span, so removing them needs no further exchange.
    if state is not None:
        seen = state.select("feed_id", "last_seq")
        msgs = msgs.join(seen, "feed_id", "left").where(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        ).drop("last_seq")
    msgs = msgs.repartition("feed_id", "chunk").dropDuplicates(["feed_id", "chunk", "seq"])
    if not keep_all:
        # After the exchange, so the filter is not pushed into the decoding
        # projection, where it would parse every message again.
        msgs = msgs.where(F.col("kind").isNotNull())

    is_header = F.col("kind") == M.HEADER
    is_move = F.coalesce(F.col("kind") == M.MOVE, F.lit(False)).cast("long")
    in_span = (
        Window.partitionBy("feed_id", "chunk").orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Moves seen so far in the span (a header counts none), and the span's latest
    # header together with the move count at that header.
    local = msgs.select(
        "*",
        F.sum(is_move).over(in_span).alias("span_moves"),
    ).select(
        "*",
        F.last(
            F.when(is_header, F.struct(_context_struct().alias("ctx"), F.col("span_moves").alias("at"))),
            ignorenulls=True,
        ).over(in_span).alias("span_header"),
    )
    # The spans feed two branches (their summaries, and the rows they seed).
    # Staging the rows here means that neither branch parses or shuffles the
    # messages again, and a lost executor recomputes from the stored rows.
    local = stage(local, "spans")

    # Per span: its move count and latest header. A few bytes per span.
    spans = local.groupBy("feed_id", "chunk").agg(
        F.max("span_moves").alias("n_moves"),
        F.max_by("span_header", "seq").alias("last_header"),
        F.max("seq").alias("last_seq"),
        F.max("ts").alias("newest_ts"),
    )
    if state is not None:
        carried = state.select(
            "feed_id", F.lit(_STATE_SPAN).cast("long").alias("chunk"),
            F.col("moves").cast("long").alias("n_moves"),
            F.when(
                F.col("header").isNotNull(),
                F.struct(F.col("header").alias("ctx"), F.lit(0).cast("long").alias("at")),
            ).alias("last_header"),
            "last_seq", "newest_ts",
        )
        spans = spans.unionByName(carried)
    before = Window.partitionBy("feed_id").orderBy("chunk")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    seeds = spans.select(
        "feed_id", "chunk",
        F.coalesce(F.sum("n_moves").over(earlier), F.lit(0)).alias("moves_before"),
        "last_header",
    ).select(
        "feed_id", "chunk", "moves_before",
        # The latest header of any earlier span, with its move count from the feed start.
        F.last(
            F.when(
                F.col("last_header").isNotNull(),
                F.struct(
                    F.col("last_header.ctx").alias("ctx"),
                    (F.col("moves_before") + F.col("last_header.at")).alias("at"),
                ),
            ),
            ignorenulls=True,
        ).over(earlier).alias("seed_header"),
    )

    new_state = spans.select(
        "feed_id", "chunk", "n_moves", "last_header", "last_seq", "newest_ts",
        F.coalesce(F.sum("n_moves").over(earlier), F.lit(0)).alias("moves_before"),
    ).groupBy("feed_id").agg(
        F.max("last_seq").alias("last_seq"),
        F.max("newest_ts").alias("newest_ts"),
        F.sum("n_moves").alias("total"),
        F.max_by(
            F.struct(
                F.col("last_header.ctx").alias("ctx"),
                (F.col("moves_before") + F.col("last_header.at")).alias("at"),
            ),
            F.when(F.col("last_header").isNotNull(), F.col("chunk")),
        ).alias("h"),
    ).select(
        "feed_id", "last_seq", F.col("h.ctx").alias("header"),
        (F.col("total") - F.coalesce(F.col("h.at"), F.lit(0))).cast("long").alias("moves"),
        "newest_ts",
    )

    # A row with a header earlier in its own span needs nothing from other spans. Only the
    # others, such as the head of each span of a long feed, are joined with their seeds.
    # Ply of a move: 1 for the first move after a header; before any header the
    # count is shifted by one so that the first move is Black's.
    within = local.where("span_header IS NOT NULL").select(
        *local.columns, F.col("span_header.ctx").alias("ctx"),
        (F.col("span_moves") - F.col("span_header.at")).alias("ply"),
    )
    feed_moves = F.col("moves_before") + F.col("span_moves")
    seeded = local.where("span_header IS NULL").join(seeds, ["feed_id", "chunk"], "left").select(
        *local.columns, F.col("seed_header.ctx").alias("ctx"),
        F.when(F.col("seed_header").isNotNull(), feed_moves - F.col("seed_header.at")).otherwise(feed_moves + 1).alias("ply"),
    )
    ply = F.col("ply")
    color = F.when(F.col("kind") == M.MOVE, F.when(ply % 2 == 1, F.lit("white")).otherwise(F.lit("black")))
    rows = within.union(seeded).select(
        "feed_id", "seq", "ts", "kind", "id", "white_name", "white_rating", "black_name",
        "black_rating", "status_name", "winner", "lm", "wc", "bc", *extra,
        "ctx", color.alias("color"),
    )
    return rows, new_state


def raw_data_from_attributed(att: DataFrame) -> DataFrame:
    """The ``raw_data`` history rows from attributed messages."""
    is_move = F.col("kind") == M.MOVE
    white = F.col("color") == "white"
    player = F.when(is_move, F.when(white, F.col("ctx.white_name")).otherwise(F.col("ctx.black_name")))
    rating = F.when(is_move, F.when(white, F.col("ctx.white_rating")).otherwise(F.col("ctx.black_rating")))
    return att.select(
        "feed_id", "seq",
        F.coalesce(F.col("ts"), F.localtimestamp()).alias("timestamp"),
        F.when(is_move, F.col("ctx.game_id")).otherwise(F.col("id")).alias("game_id"),
        player.cast("string").alias("player"),
        rating.cast("int").alias("rating"),
        F.when(is_move, F.col("lm")).alias("last_move"),
        F.col("color"),
        F.col("wc"), F.col("bc"),
        F.when(~is_move, F.col("status_name")).alias("status"),
        F.when(~is_move, F.col("winner")).alias("winner"),
    )


def enrich_feed(envelope: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Attribute every header and move of each feed: the ``raw_data`` rows.

    ``envelope`` has feed_id, seq, ts, value. Copies of a position count once;
    values that are not JSON objects, and objects that are neither header nor
    move, are dropped (see ``quarantine_bad_messages``).
    """
    return raw_data_from_attributed(attributed_messages(envelope, chunk_span))


# DuckDB statement of the attribution, over a ``feed_messages`` view, used to
# check the Spark job: each feed walked in seq order, header groups numbered by
# a running count of headers, the ply counted within the group. ``raw_data``
# keeps the message time (NULL stays NULL: processing time is not stated here).
RAW_DATA_SQL = """
WITH distinct_positions AS (
  SELECT feed_id, seq, any_value(ts) AS ts, any_value(value) AS value
  FROM feed_messages GROUP BY feed_id, seq
),
objects AS (
  SELECT feed_id, seq, ts, value,
         coalesce(json_valid(value) AND regexp_matches(value, '^[ \\t\\n\\r]*\\{'), false) AS is_object
  FROM distinct_positions
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN NULL
         WHEN json_exists(value, '$.id') THEN 'header'
         WHEN json_exists(value, '$.fen') AND json_exists(value, '$.lm') THEN 'move' END AS kind
  FROM objects
),
typed AS (
  SELECT feed_id, seq, ts, kind,
    CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN json_extract_string(value, '$.id') END AS id,
    CASE WHEN json_type(value, '$.players.white.user.name') = 'VARCHAR' THEN json_extract_string(value, '$.players.white.user.name') END AS white_name,
    CASE WHEN json_type(value, '$.players.white.rating') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.players.white.rating') AS INTEGER) END AS white_rating,
    CASE WHEN json_type(value, '$.players.black.user.name') = 'VARCHAR' THEN json_extract_string(value, '$.players.black.user.name') END AS black_name,
    CASE WHEN json_type(value, '$.players.black.rating') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.players.black.rating') AS INTEGER) END AS black_rating,
    CASE WHEN json_type(value, '$.status') = 'OBJECT' AND json_type(value, '$.status.name') = 'VARCHAR' THEN json_extract_string(value, '$.status.name') END AS status_name,
    CASE WHEN json_type(value, '$.winner') = 'VARCHAR' THEN json_extract_string(value, '$.winner') END AS winner,
    CASE WHEN json_type(value, '$.lm') = 'VARCHAR' THEN json_extract_string(value, '$.lm') END AS lm,
    CASE WHEN json_type(value, '$.wc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.wc') AS DOUBLE) END AS wc,
    CASE WHEN json_type(value, '$.bc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.bc') AS DOUBLE) END AS bc
  FROM classified WHERE kind IS NOT NULL
),
grouped AS (
  SELECT *, sum(CASE WHEN kind = 'header' THEN 1 ELSE 0 END)
              OVER (PARTITION BY feed_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM typed
),
carried AS (
  SELECT *,
    first_value(id) OVER g AS ctx_id,
    first_value(white_name) OVER g AS ctx_white_name, first_value(white_rating) OVER g AS ctx_white_rating,
    first_value(black_name) OVER g AS ctx_black_name, first_value(black_rating) OVER g AS ctx_black_rating,
    sum(CASE WHEN kind = 'move' THEN 1 ELSE 0 END) OVER (g ROWS UNBOUNDED PRECEDING) AS k
  FROM grouped
  WINDOW g AS (PARTITION BY feed_id, grp ORDER BY seq)
),
raw_data AS (
  SELECT feed_id, seq, ts AS timestamp,
    CASE WHEN kind = 'header' THEN id WHEN grp > 0 THEN ctx_id END AS game_id,
    CASE WHEN kind = 'move' AND grp > 0 THEN
      CASE WHEN (k % 2 = 1) THEN ctx_white_name ELSE ctx_black_name END END AS player,
    CASE WHEN kind = 'move' AND grp > 0 THEN
      CASE WHEN (k % 2 = 1) THEN ctx_white_rating ELSE ctx_black_rating END END AS rating,
    CASE WHEN kind = 'move' THEN lm END AS last_move,
    CASE WHEN kind = 'move' THEN
      CASE WHEN ((k + CASE WHEN grp = 0 THEN 1 ELSE 0 END) % 2 = 1) THEN 'white' ELSE 'black' END END AS color,
    wc, bc,
    CASE WHEN kind = 'header' THEN status_name END AS status,
    CASE WHEN kind = 'header' THEN winner END AS winner
  FROM carried
)
"""

CLASSIFY_MESSAGES_SQL = RAW_DATA_SQL + "SELECT feed_id, seq, kind FROM classified WHERE kind IS NOT NULL"

MOVE_ROWS_SQL = RAW_DATA_SQL + """
SELECT feed_id, seq, game_id, player, rating, last_move, color, wc, bc FROM raw_data WHERE color IS NOT NULL
"""

HEADER_ROWS_SQL = RAW_DATA_SQL + """
SELECT feed_id, seq, game_id, wc, bc, status, winner FROM raw_data WHERE color IS NULL
"""

DISTINCT_FEED_MESSAGES_SQL = """
SELECT feed_id, seq, any_value(ts) AS ts, any_value(value) AS value FROM feed_messages GROUP BY feed_id, seq
"""
