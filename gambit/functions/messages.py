"""Decoding of raw JSON feed messages into typed columns.

Messages are told apart by which top-level keys they carry, and every field is
taken only when it has the JSON type the pipeline expects, so a clock sent as
text or a rating sent as a decimal reads as missing instead of failing the feed.
The text is parsed once into a VARIANT; every field below is a cheap lookup into
that binary form, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HEADER = "header"
MOVE = "move"

# JSON text whose first significant character opens an object.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parse(value: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one valid JSON value.

    The parser stops after the first value and ignores what follows. Inside an array, text
    after the value breaks the array or gives it a second element.
    """
    return only_value(parse_listed(value))


def parse_listed(value: Column) -> Column:
    """JSON text parsed as the content of an array.

    ``only_value`` reads this twice, so where many messages are parsed it is a column of its own.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def only_value(values: Column) -> Column:
    """The value of an array that holds one, else NULL."""
    return F.when(field(values, "$[1]").isNull(), field(values, "$[0]"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(value: Column, v: Column) -> Column:
    """True when ``value`` is valid JSON whose top level is an object."""
    return v.isNotNull() & value.rlike(_OBJECT_START)


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a VARIANT: SQL NULL when the key is absent,
    a variant null when it is present with a JSON null."""
    return F.try_variant_get(v, path, "variant")


def has_key(v: Column, key: str) -> Column:
    """True when the top-level object has ``key``, whatever its value."""
    return field(v, f"$.{key}").isNotNull()


def _kind_of(x: Column) -> Column:
    return F.schema_of_variant(x)


def string_at(v: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL when absent, null or of another type."""
    x = field(v, path)
    return F.when(_kind_of(x) == "STRING", F.try_variant_get(x, "$", "string"))


# Message paths read by the pipeline, by output name, with the JSON type each
# must have: string, integer (rating) or number (clock).
FIELDS = {
    "id": ("$.id", "string"),
    "white_name": ("$.players.white.user.name", "string"),
    "white_rating": ("$.players.white.rating", "integer"),
    "black_name": ("$.players.black.user.name", "string"),
    "black_rating": ("$.players.black.rating", "integer"),
    "status": ("$.status", "object"),
    "status_name": ("$.status.name", "string"),
    "winner": ("$.winner", "string"),
    "fen": ("$.fen", "string"),
    "lm": ("$.lm", "string"),
    "wc": ("$.wc", "number"),
    "bc": ("$.bc", "number"),
    "game_id": ("$.game_id", "string"),
}


def field_columns(v: Column) -> dict[str, Column]:
    """Sub-values of every read path as VARIANTs (``_x_<name>``), to be typed by
    ``typed_columns`` in a later projection so that each lookup runs once."""
    return {f"_x_{name}": field(v, path) for name, (path, _) in FIELDS.items()}


def _typed(x: Column, kind: str) -> Column:
    k = _kind_of(x)
    if kind == "string":
        return F.when(k == "STRING", F.try_variant_get(x, "$", "string"))
    if kind == "integer":
        return F.when(k == "BIGINT", F.try_variant_get(x, "$", "int"))
    if kind == "number":
        return F.when(
            k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.try_variant_get(x, "$", "double")
        )
    raise ValueError(kind)


def typed_columns(value: Column, v: Column) -> dict[str, Column]:
    """Typed columns of one message, keyed by output name, over the columns of
    ``field_columns`` and ``v = parse(value)``.

    ``is_object`` and ``kind`` classify the message; the rest follow ``FIELDS``.
    ``status_name`` is NULL unless ``status`` is an object.
    """
    obj = is_object(value, v)
    x = {name: F.col(f"_x_{name}") for name in FIELDS}
    kind = (
        F.when(~obj, F.lit(None).cast("string"))
        .when(x["id"].isNotNull(), F.lit(HEADER))
        .when(x["fen"].isNotNull() & x["lm"].isNotNull(), F.lit(MOVE))
    )
    out = {"is_object": obj, "kind": kind}
    for name, (_, t) in FIELDS.items():
        if name == "status":
            continue
        out[name] = _typed(x[name], t)
    out["status_name"] = F.when(_kind_of(x["status"]).startswith("OBJECT"), out["status_name"])
    return out
