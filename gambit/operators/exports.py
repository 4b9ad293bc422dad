"""Batch report over exported game records: records per status and move counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gambit.functions.text import count_tokens

EXPORT_COLUMNS = [
    ("export_id", "bigint"), ("id", "string"), ("rated", "boolean"), ("variant", "string"),
    ("speed", "string"), ("status", "string"), ("winner", "string"), ("white_name", "string"),
    ("white_rating", "bigint"), ("black_name", "string"), ("black_rating", "bigint"), ("moves", "string"),
]


def _field_type(schema: DataType | None, path: list[str]) -> DataType | None:
    t = schema
    for p in path:
        if not isinstance(t, StructType) or p not in t.fieldNames():
            return None
        t = t[p].dataType
    return t


def _as_text(c: Column, t: DataType) -> Column:
    """A field as text: strings as themselves, anything else as its JSON text."""
    if t.typeName() == "string":
        return c
    if isinstance(t, StructType) or t.typeName() in ("array", "map"):
        return F.to_json(c)
    return c.cast("string")


def record_field(landed: DataFrame, path: list[str], dtype: str) -> Column:
    """``record.<path>`` converted to ``dtype`` (``string`` fields as JSON text);
    NULL when the inferred schema has no such field."""
    schema = landed.schema["record"].dataType
    t = _field_type(schema, path)
    if t is None:
        return F.lit(None).cast(dtype)
    c = F.col("record." + ".".join(f"`{p}`" for p in path))
    if dtype == "string":
        return _as_text(c, t)
    return c.try_cast(dtype)


def has_field(landed: DataFrame, name: str) -> bool:
    return _field_type(landed.schema["record"].dataType, [name]) is not None


def export_fields(landed: DataFrame) -> DataFrame:
    """The main record fields, one row per export line."""
    paths = {
        "id": ["id"], "rated": ["rated"], "variant": ["variant"], "speed": ["speed"],
        "status": ["status"], "winner": ["winner"],
        "white_name": ["players", "white", "user", "name"], "white_rating": ["players", "white", "rating"],
        "black_name": ["players", "black", "user", "name"], "black_rating": ["players", "black", "rating"],
        "moves": ["moves"],
    }
    cols = [F.col("export_id")]
    for name, dtype in EXPORT_COLUMNS[1:]:
        cols.append(record_field(landed, paths[name], dtype).alias(name))
    return landed.select(*cols)


def games_by_status(records: DataFrame) -> DataFrame:
    """Records per whole status value (NULL its own group); every record counts."""
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("nb_games"))


def has_space_flag(records: DataFrame) -> DataFrame:
    """1 when the move text contains a space, 0 when not, NULL without moves."""
    return records.select("export_id", F.col("moves").contains(" ").cast("int").alias("nb_moves"))


def avg_moves(records: DataFrame) -> DataFrame:
    """Share of records with move text that contains a space."""
    return records.select(F.avg(F.col("moves").contains(" ").cast("int")).alias("avg_moves"))


def avg_move_count(records: DataFrame) -> DataFrame:
    """Mean number of white-space-separated moves over records with move text."""
    return records.select(F.avg(count_tokens(F.col("moves")).cast("double")).alias("avg_moves"))
