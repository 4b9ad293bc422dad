"""Exported game records: one JSON record per line, read with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON files with a schema inferred over every line; only a line feed ends a line."""
    return spark.read.option("samplingRatio", 1.0).option("lineSep", "\n").json(path)


def _status_as_text(schema: StructType) -> StructType:
    """The schema with the record's status as text, so that an object keeps its text as written."""
    fields = []
    for f in schema:
        if f.name == "record" and isinstance(f.dataType, StructType):
            inner = [StructField(x.name, StringType() if x.name == "status" else x.dataType) for x in f.dataType]
            f = StructField(f.name, StructType(inner))
        fields.append(f)
    return StructType(fields)


def land_export_lines(exports: DataFrame, folder: str) -> None:
    """Write export lines as NDJSON, each wrapped with its export id.

    The record sits under ``record`` so that inference over the landed files
    gives the record schema as inference over the bare lines would, and every
    record keeps its id.
    """
    wrapped = F.concat(
        F.lit('{"export_id":'), F.col("export_id").cast("string"), F.lit(',"record":'), F.col("line"), F.lit("}")
    )
    exports.select(wrapped.alias("value")).write.mode("overwrite").text(folder)


def read_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """export_id and ``record`` (inferred struct) of landed export lines.

    A line that is not valid JSON keeps its id with a NULL record.
    """
    schema = _status_as_text(scan_json_inferred(spark, folder).schema)
    df = spark.read.schema(schema).option("lineSep", "\n").json(folder)
    cols = df.columns
    export_id = F.col("export_id") if "export_id" in cols else F.lit(None).cast("long")
    if "_corrupt_record" in cols:
        export_id = F.coalesce(
            export_id,
            F.regexp_extract("_corrupt_record", r'^\{"export_id":(-?\d+),', 1).cast("long"),
        )
    record = F.col("record") if "record" in cols else F.lit(None)
    return df.select(export_id.alias("export_id"), record.alias("record"))


def record_schema(landed: DataFrame) -> StructType | None:
    """The inferred record schema, or None when no line parsed as an object."""
    t = landed.schema["record"].dataType
    return t if isinstance(t, StructType) else None
