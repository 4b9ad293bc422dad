"""Tables that a stream keeps in parts, one for each micro-batch.

A part is replaced when its micro-batch runs again, so nothing counts twice. Parts that a later,
committed batch has replaced are deleted by the process that wrote them; those of an earlier process
stay and are ignored.
"""

from __future__ import annotations

import re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.plans.jobs import BATCH_COLUMN, append_batch
from gambit.session import delete_folder
from gambit.sources.tables import read_stored


class BatchTable:
    """A table at ``path`` with one part for each micro-batch."""

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema, self._written = path, schema, set()

    def batches(self, spark: SparkSession) -> list[int]:
        """Ids of the stored parts, found by listing."""
        files = read_stored(spark, self.path, f"{self.schema}, {BATCH_COLUMN} bigint").inputFiles()
        return sorted({int(re.search(rf"/{BATCH_COLUMN}=(\d+)/", f)[1]) for f in files})

    def latest(self, spark: SparkSession, before: int) -> int:
        """The last part older than batch ``before``, or -1."""
        return max((b for b in self.batches(spark) if b < before), default=-1)

    def read(self, spark: SparkSession, after: int, to: int) -> DataFrame:
        """Rows of the parts after batch ``after``, up to ``to``, with their batch id."""
        rows = read_stored(spark, self.path, f"{self.schema}, {BATCH_COLUMN} bigint")
        return rows.where((F.col(BATCH_COLUMN) > after) & (F.col(BATCH_COLUMN) <= to))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        append_batch(rows, self.path, batch_id)
        self._written.add(batch_id)

    def drop(self, spark: SparkSession, before: int) -> None:
        """Delete the parts older than batch ``before`` that this object wrote."""
        for batch in [b for b in self._written if b < before]:
            delete_folder(spark, f"{self.path}/{BATCH_COLUMN}={batch}")
            self._written.remove(batch)
