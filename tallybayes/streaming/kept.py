"""Tables that a stream keeps up to date from micro-batch to micro-batch.

A batch writes only its own changes. Every ``COMPACT_EVERY`` batches the changes so
far are combined into a snapshot, so a reader needs one snapshot and the few batches
after it, however long the stream has run. Both lie in a fixed number of folders that
are overwritten in turn: what a snapshot has replaced is gone before the next one.

Which folders make up the state before a batch follows from the batch's number alone.
A batch that is replayed after a failure therefore starts from the same state, and
writes the same folders again; a reader that stops at the last finished batch sees
every change once, also while a snapshot is being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.sources import storage

COMPACT_EVERY = 10


class KeptTable:
    """A kept table at ``path`` with the given columns; ``combine`` merges the rows of several batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path, combine
        self.schema = f"{schema}, written_by long"

    def _snapshot(self, before: int) -> str:
        return f"{self.path}/snapshot-{before // COMPACT_EVERY % 2}"

    def _changes(self, batch: int) -> str:
        return f"{self.path}/changes-{batch % (2 * COMPACT_EVERY)}"

    def _rows(self, start: int, before: int) -> DataFrame:
        """The snapshot of all batches before ``start``, and the changes from there on."""
        folders = [self._changes(b) for b in range(start, before)] + ([self._snapshot(start)] if start else [])
        there = [f for f in folders if storage.exists(self.spark, f)]
        if not there:
            return self.spark.createDataFrame([], self.schema)
        written = F.col("written_by").between(start - 1, before - 1)  # a folder may still hold an older turn's rows
        return self.spark.read.schema(self.schema).parquet(*there).where(written)

    def read(self, before: int, having: DataFrame | None = None) -> DataFrame:
        """The state that the batches numbered below ``before`` left, or only the rows that match a row of ``having``."""
        rows = self._rows(before // COMPACT_EVERY * COMPACT_EVERY, before).drop("written_by")
        return self.combine(rows if having is None else rows.join(having, having.columns, "left_semi"))

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Store a batch's changes and return them as stored; now and then combine all of them into a snapshot."""
        self._store(rows, batch, self._changes(batch))
        end = batch + 1
        if end % COMPACT_EVERY == 0:
            every = self._rows(end - COMPACT_EVERY, end).drop("written_by")
            self._store(self.combine(every), batch, self._snapshot(end))
        return self.spark.read.schema(self.schema).parquet(self._changes(batch)).drop("written_by")

    def _store(self, rows: DataFrame, batch: int, folder: str) -> None:
        rows.withColumn("written_by", F.lit(batch).cast("long")).write.mode("overwrite").parquet(folder)


def summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Combines changes of a count by adding them up per key; counts of 0 go."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("long").alias(value)).where(F.col(value) != 0)


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many batches the stream with this checkpoint has finished."""
    return max((int(n) + 1 for n in storage.child_names(spark, f"{checkpoint}/commits") if n.isdigit()), default=0)
