"""Loads that go on where the last run ended.

A run reads every partition from its saved position, writes the rows and the new
positions, and publishes both with one record. A crash before that record leaves
neither, so the next run reads the same messages again and none is lost or
loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.ledger import LedgerTable, read_or_empty


class ResumableLoad:
    """A table in ``path`` with the positions up to which it has been loaded.

    ``keys`` name a partition of the source, ``offset`` the position in it; the
    loaded rows have both.
    """

    def __init__(self, path: str, keys: dict[str, str], offset: str):
        self.table = LedgerTable(f"{path}/rows")
        self.positions = f"{path}/positions"
        self.keys, self.offset = list(keys), offset
        self.schema = ", ".join(f"{k} {t}" for k, t in keys.items()) + ", start bigint, run int"

    def last_run(self, spark: SparkSession) -> int | None:
        """The newest published run; 0 if only the first positions are stored."""
        saved = read_or_empty(spark, self.schema, self.positions).agg(F.min("run")).first()[0]
        if saved is None:
            return None
        return self.table.last_batch(spark) or 0

    def starts(self, spark: SparkSession) -> DataFrame:
        """The next position of every partition."""
        saved = read_or_empty(spark, self.schema, self.positions)
        return saved.where(F.col("run") == self.last_run(spark)).drop("run")

    def save(self, starts: DataFrame, run: int) -> None:
        starts.select(*self.keys, "start").write.mode("overwrite").parquet(f"{self.positions}/run={run}")

    def run(self, messages: DataFrame, first: DataFrame, shape: Callable[[DataFrame], DataFrame],
            before_commit: Callable[[int], None] | None = None) -> None:
        """Load all messages from the saved positions on, as ``shape`` makes them.

        ``first`` (keys, start) is where the very first run begins. It is stored
        then, so that a partition which starts at its present end keeps that
        start. A partition that appears later is read from its beginning.
        """
        spark = messages.sparkSession
        if self.last_run(spark) is None:
            self.save(first, 0)
        done = self.last_run(spark)
        starts = self.starts(spark)
        unread = messages.join(starts, self.keys, "left").where(
            F.col("start").isNull() | (F.col(self.offset) >= F.col("start"))).drop("start")

        def publish_positions(run: int) -> None:
            # From the written rows: more messages may have landed since.
            loaded = spark.read.parquet(self.table.staged(run))
            ends = loaded.groupBy(*self.keys).agg((F.max(self.offset) + 1).alias("end"))
            self.save(starts.join(ends, self.keys, "full").withColumn("start", F.coalesce("end", "start")), run)
            if before_commit:
                before_commit(run)

        self.table.write_batch(shape(unread), done + 1, publish_positions)
