"""Exactly-once publishing of micro-batches through a batch ledger.

Each micro-batch is staged under its own folder, then committed by one
append to a ledger of batch ids. Readers see only staged batches whose id is
in the ledger, so:

* a batch that fails before its commit stays invisible (rolled back);
* a replayed batch that was already committed is skipped;
* a replayed batch that was not committed overwrites its own staging folder
  (a retried task may have staged rows twice) and then commits.

The staging write is distributed; the commit is one tiny append whose file
becomes visible atomically through the output committer. This is the same
protocol a transactional database sink uses with a ledger table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "batch_id bigint, committed_at timestamp, rows bigint"


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Rows at ``path``; none where nothing has been written yet.

    Any other failure is raised: taking it for an empty ledger would load
    everything again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class LedgerTable:
    """A table published batch by batch with one commit record per batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.data = f"{self.path}/data"
        self.ledger = f"{self.path}/_ledger"

    def _ledger_df(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, LEDGER_SCHEMA, self.ledger)

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self._ledger_df(spark).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def last_batch(self, spark: SparkSession, which: Column | None = None) -> int | None:
        """The highest committed batch id (of those for which ``which`` holds), or none."""
        found = self._ledger_df(spark)
        return (found if which is None else found.where(which)).agg(F.max("batch_id")).first()[0]

    def staged(self, batch_id: int) -> str:
        return f"{self.data}/batch_id={batch_id}"

    def write_batch(self, batch: DataFrame, batch_id: int,
                    before_commit: Callable[[int], None] | None = None) -> bool:
        """Stage and commit one batch.

        Returns False when the batch was already committed or is empty (an
        empty window commits nothing). The batch is computed only once.
        """
        spark = batch.sparkSession
        if self.is_committed(spark, batch_id):
            return False
        staged = batch.withColumn("insert_time", F.current_timestamp()) \
            if "insert_time" not in batch.columns else batch
        staged.write.mode("overwrite").parquet(f"{self.data}/batch_id={batch_id}")
        rows = spark.read.schema(staged.schema).parquet(f"{self.data}/batch_id={batch_id}").count()
        if not rows:
            return False
        if before_commit is not None:
            before_commit(batch_id)
        (spark.createDataFrame([(batch_id, rows)], "batch_id bigint, rows bigint")
         .select("batch_id", F.current_timestamp().alias("committed_at"), "rows")
         .coalesce(1).write.mode("append").parquet(self.ledger))
        return True

    def read(self, spark: SparkSession, schema: str | None = None, from_batch: int = 0) -> DataFrame:
        """Rows of committed batches only (a semi join with the ledger), from one batch on."""
        reader = spark.read
        if schema:
            reader = reader.schema(schema + ", batch_id bigint")
        try:
            data = reader.parquet(self.data)
        except AnalysisException as error:  # nothing staged yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema) if schema else spark.createDataFrame([], "x int")
        committed = self._ledger_df(spark).select("batch_id")
        return data.where(F.col("batch_id") >= from_batch).join(committed, "batch_id", "left_semi").drop("batch_id")

    def foreach_batch(self, transform: Callable[[DataFrame], DataFrame] | None = None,
                      before_commit: Callable[[int], None] | None = None):
        """A ``foreachBatch`` function publishing each micro-batch exactly once."""
        def publish(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(transform(batch) if transform else batch, batch_id, before_commit)
        return publish
