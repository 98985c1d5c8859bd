"""State carried between micro-batches by jobs with their own event-time watermark.

Each committed micro-batch leaves three things in the job's folder: its
output rows (``results/.../batch_id=N``), the rows still waiting for their
window to close (``state/batch_id=N``) and one ledger record with the
watermark reached. Readers use committed batches only, so a batch that
failed before its ledger record is invisible and is recomputed on replay,
and a replay of a committed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.ledger import read_or_empty

LEDGER_SCHEMA = "batch_id bigint, max_ts timestamp"


class CarriedState:
    """Folders and ledger of one streaming job with a carried watermark."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")
        self.results = f"{self.out}/results"
        self.state = f"{self.out}/state"
        self.ledger = f"{self.out}/_ledger"
        self.checkpoint = f"{self.out}/_checkpoint"

    def _ledger(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, LEDGER_SCHEMA, self.ledger)

    def last_commit(self, spark: SparkSession, before: int | None = None):
        """(batch_id, max_ts) of the latest committed batch (below ``before``), or None."""
        led = self._ledger(spark)
        if before is not None:
            led = led.where(F.col("batch_id") < before)
        return led.orderBy(F.col("batch_id").desc()).limit(1).first()

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self._ledger(spark).where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def held(self, spark: SparkSession, prev, schema: str) -> DataFrame:
        """Rows the previous committed batch left waiting (empty at the start)."""
        if prev is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.state}/batch_id={prev['batch_id']}")

    def commit(self, spark: SparkSession, batch_id: int, max_ts,
               waiting: DataFrame | None = None) -> None:
        if waiting is not None:
            waiting.write.mode("overwrite").parquet(f"{self.state}/batch_id={batch_id}")
        (spark.createDataFrame([(batch_id, max_ts)], LEDGER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.ledger))

    def read_results(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """Output rows of all committed batches (below ``before``)."""
        rows = read_or_empty(spark, schema + ", batch_id bigint", self.results)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        done = self._ledger(spark).select("batch_id")
        return rows.join(done, "batch_id", "left_semi").drop("batch_id")
