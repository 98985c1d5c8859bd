"""Streaming redelivery removal on a queue: each correlation id emitted once.

Per micro-batch the earliest stored copy of every correlation id is chosen
(``min_by``, a partial aggregate), ids already emitted by earlier batches are
dropped with an anti join against the committed results, and rows without an
id pass through. The results hold every id ever emitted, so a redelivery is
recognised however late it arrives, and no second table of ids is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.messages import dedup_by_correlation
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import run_available, stream_folder

RESULT_SCHEMA = "queue_id int, queue_offset bigint, correlation_id string, body string, " \
                "store_ts timestamp"


def process_batch(batch: DataFrame, batch_id: int, state: CarriedState) -> None:
    spark = batch.sparkSession
    if state.committed(spark, batch_id):
        return
    batch.persist()
    try:
        if batch.isEmpty():
            return
        prev = state.last_commit(spark, before=batch_id)
        seen = state.read_results(spark, RESULT_SCHEMA, before=batch_id)
        firsts = dedup_by_correlation(batch.select(
            "queue_id", "queue_offset", "correlation_id", "body", "store_ts", "redelivered"))
        fresh = firsts.join(seen.select("correlation_id"), "correlation_id", "left_anti")
        fresh.select("queue_id", "queue_offset", "correlation_id", "body", "store_ts") \
            .write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}")
        newest = batch.select(F.max("store_ts")).first()[0]
        carried_max = prev["max_ts"] if prev else None
        new_max = max([t for t in (carried_max, newest) if t is not None], default=None)
        state.commit(spark, batch_id, new_max)
    finally:
        batch.unpersist()


def queue_stream(spark: SparkSession, folder: str, topic: str = "metric_queue",
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_folder(spark, folder, "mq_messages", max_files_per_trigger, glob).where(
        F.col("topic") == topic)


def start(spark: SparkSession, messages: DataFrame, out_dir: str) -> CarriedState:
    """Drain the available messages and stop; resumes from the checkpoint."""
    state = CarriedState(out_dir)
    run_available(messages.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state)), state.checkpoint)
    return state


def read_results(spark: SparkSession, state: CarriedState) -> DataFrame:
    return state.read_results(spark, RESULT_SCHEMA)
