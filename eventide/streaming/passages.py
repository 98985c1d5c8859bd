"""Streaming vehicle passages into daily Parquet folders, per closed minute.

Each passage waits in its one-minute event-time window and is released when
the watermark (largest passing time seen so far, arrival by arrival) reaches
the window's end; a passage whose window had already closed when it arrived
is dropped. Released rows land in ``results/dt=<Shanghai date>/batch_id=N``
(dynamic partition overwrite, so a replayed batch rewrites only its own
folders); waiting rows are the carried state (see ``carried``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import local_text
from eventide.operators import behavior, ordered, records
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

ROW_SCHEMA = "partition int, offset bigint, plate_no string, passing_ts timestamp"
RESULT_SCHEMA = ROW_SCHEMA + ", dt string"
ZONE = "Asia/Shanghai"


def _window_end(ts: str = "passing_ts"):
    return F.timestamp_seconds((F.floor(F.unix_micros(ts) / 60_000_000) + 1) * 60)


def process_batch(batch: DataFrame, batch_id: int, state: CarriedState,
                  segment_seconds: int = behavior.ARRIVAL_SEGMENT_SECONDS) -> None:
    spark = batch.sparkSession
    if state.committed(spark, batch_id):
        return
    batch.persist()
    try:
        if batch.isEmpty():
            # No arrival, no change: the next batch reads the last committed state.
            return
        prev = state.last_commit(spark, before=batch_id)
        carried_max = prev["max_ts"] if prev else None
        waiting = state.held(spark, prev, ROW_SCHEMA)
        audited = ordered.running_max_before(
            batch, [], ["broker_ts", "partition", "offset"],
            ordered.time_segment("broker_ts", segment_seconds), "passing_ts", "_in_batch")
        prior = F.greatest(F.col("_in_batch"), F.lit(carried_max).cast("timestamp"))
        kept = audited.where(prior.isNull() | (_window_end() > prior)).select(
            "partition", "offset", "plate_no", "passing_ts")
        # Feeds both the released rows and the still-waiting state.
        candidates = kept.unionByName(waiting).persist()
        batch_max = batch.select(F.max("passing_ts")).first()[0]
        new_max = max([t for t in (carried_max, batch_max) if t is not None], default=None)
        if new_max is None:
            released, still = candidates.limit(0), candidates
        else:
            released = candidates.where(_window_end() <= F.lit(new_max))
            still = candidates.where(_window_end() > F.lit(new_max))
        (released.withColumn("dt", local_text(F.col("passing_ts"), "yyyy-MM-dd", ZONE))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "batch_id").parquet(state.results))
        state.commit(spark, batch_id, new_max, still)
        candidates.unpersist()
    finally:
        batch.unpersist()


def passage_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic-log files as a stream of distinct valid passages."""
    raw = distinct_stream_messages(stream_folder(spark, folder, "topic_log",
                                                 max_files_per_trigger, glob))
    parsed = records.parse_passages(raw.where(F.col("topic") == "passages"))
    return parsed.where(F.col("valid")).drop("valid")


def start(spark: SparkSession, passages: DataFrame, out_dir: str) -> CarriedState:
    """Drain the available passages through the job and stop; resumes from the checkpoint."""
    state = CarriedState(out_dir)
    run_available(passages.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state)), state.checkpoint)
    return state


def read_results(spark: SparkSession, state: CarriedState) -> DataFrame:
    return state.read_results(spark, RESULT_SCHEMA)
