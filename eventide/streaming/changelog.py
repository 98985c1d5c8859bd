"""Streaming changelog of each shopper's running action total.

Per micro-batch, the running total and change number of every shopper are
computed with the segmented running sums (a busy shopper is spread over many
tasks) and offset by the shopper's total and change count from earlier
batches, carried in a per-shopper state table. Each change is emitted as an
insert, preceded by the retraction of the previous total after the first.
Rows and state are committed per batch through the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, behavior, ordered
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

STATE_SCHEMA = "user_id bigint, total bigint, changes bigint"
RESULT_SCHEMA = "user_id bigint, change_no bigint, is_insert boolean, total bigint"


def process_batch(batch: DataFrame, batch_id: int, state: CarriedState,
                  segment_seconds: int = ordered.SEGMENT_SECONDS) -> None:
    spark = batch.sparkSession
    if state.committed(spark, batch_id):
        return
    batch.persist()
    try:
        if batch.isEmpty():
            return
        prev = state.last_commit(spark, before=batch_id)
        before = state.held(spark, prev, STATE_SCHEMA).select(
            "user_id", F.col("total").alias("_t0"), F.col("changes").alias("_n0"))
        coded = behavior.coded_actions(batch)
        running = ordered.running_sums(
            coded, ["user_id"], behavior.ARRIVAL_ORDER,
            ordered.time_segment("broker_ts", segment_seconds),
            {"_t": F.col("code"), "_n": None}).persist()
        offset = running.join(before, "user_id", "left").select(
            "user_id", "code",
            (F.coalesce("_t0", F.lit(0)) + F.col("_t")).alias("total"),
            (F.coalesce("_n0", F.lit(0)) + F.col("_n")).alias("change_no"))
        changes = (F.when(F.col("change_no") == 1, F.array(
            F.struct(F.lit(True).alias("is_insert"), F.col("total").alias("t"))))
            .otherwise(F.array(
                F.struct(F.lit(False).alias("is_insert"),
                         (F.col("total") - F.col("code")).alias("t")),
                F.struct(F.lit(True).alias("is_insert"), F.col("total").alias("t")))))
        (offset.select("user_id", "change_no", F.inline(changes))
         .select("user_id", "change_no", "is_insert", F.col("t").cast("bigint").alias("total"))
         .write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}"))
        added = running.groupBy("user_id").agg(F.max("_t").alias("_t1"), F.max("_n").alias("_n1"))
        totals = before.join(added, "user_id", "full").select(
            "user_id", (F.coalesce("_t0", F.lit(0)) + F.coalesce("_t1", F.lit(0))).alias("total"),
            (F.coalesce("_n0", F.lit(0)) + F.coalesce("_n1", F.lit(0))).alias("changes"))
        state.commit(spark, batch_id, batch.select(F.max("broker_ts")).first()[0], totals)
        running.unpersist()
    finally:
        batch.unpersist()


def action_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct valid actions of landed action-feed files as a stream."""
    raw = distinct_stream_messages(stream_folder(spark, folder, "action_feed",
                                                 max_files_per_trigger, glob))
    return action_log.parse_actions(raw).where(F.col("valid")).select(
        "topic", "partition", "offset", "user_id", "action", "broker_ts")


def start(spark: SparkSession, actions: DataFrame, out_dir: str) -> CarriedState:
    """Drain the available actions and stop; resumes from the checkpoint."""
    state = CarriedState(out_dir)
    run_available(actions.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state)), state.checkpoint)
    return state


def read_results(spark: SparkSession, state: CarriedState) -> DataFrame:
    return state.read_results(spark, RESULT_SCHEMA)
