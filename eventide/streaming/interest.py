"""Streaming interest weights: event-time order per (shopper, product).

A weight depends on the previous event of the same shopper and product in
*event* order, while events arrive in broker order (some hours late). Events
therefore wait in the job's state until the watermark - the largest event
time seen minus ``lateness`` - passes them; then all waiting events below it
are weighed in event order. Each pair's last weighed event is carried in a
state table (one row per pair), so the first event of a pair in a batch
sees its true predecessor. ``flush`` weighs whatever still waits at the end
of the input. The result equals the batch weights whenever no event arrives
more than ``lateness`` behind the largest event time already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, behavior, ordered
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

EVENT_SCHEMA = ("topic string, partition int, offset bigint, user_id bigint, product_id bigint, "
                "event_ts timestamp, code int, broker_ts timestamp")
LAST_SCHEMA = "user_id bigint, product_id bigint, last_code int, last_ts timestamp"
RESULT_SCHEMA = ("topic string, partition int, offset bigint, user_id bigint, product_id bigint, "
                 "event_ts timestamp, action int, weight int")
KEYS = ["user_id", "product_id"]
LATENESS_SECONDS = 7 * 3600


def _weigh(ready: DataFrame, last: DataFrame, horizon_seconds: int,
           segment_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Weights of ``ready`` events and the updated last event per pair."""
    with_prev = ordered.previous_row(ready, KEYS, behavior.EVENT_ORDER,
                                     ordered.time_segment("event_ts", segment_seconds),
                                     ["code", "event_ts"])
    joined = with_prev.join(last, KEYS, "left")
    prev_code = F.coalesce("prev_code", "last_code")
    prev_ts = F.coalesce("prev_event_ts", "last_ts")
    age = F.unix_micros("event_ts") - F.unix_micros(prev_ts)
    counts = prev_code.isNotNull() & (prev_code != 3) & (age < horizon_seconds * 1_000_000)
    weight = F.when(counts & (F.col("code") > prev_code), F.col("code") - prev_code).otherwise(1)
    weights = joined.select("topic", "partition", "offset", *KEYS, "event_ts",
                            F.col("code").alias("action"), weight.cast("int").alias("weight"))
    order = F.struct(*[F.col(c) for c in behavior.EVENT_ORDER])
    newest = ready.groupBy(*KEYS).agg(
        F.max_by(F.struct(F.col("code").alias("last_code"), F.col("event_ts").alias("last_ts")),
                 order).alias("_l")).select(*KEYS, "_l.last_code", "_l.last_ts")
    updated = last.join(newest, KEYS, "left_anti").unionByName(newest)
    return weights, updated


def process_batch(batch: DataFrame, batch_id: int, state: CarriedState,
                  lateness_seconds: int = LATENESS_SECONDS,
                  horizon_seconds: int = behavior.INTEREST_HORIZON_SECONDS,
                  segment_seconds: int = ordered.SEGMENT_SECONDS) -> None:
    spark = batch.sparkSession
    if state.committed(spark, batch_id):
        return
    batch.persist()
    try:
        if batch.isEmpty():
            return
        prev = state.last_commit(spark, before=batch_id)
        waiting = state.held(spark, prev, EVENT_SCHEMA)
        last = _last(spark, state, prev)
        pending = waiting.unionByName(behavior.coded_actions(batch).select(
            *[c.split()[0] for c in EVENT_SCHEMA.split(", ")])).persist()
        carried_max = prev["max_ts"] if prev else None
        newest = batch.select(F.max("event_ts")).first()[0]
        new_max = max([t for t in (carried_max, newest) if t is not None], default=None)
        cutoff = F.lit(new_max) - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
        ready = pending.where(F.col("event_ts") < cutoff)
        weights, updated = _weigh(ready, last, horizon_seconds, segment_seconds)
        weights.write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}")
        updated.write.mode("overwrite").parquet(f"{state.out}/last/batch_id={batch_id}")
        state.commit(spark, batch_id, new_max, pending.where(F.col("event_ts") >= cutoff))
        pending.unpersist()
    finally:
        batch.unpersist()


def _last(spark: SparkSession, state: CarriedState, prev) -> DataFrame:
    if prev is None:
        return spark.createDataFrame([], LAST_SCHEMA)
    return spark.read.schema(LAST_SCHEMA).parquet(f"{state.out}/last/batch_id={prev['batch_id']}")


def flush(spark: SparkSession, state: CarriedState,
          horizon_seconds: int = behavior.INTEREST_HORIZON_SECONDS,
          segment_seconds: int = ordered.SEGMENT_SECONDS) -> None:
    """Weigh every event still waiting (end of input), as one more committed batch."""
    prev = state.last_commit(spark)
    if prev is None:
        return
    batch_id = prev["batch_id"] + 1
    waiting = state.held(spark, prev, EVENT_SCHEMA)
    weights, updated = _weigh(waiting, _last(spark, state, prev), horizon_seconds,
                              segment_seconds)
    weights.write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}")
    updated.write.mode("overwrite").parquet(f"{state.out}/last/batch_id={batch_id}")
    state.commit(spark, batch_id, prev["max_ts"], waiting.limit(0))


def action_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    raw = distinct_stream_messages(stream_folder(spark, folder, "action_feed",
                                                 max_files_per_trigger, glob))
    return action_log.parse_actions(raw).where(F.col("valid")).select(
        "topic", "partition", "offset", "user_id", "product_id", "event_ts", "action", "broker_ts")


def start(spark: SparkSession, actions: DataFrame, out_dir: str,
          lateness_seconds: int = LATENESS_SECONDS) -> CarriedState:
    """Drain the available actions and stop; resumes from the checkpoint."""
    state = CarriedState(out_dir)
    run_available(actions.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state, lateness_seconds)), state.checkpoint)
    return state


def read_results(spark: SparkSession, state: CarriedState) -> DataFrame:
    return state.read_results(spark, RESULT_SCHEMA)
