"""Streaming hot products: top products per closed sliding window, exactly once.

Semantics are those of an event-time stream with an ascending watermark and
no allowed lateness, applied arrival by arrival: an event counts in a window
only if no earlier arrival had already reached the window's end, and a
window is emitted once, as soon as an arrival reaches its end.

Spark's built-in watermark advances only between micro-batches, so within a
batch it would let stragglers in. This job therefore keeps its own state in
the shared folder and processes each micro-batch with batch operators:

* the carried watermark (largest event time so far) and the counts of the
  still-open windows (only windows ending after the watermark, i.e. events
  from the last window length) are read from the previous committed batch;
* inside the batch, each event's prior maximum comes from the segmented
  running maximum in arrival order;
* closed windows are ranked and appended to the result table, open ones
  become the next state, and a ledger record commits the batch.

A replayed batch that already committed is skipped; one that failed before
committing is recomputed from the same state. Results and state are keyed
by batch id, so nothing is duplicated or lost across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, behavior, ordered, windows
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

COUNT_SCHEMA = "window_end timestamp, product_id bigint, action_times bigint"
RESULT_SCHEMA = "window_end timestamp, product_id bigint, action_times bigint, rank_no int"


class HotProductsState(CarriedState):
    """Folders of one streaming hot-products job."""

    def read_results(self, spark: SparkSession) -> DataFrame:
        return super().read_results(spark, RESULT_SCHEMA)


def process_batch(batch: DataFrame, batch_id: int, state: HotProductsState,
                  slide_seconds: int = 5, size_seconds: int = 10, n: int = windows.TOP_N,
                  segment_seconds: int = behavior.ARRIVAL_SEGMENT_SECONDS) -> None:
    """Advance the job by one micro-batch of valid actions (see module docs)."""
    spark = batch.sparkSession
    if state.committed(spark, batch_id):
        return
    batch.persist()
    try:
        if batch.isEmpty():
            # No arrival, no change: the next batch reads the last committed state.
            return
        _advance(spark, batch, batch_id, state, slide_seconds, size_seconds, n, segment_seconds)
    finally:
        batch.unpersist()


def _advance(spark: SparkSession, batch: DataFrame, batch_id: int, state: HotProductsState,
             slide_seconds: int, size_seconds: int, n: int, segment_seconds: int) -> None:
    prev = state.last_commit(spark, before=batch_id)
    carried_max = prev["max_ts"] if prev else None
    open_counts = state.held(spark, prev, COUNT_SCHEMA)

    events = batch.select("product_id", "event_ts", "broker_ts", "topic", "partition", "offset")
    audited = ordered.running_max_before(
        events, [], behavior.ARRIVAL_ORDER, ordered.time_segment("broker_ts", segment_seconds),
        "event_ts", "_in_batch_prior")
    prior = F.greatest(F.col("_in_batch_prior"), F.lit(carried_max).cast("timestamp"))
    pairs = audited.select("product_id", prior.alias("prior"), F.explode(
        behavior.window_ends(F.col("event_ts"), slide_seconds, size_seconds)).alias("window_end"))
    fresh = (pairs.where(F.col("prior").isNull() | (F.col("window_end") > F.col("prior")))
             .select("window_end", "product_id", F.lit(1).cast("bigint").alias("action_times")))
    # Feeds both the closed-window results and the open-window state.
    counts = (fresh.unionByName(open_counts)
              .groupBy("window_end", "product_id")
              .agg(F.sum("action_times").cast("bigint").alias("action_times"))).persist()
    batch_max = events.select(F.max("event_ts")).first()[0]
    new_max = max([t for t in (carried_max, batch_max) if t is not None], default=None)
    if new_max is None:
        closed = counts.limit(0)
        still_open = counts
    else:
        closed = counts.where(F.col("window_end") <= F.lit(new_max))
        still_open = counts.where(F.col("window_end") > F.lit(new_max))
    ranked = windows.rank_by_count(closed, n).select(
        "window_end", "product_id", "action_times", "rank_no")
    ranked.write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}")
    state.commit(spark, batch_id, new_max, still_open)
    counts.unpersist()


def start(spark: SparkSession, actions_stream: DataFrame, out_dir: str,
          catch_up: bool = True):
    """Run the job over a stream of valid, distinct actions.

    ``catch_up`` drains what is available and stops (``availableNow``);
    otherwise the query keeps running on a processing-time trigger.
    """
    state = HotProductsState(out_dir)
    writer = actions_stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state))
    if catch_up:
        run_available(writer, state.checkpoint)
        return state
    query = writer.option("checkpointLocation", state.checkpoint).trigger(
        processingTime="10 seconds").start()
    return query


def valid_action_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Landed action-feed files as a stream of distinct valid typed actions.

    Lines are parsed before copies are dropped, so that only the typed columns are
    shuffled, and the validity filter comes after that, where it reads the flag
    instead of parsing each line again.
    """
    raw = stream_folder(spark, folder, "action_feed", max_files_per_trigger, glob)
    columns = ["topic", "partition", "offset", "product_id", "event_ts", "broker_ts"]
    parsed = distinct_stream_messages(action_log.parse_actions(raw).select(*columns, "valid"))
    return parsed.where(F.col("valid")).select(*columns)
