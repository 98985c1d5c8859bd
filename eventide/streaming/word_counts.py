"""Streaming running word counts: one output row per word occurrence.

Each micro-batch counts its own occurrences with the segmented running count
(a common word is spread over many tasks), then adds the word's total from
all earlier batches, read from the state the previous committed batch left.
The new totals become the next state. Output rows and state are keyed by
batch id and committed through the ledger, so a replayed batch neither
repeats nor loses rows. The state is one row per distinct word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import word_tokens
from eventide.operators import ordered
from eventide.streaming.carried import CarriedState
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

TOTALS_SCHEMA = "word string, total bigint"
RESULT_SCHEMA = "partition int, offset bigint, position int, word string, total bigint"
ORDER = ["broker_ts", "partition", "offset", "position"]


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
        before = state.held(spark, prev, TOTALS_SCHEMA).withColumnRenamed("total", "_before")
        occ = batch.select("partition", "offset", "broker_ts",
                           F.posexplode(word_tokens(F.col("value"))).alias("position", "word"))
        running = ordered.running_sum(occ, ["word"], ORDER,
                                      ordered.time_segment("broker_ts", segment_seconds),
                                      None, "_in_batch").persist()
        rows = (running.join(before, "word", "left")
                .select("partition", "offset", F.col("position").cast("int"), "word",
                        (F.coalesce("_before", F.lit(0)) + F.col("_in_batch")).alias("total")))
        rows.write.mode("overwrite").parquet(f"{state.results}/batch_id={batch_id}")
        added = running.groupBy("word").agg(F.max("_in_batch").alias("_added"))
        totals = (before.join(added, "word", "full")
                  .select("word", (F.coalesce("_before", F.lit(0))
                                   + F.coalesce("_added", F.lit(0))).alias("total")))
        batch_max = batch.select(F.max("broker_ts")).first()[0]
        state.commit(spark, batch_id, batch_max, totals)
        running.unpersist()
    finally:
        batch.unpersist()


def line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct text-line messages (with a value) of landed topic-log files as a stream."""
    raw = distinct_stream_messages(stream_folder(spark, folder, "topic_log",
                                                 max_files_per_trigger, glob))
    return raw.where((F.col("topic") == "word_lines") & F.col("value").isNotNull())


def start(spark: SparkSession, lines: DataFrame, out_dir: str) -> CarriedState:
    """Drain the available lines through the job and stop; resumes from the checkpoint."""
    state = CarriedState(out_dir)
    run_available(lines.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, state)), state.checkpoint)
    return state


def read_results(spark: SparkSession, state: CarriedState) -> DataFrame:
    return state.read_results(spark, RESULT_SCHEMA)
