"""Interest scores kept current from the live feed, however late an event arrives.

What an event weighs depends on the one before it, and only if that is at most
100 seconds older. A new event can therefore change the weights of its close
neighbours only. Weighed events are kept in one folder per hour of event time;
each micro-batch stores its own events, reads the hours around them, weighs those with
and without the new ones, and adds the difference to the scores. The same hours show
which messages have been seen before, so no list of all messages is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, behavior
from eventide.session import bound_tasks
from eventide.sinks.ledger import LedgerTable, read_or_empty
from eventide.sources.tables import MESSAGE_ID, distinct_messages, table_bytes
from eventide.streaming.runner import is_folder, run_available

EVENTS = ("topic string, partition int, offset bigint, user_id bigint, product_id bigint, event_ts timestamp, "
          "action string, broker_ts timestamp")
SCORES = "user_id bigint, product_id bigint, interest bigint, events bigint"
PAIR = ["user_id", "product_id"]
NO_HOUR = "__HIVE_DEFAULT_PARTITION__"  # the folder of events whose time is out of range
MERGE_EVERY = 50  # batches, after which all scores are written anew


def hour_of(seconds_later: int = 0) -> F.Column:
    return F.floor((F.unix_micros("event_ts") / 1_000_000 + seconds_later) / 3600).cast("bigint")


class LiveScores:
    """The score table of one job in ``out_dir``, with all that it needs to go on."""

    def __init__(self, out_dir: str, horizon_seconds: int = behavior.INTEREST_HORIZON_SECONDS,
                 merge_every: int = MERGE_EVERY):
        self.events = f"{out_dir}/events"
        self.rejects = f"{out_dir}/quarantine"
        self.changes = LedgerTable(f"{out_dir}/scores")
        self.checkpoint = f"{out_dir}/_checkpoint"
        self.horizon, self.merge_every = horizon_seconds, merge_every

    def read(self, spark: SparkSession) -> DataFrame:
        """The scores as of the last committed batch."""
        return self.total(self.committed(spark))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Invalid messages, one row each."""
        return read_or_empty(spark, "topic string, partition int, offset bigint, line string, reason string",
                             self.rejects).dropDuplicates(MESSAGE_ID)

    def committed(self, spark: SparkSession) -> DataFrame:
        """Changes since all scores were last written, and those scores."""
        whole = self.changes.last_batch(spark, F.col("batch_id") % self.merge_every == 0) or 0
        rows = self.changes.read(spark, f"{SCORES}, insert_time timestamp", from_batch=whole)
        return rows.drop("insert_time")

    @staticmethod
    def total(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*PAIR).agg(F.sum("interest").alias("interest"), F.sum("events").alias("events"))

    def near(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Stored events in the hours that the new ones may touch; those of this batch are ``fresh``."""
        spark = new.sparkSession
        around = F.array_distinct(F.array(*(hour_of(s) for s in (-self.horizon, 0, self.horizon))))
        hours = [r["hour"] for r in new.select(F.explode(around).alias("hour")).distinct().collect()]
        names = (NO_HOUR if h is None else h for h in hours)
        folders = [f for f in (f"{self.events}/hour={n}" for n in names) if is_folder(spark, f)]
        if not folders:
            return spark.createDataFrame([], f"{EVENTS}, fresh boolean")
        stored = (spark.read.schema(f"{EVENTS}, hour bigint, batch_id bigint").option("basePath", self.events)
                  .parquet(*folders).where(F.col("batch_id") <= batch_id))
        bound_tasks(spark, table_bytes(stored))
        return stored.withColumn("fresh", F.col("batch_id") == batch_id).drop("hour", "batch_id")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the scores up to date with one micro-batch of the action feed."""
        spark = batch.sparkSession
        if self.changes.is_committed(spark, batch_id):
            return
        parsed = action_log.parse_actions(batch, keep_line=True)
        (distinct_messages(parsed.where("not valid").select(*MESSAGE_ID, "line", "reason"))
         .write.mode("overwrite").parquet(f"{self.rejects}/batch_id={batch_id}"))
        new = parsed.where(F.col("valid") & F.col("action").isin("1", "2", "3")).select(
            *[c.split()[0] for c in EVENTS.split(", ")])
        # What a failed run of this batch has left is written over.
        (new.withColumn("hour", hour_of()).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(self.events))
        change = behavior.interest_change(self.near(new, batch_id), self.horizon)
        if batch_id % self.merge_every == 0:
            change = self.total(change.unionByName(self.committed(spark)))
        self.changes.write_batch(change.repartitionByRange("user_id").sortWithinPartitions("user_id"), batch_id)


def start(feed: DataFrame, out_dir: str, **settings: int) -> LiveScores:
    """Take in all of the streamed action feed that has landed, then stop.

    The same ``out_dir`` goes on where the last run stopped.
    """
    scores = LiveScores(out_dir, **settings)
    run_available(feed.writeStream.foreachBatch(scores.update), scores.checkpoint)
    return scores
