"""Jobs over the queue broker log and saved consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import messages
from eventide.session import run_dir
from eventide.sinks.tables import write_table
from eventide.sources.positions import ResumableLoad
from eventide.sources.tables import read_table


READ_ROWS = "queue_id int, queue_offset bigint, msg_keys string, body string, born_ts timestamp, insert_time timestamp"


def _queue(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_table(spark, base_dir, "mq_messages").where(F.col("topic") == topic)


def read_tagged_topic(spark: SparkSession, base_dir: str, topic: str = "address",
                      tag: str = "TagA") -> DataFrame:
    """Messages of ``topic`` with exactly ``tag`` (``'*'`` keeps all) as key/value text."""
    msgs = _queue(spark, base_dir, topic)
    if tag != "*":
        msgs = msgs.where(F.col("tags") == tag)
    return msgs.select("queue_id", "queue_offset", F.col("msg_keys").alias("id"),
                       F.col("body").alias("address"), F.col("born_ts").alias("event_ts"))


def extract_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return _queue(spark, base_dir, "address").select(
        "queue_id", "queue_offset", "redelivered", F.col("msg_keys").alias("id"),
        messages.last_word(F.col("body")).alias("province"))


def province_tagged_relay(spark: SparkSession, base_dir: str, tag: str = "*") -> DataFrame:
    """Addresses relayed to topic ``province`` keyed by message key, body the province.

    Appended to the outbound message table; a null topic or body fails the
    batch before anything is written.
    """
    msgs = _queue(spark, base_dir, "address")
    if tag != "*":
        msgs = msgs.where(F.col("tags") == tag)
    shaped = messages.outbound(msgs, "province", "", F.col("msg_keys"),
                               messages.last_word(F.col("body")))
    rows = shaped.select("queue_id", "queue_offset", F.col("_topic").alias("topic"),
                         F.col("_tag").alias("tag"), F.col("_key").alias("key"),
                         F.col("_body").alias("body"), F.col("born_ts").alias("event_ts"))
    return write_table(rows, f"{run_dir(spark, 'province_tagged_relay')}/outbound", mode="append")


def delay_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.delivery(_queue(spark, base_dir, "address"))


def queue_dedup_read(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = _queue(spark, base_dir, "metric_queue").select(
        "queue_id", "queue_offset", "correlation_id", "body", "store_ts", "redelivered")
    return messages.dedup_by_correlation(msgs).select(
        "queue_id", "queue_offset", "correlation_id", "body", "store_ts")


def replay_from_offsets(spark: SparkSession, base_dir: str, group: str = "audit") -> DataFrame:
    """Queues replayed from the group's committed offsets (inclusive)."""
    offsets = read_table(spark, base_dir, "consumer_offsets")
    starts = (offsets.where((F.col("consumer_group") == group)
                            & F.col("committed_offset").isNotNull())
              .groupBy("topic", "queue_id").agg(F.max("committed_offset").alias("start")))
    msgs = read_table(spark, base_dir, "mq_messages")
    return messages.replay_from_offsets(msgs, starts).select(
        "topic", "queue_id", "queue_offset", "body", "redelivered")


def incremental_read(spark: SparkSession, base_dir: str, group: str = "province-relay",
                     topic: str = "address", reset: str = "latest", out_dir: str | None = None) -> DataFrame:
    """Messages of a topic that a consumer group has not read yet.

    The first run starts at the group's saved offsets. Further runs with the
    same ``out_dir`` go on where the last one ended. Returns all rows read there.
    """
    msgs = _queue(spark, base_dir, topic)
    starts = messages.resume_points(msgs, read_table(spark, base_dir, "consumer_offsets"),
                                    group, topic, reset)
    load = ResumableLoad(out_dir or run_dir(spark, "incremental_read"), {"queue_id": "int"}, "queue_offset")
    columns = ["queue_id", "queue_offset", "msg_keys", "body", "born_ts"]
    load.run(msgs, starts, lambda rows: rows.select(*columns))
    return load.table.read(spark, READ_ROWS).select(*columns)
