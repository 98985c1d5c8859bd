"""Live topic reads and writes through Spark's Kafka connector.

The landed-table jobs and these streams share operators: a Kafka stream has
the message-table columns (``key, value, topic, partition, offset,
timestamp``), so after ``messages_from_kafka`` every topic job applies
unchanged. The connector package must be on the classpath of the cluster.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topics: list[str] | None = None,
                 pattern: str | None = None, start: str | dict | int = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live topic read.

    ``start`` is ``'earliest'``, ``'latest'``, a ``{topic: {partition: offset}}``
    map (inclusive start offsets) or epoch milliseconds (per partition, the
    first offset whose time is at or after it). A restarted query resumes
    from its checkpoint, whatever ``start`` says.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = (reader.option("subscribe", ",".join(topics)) if topics
              else reader.option("subscribePattern", pattern))
    if isinstance(start, dict):
        reader = reader.option("startingOffsets", json.dumps(
            {t: {str(p): o for p, o in parts.items()} for t, parts in start.items()}))
    elif isinstance(start, int):
        reader = reader.option("startingTimestamp", str(start))
    else:
        reader = reader.option("startingOffsets", start)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def messages_from_kafka(stream: DataFrame) -> DataFrame:
    """Kafka rows as message-table rows (text key and value, broker time)."""
    return stream.select("topic", "partition", "offset",
                         F.col("key").cast("string").alias("msg_key"),
                         F.col("value").cast("string").alias("value"),
                         F.col("timestamp").alias("broker_ts"))


def write_topic(messages: DataFrame, servers: str, checkpoint: str, topic: str | None = None):
    """Append ``key``/``value`` (and optional ``topic``, ``headers``) rows to Kafka.

    The sink is at-least-once: give every message a stable id (for example
    the source position) so consumers can drop redeliveries.
    """
    writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
