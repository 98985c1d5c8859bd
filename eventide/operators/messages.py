"""Message-table operators: replay positions, resume points, dedup, shaping.

A landed topic or queue is a table of messages with a position (partition
or queue id, offset) and broker times. Replaying "from a timestamp" or
"from saved offsets" is a join of the messages with a small table of start
positions: one row per partition or queue, a size bounded by the topic's
partition count rather than by the data, which is checked before it is
shipped to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.words import bounded_broadcast

# Start-position tables are one row per partition/queue; this many rows may
# be broadcast.
POSITIONS_BROADCAST_LIMIT = 100_000

# Delivery delay in seconds by delay level 0-18: none, 1 s, 5 s, 10 s, 30 s,
# each minute from 1 to 10, 20 min, 30 min, 1 h, 2 h.
DELAY_LEVEL_SECONDS = [0, 1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600,
                       1200, 1800, 3600, 7200]

WHITESPACE = r"[ \t\n\r]+"


def replay_from_timestamp(messages: DataFrame, start: Column | str,
                          position: str = "partition", offset: str = "offset",
                          ts: str = "broker_ts") -> DataFrame:
    """Per partition, every message from the first offset received at or after ``start``.

    Messages at later offsets are read even when their broker time is older;
    partitions with no message at or after ``start`` give nothing.
    """
    start_col = F.lit(start).cast("timestamp") if isinstance(start, str) else start
    starts = (messages.where(F.col(ts) >= start_col)
              .groupBy(position).agg(F.min(offset).alias("_start")))
    starts = bounded_broadcast(starts, POSITIONS_BROADCAST_LIMIT)
    return (messages.join(starts, position)
            .where(F.col(offset) >= F.col("_start")).drop("_start"))


def replay_from_offsets(messages: DataFrame, starts: DataFrame,
                        keys: tuple[str, ...] = ("topic", "queue_id"),
                        offset: str = "queue_offset") -> DataFrame:
    """Messages at or after an explicit start offset per queue (inclusive).

    ``starts`` has ``keys`` and ``start``; queues without a start are not read.
    """
    starts = bounded_broadcast(starts.select(*keys, "start"), POSITIONS_BROADCAST_LIMIT)
    return messages.join(starts, list(keys)).where(F.col(offset) >= F.col("start")).drop("start")


RESET_POLICIES = ("earliest", "latest")


def resume_points(messages: DataFrame, offsets: DataFrame, group: str, topic: str,
                  reset: str = "latest") -> DataFrame:
    """Start offset of every queue of ``topic`` for a consumer group.

    The highest restored offset (from a job snapshot) wins, then the
    committed offset, then the reset policy: ``earliest`` reads the whole
    queue, ``latest`` nothing that is already there.
    """
    if reset not in RESET_POLICIES:
        raise ValueError(f"unknown reset policy {reset!r}; expected one of {RESET_POLICIES}")
    queues = (messages.where(F.col("topic") == topic)
              .groupBy("queue_id").agg(F.min("queue_offset").alias("_first"),
                                       F.max("queue_offset").alias("_last")))
    saved = (offsets.where((F.col("consumer_group") == group) & (F.col("topic") == topic))
             .groupBy("queue_id").agg(F.max("restored_offset").alias("_restored"),
                                      F.max("committed_offset").alias("_committed")))
    fallback = F.col("_first") if reset == "earliest" else F.col("_last") + 1
    return (queues.join(saved, "queue_id", "left")
            .select(F.lit(topic).alias("topic"), "queue_id",
                    F.coalesce("_restored", "_committed", fallback).alias("start")))


def dedup_by_correlation(messages: DataFrame) -> DataFrame:
    """Drop redeliveries: per non-null correlation id keep the earliest stored copy.

    Ties go to the smaller queue id, then offset, then the first delivery.
    ``min_by`` is a partial aggregate, so an id redelivered many times is
    collapsed inside every task before the shuffle. Rows without an id are
    all kept.
    """
    cols = [c for c in messages.columns if c != "correlation_id"]
    order = F.struct("store_ts", "queue_id", "queue_offset", "redelivered")
    with_id = (messages.where(F.col("correlation_id").isNotNull())
               .groupBy("correlation_id")
               .agg(F.min_by(F.struct(*cols), order).alias("_m"))
               .select("correlation_id", *[F.col("_m")[c].alias(c) for c in cols]))
    without = messages.where(F.col("correlation_id").isNull())
    return with_id.unionByName(without.select(*with_id.columns))


def last_word(text: Column) -> Column:
    """Last whitespace-separated word, trailing whitespace ignored; null if none."""
    stripped = F.regexp_replace(text, WHITESPACE + r"\z", "")
    return F.when(stripped != "", F.element_at(F.split(stripped, WHITESPACE), -1))


def delivery(messages: DataFrame, level_col: str = "delay_level",
             stored: str = "store_ts") -> DataFrame:
    """Delay level clamped to 0-18 (null as 0), its delay and the delivery time."""
    level = F.least(F.greatest(F.coalesce(F.col(level_col), F.lit(0)), F.lit(0)), F.lit(18))
    delays = F.array(*[F.lit(s).cast("bigint") for s in DELAY_LEVEL_SECONDS])
    seconds = F.element_at(delays, level + 1)
    return messages.select(
        "queue_id", "queue_offset", level.cast("int").alias("level"),
        seconds.alias("delay_seconds"),
        F.timestamp_micros(F.unix_micros(stored) + seconds * 1_000_000).alias("deliver_at"))


def require_not_null(col: Column, what: str) -> Column:
    """``col`` unchanged; a null fails the job (and so the batch being written)."""
    return F.when(col.isNotNull(), col).otherwise(F.raise_error(F.lit(f"null {what}")))


def outbound(df: DataFrame, topic: Column | str, tag: Column | str, key: Column,
             body: Column) -> DataFrame:
    """Shape rows as outbound messages ``topic, tag, key, body``.

    A null tag or key is written as ``''``; a null topic or body fails.
    """
    topic_c = F.lit(topic) if isinstance(topic, str) else topic
    tag_c = F.lit(tag) if isinstance(tag, str) else tag
    return df.select("*",
                     require_not_null(topic_c, "topic").alias("_topic"),
                     F.coalesce(tag_c, F.lit("")).alias("_tag"),
                     F.coalesce(key.cast("string"), F.lit("")).alias("_key"),
                     require_not_null(body.cast("string"), "body").alias("_body"))


def field_or_default(df: DataFrame, field: str, default: str) -> Column:
    """A routing value taken from a field, ``default`` when missing or null."""
    if field not in df.columns:
        return F.lit(default)
    return F.coalesce(F.col(field).cast("string"), F.lit(default))


def to_message_bytes(df: DataFrame, key_field: str | None, value_field: str) -> DataFrame:
    """Rows as (key, value) UTF-8 bytes through their text form; missing gives null."""
    def enc(name: str | None) -> Column:
        if name is None or name not in df.columns:
            return F.lit(None).cast("binary")
        return F.encode(F.col(name).cast("string"), "UTF-8")
    return df.select(enc(key_field).alias("key"), enc(value_field).alias("value"))


def from_message_bytes(df: DataFrame, key_name: str | None = "key",
                       value_name: str | None = "value") -> DataFrame:
    """(key, value) bytes as two named text columns; a null name leaves that column out."""
    cols = []
    if key_name:
        cols.append(F.col("key").cast("string").alias(key_name))
    if value_name:
        cols.append(F.col("value").cast("string").alias(value_name))
    return df.select(*cols)
