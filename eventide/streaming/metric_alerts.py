"""Alerts on hosts that run short, kept up while metrics arrive.

A series (metric name and host) is told apart by its readings alone: one of at
least ``SHORT_PERCENT`` alerts unless an alert stands, one below ``WELL_PERCENT``
ends it. What a micro-batch has to know of those before it fits in one reading
per series, the newest time with the last telling value. It goes in front of the
batch, so the same code serves the first batch, later ones and a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered, records
from eventide.sinks.ledger import read_or_empty
from eventide.streaming.runner import run_available

SHORT_PERCENT, WELL_PERCENT = 90, 80
SERIES = ["name", "host_ip"]
ARRIVAL = ["broker_ts", "partition", "offset"]
READING = ("name string, host_ip string, event_ts timestamp, used_percent double, broker_ts timestamp, "
           "partition int, offset bigint, carried boolean")
ALERT_COLUMNS = ["partition", "offset", "name", "host_ip", "event_ts", "used_percent", "recover"]


def readings(messages: DataFrame) -> DataFrame:
    """Metric messages in the form of ``READING``; ``used_percent`` is null in invalid ones and where none is told.

    Nothing is filtered here: Spark would decode each message again for the filter.
    """
    return records.decode_metrics(messages).select(
        "name", F.col("tags")["host_ip"].alias("host_ip"), "event_ts",
        F.col("fields")["used_percent"].alias("used_percent"), *ARRIVAL, F.lit(False).alias("carried"))


def in_time(rows: DataFrame, segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Readings newer than all that arrived before them; this leaves out copies as well."""
    seen = ordered.running_max_before(rows, SERIES, ARRIVAL, ordered.time_segment("broker_ts", segment_seconds),
                                      "event_ts", "newest")
    told = F.when(F.col("used_percent") >= SHORT_PERCENT, False).when(F.col("used_percent") < WELL_PERCENT, True)
    return seen.where("newest is null or event_ts > newest").drop("newest").withColumn("recover", told)


def changes(fresh: DataFrame, segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Readings of ``in_time`` that raise an alert or end one.

    A series is in trouble exactly if its last telling reading was short, so one
    look back is enough, and a busy host is cut into segments of time.
    """
    told = ordered.previous_row(fresh.where("recover is not null"), SERIES, ARRIVAL,
                                ordered.time_segment("broker_ts", segment_seconds), ["recover"])
    return told.where((F.col("recover") != F.coalesce("prev_recover", F.lit(True))) & ~F.col("carried")
                      ).select(*ALERT_COLUMNS)


def carry(fresh: DataFrame) -> DataFrame:
    """One reading per series that stands for all of ``fresh``."""
    telling = F.when(F.col("recover").isNotNull(), F.struct(*ARRIVAL))
    newest = fresh.groupBy(*SERIES).agg(F.max("event_ts").alias("event_ts"),
                                        F.max_by("used_percent", telling).alias("used_percent"))
    return newest.select(*SERIES, "event_ts", "used_percent", F.timestamp_micros(F.lit(0)).alias("broker_ts"),
                         F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
                         F.lit(True).alias("carried"))


def start(messages: DataFrame, out_dir: str) -> DataFrame:
    """Append an alert or recovery for all that has landed to the table in ``out_dir``.

    Messages have to land in order of arrival. The same ``out_dir`` goes on where
    the last run stopped. A batch that is run again writes the same files again:
    what it carries on from is in the other one of two folders.
    """
    spark = messages.sparkSession
    table = f"{out_dir}/alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, READING, f"{out_dir}/carried/{(batch_id + 1) % 2}")
        told = batch.where("used_percent is not null").persist()
        fresh = in_time(told.unionByName(before)).persist()
        try:
            # ``in_time`` and ``changes`` read their rows twice at once, which computes
            # them twice unless one pass has kept them all: the count, then the carry.
            told.count()
            carry(fresh).write.mode("overwrite").parquet(f"{out_dir}/carried/{batch_id % 2}")
            changes(fresh).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            fresh.unpersist()
            told.unpersist()

    run_available(readings(messages).writeStream.foreachBatch(update), f"{out_dir}/_checkpoint")
    schema = "partition int, offset bigint, name string, host_ip string, event_ts timestamp, used_percent double"
    return read_or_empty(spark, f"{schema}, recover boolean", table).select(*ALERT_COLUMNS)
