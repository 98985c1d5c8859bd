"""Visits and incidents: spans of a key's history, without one task holding a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered

VISIT_GAP_SECONDS = 30 * 60


def shopper_sessions(actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each shopper: a pause of ``gap_seconds`` or more starts a new one.

    Actions within a third of the gap always share a visit, so they are merged
    first. Only these partial visits are put in order, and their number depends
    on how long a shopper has been around, not on how much they did.
    """
    slot = ordered.time_segment("event_ts", max(1, gap_seconds // 3))
    parts = (actions.groupBy("user_id", slot.alias("slot"), "product_id")
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
                  F.count("*").alias("events"), F.count_if(F.col("action") == "3").alias("buys")))
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(earlier))
    opened = F.when(F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)), F.col("first"))
    visits = (slots.withColumn("opened", opened)
              .select("user_id", "slot", F.last("opened", ignorenulls=True).over(earlier).alias("started_at")))
    # Per product first, so that distinct products are counted without keeping them.
    return (parts.join(visits, ["user_id", "slot"]).groupBy("user_id", "started_at", "product_id")
            .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("buys").alias("buys"))
            .groupBy("user_id", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("events").alias("events"),
                 F.count("*").alias("products"), F.sum("buys").alias("buys")))


def alert_incidents(alerts: DataFrame, segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Incidents per (type, host): from the first alert to the recovery that ends them.

    ``alerts`` has type, host, recover, broker_ts, partition and offset. An
    incident is open exactly if the message before was an alert, so looking one
    message back is enough: an alert opens an incident where none is open, and a
    recovery counts where one is. A busy host is cut into segments of time.
    """
    keys, order = ["type", "host"], ["broker_ts", "partition", "offset"]
    segment = ordered.time_segment("broker_ts", segment_seconds)
    told = ordered.previous_row(alerts, keys, order, segment, ["recover"])
    is_open = F.coalesce(~F.col("prev_recover"), F.lit(False))
    # A recovery with nothing open changes nothing for those after it.
    told = told.withColumn("opens", (~F.col("recover") & ~is_open).cast("int")).where(~F.col("recover") | is_open)
    numbered = ordered.running_sum(told, keys, order, segment, F.col("opens"), "incident_no")
    return (numbered.groupBy(*keys, "incident_no")
            .agg(F.min(F.when(~F.col("recover"), F.col("broker_ts"))).alias("opened_at"),
                 F.count_if(~F.col("recover")).alias("alerts"),
                 F.max(F.when(F.col("recover"), F.col("broker_ts"))).alias("recovered_at")))
