"""Streaming product profiles: live actions joined with the static shopper lookup.

Actions stream in, are joined with the shopper table (a stream-static join:
the static side is read once per micro-batch, broadcast only when Spark
measures it small), banded and counted per (product, dimension, value) in a
streaming aggregation. Update mode emits only the keys a micro-batch
changed; each batch appends them with its batch id, and the profile is the
count of the latest batch per key, so replays rewrite the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.profile import age_band, sex_label
from eventide.operators import action_log
from eventide.streaming.runner import distinct_stream_messages, run_available, stream_folder

PROFILE_SCHEMA = "product_id bigint, dimension string, value string, times bigint, batch_id bigint"


def valid_actions_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    raw = distinct_stream_messages(stream_folder(spark, folder, "action_feed",
                                                 max_files_per_trigger, glob))
    return action_log.parse_actions(raw).where(F.col("valid")).select("user_id", "product_id")


def profile_counts(actions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Streaming counts per (product, dimension, value) over the shopper lookup."""
    joined = actions.join(shoppers.select("user_id", "sex", "age"), "user_id")
    dims = F.array(F.struct(F.lit("sex").alias("dimension"), sex_label(F.col("sex")).alias("value")),
                   F.struct(F.lit("age").alias("dimension"), age_band(F.col("age")).alias("value")))
    long = joined.select("product_id", F.inline(dims)).where(F.col("value").isNotNull())
    return long.groupBy("product_id", "dimension", "value").agg(F.count(F.lit(1)).alias("times"))


def start(spark: SparkSession, actions: DataFrame, shoppers: DataFrame, out_dir: str) -> str:
    """Drain available actions into the profile table and stop; resumes from the checkpoint."""
    table = f"{out_dir}/profile"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{table}/batch={batch_id}"))

    run_available(profile_counts(actions, shoppers).writeStream.outputMode("update")
                  .foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return table


def read_profile(spark: SparkSession, table: str) -> DataFrame:
    """Current profile: the latest written count of every key."""
    rows = spark.read.schema(PROFILE_SCHEMA).parquet(table)
    return (rows.groupBy("product_id", "dimension", "value")
            .agg(F.max_by("times", "batch_id").alias("times")))
