"""Shopper and product behaviour jobs over the action feed.

Every job reads the whole feed, parses it, keeps one row per distinct
message and works on the typed valid records. Jobs whose result is a stored
table (histories, scores) write it under the session's shared folder,
clustered by the key a reader looks rows up by, and return a scan of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, behavior, recommend, sessions, similar, windows
from eventide.operators.cells import ACTION_CELLS, action_cells, latest_cells
from eventide.session import run_dir
from eventide.sinks.tables import write_table
from eventide.sources.tables import read_table
from eventide.streaming import live_scores
from eventide.streaming.runner import stream_table

_TYPED = ["user_id", "product_id", "event_ts", "action", "broker_ts"]


def _actions(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return action_log.valid_actions(read_table(spark, base_dir, "action_feed"), columns or _TYPED)


def _keyed_table(df: DataFrame, job: str, key: str) -> DataFrame:
    """Store ``df`` clustered and sorted by ``key`` so lookups by key prune files."""
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{job}"
    return write_table(df.repartitionByRange(key).sortWithinPartitions(key), path)


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = behavior.user_history(_actions(spark, base_dir, ["user_id", "product_id"]))
    return _keyed_table(hist, "user_history", "user_id")


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = behavior.product_history(_actions(spark, base_dir, ["user_id", "product_id"]))
    return _keyed_table(hist, "product_history", "product_id")


def user_portrait(spark: SparkSession, base_dir: str) -> DataFrame:
    portrait = behavior.user_portrait(_actions(spark, base_dir, ["user_id", "product_id"]),
                                      read_table(spark, base_dir, "products"))
    return _keyed_table(portrait, "user_portrait", "user_id")


def product_portrait(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.product_portrait(_actions(spark, base_dir, ["user_id", "product_id"]),
                                     read_table(spark, base_dir, "shoppers"))


def portrait_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.portrait_norm(product_portrait(spark, base_dir))


def interest_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.interest_weights(_actions(spark, base_dir))


def interest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest per shopper and product, landed with quarantine, stored by shopper."""
    out = run_dir(spark, "interest_scores")
    verdicts = action_log.parse_action_log(read_table(spark, base_dir, "action_feed"),
                                           keep_line=True)
    landed = write_table(verdicts, f"{out}/actions", partition_by=["valid"])
    actions = landed.where(F.col("valid")).select(*action_log.PARSED_COLUMNS)
    scores = behavior.interest_scores(behavior.interest_weights(actions))
    return write_table(scores.repartitionByRange("user_id").sortWithinPartitions("user_id"),
                       f"{out}/interest_scores")


def similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five others with the most similar audience by sex and age."""
    return similar.similar_products(portrait_norm(spark, base_dir), run_dir(spark, "similar_products"))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five new products that fit each shopper's profile best, stored by shopper."""
    out = run_dir(spark, "recommend_products")
    products = read_table(spark, base_dir, "products")
    pairs = write_table(behavior.user_history(_actions(spark, base_dir, ["user_id", "product_id"])), f"{out}/pairs")
    picks = recommend.recommend_products(pairs, behavior.portrait_of_pairs(pairs, products), products, out)
    return _keyed_table(picks, "recommend_products", "user_id")


def interest_scores_live(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Interest scores from the live feed; the same ``out_dir`` goes on where it stopped."""
    feed = stream_table(spark, base_dir, "action_feed")
    return live_scores.start(feed, out_dir or run_dir(spark, "interest_scores_live")).read(spark)


def shopper_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's visits: start, end, products touched and purchases made."""
    return sessions.shopper_sessions(_actions(spark, base_dir, ["user_id", "product_id", "event_ts", "action"])).select(
        "user_id", "started_at", "ended_at", "events", "products", "buys")


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.window_reduce(_actions(spark, base_dir, ["user_id", "product_id",
                                                             "event_ts", "action"]))


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.running_reduce(_actions(spark, base_dir))


def running_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.running_fold(action_log.landed_actions(read_table(spark, base_dir, "action_feed"), _TYPED))


def to_retract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior.to_retract_stream(_actions(spark, base_dir, ["user_id", "action", "broker_ts"]))


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-arrival audit; late rows are also written to their own side table."""
    audit = behavior.late_events(_actions(spark, base_dir, ["event_ts", "broker_ts"]))
    out = run_dir(spark, "late_events")
    stored = write_table(audit, f"{out}/audit", partition_by=["on_time"])
    return stored


def hot_products_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five per window exactly as a no-lateness event-time stream emits them."""
    actions = _actions(spark, base_dir, ["product_id", "event_ts", "broker_ts"])
    counts = behavior.on_time_window_counts(actions)
    return windows.rank_by_count(counts, windows.TOP_N).select(
        "window_end", "product_id", "action_times", "rank_no")


def union_streams_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL union of large actions of one topic and small actions of the other."""
    actions = _actions(spark, base_dir, ["user_id", "product_id", "action"])
    typed = actions.select("topic", "partition", "offset", "user_id", "product_id",
                           F.when(F.col("action").rlike(action_log.INTEGER_TEXT),
                                  F.col("action").try_cast("int")).alias("amount"))
    suffix = abs(hash(base_dir)) % 10**8
    a, b = f"actions_a_{suffix}", f"actions_b_{suffix}"
    typed.where(F.col("topic") == "user_actions").createOrReplaceTempView(a)
    typed.where(F.col("topic") == "user_actions_v2").createOrReplaceTempView(b)
    return spark.sql(f"SELECT * FROM {a} WHERE amount > 2 "
                     f"UNION ALL SELECT * FROM {b} WHERE amount < 2")


def action_log_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action as four cells of row ``user_product_second``, upserted."""
    cells = action_cells(_actions(spark, base_dir))
    out = run_dir(spark, "action_log_to_cells")
    stored = write_table(cells, f"{out}/cells")
    return latest_cells(stored, ["row_key", "qualifier"], qualifiers=[*ACTION_CELLS]).select(
        "row_key", "family", "qualifier", "value")


def product_action_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views, shares, buys and buy rate per product."""
    return behavior.action_funnel(_actions(spark, base_dir, ["product_id", "event_ts", "action"]))


def shopper_top_interests(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each shopper's top products by interest score, for recommendations."""
    weights = behavior.interest_weights(_actions(spark, base_dir))
    return behavior.top_interests(behavior.interest_scores(weights), n)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected action lines per topic, receive hour and reason: a feed-quality report."""
    verdicts = action_log.parse_action_log(read_table(spark, base_dir, "action_feed"))
    rejected = verdicts.where(~F.col("valid"))
    return (rejected.groupBy("topic", F.date_trunc("hour", "broker_ts").alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))
