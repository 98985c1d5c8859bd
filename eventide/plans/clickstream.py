"""Clickstream jobs over the action feed: landing, hot products, windows.

Each job takes the folder holding the landed tables and returns its result
as a DataFrame. Jobs whose result is a stored table write it under the
session's shared folder (``spark.checkpoint.dir``) and return a scan of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import action_log, windows
from eventide.session import run_dir
from eventide.sinks.tables import write_table
from eventide.sources.tables import read_table


def land_actions(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse the whole feed once into a typed table split by validity.

    One pass writes valid records to ``valid=true`` and quarantined lines
    (with their reason and the raw text) to ``valid=false``. Returns a scan
    of the landed table.
    """
    verdicts = action_log.parse_action_log(read_table(spark, base_dir, "action_feed"),
                                           keep_line=True)
    return write_table(verdicts, f"{out_dir}/actions", partition_by=["valid"])


def landed_valid(landed: DataFrame) -> DataFrame:
    """Valid typed actions of a landed table (prunes to the valid folder)."""
    return landed.where(F.col("valid"))


def parse_action_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per distinct message, with valid rows and rejects landed apart."""
    landed = land_actions(spark, base_dir, run_dir(spark, "parse_action_log"))
    return landed.select(*action_log.PARSED_COLUMNS)


def hot_products_job(spark: SparkSession, base_dir: str, size: str = windows.SIZE,
                     slide: str = windows.SLIDE, n: int = windows.TOP_N) -> DataFrame:
    """Top products per sliding window over the whole feed, stored as a table."""
    out = run_dir(spark, "hot_products")
    landed = land_actions(spark, base_dir, out)
    actions = landed_valid(landed).select("product_id", "event_ts")
    return write_table(windows.hot_products(actions, size, slide, n), f"{out}/hot_products")


def hot_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top products per sliding window straight from the raw feed (no landing)."""
    actions = action_log.valid_actions(read_table(spark, base_dir, "action_feed"),
                                       ["product_id", "event_ts"])
    return windows.hot_products(actions)


def hot_products_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = action_log.valid_actions(read_table(spark, base_dir, "action_feed"),
                                       ["product_id", "event_ts"])
    return windows.hot_products_approx(actions)


def _window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = action_log.valid_actions(read_table(spark, base_dir, "action_feed"),
                                       ["product_id", "event_ts"])
    return windows.sliding_counts(actions)


def sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _window_counts(spark, base_dir)


def rank_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.rank_by_count(_window_counts(spark, base_dir))


def rank_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.rank_by_id(_window_counts(spark, base_dir))


def label_window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.label_windows(_window_counts(spark, base_dir))


def hot_products_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming top products per closed window; resumes in the same ``out_dir``.

    Runs the streaming job over the landed feed until it has caught up, then
    returns the committed results (one row per emitted window and product).
    """
    from eventide.streaming import hot_products as stream_job
    out = out_dir or run_dir(spark, "hot_products_stream")
    actions = stream_job.valid_action_stream(spark, base_dir, glob="action_feed.parquet")
    state = stream_job.start(spark, actions, out)
    return state.read_results(spark)
