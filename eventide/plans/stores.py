"""Jobs over the cell-store dump, the daily name table and the lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import cells
from eventide.session import run_dir
from eventide.sinks.tables import write_table
from eventide.sources.tables import read_table

PROFILE = "user_profile"


def scan_cells_column(spark: SparkSession, base_dir: str, family: str = "info",
                      qualifier: str = "name") -> DataFrame:
    return cells.scan_column(read_table(spark, base_dir, "cell_versions"), PROFILE, family,
                             qualifier)


def scan_cells_range(spark: SparkSession, base_dir: str, family: str = "info",
                     start: str = "1001", stop: str = "1004") -> DataFrame:
    return cells.scan_range(read_table(spark, base_dir, "cell_versions"), PROFILE, family,
                            start, stop)


def filter_prefix(spark: SparkSession, base_dir: str, prefix: str = "Ka") -> DataFrame:
    return scan_cells_column(spark, base_dir).where(F.col("value").startswith(prefix))


def previous_day(daily: DataFrame, run_date: str) -> DataFrame:
    """Rows of the day before ``run_date`` (``dt`` written as ``yyyyMMdd``).

    The day is computed once on the driver and compared as a literal, so the
    filter reaches the scan (and prunes partitions of a table laid out by dt).
    """
    day = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).strftime("%Y%m%d")
    return daily.where(F.col("dt") == day)


def valid_pairs(pairs: DataFrame, min_len: int = 5) -> DataFrame:
    """Pairs where user and name are at least ``min_len`` long and start with neither - nor $."""
    def ok(c: str):
        col = F.col(c)
        return (col.isNotNull() & (F.length(col) >= min_len) & ~col.startswith("-")
                & ~col.startswith("$"))
    return pairs.where(ok("user") & ok("name"))


def previous_day_key_export(spark: SparkSession, base_dir: str,
                            run_date: str = "2026-03-06", prefix: str = "imei_user_") -> DataFrame:
    """Yesterday's valid (user, name) pairs as key-value entries, written to the store.

    Entries are ``prefix + user -> name`` with no expiry; the store keeps one
    entry per key (the last write wins, any name of the key is right).
    """
    daily = read_table(spark, base_dir, "daily_names")
    entries = valid_pairs(previous_day(daily, run_date)).select(
        F.concat(F.lit(prefix), F.col("user")).alias("key"), F.col("name").alias("value"),
        F.lit(-1).alias("expire"), F.lit(True).alias("global"))
    store = entries.groupBy("key").agg(F.max("value").alias("value"),
                                       F.first("expire").alias("expire"),
                                       F.first("global").alias("global"))
    return write_table(store, f"{run_dir(spark, 'previous_day_key_export')}/kv")


def limit_rows(spark: SparkSession, base_dir: str, run_date: str = "2026-03-06",
               n: int = 1000) -> DataFrame:
    """At most ``n`` rows of yesterday's (user, name) query, in no particular order."""
    daily = read_table(spark, base_dir, "daily_names")
    return previous_day(daily, run_date).select("user", "name").limit(n)


def project_rename(spark: SparkSession, base_dir: str,
                   projection: str = "country as origin, product_id as id, color as c") -> DataFrame:
    """A projection written as ``'col as name, ...'``: subset, reorder, rename."""
    return read_table(spark, base_dir, "products").selectExpr(
        *[p.strip() for p in projection.split(",")])


def revenue_by_customer(spark: SparkSession, base_dir: str, country: str = "NATION_6") -> DataFrame:
    """Order revenue per customer of one nation.

    The nation filter is applied to the tiny nation table first; Spark then
    prunes customers by that nation and orders by those customers, choosing
    broadcast or shuffled joins from the measured sizes.
    """
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_totalprice")
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_name",
                                                              "c_nationkey")
    nation = read_table(spark, base_dir, "nation").where(F.col("n_name") == country)
    local = customer.join(nation, customer.c_nationkey == nation.n_nationkey)
    joined = orders.join(local, orders.o_custkey == local.c_custkey)
    return (joined.groupBy(F.col("c_custkey").alias("c_id"), "c_name")
            .agg(F.sum("o_totalprice").alias("rev_sum")))
