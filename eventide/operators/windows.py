"""Sliding-window product counts, rankings and top-k.

Windows are epoch-aligned and half-open, ``[end - size, end)``. Counting is a
partial + final hash aggregate, so a product that holds a large share of all
events is pre-counted inside every input task and never funnels raw rows
into one reducer. Rankings partition by window end; each window holds at
most one row per product seen in it, and a ``row_number`` filter lets Spark
plan a ``WindowGroupLimit`` that keeps only the top rows per window before
the ranking shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIZE = "10 seconds"
SLIDE = "5 seconds"
TOP_N = 5


def sliding_counts(actions: DataFrame, size: str = SIZE, slide: str = SLIDE,
                   key: str = "product_id", ts: str = "event_ts",
                   count_name: str = "action_times") -> DataFrame:
    """Events per (window_end, key) for every sliding window holding one.

    Works on batch and streaming input alike; on a stream put a watermark on
    ``ts`` first.
    """
    return (actions
            .groupBy(F.window(ts, size, slide).alias("w"), key)
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(F.col("w.end").alias("window_end"), key, count_name))


def rank_by_count(counts: DataFrame, n: int | None = None,
                  count_col: str = "action_times", key: str = "product_id") -> DataFrame:
    """Rank keys within each window by count (desc), ties by key (asc), from 0.

    With ``n`` only ranks below ``n`` are kept; the filter sits directly on
    ``row_number`` so the optimizer pushes a per-window limit below the
    ranking shuffle.
    """
    order = Window.partitionBy("window_end").orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn("_rn", F.row_number().over(order))
    if n is not None:
        ranked = ranked.where(F.col("_rn") <= n)
    return ranked.withColumn("rank_no", (F.col("_rn") - 1).cast("int")).drop("_rn")


def rank_by_id(counts: DataFrame, key: str = "product_id") -> DataFrame:
    """Number the keys of each window in ascending key order, from 0."""
    order = Window.partitionBy("window_end").orderBy(F.col(key).asc())
    return counts.withColumn("rank_no", (F.row_number().over(order) - 1).cast("int"))


def label_windows(counts: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Tag each row with its window end as text (session time zone, UTC).

    The label is derived from the data, never from the wall clock, so every
    row of a window carries the same label on every run.
    """
    return counts.withColumn("label", F.date_format("window_end", pattern))


def hot_products(actions: DataFrame, size: str = SIZE, slide: str = SLIDE,
                 n: int = TOP_N) -> DataFrame:
    """Top ``n`` products by action count in every sliding window."""
    counts = sliding_counts(actions, size, slide)
    return rank_by_count(counts, n).select("window_end", "product_id", "action_times", "rank_no")


def hot_products_approx(actions: DataFrame, size: str = SIZE, slide: str = SLIDE,
                        n: int = TOP_N, max_tracked: int = 1000) -> DataFrame:
    """Approximate top ``n`` products per window from a frequent-items sketch.

    Each window keeps a mergeable sketch of at most ``max_tracked`` items
    instead of one exact counter per product, so memory per window is fixed
    however large the catalog. Sketches are built per input task and merged
    after the shuffle (partial aggregation). The sketch's count error is a
    small fraction of the window's event total (about 3.5 / ``max_tracked``
    of it, a few tenths of a percent at the default), inside a 1% budget.
    """
    top = (actions
           .groupBy(F.window("event_ts", size, slide).alias("w"))
           .agg(F.expr(f"approx_top_k(product_id, {int(n)}, {int(max_tracked)})").alias("top"))
           .select(F.col("w.end").alias("window_end"), F.posexplode("top").alias("pos", "item")))
    return rank_by_count(
        top.select("window_end", F.col("item.item").cast("bigint").alias("product_id"),
                   F.col("item.count").cast("bigint").alias("approx_times")),
        n, count_col="approx_times").select("window_end", "product_id", "approx_times", "rank_no")
