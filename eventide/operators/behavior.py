"""Shopper and product behaviour: histories, profiles, interest, changelogs.

Inputs are typed action records (see ``action_log.valid_actions``). Every
profile pre-aggregates events per (shopper, product) before touching a
lookup table, so joins see one row per distinct pair instead of one per
event, and the counts combine map-side however hot a product or shopper is.
Lookups are plain joins: Spark broadcasts a lookup only when its measured
size is under the broadcast threshold and otherwise shuffles both sides,
with adaptive skew splitting for a product that holds a large share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.profile import AGE_BANDS, age_band, sex_label
from eventide.operators import ordered
from eventide.operators.action_log import action_code
from eventide.sources.tables import MESSAGE_ID

# Arrival order of messages, and per-key event order used by the running
# operators: event time first, then arrival.
ARRIVAL_ORDER = ["broker_ts", "topic", "partition", "offset"]
EVENT_ORDER = ["event_ts"] + ARRIVAL_ORDER

# Weight horizon of the interest rule: a previous event at least this old no
# longer counts.
INTEREST_HORIZON_SECONDS = 100

# A segment of a fold is sent the whole text before it, so fewer and longer
# segments send less.
FOLD_SEGMENT_SECONDS = 3600


def user_history(actions: DataFrame) -> DataFrame:
    """Events per (user_id, product_id)."""
    return actions.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times"))


def product_history(actions: DataFrame) -> DataFrame:
    """Events per (product_id, user_id): the inverted index of the history."""
    return actions.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("times"))


def _unpivot(df: DataFrame, ids: list[str], dims: dict[str, Column], weight: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("value"))
                      for d, c in dims.items()])
    return (df.select(*ids, weight, F.inline(pairs))
            .where(F.col("value").isNotNull()))


def user_portrait(actions: DataFrame, products: DataFrame,
                  dimensions: tuple[str, ...] = ("country", "color", "style")) -> DataFrame:
    """Events per (user_id, dimension, value) of the products acted on.

    Attribute values are taken verbatim (case and spaces kept); null
    attributes add nothing; events on unknown products are skipped.
    """
    return portrait_of_pairs(user_history(actions), products, dimensions)


def portrait_of_pairs(pairs: DataFrame, products: DataFrame,
                      dimensions: tuple[str, ...] = ("country", "color", "style")) -> DataFrame:
    """The same from events already counted per (user_id, product_id)."""
    joined = pairs.join(products.select("product_id", *dimensions), "product_id")
    long = _unpivot(joined, ["user_id"], {d: F.col(d) for d in dimensions}, "times")
    return long.groupBy("user_id", "dimension", "value").agg(F.sum("times").alias("times"))


def product_portrait(actions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Events per (product_id, dimension, value) by shopper sex and age band.

    Sex counts only exact ``'1'`` (man) and ``'0'`` (woman); age counts only
    digit-only ages, banded by decade 10-59, other whole numbers ``'0s'``.
    Counts are events, not distinct shoppers.
    """
    pairs = actions.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(shoppers.select("user_id", "sex", "age"), "user_id")
    long = _unpivot(joined, ["product_id"],
                    {"sex": sex_label(F.col("sex")), "age": age_band(F.col("age"))}, "n")
    return long.groupBy("product_id", "dimension", "value").agg(F.sum("n").alias("times"))


PORTRAIT_COLUMNS = ["man", "woman", "age_10", "age_20", "age_30", "age_40", "age_50", "age_60"]


def portrait_norm(portrait: DataFrame) -> DataFrame:
    """Per product: sex and age-band counts and the sum of their squares.

    ``age_60`` is always 0 and the ``'0s'`` band stays out of the norm; the
    sum is 64-bit with no square root.
    """
    labels = {"man": "man", "woman": "woman", **{f"age_{b[:2]}": b for b in AGE_BANDS}}
    counts = portrait.groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("value") == v, F.col("times"))), F.lit(0)).cast("bigint")
        .alias(c) for c, v in labels.items()])
    counts = counts.withColumn("age_60", F.lit(0).cast("bigint"))
    norm = sum((F.col(c) * F.col(c) for c in PORTRAIT_COLUMNS), F.lit(0).cast("bigint"))
    return counts.select("product_id", *PORTRAIT_COLUMNS, norm.cast("bigint").alias("norm"))


def coded_actions(actions: DataFrame) -> DataFrame:
    """Actions '1', '2', '3' only, with the integer code as ``code``."""
    return actions.withColumn("code", action_code(F.col("action"))).where(F.col("code").isNotNull())


def _weight(prev_code: Column, prev_ts: Column, horizon_seconds: int) -> Column:
    """What an event weighs after the previous one of its shopper and product."""
    age = F.unix_micros("event_ts") - F.unix_micros(prev_ts)
    counts = prev_code.isNotNull() & (prev_code != 3) & (age < horizon_seconds * 1_000_000)
    return F.when(counts & (F.col("code") > prev_code), F.col("code") - prev_code).otherwise(F.lit(1))


def interest_weights(actions: DataFrame, horizon_seconds: int = INTEREST_HORIZON_SECONDS,
                     segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Weight of every view/share/buy by how quickly it steps up.

    Per (user_id, product_id) in event order, the previous event counts
    unless it was a buy or is at least ``horizon_seconds`` older. The weight
    is ``a2 - a1`` when a counted previous event has a lower code, else 1.
    """
    coded = coded_actions(actions)
    with_prev = ordered.previous_row(
        coded, ["user_id", "product_id"], EVENT_ORDER,
        ordered.time_segment("event_ts", segment_seconds), ["code", "event_ts"])
    weight = _weight(F.col("prev_code"), F.col("prev_event_ts"), horizon_seconds)
    return with_prev.select("topic", "partition", "offset", "user_id", "product_id", "event_ts",
                            F.col("code").alias("action"), weight.cast("int").alias("weight"))


def interest_change(actions: DataFrame, horizon_seconds: int = INTEREST_HORIZON_SECONDS,
                    segment_seconds: int = 3600) -> DataFrame:
    """What the ``fresh`` ones among ``actions`` add to the interest scores.

    Every event is weighed with the fresh ones and, if it is known already,
    without them too. An event also goes to the next segment where it may be the
    previous event of one there, so one shuffle brings together all that a weight
    depends on. Copies of a message count once, and not at all if one is known.
    """
    pair = ["user_id", "product_id"]
    seconds = F.unix_micros("event_ts") / 1_000_000
    first, last = (F.floor((seconds + s) / segment_seconds).cast("bigint") for s in (0, horizon_seconds))
    # An event without a time has no segment; the null stands for one.
    places = F.when(first.isNotNull(), F.sequence(first, last)).otherwise(F.array(F.lit(None).cast("bigint")))
    sent = coded_actions(actions).select(
        *MESSAGE_ID, *pair, "event_ts", "broker_ts", "code", "fresh", F.posexplode(places).alias("_later", "_seg"))
    events = (sent.repartition(*pair, "_seg").groupBy(*pair, "_seg", *MESSAGE_ID)
              .agg(*[F.first(c).alias(c) for c in ("event_ts", "broker_ts", "code", "_later")],
                   F.min("fresh").alias("fresh")))

    order = Window.partitionBy(*pair, "_seg").orderBy(*EVENT_ORDER)
    packed = F.struct("code", "event_ts")
    weighed = events.select(
        *pair, "_later", "code", "event_ts", "fresh", F.lag(packed).over(order).alias("_now"),
        F.last(F.when(~F.col("fresh"), packed), ignorenulls=True)
        .over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_then"))
    now, then = (_weight(F.col(p)["code"], F.col(p)["event_ts"], horizon_seconds) for p in ("_now", "_then"))
    change = weighed.where(F.col("_later") == 0).groupBy(*pair).agg(
        F.sum(now - F.when(F.col("fresh"), 0).otherwise(then)).cast("bigint").alias("interest"),
        F.count_if("fresh").alias("events"))
    return change.where(F.col("events") > 0)


def interest_scores(weights: DataFrame) -> DataFrame:
    """Sum of weights and number of events per (user_id, product_id)."""
    return weights.groupBy("user_id", "product_id").agg(
        F.sum("weight").cast("bigint").alias("interest"),
        F.count(F.lit(1)).alias("events"))


def window_reduce(actions: DataFrame, size: str = "1 hour") -> DataFrame:
    """One merged record per shopper and tumbling window of event time."""
    coded = coded_actions(actions)
    return (coded.groupBy("user_id", F.window("event_ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("code").cast("bigint").alias("action_sum"),
                 F.countDistinct("product_id").alias("products"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    "events", "action_sum", "products"))


def running_reduce(actions: DataFrame,
                   segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Running pairwise integer mean of action codes per (user_id, product_id)."""
    coded = coded_actions(actions)
    return ordered.running_reduce(coded, ["user_id", "product_id"], EVENT_ORDER,
                                  ordered.time_segment("event_ts", segment_seconds), "code")


def running_fold(actions: DataFrame, segment_seconds: int = FOLD_SEGMENT_SECONDS) -> DataFrame:
    """Per (user_id, product_id), action texts folded into ``'1=a1=a2=...'``.

    Copies of a message count once.
    """
    folded = ordered.running_fold(actions, ["user_id", "product_id"], EVENT_ORDER,
                                  ordered.time_segment("event_ts", segment_seconds), "action", MESSAGE_ID)
    return folded.select("topic", "partition", "offset", "user_id", "product_id", "acc")


def to_retract_stream(actions: DataFrame,
                      segment_seconds: int = ordered.SEGMENT_SECONDS) -> DataFrame:
    """Changelog of each shopper's running action total.

    Change 1 inserts the first total; every later change retracts the
    previous total and inserts the new one, as an updating aggregate emits
    them downstream.
    """
    coded = coded_actions(actions)
    running = ordered.running_sums(
        coded, ["user_id"], ARRIVAL_ORDER, ordered.time_segment("broker_ts", segment_seconds),
        {"total": F.col("code"), "change_no": None})
    changes = F.when(F.col("change_no") == 1,
                     F.array(F.struct(F.lit(True).alias("is_insert"), F.col("total").alias("t"))))\
        .otherwise(F.array(
            F.struct(F.lit(False).alias("is_insert"), (F.col("total") - F.col("code")).alias("t")),
            F.struct(F.lit(True).alias("is_insert"), F.col("total").alias("t"))))
    return (running.select("user_id", "change_no", F.inline(changes))
            .select("user_id", "change_no", "is_insert", F.col("t").cast("bigint").alias("total")))


def window_ends(ts: Column, slide_seconds: int, size_seconds: int) -> Column:
    """Ends of the sliding windows holding ``ts``: multiples of the slide in (ts, ts+size]."""
    first = (F.floor(F.unix_micros(ts) / (slide_seconds * 1_000_000)) + 1) * slide_seconds
    n = size_seconds // slide_seconds
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.timestamp_seconds(first + i * slide_seconds))


# Segment length of the feed-wide arrival order: one segment is all arrivals
# of that many seconds, sorted in one task, and the carry table has one row
# per segment.
ARRIVAL_SEGMENT_SECONDS = 10


def late_events(actions: DataFrame, slide_seconds: int = 5, size_seconds: int = 10) -> DataFrame:
    """Audit of events arriving after an ascending watermark passed their windows.

    ``prior_max_ts`` is the largest event time of all earlier arrivals: a
    running maximum over even ranges of the arrival order, so a backfill that
    was received all at once is spread over tasks like any other feed.
    """
    audited = ordered.running_max_in_ranges(actions, ARRIVAL_ORDER, "event_ts", "prior_max_ts")
    late = F.size(F.filter(window_ends(F.col("event_ts"), slide_seconds, size_seconds),
                           lambda e: e <= F.col("prior_max_ts")))
    return audited.select("topic", "partition", "offset", "event_ts", "prior_max_ts",
                          F.coalesce(late, F.lit(0)).cast("int").alias("late_windows"),
                          (F.coalesce(late, F.lit(0)) == 0).alias("on_time"))


def on_time_window_counts(actions: DataFrame, slide_seconds: int = 5,
                          size_seconds: int = 10) -> DataFrame:
    """Window counts as an event-time stream with no allowed lateness emits them.

    An event counts in a window only if no earlier arrival had already
    reached the window's end; a window is emitted once an arrival reaches its
    end, so windows ending after the largest event time never appear.
    """
    audited = ordered.running_max_in_ranges(actions, ARRIVAL_ORDER, "event_ts", "prior_max_ts")
    pairs = audited.select("product_id", "prior_max_ts", F.explode(
        window_ends(F.col("event_ts"), slide_seconds, size_seconds)).alias("window_end"))
    kept = pairs.where(F.col("prior_max_ts").isNull() | (F.col("window_end") > F.col("prior_max_ts")))
    counts = kept.groupBy("window_end", "product_id").agg(F.count(F.lit(1)).alias("action_times"))
    # A scalar subquery: evaluated once, then a plain filter.
    last_event = actions.select(F.max("event_ts")).scalar()
    return counts.where(F.col("window_end") <= last_event)


def action_funnel(actions: DataFrame, size: str = "1 hour") -> DataFrame:
    """Views, shares and buys per product and tumbling window, with the buy rate.

    ``buy_rate`` is buys per view (null when there were no views).
    """
    coded = coded_actions(actions)
    counts = (coded.groupBy("product_id", F.window("event_ts", size).alias("w"))
              .agg(*[F.count(F.when(F.col("code") == c, True)).alias(n)
                     for c, n in [(1, "views"), (2, "shares"), (3, "buys")]]))
    return counts.select("product_id", F.col("w.start").alias("window_start"), "views",
                         "shares", "buys",
                         F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
                         .alias("buy_rate"))


def top_interests(scores: DataFrame, n: int = 3) -> DataFrame:
    """Each shopper's ``n`` products of highest interest (ties: more events, lower id).

    The ``row_number`` filter plans as a per-shopper group limit before the
    shuffle, so only ``n`` candidates per shopper and task move.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("interest").desc(),
                                                  F.col("events").desc(), F.col("product_id"))
    ranked = scores.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    return ranked.select("user_id", (F.col("_rn") - 1).cast("int").alias("rank_no"),
                         "product_id", "interest", "events")
