"""Order-dependent operators: running totals, count windows, lag rules, folds.

DataFrames have no arrival order, so every operator here takes explicit
``order`` columns. A naive ``Window.partitionBy(key).orderBy(...)`` sorts all
rows of a key in one task, and a hot key (a common word, a busy host, a
shopper holding a large share of the feed) would then sit in a single task.
Instead, rows are split into *segments*: ``(key, bucket)`` where ``bucket``
is a coarse, monotone function of the leading order column (for example the
minute of a timestamp). Each segment is ordered in its own window partition,
and a small per-segment table (one row per key and bucket) carries what the
earlier segments contribute. The result is exact, and no task ever holds
more than one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from eventide.session import run_dir

SEGMENT = "_seg"

# Default segment length in seconds for time-ordered operators. Segment
# tables hold only non-empty (key, segment) pairs, so short segments cost
# little and keep the largest single segment small.
SEGMENT_SECONDS = 60


def time_segment(ts: str | Column, seconds: int = SEGMENT_SECONDS) -> Column:
    """A monotone coarse bucket of a timestamp: whole ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("bigint")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                    how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def segmented(df: DataFrame, keys: list[str], segment: Column) -> DataFrame:
    """Add the segment column and cluster rows by ``(keys, segment)``.

    The explicit repartition is shared by every later window, aggregate and
    join keyed on ``(keys, segment)``, so they reuse one shuffle.
    """
    return df.withColumn(SEGMENT, segment).repartition(*keys, SEGMENT)


def running_sums(df: DataFrame, keys: list[str], order: list[str | Column], segment: Column,
                 values: dict[str, Column | None]) -> DataFrame:
    """Running sums per key in ``order``, inclusive of the current row.

    ``values`` maps each output name to the column to sum (``None`` counts
    rows). Exact: within a segment a window sums the rows so far; the
    segment's offset is the sum over all earlier segments of the key,
    computed on the per-segment totals table. All sums share one shuffle.
    """
    staged = df
    for i, (name, v) in enumerate(values.items()):
        staged = staged.withColumn(f"_v{i}", (v if v is not None else F.lit(1)).cast("bigint"))
    seg = segmented(staged, keys, segment)
    inside = Window.partitionBy(*keys, SEGMENT).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(
        Window.unboundedPreceding, -1)
    n = len(values)
    local = seg.select(*df.columns, SEGMENT,
                       *[F.sum(f"_v{i}").over(inside).alias(f"_run{i}") for i in range(n)])
    totals = seg.groupBy(*keys, SEGMENT).agg(*[F.sum(f"_v{i}").alias(f"_t{i}") for i in range(n)])
    offsets = totals.select(*keys, SEGMENT, *[
        F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_off{i}") for i in range(n)])
    out = _null_safe_join(local, offsets, keys + [SEGMENT])
    return out.select(*df.columns, *[
        (F.col(f"_off{i}") + F.col(f"_run{i}")).cast("bigint").alias(name)
        for i, name in enumerate(values)])


def running_sum(df: DataFrame, keys: list[str], order: list[str | Column], segment: Column,
                value: Column | None = None, name: str = "total") -> DataFrame:
    """Running sum of ``value`` (or running count) per key in ``order``, inclusive."""
    return running_sums(df, keys, order, segment, {name: value})


def running_max_before(df: DataFrame, keys: list[str], order: list[str | Column],
                       segment: Column, value: str, name: str) -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order`` (null for the first).

    ``keys`` may be empty for one global order (an event-time watermark over a
    whole stream); segments still bound each sort to one bucket, and the
    per-segment table has one row per bucket.
    """
    # Key and segment are one struct, which is never null itself, so that the join
    # finds the rows where the shuffle put them; only the small per-segment table moves.
    rows = df.withColumn("_place", F.struct(*keys, segment.alias(SEGMENT)))
    inside = Window.partitionBy("_place").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.repartition("_place").withColumn("_in", F.max(value).over(inside))
    maxima = rows.groupBy("_place").agg(F.max(value).alias("_seg_max"))
    before = Window.partitionBy(*[F.col("_place")[k] for k in keys]).orderBy(
        F.col("_place")[SEGMENT]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(F.col("_place").alias("_at"), F.max("_seg_max").over(before).alias("_prev"))
    out = local.join(offsets, F.col("_place") == F.col("_at"))
    return out.select(*df.columns, F.greatest("_in", "_prev").alias(name))


def running_max_in_ranges(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Largest timestamp ``value`` among all rows earlier in ``order`` (null for the first).

    For one order over a whole feed. Spark cuts the feed into even ranges of
    ``order``, however many rows share a time, and each task walks one range.
    The rows are landed once, so that every later step sees the same ranges;
    what earlier ranges contribute is one value per range.
    """
    lowest = np.iinfo(np.int64).min

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = lowest
        for batch in batches:
            values = batch[value]
            micros = values.cast(pa.int64()).fill_null(lowest).to_numpy()
            reached = np.maximum.accumulate(np.append(highest, micros))
            highest = reached[-1]
            before = pa.array(reached[:-1], mask=reached[:-1] == lowest).cast(values.type)
            yield pa.RecordBatch.from_arrays([*batch.columns, before], names=[*batch.schema.names, "_in"])

    ranges = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(SEGMENT, F.spark_partition_id()))
    schema = StructType([*ranges.schema.fields, StructField("_in", TimestampType())])
    folder = run_dir(df.sparkSession, "running_max")
    ranges.mapInArrow(walk, schema).write.parquet(folder)
    walked = df.sparkSession.read.schema(schema).parquet(folder)

    before = Window.orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carried = (walked.groupBy(SEGMENT).agg(F.max(value).alias("_max"))
               .select(SEGMENT, F.max("_max").over(before).alias("_prev")))
    # One row per shuffle partition, whatever the size of the feed.
    return (walked.join(F.broadcast(carried), SEGMENT)
            .select(*df.columns, F.greatest("_in", "_prev").alias(name)))


def previous_row(df: DataFrame, keys: list[str], order: list[str | Column], segment: Column,
                 columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``columns`` (per key, in ``order``) as ``prev_*``.

    Within a segment this is ``lag``; the first row of a segment takes the
    last row of the key's closest earlier non-empty segment.
    """
    seg = segmented(df, keys, segment)
    w = Window.partitionBy(*keys, SEGMENT).orderBy(*order)
    packed = F.struct(*[F.col(c) for c in columns])
    local = seg.withColumn("_lag", F.lag(packed).over(w))
    ord_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    lasts = seg.groupBy(*keys, SEGMENT).agg(F.max_by(packed, ord_struct).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(SEGMENT)
    carried = lasts.select(*keys, SEGMENT, F.lag("_last").over(before).alias("_carry"))
    out = _null_safe_join(local, carried, keys + [SEGMENT])
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    return out.select(*df.columns, *[prev[c].alias(prefix + c) for c in columns])


# ---------------------------------------------------------------------------
# Count windows


def row_numbers(df: DataFrame, keys: list[str], order: list[str | Column], segment: Column,
                name: str = "row_no") -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running_sum(df, keys, order, segment, None, name)


def count_window_tumbling(df: DataFrame, keys: list[str], order: list[str | Column],
                          segment: Column, value: str, size: int,
                          ts: str = "event_ts") -> DataFrame:
    """Sum of ``value`` over each full block of ``size`` consecutive rows per key.

    Block ``b`` holds rows ``size*(b-1)+1 .. size*b``; a trailing incomplete
    block never fires. Blocks are plain aggregates over row numbers, so
    nothing is held in one task beyond a segment.
    """
    numbered = row_numbers(df, keys, order, segment)
    block = F.floor((F.col("row_no") - 1) / size).cast("bigint") + 1
    return (numbered.groupBy(*keys, block.alias("block_no"))
            .agg(F.sum(F.col(value).cast("bigint")).alias("used_sum"),
                 F.count(F.lit(1)).alias("_n"),
                 F.max_by(ts, "row_no").alias("last_ts"))
            .where(F.col("_n") == size).drop("_n"))


def count_window_sliding(df: DataFrame, keys: list[str], order: list[str | Column],
                         segment: Column, value: str, size: int, slide: int) -> DataFrame:
    """At every ``slide``-th row per key, the sum over the last ``size`` rows.

    Rows are summed in blocks of ``slide``, and each full block is sent to the
    windows that hold it. Early windows are partial.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    block = F.floor((F.col("row_no") - 1) / slide).cast("bigint")
    blocks = (row_numbers(df, keys, order, segment).groupBy(*keys, block.alias("_block"))
              .agg(F.sum(F.col(value).cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == slide))
    sent = blocks.select(*keys, "_block", "_sum", F.explode(
        F.sequence(F.col("_block"), F.col("_block") + (size // slide - 1))).alias("_window"))
    row_no = (F.col("_window") + 1) * slide
    return (sent.groupBy(*keys, "_window")
            .agg(F.coalesce(F.sum("_sum"), F.lit(0)).alias("used_sum"), F.max("_block").alias("_newest"))
            .where(F.col("_newest") == F.col("_window"))  # a later window has no last block yet
            .select(*keys, row_no.alias("row_no"), "used_sum",
                    F.least(row_no, F.lit(size)).cast("bigint").alias("rows_in_window")))


# ---------------------------------------------------------------------------
# Running reduce and fold


# The pairwise mean has four states: 0 (no event yet) and accumulators 1 to 3. A
# step maps each state to the next; two bits per state make it one small number,
# and the steps of any run of rows combine into one step.
_STATES = np.arange(4, dtype=np.uint8)
_NO_STEP = 0b11_10_01_00  # every state stays


def _mean_step(x: int) -> int:
    """The step of event code ``x`` (1-3)."""
    return sum((x if state == 0 else (state + x) // 2) << 2 * state for state in range(4))


def _combine_steps(keys: list[str]):
    """Per row, all steps of its key so far: with it (``_step``) and before it (``_before``).

    Takes rows sorted by key and order. Each pass over a batch doubles the
    number of rows that a step covers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, carried = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            named = pd.concat([pdf[keys].head(1) if last_key is None else last_key, pdf[keys]])
            previous = named.shift()
            new = ((named != previous) & ~(named.isna() & previous.isna())).any(axis=1).to_numpy()[1:]
            new[0] |= last_key is None
            at = np.arange(len(pdf))
            behind = at - np.maximum.accumulate(np.where(new, at, 0))  # earlier rows of the key here
            steps = pdf["_step"].to_numpy(np.uint8)[:, None] >> 2 * _STATES & 3
            reach = 1
            while reach <= behind.max():
                rows = np.flatnonzero(behind >= reach)
                steps[rows] = np.take_along_axis(steps[rows], steps[rows - reach], axis=1)
                reach *= 2
            if not new[0]:  # the key goes on from the batch before
                held = at - behind == 0
                steps[held] = steps[held][:, carried]
            codes = (steps.astype(np.int32) << 2 * _STATES.astype(np.int32)).sum(axis=1)
            first = _NO_STEP if carried is None else (carried.astype(np.int32) << 2 * _STATES).sum()
            before = np.where(new, _NO_STEP, np.append(first, codes[:-1]))
            last_key, carried = pdf[keys].tail(1), steps[-1]
            yield pdf.assign(_step=codes, _before=before)
    return run


def running_reduce(df: DataFrame, keys: list[str], order: list[str], segment: Column,
                   value: str) -> DataFrame:
    """Per key, ``acc = (acc + x) / 2`` truncating, seeded by the first ``x`` (1-3).

    Steps are combined inside each (key, segment) and landed once; then the
    segments' own steps are combined along each key, which gives the state that
    each segment starts from.
    """
    spark = df.sparkSession
    step = F.element_at(F.array(*[F.lit(_mean_step(x)) for x in (1, 2, 3)]), F.col(value).cast("int"))
    rows = segmented(df.withColumn("_step", step), keys, segment)
    rows = rows.select(*dict.fromkeys(["topic", "partition", "offset", *keys, SEGMENT, *order, "_step"]))

    def combined(steps: DataFrame, by: list[str], then: list[str]) -> DataFrame:
        schema = StructType([*steps.schema.fields, StructField("_before", IntegerType())])
        return steps.sortWithinPartitions(*by, *then).mapInPandas(_combine_steps(by), schema)

    folder = run_dir(spark, "running_reduce")
    inside = combined(rows, [*keys, SEGMENT], order).drop("_before")
    inside.write.parquet(folder)
    inside = spark.read.schema(inside.schema).parquet(folder)
    segments = inside.groupBy(*keys, SEGMENT).agg(F.max_by("_step", F.struct(*order)).alias("_step"))
    starts = combined(segments.repartition(*keys), keys, [SEGMENT]).select(
        *keys, SEGMENT, F.col("_before").bitwiseAND(3).alias("_start"))  # from state 0
    acc = F.expr("shiftright(_step, 2 * _start) & 3").cast("bigint")
    return (_null_safe_join(inside, starts, [*keys, SEGMENT])
            .select("topic", "partition", "offset", *keys, acc.alias("acc")))


def running_fold(df: DataFrame, keys: list[str], order: list[str], segment: Column,
                 value: str, identity: list[str], seed: str = "1", sep: str = "=") -> DataFrame:
    """Per key, ``acc = acc + sep + value`` seeded with ``seed``, at every row.

    The k-th row's text has k+1 parts; output grows quadratically with a
    key's length by definition. Segments bound the window buffer; the text
    of earlier segments is carried as one prefix per segment. Rows equal in
    ``identity`` are copies and count once.

    All rows are shuffled once. Key and segment are one struct, which is never
    null itself, so that the join finds them where the shuffle put them.
    """
    place = F.struct(*keys, segment.alias(SEGMENT))
    rows = df.select(*dict.fromkeys([*identity, *order, value]), place.alias("_place"))
    seg = rows.repartition("_place").dropDuplicates(["_place", *identity])
    inside = Window.partitionBy("_place").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumn("_run", F.concat_ws(sep, F.collect_list(value).over(inside)))
    texts = seg.groupBy("_place").agg(
        F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("o"), F.col(value).alias("v")))).alias("_items"))
    texts = texts.select(F.col("_place").alias("_at"),
                         F.concat_ws(sep, F.transform("_items", lambda i: i["v"])).alias("_text"))
    before = Window.partitionBy(*[F.col("_at")[k] for k in keys]).orderBy(F.col("_at")[SEGMENT]).rowsBetween(
        Window.unboundedPreceding, -1)
    # A key's first segment has no text before it and is sent nothing.
    prefixes = (texts.select("_at", F.collect_list("_text").over(before).alias("_earlier"))
                .where(F.size("_earlier") > 0)
                .select("_at", F.concat_ws(sep, F.lit(seed), "_earlier").alias("_prefix")))
    out = local.join(prefixes, F.col("_place") == F.col("_at"), "left")
    kept = [c for c in df.columns if c in rows.columns or c in keys]
    return out.select(*[F.col("_place")[c].alias(c) if c in keys else F.col(c) for c in kept],
                      F.concat_ws(sep, F.coalesce("_prefix", F.lit(seed)), "_run").alias("acc"))
