"""Parsing of raw action-log lines ``user_id,product_id,epoch_seconds,action``.

Every line gets a verdict: valid lines become typed action records, the rest
keep a reason so they can be quarantined instead of silently disappearing.
Parsing is a narrow per-row projection of built-in expressions (no Python),
so it fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import MESSAGE_ID, distinct_messages

# An optionally signed run of decimal digits; the 64-bit range is checked by
# the cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

PARSED_COLUMNS = ["topic", "partition", "offset", "valid", "user_id", "product_id",
                  "event_ts", "action", "reason", "broker_ts"]


def _int64(text: Column) -> Column:
    """Strict base-10 text to bigint: null unless digits only and in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null instead of an error when out of range."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000)))


def split_fields(line: Column) -> Column:
    """The first four comma-separated fields, trailing empty fields dropped.

    Trailing empty fields are dropped before counting (as Java's
    ``String.split`` does), so ``1,2,30,1,,`` is valid and ``1,2,30,,`` is
    not. The split is capped at five parts, so a line with thousands of
    trailing characters costs one regex pass, not one string per field. An
    all-comma or empty line gives an empty array.
    """
    trimmed = F.rtrim(line, F.lit(","))
    return F.when(trimmed != "", F.split(trimmed, ",", 5)).otherwise(F.array().cast("array<string>"))


def parse_action_columns(parts: Column, line: Column) -> dict[str, Column]:
    """Column expressions that parse one action line from its split fields."""
    n_fields = F.size(parts)
    user = _int64(F.get(parts, 0))
    product = _int64(F.get(parts, 1))
    seconds = _int64(F.get(parts, 2))
    reason = (F.when(line.isNull(), F.lit("null"))
              .when(n_fields < 4, F.lit("too_few_fields"))
              .when(user.isNull() | product.isNull() | seconds.isNull(), F.lit("bad_number")))
    valid = reason.isNull()
    return {
        "valid": valid,
        "user_id": F.when(valid, user),
        "product_id": F.when(valid, product),
        "event_ts": F.when(valid, epoch_seconds_to_ts(seconds)),
        "action": F.when(valid, F.get(parts, 3)),
        "reason": reason,
    }


def parse_actions(feed: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse every landed row (no de-duplication); narrow, no shuffle.

    The split is computed once in its own projection; the optimizer keeps it
    there rather than inlining the regex into every field expression.
    """
    staged = feed.select(*MESSAGE_ID, "broker_ts", F.col(line_col).alias("_line"),
                         split_fields(F.col(line_col)).alias("_parts"))
    cols = parse_action_columns(F.col("_parts"), F.col("_line"))
    return staged.select(*MESSAGE_ID, *[c.alias(n) for n, c in cols.items()], "broker_ts",
                         *([F.col("_line").alias(line_col)] if keep_line else []))


def parse_action_log(feed: DataFrame, keep_line: bool = False) -> DataFrame:
    """One verdict row per distinct message (identity: topic, partition, offset).

    The raw line is dropped before the de-duplication shuffle unless
    ``keep_line`` asks for it (quarantine output), in which case only invalid
    rows carry it, so the shuffle stays narrow.
    """
    parsed = parse_actions(feed, keep_line=keep_line)
    if keep_line:
        parsed = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    return distinct_messages(parsed.select(*PARSED_COLUMNS, *(["line"] if keep_line else [])))


def valid_actions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid action messages with the requested typed columns.

    Unused columns are pruned before the de-duplication shuffle. The validity
    filter is applied *after* it, on the materialised flag: a filter placed
    before would be pushed into the scan with the parse expressions inlined,
    and evaluated there without common-subexpression elimination (several
    splits per row instead of one).
    """
    columns = columns or ["user_id", "product_id", "event_ts", "action", "broker_ts"]
    keep = list(dict.fromkeys(MESSAGE_ID + ["valid"] + columns))
    distinct = distinct_messages(parse_actions(feed).select(*keep))
    return distinct.where(F.col("valid")).drop("valid")


def landed_actions(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Valid typed actions with their copies, for jobs that drop copies themselves.

    Copies of a message hold the same line, so a job that shuffles by what the line
    says can drop them there and needs no shuffle by message.
    """
    return parse_actions(feed).where(F.col("valid")).select(*MESSAGE_ID, *columns)


def action_code(action: Column) -> Column:
    """Action text ``'1'``, ``'2'`` or ``'3'`` as an int; anything else null."""
    return F.when(action.isin("1", "2", "3"), action.cast("int"))
