"""Word and token jobs over text lines.

Counting is a partial + final aggregate: common words are pre-counted in
every task, so a word holding a large share of all tokens never lands in
one reducer as raw occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.text import raw_tokens, word_tokens

# Largest word set that is shipped whole to every task; larger sets are
# joined by shuffling both sides.
BROADCAST_WORDS_LIMIT = 1_000_000


def count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Case-insensitive word counts (lower-cased tokens, empties dropped)."""
    return count_tokens(lines, word_tokens(F.col(column)))


def word_count_raw(lines: DataFrame, column: str = "value") -> DataFrame:
    """Raw token counts: case kept, leading empty token kept (Java split rules)."""
    return count_tokens(lines, raw_tokens(F.col(column)))


def token_occurrences(lines: DataFrame, column: str = "value",
                      ids: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per raw token occurrence with its position (from 0) in the line."""
    return lines.select(*ids, F.posexplode(raw_tokens(F.col(column))).alias("position", "word"))


def bounded_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Hint a broadcast only after checking the side holds at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows; beyond the bound the side is
    joined normally (shuffled, with adaptive skew splitting).
    """
    small = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if small else df


def listed_word_occurrences(occurrences: DataFrame, words: DataFrame, keep: bool) -> DataFrame:
    """Occurrences whose word is (``keep``) or is not in the word set, exact match.

    Semi and anti joins never multiply rows, so repeated words in the set do
    no harm; the set is de-duplicated first anyway to keep it small.
    """
    word_set = bounded_broadcast(words.select("word").distinct(), BROADCAST_WORDS_LIMIT)
    joined = occurrences.join(word_set, "word", "left_semi" if keep else "left_anti")
    return joined.select("path", "line_no", "position", "word", F.lit(1).alias("one"))


def observed_line_count(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a line counter that is filled in by the job that consumes ``lines``.

    The count rides along the same scan (no second pass over the input);
    read it from the returned ``Observation`` after the job has run.
    """
    observation = Observation("lines_read")
    return lines.observe(observation, F.count(F.lit(1)).alias("lines")), observation
