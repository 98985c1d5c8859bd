"""Tokenizers over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of word tokens: any run of characters other than ASCII letters,
# digits and underscore (the ASCII ``\W+``). Non-ASCII letters separate too.
SEPARATORS = r"[^A-Za-z0-9_]+"

# Digits only, anchored at the very end (``$`` would also accept a trailing
# line terminator such as ``\r``).
DIGITS = r"^[0-9]+\z"


def word_tokens(line: Column, pattern: str = SEPARATORS) -> Column:
    """Lower-cased word tokens of a line as an array, empty pieces dropped.

    Lower-casing is full Unicode and happens before splitting, so a character
    that lower-cases into ASCII (the Kelvin sign, for one) joins its word.
    """
    return F.filter(F.split(F.lower(line), pattern), lambda t: t != "")


def raw_tokens(line: Column, pattern: str = SEPARATORS) -> Column:
    """Tokens of a line split verbatim the way ``java.lang.String.split`` does.

    Case is kept. A leading separator run yields one empty token first,
    trailing runs yield nothing, a line made only of separators has no tokens
    and an empty line has exactly one (empty) token. Null lines give null.
    """
    stripped = F.regexp_replace(line, pattern + r"\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))
