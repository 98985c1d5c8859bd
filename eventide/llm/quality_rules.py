"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so choosing another set of rules later, or asking
what each rule costs, is arithmetic on the bits and never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import SPACE, let, read_documents, words_of

SYMBOLS = "#*$%&|<>"
REPEAT_SPAN = 5  # words in a window that counts as repeated


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements under which a document fails."""

    name: str
    fails: str


# A rule's place is its bit, so new rules go at the end and none is ever moved.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > word_chars"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("very_long_words", "word_chars > 40 * n_words"),
)

# Versions stay as they are once used; a change of mind is a new version.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines"),
    "v2": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines",
           "very_long_words"),
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more, in all."""
    def covered(pairs: Column) -> Column:
        # Pairs of (hash, position) in order: a window repeats when a neighbour
        # has its hash. The union of the windows is then summed by position.
        twice = F.filter(pairs, lambda p, i: (
            (i > 0) & (F.get(pairs, i - 1)["h"] == p["h"]))
            | F.coalesce(F.get(pairs, i + 1)["h"] == p["h"], F.lit(False)))
        return let(F.array_sort(F.transform(twice, lambda p: p["i"])), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(REPEAT_SPAN), F.coalesce(
                F.get(at, i + 1) - p, F.lit(REPEAT_SPAN)))),
            F.lit(0), lambda total, n: total + n))

    def of(each: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(each) - REPEAT_SPAN),
            lambda i: F.xxhash64(*(F.get(each, i + k) for k in range(REPEAT_SPAN))))
        return F.when(F.size(each) <= REPEAT_SPAN, F.lit(0)).otherwise(let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
                covered))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements that the rules use.

    Null and blank texts measure zero everywhere. Columns of ``docs`` that have
    a measurement's name are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    by_word = let(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"),
        repeated_words(w).alias("repeated")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    found = F.struct(by_word.alias("w"), by_line.alias("l"),
                     F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"))
    # The texts are only looked at in a generator, which is computed once a row.
    names = {"n_words": "w.n", "word_chars": "w.chars", "n_symbols": "n_symbols",
             "n_lines": "l.n", "n_dup_lines": "l.repeated", "n_repeat_words": "w.repeated"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return (docs.select(*kept, F.explode(F.array(found)).alias("_found"))
            .withColumns({n: F.col(f"_found.{at}").cast("long") for n, at in names.items()})
            .drop("_found"))


def build_ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without its texts, with measurements and ``failed``: a bit per rule."""
    bits = reduce(lambda a, b: a.bitwiseOR(b), (
        F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
        for k, rule in enumerate(rules)))
    return measure(docs, text).drop(text).withColumn("failed", bits)


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects, and what only it rejects.

    Documents are first counted by their failure bits, of which there are few;
    everything else is computed on those counts. An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                .agg(F.count("*").alias("n")))
    names = [rule.name for rule in RULES]
    chosen = [(names.index(name), name) for name in POLICIES[policy]]
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    one = patterns.agg(F.array(*(F.struct(
        F.lit(name).alias("rule"),
        total(F.col("bits").bitwiseAND(F.lit(1 << k).cast("long")) != 0).alias("rejected"),
        total(F.col("bits") == (1 << k)).alias("rejected_alone")) for k, name in chosen)).alias("r"))
    return one.select(F.inline("r"))


def quality_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under policy v2."""
    ledger = build_ledger(read_documents(spark, folder).select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failed")
