"""Document fingerprints from the words that follow common words.

Common words such as "the" or "und" are spread through running text and are
rare in menus and boilerplate. Each of them anchors a short chain of the
content words that come next. Stretches without common words, as in other
languages, code or tables, are covered by chains from each of their words. A
document's set of chains is its fingerprint: two documents are alike as far as
their sets overlap.

Similar documents are found without comparing all pairs: sets that are alike
have similar sizes and share one of their rarest chains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import land, let, read_documents

# Anchors: the most frequent function words of English, German, French, Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "sich", "und",
    "von", "zu",
    "au", "dans", "de", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un",
    "une",
    "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "y",
)
CHAIN = 2  # content words in a chain
STRETCH = 8  # words after a common one from which every word anchors a chain
SEPARATOR = " "


def chain_hash(*words: Column) -> Column:
    """32 bits are enough within one document's set."""
    return F.shiftrightunsigned(F.xxhash64(*words), 32)


def signatures(text: Column) -> Column:
    """The distinct chains of a text as sorted hashes.

    A chain is a common word with the next two content words after it, however
    many common words lie between. Where the last common word is ``STRETCH`` or
    more words back, and throughout a text without any, every word anchors a
    chain. The start of a text anchors one as well, so every text with a word
    has one. Null and wordless texts have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"),
                     lambda w: w != "")

    def anchors(w: Column) -> Column:
        return F.filter(F.transform(w, lambda x, i: F.when(x.isin(*ANCHORS), i)), lambda i: i.isNotNull())

    def chains(w: Column, content: Column, at: Column) -> Column:
        # After the k-th anchor at position i, the content words start at i - k.
        start = chain_hash(F.lit("^"), F.get(content, F.lit(0)), F.get(content, F.lit(1)))
        after = F.transform(at, lambda i, k: chain_hash(
            F.get(w, i), *(F.get(content, i - k + j) for j in range(CHAIN))))
        # The k-th stretch lies between anchor k - 1 (or the start) and anchor k.
        first = F.when(F.size(at) == 0, F.lit(0)).otherwise(F.lit(STRETCH - 1))
        bare = F.flatten(F.transform(F.concat(F.array(first - STRETCH), at), lambda i, k: F.when(
            F.coalesce(F.get(at, k), F.size(w)) > i + STRETCH,
            F.transform(F.sequence(i + STRETCH, F.coalesce(F.get(at, k), F.size(w)) - 1),
                        lambda p: chain_hash(*(F.get(content, p - k + j) for j in range(CHAIN + 1)))))
            .otherwise(F.array().cast("array<bigint>"))))
        return F.array_sort(F.array_distinct(F.concat(F.array(start), after, bare)))

    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        let(F.filter(w, lambda x: ~x.isin(*ANCHORS)),
            lambda content: let(anchors(w), lambda at: chains(w, content, at)))))


def as_text(chains: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(chains, lambda x: F.hex(x)), SEPARATOR)


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of chains; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b)).cast("double")
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / (total - shared))


def similar_pairs(docs: DataFrame, percent: int = 50) -> DataFrame:
    """(a, b, near) of all pairs of documents, a < b, that are alike to ``percent`` or more.

    Takes (doc_id, text) with distinct ids. Texts without words, and rows without
    an id, are like no other. There is a row for every pair, so the result grows
    with the square of the size of a group of copies.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    sets = land(docs.where("doc_id is not null").select("doc_id", signatures(F.col("text")).alias("chains"))
                .withColumn("n", F.size("chains")).where("n > 0"), "chain_sets")
    chains = sets.select("doc_id", "n", F.explode("chains").alias("chain"))
    uses = chains.groupBy("chain").agg(F.count("*").alias("uses")).where("uses > 1")
    # Alike sets share at least ceil(percent * n / 100) chains, so in order of
    # rarity they share one among the first. Chains used once come before all
    # others and can bring nothing together.
    rare = (chains.join(uses, "chain").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("uses", "chain"))).alias("shared")))
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    # Sizes of alike sets differ by a factor of 100 / percent at most, which is
    # the width of a partition: they lie in the same one or in neighbours.
    width = math.log(100 / percent) * 1.0001 or 1e-9
    own = F.col("n") - F.size("shared")
    probes = land(rare.where(reach > 0).select(
        "doc_id", "n", F.floor(F.log("n") / width).alias("part"),
        own.alias("own"), F.posexplode(F.slice("shared", F.lit(1), reach.cast("int"))["chain"]).alias("at", "chain")),
        "rare_chains")
    # The smaller set has most of its chains in common with the larger one, so
    # the first of them comes early. Pages of one template that are not alike
    # have more chains of their own before it.
    early = (100 + percent) * (F.col("n") - F.col("own") - F.col("at")) >= 2 * percent * F.col("n")
    x = probes.where(early).withColumn("part", F.explode(F.array("part", F.col("part") + 1))).alias("x")
    fits = 100 * F.col("x.n") >= percent * F.col("y.n")
    pairs = (x.join(probes.alias("y"), ["part", "chain"])
             .where(fits & ((F.col("x.n") < F.col("y.n"))
                            | ((F.col("x.n") == F.col("y.n")) & (F.col("x.doc_id") < F.col("y.doc_id")))))
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
             .distinct())
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("chains").alias("a_chains")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("chains").alias("b_chains")), "b"))
    near = likeness(F.col("a_chains"), F.col("b_chains"))
    return both.select("a", "b", near.alias("near")).where(F.col("near") >= percent / 100)


BLOCK = 1024  # ids in a block, so no more documents than that


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with ``next_text``: that of the next lower doc_id.

    The lowest id is followed by the highest. Documents are ordered within
    blocks of ids, so no task sorts them all; what follows a block's last
    document is looked up in a table with one row per block.
    """
    block = F.floor(F.col("doc_id") / BLOCK).alias("block")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block)
    tops = docs.groupBy("block").agg(F.max("doc_id").alias("top"))
    coarse = tops.withColumn("group", F.floor(F.col("block") / BLOCK))
    highest = (coarse.groupBy("group").agg(F.max("top").alias("group_top"))
               .withColumn("below", F.lead("group_top").over(Window.orderBy(F.desc("group"))))
               .withColumn("first", F.max("group_top").over(Window.partitionBy())))
    within = Window.partitionBy("group").orderBy(F.desc("block"))
    follows = land(coarse.withColumn("lower", F.lead("top").over(within)).join(highest, "group")
                   .select("block", F.coalesce("lower", "below", "first").alias("follower")),
                   "block_followers")
    after_block = (docs.join(follows.withColumnRenamed("block", "of"), F.col("doc_id") == F.col("follower"))
                   .select(F.col("of").alias("block"), F.col("text").alias("block_next")))
    order = Window.partitionBy("block").orderBy(F.desc("doc_id"))
    return (docs.withColumn("inner_next", F.lead("text").over(order))
            .join(after_block, "block", "left")
            .select("block", "doc_id", "text",
                    F.coalesce("inner_next", "block_next").alias("next_text")))


def fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """How stable each document's fingerprint is, and how it tells neighbours apart.

    Each text is edited: its second half becomes the start of the next document.
    The fingerprint is then compared with the edited text's and the next
    document's.
    """
    docs = with_next_text(read_documents(spark, folder).select("doc_id", "text"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = docs.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), n_chars - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    found = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(
            signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("edited"),
            signatures(F.col("next_text")).alias("next")))).alias("s"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("s.own")).alias("fingerprint"),
        as_text(F.col("s.edited")).alias("edited_fingerprint"),
        likeness(F.col("s.own"), F.col("s.edited")).alias("near_edited"),
        likeness(F.col("s.own"), F.col("s.next")).alias("near_next"))
