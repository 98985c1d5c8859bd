"""Groups of documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
bound. In any order of the n-grams, linked sets then share one among their first
few. Several orders are used: the first one brings candidates together, the
others must agree before two whole sets are compared. All orders put rare
n-grams first, and those that occur once can bring nothing together, so most
documents drop out before any join.

Groups may hold many thousand near copies. Instead of all their pairs, each
candidate is first compared with one member of its group; what that links is
settled, and only pairs that are still apart are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected
from eventide.llm.hash_counts import Levels, count_levels
from eventide.llm.shared import land, read_documents, sized_batches, starts_of, whole, word_hashes

WORDS = 5  # in an n-gram
PERCENT = 80  # similarity at which documents link
BUCKETS_PER_BYTE = 0.15  # one for each n-gram
FREQUENT = (2, 8, 64)  # counts from which an n-gram goes behind rarer ones
STAR_ROUNDS = 2
BATCH_BYTES = 3_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _ODD[1]
    x = (x ^ x >> np.uint64(27)) * _ODD[2]
    return x ^ x >> np.uint64(31)


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in a row, and their numbers.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    starts = starts_of(counts)[:-1]
    number = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), number)
    first = np.arange(len(owner)) - np.repeat(starts_of(number)[:-1] - starts, number)
    size = np.minimum(counts, words)[owner]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = size.astype(np.uint64)
    for k in range(words):
        # Powers of one odd number keep the order of words, for any length.
        total = total * _ODD[4] + np.where(k < size, padded[first + k], np.uint64(0))
    total = mixed(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], np.bincount(owner[new], minlength=len(counts))


def as_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts_of(counts), pa.int32()), pa.array(values))


SETS = ("doc_id long, n long, key1 long, key2 long, grams array<long>, places array<int>, "
        "second array<long>, third array<long>, members array<long>")


def describe(docs: DataFrame, levels, words: int, percent: int) -> DataFrame:
    """Each document's n-gram set by size and key, and what may link it.

    ``grams`` are the shared n-grams among the first of the set in the first
    order, at ``places``; ``second`` and ``third`` those in the other orders. A
    document that lacks any of these links with nothing but copies of itself,
    and its ``members`` are left out.
    """
    def prefix(rank: np.ndarray, owner: np.ndarray, counts: np.ndarray, level: np.ndarray):
        order = np.lexsort((rank, level, owner))
        place = np.arange(len(owner)) - starts_of(counts)[:-1][owner]
        # Linked sets share at least ceil(percent * n / 100) members.
        reach = counts - -(-percent * counts // 100) + 1
        inside = (place < reach[owner]) & (level[order] > 0)
        return order[inside], place[inside]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Levels = levels.value
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            grams, counts = ngram_sets(batch["text"], words)
            owner, level = np.repeat(np.arange(len(counts)), counts), seen.of(grams)
            found = [prefix(rank, owner, counts, level) for rank in (grams, grams * _ODD[0], mixed(grams))]
            sizes = [np.bincount(owner[at], minlength=len(counts)) for at, _ in found]
            alive = np.all([n > 0 for n in sizes], axis=0)
            kept = [at[alive[owner[at]]] for at, _ in found]
            number = [np.where(alive, n, 0) for n in sizes]
            places = found[0][1][alive[owner[found[0][0]]]].astype(np.int32)
            edges = starts_of(counts)[:-1][counts > 0]
            keys = np.zeros((2, len(counts)), np.uint64)
            if len(grams):
                keys[:, counts > 0] = [np.add.reduceat(mixed(grams ^ _ODD[k]), edges) for k in (5, 6)]
            signed = grams.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [whole(batch["doc_id"]), pa.array(counts, pa.int64()),
                 *(pa.array(k.view(np.int64)) for k in keys),
                 as_lists(signed[kept[0]], number[0]), as_lists(places, number[0]),
                 as_lists(signed[kept[1]], number[1]), as_lists(signed[kept[2]], number[2]),
                 as_lists(signed[alive[owner]], np.where(alive, counts, 0))],
                names=[c.split()[0] for c in SETS.split(", ")])

    return docs.mapInArrow(look, SETS)


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached through links.
    A to Z count as lower case. Texts that are null or have no words have an
    empty set and link with nothing. A row without an id keeps a null
    component and links nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    levels = spark.sparkContext.broadcast(count_levels(
        docs.select("text"), lambda batch: ngram_sets(batch["text"], words)[0], FREQUENT, BUCKETS_PER_BYTE))
    sets = land(describe(docs, levels, words, percent), "ngram_sets")

    same = ["n", "key1", "key2"]
    known = sets.where("doc_id is not null")
    classes = land(known.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "ngram_classes")
    # One document stands for all with the same set; only its row is compared.
    open_sets = (known.where(F.size("grams") > 0)
                 .join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"))
    open_sets = land(open_sets.drop("key1", "key2"), "open_sets")
    postings = open_sets.select("id", "n", F.inline(F.arrays_zip(F.col("grams").alias("gram"),
                                                                 F.col("places").alias("place"))))
    links = compare(open_sets, star_pairs(postings, None, 0, percent), percent)
    groups = connected(links)
    for turn in range(1, STAR_ROUNDS):
        more = compare(open_sets, star_pairs(postings, groups, turn, percent), percent)
        links = links.unionByName(more)
        groups = connected(links)
    rest = compare(open_sets, pairs_apart(postings, groups, percent), percent)
    groups = land(connected(links.unionByName(rest)), "ngram_groups")

    named = (classes.join(groups, classes["first"] == groups["id"], "left")
             .select(*same, F.coalesce("component", "first").alias("group")))
    return (sets.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id")))


def with_groups(postings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Postings of n-grams whose documents are not all in one group yet."""
    if groups is None:
        return postings.withColumn("group", F.col("id"))
    labelled = (postings.join(groups.withColumnRenamed("component", "group"), "id", "left")
                .withColumn("group", F.coalesce("group", "id")))
    apart = (labelled.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("gram"))
    return labelled.join(apart, "gram", "left_semi")


def may_link(percent: int):
    """Bounds from sizes, and from the places of the first n-gram that two sets share."""
    shared = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * shared >= percent * (F.col("x.n") + F.col("y.n"))))


def pair_of():
    return [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]


def star_pairs(postings: DataFrame, groups: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Each candidate with one document of every n-gram it may link by.

    The first turn takes the document with the fewest rare n-grams, which edited
    copies are likely to stem from; later ones take another at random.
    """
    rows = with_groups(postings, groups)
    rank = F.col("place") if not turn else F.xxhash64("id", F.lit(turn))
    hubs = rows.groupBy("gram").agg(
        F.min(F.struct(rank.alias("rank"), "id", "n", "place", "group")).alias("hub"),
        F.count("*").alias("uses")).where("uses > 1").select("gram", "hub.*")
    return (rows.alias("x").join(hubs.alias("y"), "gram")
            .where((F.col("x.group") != F.col("y.group")) & may_link(percent)).select(*pair_of()).distinct())


def pairs_apart(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs that share an n-gram, may link, and are in different groups.

    The smaller of two linked sets has nearly all its members in common with the
    other, so the first of them comes very early in it. Pages that share a
    template and fall short of a link have more members of their own before
    that, so they are in no pair, however many they are.
    """
    rows = with_groups(postings, groups)
    early = (100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")
    smaller = F.struct("y.n", "y.id") < F.struct("x.n", "x.id")
    return (rows.alias("x").join(rows.where(early).alias("y"), "gram")
            .where(smaller & (F.col("x.group") != F.col("y.group")) & may_link(percent))
            .select(*pair_of()).distinct())


def compare(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that link: other orders first, then the whole sets."""
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    agreed = (pairs.join(side("a", "second", "third"), "a").join(side("b", "second", "third"), "b")
              .where(F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third"))
              .select("a", "b"))
    shared = F.size(F.array_intersect("a_members", "b_members"))
    return land(agreed.join(side("a", "n", "members"), "a").join(side("b", "n", "members"), "b")
                .where((100 + percent) * shared >= percent * (F.col("a_n") + F.col("b_n")))
                .select("a", "b"), "ngram_links")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_documents(spark, folder), words=4, percent=85)
