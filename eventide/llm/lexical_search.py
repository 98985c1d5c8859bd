"""Ranked search for the documents that share the most telling words with a text.

The corpus is searched where it lies: each task turns the documents that it reads
into posting lists and takes the terms of an item one at a time, the rarest
first. A document that has a term gets an accumulator. Once the terms still to
come cannot lift a new document to the score of the k-th best so far, no more
accumulators are made; those that exist are followed to their exact scores.

Scores are whole numbers, so they don't depend on how documents are spread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import land, read_documents, sized_batches, split_words, starts_of, whole

BATCH_BYTES = 8_000_000  # of text that becomes one set of posting lists
BLOCK_CHARS = 4_000_000  # of items that are sought at once
TOP = 10
SATURATION, LENGTH_SHARE = 8, 75  # how fast repeats count less; percent by which length does

# Letters and digits of ASCII, in lower case, and all bytes of other characters.
TERM_BYTES = np.full(256, ord(" "), np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
for first, last in ("09", "az"):
    TERM_BYTES[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order, and each text's number of terms; null has none."""
    texts = whole(pc.fill_null(texts, "")).cast(pa.string())
    _, bounds, data = texts.buffers()
    if data is None:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    plain = pa.py_buffer(TERM_BYTES[np.frombuffer(data, np.uint8)])
    return split_words(pa.StringArray.from_buffers(len(texts), bounds, plain, offset=texts.offset))


@dataclass(frozen=True)
class Postings:
    """Documents that hold each term of a vocabulary, and how often."""

    lengths: np.ndarray  # terms of each document
    starts: np.ndarray  # of each term's postings
    rows: np.ndarray  # ascending within a term
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Postings:
        terms, lengths = split_terms(texts)
        coded = terms.dictionary_encode()
        known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
        term = known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(lengths)), lengths)[term >= 0]
        both, times = np.unique(term[term >= 0].astype(np.int64) * len(lengths) + row, return_counts=True)
        term, row = np.divmod(both, max(1, len(lengths)))
        return cls(lengths, starts_of(np.bincount(term, minlength=len(vocabulary))), row, times)


@dataclass(frozen=True)
class Corpus:
    """Counts over all documents that scores depend on."""

    documents: int  # with at least one term
    terms: int

    def impact(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds for its weight of 1: more the more often, less in longer documents."""
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(1, self.terms)
        return 1_000_000_000 * times // (1000 * times + SATURATION * length)

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Query:
    """Terms of an item from the rarest to the most common."""

    terms: np.ndarray
    weights: np.ndarray  # times their repeats in the item
    rest: np.ndarray  # the most that a document can gain from this term on

    def score(self, postings: Postings, impact: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of all documents that may be among the best ``k``.

        ``least`` is a score that ``k`` documents reach already.
        """
        partial = np.zeros(len(postings.lengths), np.int64)
        for done, (term, weight) in enumerate(zip(self.terms, self.weights), 1):
            held = slice(postings.starts[term], postings.starts[term + 1])
            partial[postings.rows[held]] += weight * impact[held]
            rest = self.rest[done]
            if rest >= least and self.rest[0] - rest > rest and len(partial) >= k:
                least = max(least, int(np.partition(partial, -k)[-k]))
            if rest < least:
                break
        else:
            done = len(self.terms)
        alive = np.flatnonzero((partial > 0) & (partial + self.rest[done] >= least))
        for term, weight in zip(self.terms[done:], self.weights[done:]):
            start, stop = postings.starts[term], postings.starts[term + 1]
            if start < stop and len(alive):
                at = start + np.searchsorted(postings.rows[start:stop], alive)
                at = np.minimum(at, stop - 1)
                partial[alive] += weight * np.where(postings.rows[at] == alive, impact[at], 0)
        scores = partial[alive]
        return alive[scores >= least], scores[scores >= least]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; of equal ones those with the smallest ids."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def corpus_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[Corpus, np.ndarray, dict[int, list[Row]]]:
    """Counts over all documents, the holders of each term, and what bounds its impact.

    For the bounds, each term has the most repeats in documents of about a
    length: those whose numbers of terms have as many binary digits.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        holders = np.zeros((len(vocabulary), 0), np.int64)
        most = holders.copy()
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            found = Postings.of(batch["text"], vocabulary)
            total.update(documents=int((found.lengths > 0).sum()), terms=int(found.lengths.sum()))
            sizes = np.frexp(found.lengths)[1]
            if (more := int(sizes.max(initial=0)) + 1 - holders.shape[1]) > 0:
                holders, most = (np.pad(a, ((0, 0), (0, more))) for a in (holders, most))
            term = np.repeat(np.arange(len(vocabulary)), np.diff(found.starts))
            np.add.at(holders, (term, sizes[found.rows]), 1)
            np.maximum.at(most, (term, sizes[found.rows]), found.times)
        term, size = np.nonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *term], pa.int64()), pa.array([0, 0, *size], pa.int64()),
             pa.array([total["documents"], total["terms"], *holders[term, size]], pa.int64()),
             pa.array([0, 0, *most[term, size]], pa.int64())], names=["term", "size", "holders", "most"])

    rows = (docs.select("text").mapInArrow(count, "term long, size long, holders long, most long")
            .groupBy("term", "size").agg(F.sum("holders").alias("holders"), F.max("most").alias("most")).collect())
    holders, bounds = np.zeros(len(vocabulary), np.int64), {}
    for r in rows:
        if r["term"] >= 0:
            holders[r["term"]] += r["holders"]
            bounds.setdefault(r["term"], []).append(r)
    total = {r["term"]: r["holders"] for r in rows}
    return Corpus(total.get(-1, 0), total.get(-2, 0)), holders, bounds


def plan(texts: list[str | None], docs: DataFrame) -> tuple[Corpus, pa.Array, list[Query]]:
    """Queries for the items' texts, over the terms that any of them has."""
    terms, counts = split_terms(pa.array(texts, pa.string()))
    vocabulary = terms.unique()
    corpus, holders, bounds = corpus_counts(docs, vocabulary)
    most = np.zeros(len(vocabulary), np.int64)
    for term, rows in bounds.items():
        times = np.array([r["most"] for r in rows])
        most[term] = corpus.impact(times, np.array([1 << r["size"] >> 1 for r in rows])).max()
    weight = np.array([corpus.weight(n) if n else 0 for n in holders.tolist()], np.int64)
    queries, ends = [], starts_of(counts)
    coded = pc.index_in(terms, vocabulary).to_numpy(zero_copy_only=False)
    for start, stop in zip(ends, ends[1:]):
        own, repeats = np.unique(coded[start:stop], return_counts=True)
        order = np.argsort(holders[own], kind="stable")
        own, repeats = own[order], repeats[order]
        own, repeats = own[weight[own] > 0], repeats[weight[own] > 0]
        weights = weight[own] * repeats
        rest = np.append(np.cumsum((weights * most[own])[::-1])[::-1], 0)
        queries.append(Query(own, weights, rest))
    return corpus, vocabulary, queries


def search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best ``k`` documents of each task for each of ``items``."""
    corpus, vocabulary, queries = plan([r["text"] for r in items], docs)

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            postings = Postings.of(batch["text"], vocabulary)
            impact = corpus.impact(postings.times, postings.lengths[postings.rows])
            ids = batch["doc_id"].to_numpy()
            for i, query in enumerate(queries):
                known, reached = tops[i]
                rows, scores = query.score(postings, impact, k, int(reached[-1]) if len(reached) == k else 1)
                if len(rows):
                    tops[i] = best(np.append(known, ids[rows]), np.append(reached, scores), k)
        for i, (ids, scores) in enumerate(tops):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), i)), pa.array([items[i]["item_id"]] * len(ids), pa.int64()),
                 pa.array(ids), pa.array(scores)], names=["item", "item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(seek, "item long, item_id long, doc_id long, score long")


def blocks(items: DataFrame, size: int) -> Iterator[list[Row]]:
    """Items in lists of about ``size`` characters, so that any number of them can be sought."""
    held, chars = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        held.append(row)
        chars += len(row["text"] or "") + 100
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held


def search(docs: DataFrame, items: DataFrame, k: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Documents that
    share no term of any weight with an item are left out; equal scores go by
    doc_id. Null and empty texts have no terms: such items find nothing, such
    documents are never found. Documents without an id can't be named and are
    only counted. Repeated items each get their own ranks, repeated documents
    their own places. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "item_id long, rank int, doc_id long, score long"
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    found = []
    for block in blocks(items, block_chars):
        ranked = (search_block(docs, block, k).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k))
        found.append(land(ranked.select("item_id", "rank", "doc_id", "score"), "search"))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, where its text may have leaked to."""
    return search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
