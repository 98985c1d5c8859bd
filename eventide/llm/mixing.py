"""Mixing of documents to target weights with soft domain membership.

A classifier learned from labelled rows gives every document a probability for
each domain. Non-negative rates, one per document, are then fitted so that the
expected tokens of each domain meet their targets. The fit is a projected
gradient descent: a rate depends on the document's own numbers and on the
sequence of gaps between totals and targets, which has one entry per domain and
step. So each step is one sum over the documents, and nothing else is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import land, read_documents, sized_batches, starts_of, whole, word_hashes

BUCKETS = 1 << 16  # of hashed words
EVIDENCE_WORDS = 2  # a text counts as this many independent words at most
STEPS = 60
TOLERANCE = 1e-3  # relative gap at which the fit ends

# Token shares of a corpus by language.
TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def learn_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probability of each hashed word in each domain, shape (BUCKETS, domains).

    Counts all words of all rows of (text, domain) whose domain is listed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, "text", 8_000_000):
            hashes, n_words = word_hashes(batch["text"])
            domain = np.repeat(whole(batch["k"]).to_numpy(), n_words)
            found = np.bincount(domain * BUCKETS + word_buckets(hashes))
            cell = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(found[cell], pa.int64())],
                                             names=["cell", "n"])

    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("long") - 1
    rows = (labelled.where(F.col("domain").isin(domains)).select("text", number.alias("k"))
            .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
            .toPandas())  # at most BUCKETS per domain
    counts = np.full((BUCKETS, len(domains)), 0.5)
    cell = rows["cell"].to_numpy(np.int64)
    counts[cell % BUCKETS, cell // BUCKETS] += rows["n"].to_numpy(np.int64)
    return np.log(counts / counts.sum(axis=0))


def memberships(docs: DataFrame, domains: list[str], words: np.ndarray) -> DataFrame:
    """(doc_id, tokens, posterior): words of each text, and its domain probabilities.

    Texts without words are evenly likely in all domains.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, "text", 8_000_000):
            hashes, counts = word_hashes(batch["text"])
            bucket = word_buckets(hashes)
            owner = np.repeat(np.arange(len(counts)), counts)
            score = np.stack([np.bincount(owner, words[bucket, k], len(counts)) for k in range(len(domains))], 1)
            score *= (np.minimum(counts, EVIDENCE_WORDS) / np.maximum(counts, 1))[:, None]
            score = np.exp(score - score.max(axis=1, keepdims=True))
            score /= score.sum(axis=1, keepdims=True)
            lists = pa.ListArray.from_arrays(
                pa.array(starts_of(np.full(len(counts), len(domains))), pa.int32()), pa.array(score.ravel()))
            yield pa.RecordBatch.from_arrays([whole(batch["doc_id"]), pa.array(counts, pa.int64()), lists],
                                             names=["doc_id", "tokens", "posterior"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, tokens long, posterior array<double>")


def rates(posterior: np.ndarray, gaps: list[np.ndarray], least: float, most: float) -> np.ndarray:
    """Every document's rate after the steps whose gaps are given."""
    rate = np.ones(len(posterior))
    for gap in gaps:
        rate = np.clip(rate - posterior @ gap, least, most)
    return rate


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float],
              least: float = 0.0, most: float = np.inf) -> tuple[DataFrame, list[np.ndarray]]:
    """``members`` with ``rate``, how often to use each document, from ``least`` to ``most``.

    Minimises the squared gaps between expected domain tokens and the targets'
    shares of the corpus. With ``least`` of 1 no document is used less than
    once, and the corpus grows until the scarcest domain has its share. A domain
    that can't have it within ``most`` falls short (see ``reached_shares``).
    """
    weights = np.array([targets[d] for d in domains])
    weights = weights / weights.sum()
    schema = "sums array<double>"

    def totals_after(gaps: list[np.ndarray]) -> np.ndarray:
        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n = len(domains)
            found = np.zeros(n + n * n)
            for batch in batches:
                if len(batch):
                    p, t = np.stack(batch["posterior"].to_numpy()), batch["tokens"].to_numpy()
                    found[:n] += (p * (t * rates(p, gaps, least, most))[:, None]).sum(axis=0)
                    found[n:] += ((p * t[:, None]).T @ p).ravel()
            yield pd.DataFrame({"sums": [found]})

        sums = members.select("tokens", "posterior").mapInPandas(total, schema)
        rows = (sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("v"))
                .orderBy("pos").collect())
        return np.array([r["v"] for r in rows]) if rows else np.zeros(len(domains) * (len(domains) + 1))

    n, gaps = len(domains), []
    found = totals_after(gaps)
    now, spread = found[:n], found[n:].reshape(n, n)
    goal = weights * (now.sum() if least < 1 else (now / np.maximum(weights, 1e-9)).max())
    if now.sum() > 0:
        # Totals change by ``spread`` times a step, so its inverse is the step's size.
        size = np.linalg.pinv(spread, rcond=1e-6)
        near = TOLERANCE * goal.max()
        for _ in range(STEPS):
            if np.abs(now - goal).max() <= near:
                break
            gaps.append(size @ (now - goal))
            before, now = now, totals_after(gaps)[:n]
            # The furthest domain, once it gets no nearer to its target, pulls at the others no longer.
            furthest = np.abs(now - goal).argmax()
            if abs(now - before)[furthest] <= near / 10:
                goal[furthest] = now[furthest]

    def attach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = np.stack(batch["posterior"].to_numpy()) if len(batch) else np.zeros((0, n))
            yield batch.assign(rate=rates(p, gaps, least, most))

    return members.mapInPandas(attach, "doc_id long, tokens long, posterior array<double>, rate double"), gaps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0,
        most: float = np.inf) -> DataFrame:
    """(doc_id, tokens, posterior, rate) of every document of (doc_id, text).

    ``labelled`` (text, domain) may be part of the same table. Domains without a
    target are not learned. Rows with equal ids each get their own rate.
    """
    domains = sorted(targets)
    members = land(memberships(docs, domains, learn_domains(labelled, domains)), "memberships")
    return fit_rates(members, domains, targets, least, most)[0]


def reached_shares(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(domain, tokens, share, missing) that the rates of ``mixed`` lead to.

    ``missing`` is what a domain lacks of its target share: documents for it are
    too few to be repeated within the bound. It is 0 where nothing is missing.
    """
    domains = sorted(targets)
    wanted = F.create_map(*(F.lit(x) for d in domains for x in (d, targets[d] / sum(targets.values()))))
    totals = mixed.agg(*(F.coalesce(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[k]), F.lit(0.0))
                         .alias(f"d{k}") for k in range(len(domains))))
    whole_corpus = sum((F.col(f"d{k}") for k in range(len(domains))), F.lit(0.0))
    rows = totals.select(F.inline(F.array(*(F.struct(
        F.lit(d).alias("domain"), F.col(f"d{k}").alias("tokens"),
        F.coalesce(F.try_divide(f"d{k}", whole_corpus), F.lit(0.0)).alias("share")) for k, d in enumerate(domains)))))
    return rows.withColumn("missing", F.greatest(F.lit(0.0), wanted[F.col("domain")] - F.col("share")))


def copies(rate: str = "rate", key: str = "doc_id"):
    """Whole number of uses with the rate as its mean, decided by the document's id."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(F.col(rate) + draw).cast("int")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document so that languages get their target shares of tokens."""
    docs = read_documents(spark, folder)
    found = mix(docs, docs.select("text", F.col("lang").alias("domain")), TARGETS)
    names = sorted(TARGETS)
    return found.select("doc_id", "tokens", "rate",
                        *(F.col("posterior")[k].alias(f"p_{d}") for k, d in enumerate(names)))
