"""Language identification by a bidirectional recurrent network over bytes.

The network reads a text in both directions, labels every byte position with
language probabilities, and a document's probabilities are their mean. It is
trained here, by backpropagation through time, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import is_held_out, read_documents, sized_batches, starts_of, whole

SAMPLE_PER_LANGUAGE = 400  # documents to learn from
WINDOW = 48  # bytes read in one go; a text is a row of windows
UNITS = 6  # of each direction
STEPS, BATCH, RATE = 500, 384, 0.02
BLOCK = 2048  # windows computed together
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Gru:
    """One direction: gate inputs per byte, recurrent weights, and their use."""

    byte: np.ndarray  # (3 * units, 256): update, reset, candidate
    back: np.ndarray  # (3 * units, units)

    def run(self, seen: np.ndarray, keep: bool = False):
        """States after each step of ``seen`` (steps, windows); all gates if ``keep``."""
        units = self.back.shape[1]
        h = np.zeros((units, seen.shape[1]), np.float32)
        states = np.empty((len(seen), *h.shape), np.float32)
        gates = []
        x = np.empty((3 * units, seen.shape[1]), np.float32)
        gate_back, new_back = self.back[:2 * units], self.back[2 * units:]
        for t, column in enumerate(seen.astype(np.intp)):
            np.take(self.byte, column, axis=1, mode="clip", out=x)
            zr = gate_back @ h
            zr += x[:2 * units]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            z, r = zr[:units], zr[units:]
            new = new_back @ (r * h)
            new += x[2 * units:]
            np.tanh(new, out=new)
            if keep:
                gates.append((h, z, r, new))
            h = new + z * (h - new)
            states[t] = h
        return (states, gates) if keep else states

    def gradients(self, seen: np.ndarray, gates: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the loss by both weights, going back through time."""
        units = self.back.shape[1]
        d_byte, d_back = np.zeros_like(self.byte.T), np.zeros_like(self.back)
        d_h = np.zeros_like(d_states[0])
        for t in range(len(seen) - 1, -1, -1):
            h, z, r, new = gates[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z = d_h * (h - new) * z * (1 - z)
            d_rh = self.back[2 * units:].T @ d_new
            d_r = d_rh * h * r * (1 - r)
            d_gates = np.concatenate([d_z, d_r])
            d_back[:2 * units] += d_gates @ h.T
            d_back[2 * units:] += d_new @ (r * h).T
            np.add.at(d_byte, seen[t], np.concatenate([d_gates, d_new]).T)
            d_h = d_h * z + d_rh * r + self.back[:2 * units].T @ d_gates
        return d_byte.T, d_back


@dataclass
class Network:
    """Both directions and the layer that labels each position."""

    languages: list[str]
    ahead: Gru
    behind: Gru
    out: np.ndarray  # (languages, 2 * units)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        def draw(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)

        n = len(languages)
        return cls(languages, Gru(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)),
                   Gru(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)),
                   draw(n, 2 * UNITS), np.zeros((n, 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.byte, self.ahead.back, self.behind.byte, self.behind.back, self.out, self.bias]

    def label(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, windows) from both directions' states."""
        scores = self.out[:, :UNITS] @ ahead
        scores += self.out[:, UNITS:] @ behind
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, seen: np.ndarray) -> np.ndarray:
        """Per window, the sum over its positions; padding (byte 0) counts nothing."""
        found = self.label(self.ahead.run(seen), self.behind.run(seen[::-1])[::-1])
        return np.einsum("tkb,tb->kb", found, (seen != 0).astype(np.float32))

    def step(self, seen: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        ahead, gates_a = self.ahead.run(seen, keep=True)
        behind, gates_b = self.behind.run(seen[::-1], keep=True)
        d = self.label(ahead, behind[::-1])
        d[:, label, np.arange(len(label))] -= 1
        d *= (seen != 0)[:, None] / np.float32((seen != 0).sum())
        states = np.concatenate([ahead, behind[::-1]], 1)
        d_states = self.out.T @ d
        return [*self.ahead.gradients(seen, gates_a, d_states[:, :UNITS]),
                *self.behind.gradients(seen[::-1], gates_b, d_states[::-1, UNITS:]),
                np.einsum("tkb,tub->ku", d, states), d.sum((0, 2))[:, None]]


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes as windows (count, WINDOW), zero-padded, and each text's count."""
    texts = pa.array(texts, pa.string()) if not isinstance(texts, pa.Array) else texts
    size = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer(),
                         np.uint8) if size.sum() else np.zeros(0, np.uint8)
    counts = -(-size // WINDOW)
    out = np.zeros(counts.sum() * WINDOW, np.uint8)
    shift = starts_of(counts)[:-1] * WINDOW - starts_of(size)[:-1]
    out[np.arange(len(data)) + np.repeat(shift, size)] = data
    return out.reshape(-1, WINDOW), counts


def train(texts: list[str], labels: list[str], seed: int = 7) -> Network:
    """Fit a network on windows drawn evenly from the languages (Adam)."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    windows, counts = windows_of(pa.array(texts, pa.string()))
    owner = np.repeat(np.array([languages.index(x) for x in labels]), counts)
    pools = [np.flatnonzero(owner == k) for k in range(len(languages))]
    pools = [p for p in pools if len(p)]
    network = Network.fresh(languages, rng)
    if not pools:
        return network
    first = [np.zeros_like(w) for w in network.weights()]
    second = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([rng.choice(p, -(-BATCH // len(pools))) for p in pools])
        grads = network.step(np.ascontiguousarray(windows[chosen].T), owner[chosen])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        rate = RATE * (1 - 0.9 * step / STEPS)
        for w, g, m, v in zip(network.weights(), grads, first, second):
            g = g / max(1.0, norm)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """Train on about ``per_language`` documents of each language of (doc_id, text, lang).

    Rows without text or language are left out; None if none is left.
    """
    usable = labelled.where("text is not null and lang is not null")
    share = {r["lang"]: per_language / r["count"] for r in usable.groupBy("lang").count().collect()}
    if not share:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    limit = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    rows = usable.where(draw < limit).select("text", "lang").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    Texts that are null or have no letter get ``und`` with a score of 0, and so
    does every text when there was nothing to learn from.
    """
    schema = "doc_id long, lang_pred string, score double"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, "text", 4_000_000):
            windows, counts = windows_of(whole(batch["text"]))
            sums = np.zeros((len(network.languages), len(windows)))
            for at in range(0, len(windows), BLOCK):
                sums[:, at:at + BLOCK] = network.probabilities(
                    np.ascontiguousarray(windows[at:at + BLOCK].T))
            owner = np.repeat(np.arange(len(counts)), counts)
            total = np.stack([np.bincount(owner, s, len(counts)) for s in sums])
            best = total.argmax(axis=0)
            score = total.max(axis=0) / np.maximum(total.sum(axis=0), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [whole(batch["doc_id"]), pa.array(network.languages).take(pa.array(best)),
                 pa.array(np.minimum(score, 1.0))], names=["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # One pass: texts without a letter go along as empty and are named after.
    found = docs.withColumn("text", F.when(lettered, F.col("text")).otherwise("")).mapInArrow(label, schema)
    return found.select("doc_id", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(UNKNOWN)
                        .alias("lang_pred"), "score")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is never learned from."""
    docs = read_documents(spark, folder)
    network = fit(docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return predict(docs, network).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                                         "lang_pred", "score")
