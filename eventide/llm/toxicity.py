"""Toxicity by compression distance.

Two compression dictionaries are trained, one on toxic and one on ordinary
text. A window of text that the toxic dictionary shortens much more than the
ordinary one looks toxic; how many such windows a document has, and how large a
part of it they are, gives its score.

A window is one word. It is spelled as a row of 4-byte codes, one for each three
letters in a row, because the compressor counts whole bytes and a plain word
would be too short to show a difference.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import is_held_out, read_documents, sized_batches, split_words, whole

SAMPLE_PER_CLASS = 4_000  # labelled documents to learn from, of each class
BATCH_BYTES = 4_000_000  # of text that is scored at once
DICTIONARY_BYTES = 65_536
LEVEL = 3
MARGINS = (8, 12, 16, 24)  # bytes by which a window must favour the toxic dictionary
THRESHOLD = 0.7
TOXIC_WORDS = 8.0  # times as frequent in toxic documents: trains the toxic dictionary
EDGES = ".,;:!?\"'()"


def spell(words: list[str]) -> tuple[bytes, np.ndarray]:
    """All words as letter-triple codes, and each word's (offset, size) in bytes."""
    padded = [b"  " + w.strip(EDGES).encode() + b" " for w in words]
    letters = np.frombuffer(b"".join(padded) + b"  ", np.uint8).astype(np.uint32)
    codes = (letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16) * np.uint32(2654435761)
    codes ^= codes >> 15
    size = np.fromiter(map(len, padded), np.uint64, len(padded))
    start = np.cumsum(size) - size
    return codes.tobytes(), np.stack([start * 4, (size - 2) * 4], 1).astype(np.uint64)


def samples(words: list[str]) -> list[bytes]:
    """Spelled words in small groups, as the dictionary trainer wants them."""
    data, at = spell(words)
    each = [data[a:a + n] for a, n in at.tolist()]
    return [b"".join(each[i:i + 8]) for i in range(0, len(each), 8)]


@dataclass(frozen=True)
class Classifier:
    """Both dictionaries, and weights that turn counts of windows into a score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        found = []
        for data in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(compression_params=settings)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return found

    def distances(self, words: list[str]) -> np.ndarray:
        """Bytes that each word takes more with the ordinary dictionary."""
        if not words:
            return np.zeros(0, np.int64)
        data, at = spell(words)
        source = zstandard.BufferWithSegments(data, at.tobytes())
        ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(source, threads=1)), np.int64, len(words))
                           for c in self.compressors)
        return ordinary - toxic

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text and margin: windows beyond it, as a count and as a share, in logarithms."""
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        far = self.distances(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        owner = np.repeat(np.arange(len(counts)), counts)
        found = [np.ones(len(counts))]
        for margin in MARGINS:
            hits = np.bincount(owner[far >= margin], minlength=len(counts))
            found += [np.log1p(hits), np.log1p(1000 * hits / np.maximum(counts, 30))]
        return np.stack(found, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def word_counts(texts: list[str]) -> tuple[Counter, int]:
    """In how many texts each word is, and the number of texts."""
    found: Counter = Counter()
    for text in texts:
        found.update({w.strip(EDGES) for w in split_words(pa.array([text]))[0].to_pylist()})
    return found, len(texts)


def train_dictionary(counts: Counter, rng: np.random.Generator) -> bytes:
    """A dictionary of words, each seen as often as texts hold it (at most 50 times)."""
    words = [w for w, n in sorted(counts.items()) if w for _ in range(min(n, 50))]
    words = [words[i] for i in rng.permutation(len(words))[:200_000]]
    # The trainer needs some variety; a few words alone are the dictionary.
    while 0 < len(words) < 2_000:
        words += words
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples(words), k=48, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return spell(words[:2_000])[0]


def train(texts: list[str], toxic: list[int]) -> Classifier | None:
    """Dictionaries from one half of the texts, the score's weights from the other.

    None without examples of both classes.
    """
    y = np.array(toxic)
    rng = np.random.default_rng(5)
    half = rng.permutation(len(y)) % 5 < 3  # three fifths for the dictionaries
    if len(set(y[half].tolist())) < 2 or len(set(y[~half].tolist())) < 2:
        return None
    bad, n_bad = word_counts([texts[i] for i in np.flatnonzero(half & (y == 1))])
    good, n_good = word_counts([texts[i] for i in np.flatnonzero(half & (y == 0))])
    least = 3 if n_bad > 100 else 2
    telling = Counter({w: n for w, n in bad.items()
                       if n >= least and n / n_bad > TOXIC_WORDS * (good[w] + 0.5) / n_good})
    fitted = Classifier(train_dictionary(telling or bad, rng), train_dictionary(good, rng))
    x = fitted.features(pa.array([texts[i] for i in np.flatnonzero(~half)], pa.string()))
    return Classifier(fitted.toxic, fitted.ordinary, tuple(logistic(x, y[~half])))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the first column is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.eye(len(w)) * ridge
    penalty[0, 0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Classifier | None:
    """Train on about ``per_class`` documents of each class.

    ``labels`` (doc_id, toxic) says which documents may be learned from; rows
    without text or label are left out. The sample is drawn from the labels, so
    only its own texts are fetched.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {r["toxic"]: per_class / r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    limit = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    sample = labels.where(draw < limit)  # about 2 * per_class rows, whatever the table holds
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
            .orderBy("doc_id").select("text", "toxic").collect())
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def measured(text: Column, classifier: Classifier | None) -> Column:
    """The score of each whole text. Only texts go to Python, and only scores come back."""
    if classifier is None:
        return F.lit(0.0)

    def measure(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([whole(texts)], ["text"])
        parts = [classifier.scores(whole(part["text"])) for part in sized_batches(iter([rows]), "text", BATCH_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(measure, "double")(text)


def score(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``docs`` without ``text``, with ``score`` and ``predicted`` for every whole text.

    Null and empty texts have no window that looks toxic and score low. Without
    a classifier every score is 0. Columns already named like the new ones are
    replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score", "predicted")]
    return (docs.select(*others, measured(F.col("text"), classifier).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """The rows of ``docs`` whose texts are not predicted toxic."""
    return docs.where(measured(F.col("text"), classifier) < THRESHOLD)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is never learned from."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return score(docs.select("doc_id", "text"), fit(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
