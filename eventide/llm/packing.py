"""Packing of documents into training sequences of a fixed number of tokens.

Each piece goes where the squares of the counts of open sequences, counted by
the room they have left, sum to the least. That keeps a stock of different
gaps, so that later pieces of any length find one that they fill exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import land, read_documents, sized_batches, starts_of, whole

SEQUENCE_TOKENS = 2048
END_ID = 0  # closes every document
GROUP_PIECES = 50_000  # pieces that one task packs together
BATCH_BYTES = 8_000_000  # of text that is encoded at once
TOKENIZER_FILE = "word_bpe_49k.json"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokens of each document, cut into pieces only where it exceeds ``capacity``.

    One row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, and ``ids``: the token ids as little-endian unsigned
    32-bit numbers. A null text counts as empty and gives one piece with only
    the end id. Repeated rows give repeated pieces.

    The tokenizer drops white space and never joins characters across it, so
    each distinct word is encoded once.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(tokenizer_path)
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            ids, counts = codes.encode(whole(pc.fill_null(batch["text"], "")))
            yield cut(whole(batch["doc_id"]), ids, counts)

    def cut(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        pieces = -(-counts // capacity)
        owner = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(owner)) - starts_of(pieces)[owner]
        start = number * capacity
        length = np.minimum(capacity, counts[owner] - start)
        bounds = starts_of(length * 4).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(owner),
                                     [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), data], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


class WordCodes:
    """Token ids of words, remembered between batches.

    A closing punctuation mark is looked up apart from its word, which the
    tokenizer does as well, so that "end" and "end," need one entry.
    """

    LIMIT = 700_000  # words remembered before starting afresh
    TAILS = (".", ",")

    def __init__(self, path: str):
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}  # a word's entry in the two arrays
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.append(["", "\n"], np.array([END_ID], np.uint32), np.array([0, 1]))
        self.end = self.place["\n"]  # white space is never a word
        self.encode_new(list(self.TAILS))

    def append(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words))))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode_new(self, words: list[str]) -> None:
        """Encode words: those of letters only as one text, others singly."""
        plain, rest = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        ids = self.flat([" ".join(plain[i:i + 1000]) for i in range(0, len(plain), 1000)])
        sizes = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        if len(sizes) == len(plain):
            self.append(plain, ids, sizes)
        else:  # a letter that the tokenizer takes apart
            rest = words
        single = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self.append(rest, np.fromiter((i for x in single for i in x), np.uint32),
                    np.fromiter(map(len, single), np.int64, len(single)))

    def flat(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])

    def entries(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def add(self, words: list[str]) -> None:
        """Learn words not seen before from their stems and closing marks."""
        # Special tokens are told apart by case, and other alphabets have their own rules.
        lower = [w.lower() if w.isascii() and "<" not in w else w for w in words]
        tails = [w[-1] if w[-1] in self.TAILS and w[-2:-1].isalpha() else "" for w in lower]
        stems = [w[:-1] if tail else w for w, tail in zip(lower, tails)]
        self.encode_new([w for w in dict.fromkeys(stems) if w not in self.place])
        parts = np.stack([self.entries(stems), self.entries(tails)], 1)
        known = np.fromiter((w in self.place for w in words), bool, len(words))
        self.append([w for w, k in zip(words, known) if not k],
                    self.gather(parts[~known].ravel()), self.sizes[parts[~known]].sum(1))

    def gather(self, entries: np.ndarray) -> np.ndarray:
        lists = pa.ListArray.from_arrays(pa.array(starts_of(self.sizes), pa.int32()), pa.array(self.ids))
        return lists.take(pa.array(entries)).flatten().to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by the end id, and their numbers."""
        if len(self.place) > self.LIMIT:
            self.forget()
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.add([w for w in words if w not in self.place])
        n_words = pc.list_value_length(lists).to_numpy()
        entries = np.insert(self.entries(words)[coded.indices.to_numpy()], np.cumsum(n_words), self.end)
        total = starts_of(self.sizes[entries])
        return self.gather(entries), np.diff(total[starts_of(n_words + 1)])


@cache
def word_codes(path: str) -> WordCodes:
    """One table of words per worker process and tokenizer."""
    return WordCodes(path)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed one after another.

    Of all gaps that fit, and a new sequence, each length takes the one that
    leaves the smallest sum of squared counts of open sequences per gap; ties go
    to the smallest gap. Long pieces come first, so that short ones fill gaps.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by room left
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for k in np.argsort(-lengths, kind="stable"):
        n = int(lengths[k])
        gaps = np.flatnonzero(count[n:capacity]) + n
        # Moving a sequence from gap g to g - n changes the sum by
        # 2 * (count[g - n] - count[g]) + 2; a full one is no longer counted.
        change = np.where(gaps > n, 2 * (count[gaps - n] - count[gaps]) + 2, 1 - 2 * count[gaps])
        fresh = 2 * count[capacity - n] + 1 if n < capacity else 0
        if len(gaps) and change.min() <= fresh:
            gap = int(gaps[change.argmin()])
            s = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, s, used = capacity, used, used + 1
        sequence[k], offset[k] = s, capacity - gap
        if gap > n:
            open_by_gap[gap - n].append(s)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence_id and the offset at which each is placed.

    Pieces are dealt at random into groups of about ``group``, so a task's work
    is bounded however many there are. Takes any columns besides ``length``
    (1 to ``capacity``); those named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // group))
    names = pieces.columns
    key = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in names if c != "ids")), F.lit(groups))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        out = rows[names].copy()
        out["sequence_id"] = sequence * groups + int(rows["pack_group"].iloc[0])
        out["offset"] = offset
        return out

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
                       + ["sequence_id long", "offset long"])
    return pieces.withColumn("pack_group", key).groupBy("pack_group").applyInPandas(packed, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(docs: DataFrame) -> DataFrame:
    """All documents packed: each piece with its token ids and its place.

    The pieces of a ``sequence_id``, joined in order of ``offset``, are one
    training sequence. Pieces are placed by their lengths alone, so the tokens
    are moved only once, to meet their places.
    """
    # Documents may be repeated, so pieces are told apart by a number of their own.
    pieces = land(token_pieces(docs, default_tokenizer())
                  .withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    places = land(pack(pieces.select("row", "length")).drop("length"), "piece_places")
    return pieces.join(places, "row").drop("row")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all documents' pieces, with token ids given by their checksum.

    The ids themselves are not kept, so only the small columns are moved.
    """
    pieces = token_pieces(read_documents(spark, folder), default_tokenizer())
    return pack(land(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                     "token_pieces"))
