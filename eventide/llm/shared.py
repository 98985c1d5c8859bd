"""Helpers that several corpus operators use."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir

SPACE = " \t\n\x0b\f\r"
HASH_SEED = 42  # the seed of Spark's own xxhash64, so both sides agree


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own running tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def other_columns(docs: DataFrame, *used: str) -> Column:
    """All columns but ``used`` as one struct, to pass through a Python function."""
    names = [c for c in docs.columns if c not in used]
    return F.struct(*(F.col(f"`{c}`") for c in names), F.lit(0).alias("_")).alias("others")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function a plain column expression would be computed
    again for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and each text's number of words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Null texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(whole(texts), "")))
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    full = pc.not_equal(words, "")
    return words.filter(full), np.bincount(owner[full.to_numpy(zero_copy_only=False)],
                                           minlength=len(texts))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and each text's number of words."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    own = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in coded.dictionary.to_pylist()),
                      np.uint64, len(coded.dictionary))
    if not len(own):
        return np.zeros(0, np.uint64), counts
    return own[coded.indices.to_numpy()], counts


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offsets at which consecutive runs of the given lengths start, and the end."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def give_back_memory() -> None:
    """Return freed memory to the system: later stages run in the same worker process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def sized_batches(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``size`` bytes of ``column``.

    A row is never split, so a longer text is a table of its own.
    """
    held, held_bytes = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < batch.num_rows:
            room = before + size - held_bytes
            stop = max(int(np.searchsorted(ends, room, "right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                held_bytes += int(ends[stop - 1]) - before
                start, before = stop, int(ends[stop - 1])
            if start < batch.num_rows or held_bytes >= size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
    give_back_memory()
