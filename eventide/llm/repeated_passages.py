"""Removal of passages that an earlier document has as well.

A byte goes if a string of at least 50 bytes around it also stands in a document
with a smaller id; the first document keeps its copy. Texts are bytes here.

Every string of that length contains an anchor: the 20 bytes with the smallest
hash among all that lie in it. Equal strings have equal anchors, so strings are
brought together by their anchors; neighbours with the same one travel as one
passage of up to 80 bytes. Only anchors that occur twice are sent. Where they
meet, a suffix array of the passages gives the longest factor that occurs in an
earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hash_counts import Levels, count_levels
from eventide.llm.shared import other_columns, read_documents, sized_batches, starts_of, whole

LEAST_BYTES = 50  # of a repeated string
GRAM = 20  # bytes of an anchor
SPAN = LEAST_BYTES - GRAM + 1  # anchors to choose from in such a string
REACH = LEAST_BYTES - GRAM  # bytes on either side that such a string may cover
SLICE = 1 << 17
BUCKETS_PER_BYTE = 0.25  # four for each anchor
# An anchor this frequent is split by the whole string around it.
HOT = 1 << 16
LAST_ID = (1 << 63) - 1
BATCH_BYTES = 4_000_000
ROWS_AT_ONCE = 40_000
BUCKET_ANCHORS = 1 << 19  # a bucket for each so many counters that the corpus calls for

_M = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                             0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the 20 bytes from each position on (fewer positions than bytes)."""
    b = data.astype(np.uint64) + np.uint64(1)
    h4 = b[:-3] * _M[0] + b[1:-2] * _M[1] + b[2:-1] * _M[2] + b[3:] * _M[3]
    h4 ^= h4 >> np.uint64(29)
    h8 = h4[:-4] * _M[1] + h4[4:] * _M[4]
    h8 ^= h8 >> np.uint64(32)
    h16 = h8[:-8] * _M[2] + h8[8:] * _M[3]
    h16 ^= h16 >> np.uint64(31)
    g = h16[:-4] * _M[0] + h4[16:] * _M[4]
    g ^= g >> np.uint64(30)
    g *= _M[1]
    g ^= g >> np.uint64(31)
    return g


def running(best, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) over each ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        x = best(x[:-reach], x[reach:])
        reach *= 2
    return best(x[:len(x) - (width - reach)], x[width - reach:])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts that lie end to end in ``data``.

    Gives each anchor's hash, and the first and last start of the strings whose
    anchor it is; these follow each other without a gap.
    """
    hashes, first, last = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(data) - LEAST_BYTES + 1, SLICE):
        part = data[at:at + SLICE + LEAST_BYTES - 1]
        g = gram_hashes(part)
        # The position in the low bits makes the first of equal grams the smallest.
        keyed = g & np.uint64(0xFFFFFFFF00000000) | np.arange(len(g), dtype=np.uint64)
        anchor = (running(np.minimum, keyed, SPAN) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(anchor), bool)
        near = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part), "left")] - at
        crossing = (near[:, None] - np.arange(1, LEAST_BYTES)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(anchor))]] = False
        start = np.flatnonzero(inside)
        new = np.diff(anchor[start], prepend=-1, append=-1) != 0
        hashes.append(g[anchor[start[new[:-1]]]])
        first.append(start[new[:-1]] + at)
        last.append(start[new[1:]] + at)
    return np.concatenate(hashes), np.concatenate(first), np.concatenate(last)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in a row, and where each text ends."""
    bounds = starts_of(pc.binary_length(texts).to_numpy())
    start = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset] if len(texts) else 0
    data = texts.buffers()[2] if bounds[-1] else None
    return (np.frombuffer(data, np.uint8)[start:start + bounds[-1]] if data else np.zeros(0, np.uint8)), bounds


def anchor_hashes(batch: pa.Table) -> np.ndarray:
    data, bounds = flat(whole(batch["text"]))
    return anchors(data, bounds[1:])[0]


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Byte strings ``data[start:end]`` as an Arrow column."""
    size = end - start
    width = int(size.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    return pa.Array.from_buffers(pa.binary(), len(size), [
        None, pa.py_buffer(starts_of(size).astype(np.int32)),
        pa.py_buffer(windows[start][np.arange(width) < size[:, None]])])


def first_documents(passages: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct passage, and each row's smallest document with it."""
    code = passages.dictionary_encode().indices.to_numpy().astype(np.int64)
    first = np.full(code.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(first, code, doc)
    return code, first[code]


def shared_with_smaller(doc: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the nearest one before it of a smaller document.

    ``common`` has what each shares with the one right before it. All suffixes
    step back at once, each from one that won't do to where that one stands by
    now, so the steps get longer and few are needed.
    """
    at, shared = np.arange(len(doc)) - 1, common.copy()
    seeking = np.flatnonzero(shared)
    seeking = seeking[doc[at[seeking]] >= doc[seeking]]
    while len(seeking):
        via = at[seeking]
        further, least = at[via], np.minimum(shared[seeking], shared[via])
        at[seeking], shared[seeking] = further, least
        seeking = seeking[(least > 0) & (doc[further] >= doc[seeking])]
    return shared


def longest_previous_factors(doc: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Length of the longest start of each suffix that a smaller document has too.

    Suffixes are in order. No other one shares more with a suffix than the
    nearest on either side, so the previous and the next of a smaller document
    are enough.
    """
    after = np.append(common[:1] * 0, common[:0:-1])
    return np.maximum(shared_with_smaller(doc, common), shared_with_smaller(doc[::-1], after)[::-1])


def earlier_factors(passages: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, in each passage, of a long factor of an earlier document.

    Suffixes are sorted by their first 50 bytes, through ranks of 8, 16 and 32
    bytes. Shorter factors don't count, so neighbours share 50 bytes or none
    here. Passages without a long factor get -1 twice.
    """
    data, bounds = flat(passages)
    size = np.diff(bounds)
    width = LEAST_BYTES + REACH
    grid = np.zeros((len(size), width), np.uint8)
    grid[np.arange(width) < size[:, None]] = data
    rank = np.zeros((len(size), width - 7), np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | grid[:, k:width - 7 + k]
    _, rank = np.unique(rank, return_inverse=True)
    rank = rank.reshape(len(size), -1).astype(np.int64)
    for step in (8, 16, LEAST_BYTES - 32):
        pair = rank[:, :-step] * (rank.max(initial=0) + 1) + rank[:, step:]
        _, rank = np.unique(pair, return_inverse=True)
        rank = rank.reshape(len(size), -1).astype(np.int64)
    starts = np.arange(REACH + 1)
    rank = rank[:, :REACH + 1]
    fits = starts + LEAST_BYTES <= size[:, None]
    suffix, own = rank[fits], np.broadcast_to(doc[:, None], fits.shape)[fits]
    order = np.argsort(suffix, kind="stable")
    common = np.where(np.diff(suffix[order], prepend=-1) == 0, LEAST_BYTES, 0)
    repeated = np.zeros(fits.shape, bool)
    hit = np.zeros(len(order), bool)
    hit[order] = longest_previous_factors(own[order], common) >= LEAST_BYTES
    repeated[fits] = hit
    some = repeated.any(axis=1)
    return (np.where(some, repeated.argmax(axis=1), -1),
            np.where(some, REACH - repeated[:, ::-1].argmax(axis=1), -1))


SENT = "bucket long, rows binary"
SPANS = "doc long, text_key short, start long, end long"
FIELDS = {"key": np.int32, "doc": np.int64, "text_key": np.int16, "start": np.int64, "end": np.int64}


def by_place(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses better."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_places(data: bytes, kind: type, count: int, at: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8, count * width, at).reshape(width, count).T.copy().view(kind).ravel()


@dataclass
class Passages:
    """Rows of ``FIELDS``, each with its bytes, or null where nothing is left to compare."""

    key: np.ndarray
    doc: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    passage: pa.Array

    def take(self, rows: np.ndarray) -> Passages:
        return Passages(*(getattr(self, f)[rows] for f in FIELDS), self.passage.take(pa.array(rows)))

    def pack(self) -> bytes:
        """Column after column, compressed: prose shrinks to a third.

        Documents are kept as steps from one to the next, and ends as lengths.
        """
        sizes = pc.fill_null(pc.binary_length(self.passage), -1).to_numpy(zero_copy_only=False)
        steps = {"doc": np.diff(self.doc, prepend=0), "end": self.end - self.start}
        parts = [by_place(steps.get(f, getattr(self, f)).astype(kind)) for f, kind in FIELDS.items()]
        head = np.array([len(self.key)], np.int64).tobytes() + by_place(sizes.astype(np.int32))
        return zstandard.compress(b"".join([head, *parts, flat(pc.fill_null(self.passage, b""))[0].tobytes()]), 3)

    @classmethod
    def unpack(cls, packed: bytes) -> Passages:
        data = zstandard.decompress(packed)
        n, at, columns = int(np.frombuffer(data, np.int64, 1)[0]), 8, []
        for kind in (np.int32, *FIELDS.values()):
            columns.append(from_places(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
        sizes, key, steps, text_key, start, length = columns
        bounds = starts_of(np.maximum(sizes, 0)).astype(np.int32)
        present = pa.py_buffer(np.packbits(sizes >= 0, bitorder="little"))
        return cls(key, np.cumsum(steps), text_key, start, start + length, pa.Array.from_buffers(pa.binary(), n, [
            present, pa.py_buffer(bounds), pa.py_buffer(data[at:])]))

    @classmethod
    def concat(cls, parts: list[Passages]) -> Passages:
        return cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in FIELDS),
                   pa.concat_arrays([p.passage for p in parts]))


def find_passages(docs: DataFrame, levels, buckets: int) -> DataFrame:
    """Passages around anchors that occur twice, packed by ``buckets`` of anchors.

    A passage that an earlier document of the same batch has whole is settled at
    once: its row has no passage, only the bytes to remove.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Levels = levels.value
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            data, bounds = flat(whole(batch["text"]))
            gram, start, last = anchors(data, bounds[1:])
            level = seen.of(gram)
            gram, start, last, level = (x[level > 0] for x in (gram, start, last, level))
            owner, end = np.searchsorted(bounds, start, "right") - 1, last + LEAST_BYTES
            hot = level == 3
            if hot.any():
                number = (last - start + 1)[hot]
                one = np.repeat(np.flatnonzero(hot), number)
                begin = start[one] + np.arange(len(one)) - np.repeat(starts_of(number)[:-1], number)
                text = slices(data, begin, begin + LEAST_BYTES)
                distinct = text.dictionary_encode()
                own = np.fromiter((hash_bytes(x) for x in distinct.dictionary.to_pylist()), np.uint64,
                                  len(distinct.dictionary))
                gram = np.concatenate([gram[~hot], own[distinct.indices.to_numpy()]])
                owner = np.concatenate([owner[~hot], owner[one]])
                start = np.concatenate([start[~hot], begin])
                end = np.concatenate([end[~hot], begin + LEAST_BYTES])
            doc, text_key = (whole(batch[c]).to_numpy()[owner] for c in ("doc", "text_key"))
            passage = slices(data, start, end)
            _, first = first_documents(passage, doc)
            sent = doc == first
            start, end = start - bounds[owner], end - bounds[owner]
            key = (gram >> np.uint64(8)).astype(np.uint32).view(np.int32)
            yield from by_bucket(Passages(key[sent], doc[sent], text_key[sent], start[sent], end[sent],
                                          passage.filter(pa.array(sent))))
            done = merged(doc[~sent], text_key[~sent], start[~sent], end[~sent])
            yield from by_bucket(Passages(done[0].astype(np.int32), *done, pa.nulls(len(done[0]), pa.binary())))

    def by_bucket(rows: Passages) -> Iterator[pa.RecordBatch]:
        bucket = rows.key.astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        found, at = np.unique(bucket[order], return_index=True)
        if len(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([rows.take(x).pack() for x in np.split(order, at[1:])], pa.binary())],
                names=["bucket", "rows"])

    return docs.mapInArrow(find, SENT)


def hash_bytes(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data)


def merged(doc: np.ndarray, text_key: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """The same spans in order, those of a text that touch joined."""
    order = np.lexsort((start, text_key, doc))
    doc, text_key, start, end = doc[order], text_key[order], start[order], end[order]
    if len(doc):
        # Strings of one anchor follow those of the one before, so ends rise with starts.
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] > end[:-1])
        head = np.flatnonzero(new)
        end = np.maximum.reduceat(end, head)
        doc, text_key, start = doc[head], text_key[head], start[head]
    return [doc, text_key, start, end]


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from packed passages that come in order of their bucket."""
    current, held = None, []
    for batch in batches:
        for bucket, packed in zip(batch["bucket"].to_pylist(), batch["rows"]):
            if bucket != current and held:
                yield spans(Passages.concat(held))
                held = []
            current = bucket
            held.append(Passages.unpack(packed.as_py()))
    if held:
        yield spans(Passages.concat(held))


def spans(rows: Passages) -> pa.RecordBatch:
    is_open = pc.is_valid(rows.passage).to_numpy(zero_copy_only=False)
    done, rows = rows.take(np.flatnonzero(~is_open)), rows.take(np.flatnonzero(is_open))
    code, first = first_documents(rows.passage, rows.doc)
    copy = rows.doc > first
    # Of equal passages one is enough, and only where its key has different ones.
    distinct = np.zeros(len(code), bool)
    distinct[np.unique(np.where(copy, -1, code), return_index=True)[1]] = True
    distinct &= ~copy
    _, group = np.unique(rows.key, return_inverse=True)
    several = np.bincount(group[distinct], minlength=len(rows.key)) > 1
    look = np.flatnonzero(distinct & several[group])
    look = look[np.argsort(group[look], kind="stable")]
    low, high = np.full(code.max(initial=-1) + 1, -1), np.full(code.max(initial=-1) + 1, -1)
    for at in parts_of(group[look]):
        low[code[look[at]]], high[code[look[at]]] = earlier_factors(
            rows.passage.take(pa.array(look[at])), rows.doc[look[at]])
    # Further rows of the same passage and document share its result.
    low, high = low[code], high[code]
    hit = copy | (low >= 0)
    begin = np.where(copy, rows.start, rows.start + low)
    stop = np.where(copy, rows.end, rows.start + high + LEAST_BYTES)
    found = merged(*(np.concatenate([getattr(done, f), x]) for f, x in (
        ("doc", rows.doc[hit]), ("text_key", rows.text_key[hit]), ("start", begin[hit]), ("end", stop[hit]))))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["doc", "text_key", "start", "end"])


def parts_of(group: np.ndarray) -> Iterator[slice]:
    """Slices of about ``ROWS_AT_ONCE`` rows that never part a group."""
    at = 0
    while at < len(group):
        end = min(at + ROWS_AT_ONCE, len(group))
        end = int(np.searchsorted(group, group[end - 1], "right"))
        yield slice(at, end)
        at = end


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with each text compressed, for the way through a join."""
    for batch in batches:
        text = pa.array([zstandard.compress(x.as_py(), 3) for x in batch["text"]], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def unpacked_size_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose texts have about ``BATCH_BYTES`` when unpacked."""
    for batch in batches:
        part = np.cumsum(batch["n_bytes"].to_numpy()) // BATCH_BYTES
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, stop in zip(edges[:-1], edges[1:]):
            yield batch.slice(start, stop - start)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with n_bytes, n_removed, n_spans and ``kept``.

    ``kept`` is what remains of a text, as bytes: a cut may fall inside a
    character. Columns of ``docs`` with one of these names are replaced. Null
    texts count as empty. Rows with the same id are one document and never
    earlier than each other; rows without an id come after all others.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    others = other_columns(docs, "text", "n_bytes", "n_removed", "n_spans", "kept")
    docs = docs.select(others, text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.shiftright(F.xxhash64(text), 48).cast("short").alias("text_key"))
    levels = spark.sparkContext.broadcast(count_levels(docs.select("text"), anchor_hashes, (2, 3, HOT), BUCKETS_PER_BYTE))
    buckets = max(1, levels.value.wanted // BUCKET_ANCHORS)
    found = (find_passages(docs.select("doc", "text_key", "text"), levels, buckets)
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settle, SPANS)
             .groupBy("doc", "text_key")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    carried = f"others {docs.schema['others'].dataType.simpleString()}, n_bytes long, "

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked_size_parts(batches):
            removed, count, kept = [], [], []
            for text, pairs in zip(batch["text"], batch["spans"].to_pylist()):
                data = zstandard.decompress(text.as_py())
                parts, at, gone, n, reach = [], 0, 0, 0, -1
                for pair in pairs or ():
                    start, end = pair["start"], pair["end"]
                    n += start > reach
                    reach = max(reach, end)
                    if end > at:
                        parts.append(data[at:max(at, start)])
                        gone += end - max(at, start)
                        at = end
                removed.append(gone)
                count.append(n)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["others"], batch["n_bytes"], pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(kept, pa.binary())],
                names=["others", "n_bytes", "n_removed", "n_spans", "kept"])

    packed = docs.select("others", F.octet_length("text").cast("long").alias("n_bytes"), "doc", "text_key", "text"
                         ).mapInArrow(pack_texts, carried + "doc long, text_key short, text binary")
    joined = packed.join(found, ["doc", "text_key"], "left")
    return (joined.select("others", "n_bytes", "text", "spans")
            .mapInArrow(cut, carried + "n_removed long, n_spans long, kept binary")
            .select("others.*", "n_bytes", "n_removed", "n_spans", "kept").drop("_"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
