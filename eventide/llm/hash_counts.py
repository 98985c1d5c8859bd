"""How often hashed items occur in a corpus, in a table of bounded size.

All items are counted, in buckets that grow with the corpus up to 2 ** 29. The
result keeps two bits a bucket, so it can be sent to every task whatever the
corpus holds. Items that share a bucket are only ever overestimated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import sized_batches

BLOCK_BITS = 16
LEAST_BITS, MOST_BITS = 18, 29
BATCH_BYTES = 1_500_000  # of text that is hashed at once
PLACES_SENT = 1_500_000  # places that are sorted and sent together, so that rows stay few


class Levels:
    """Level 0 to 3 of each bucket: how many of three thresholds its count reaches."""

    def __init__(self, bits: int, wanted: int):
        self.bits = bits
        self.wanted = wanted  # buckets for a corpus of this size, however large
        self.packed = np.zeros(1 << (bits - 2), np.uint8)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        # The low bits: callers may have chosen the items by their high ones.
        return (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = self.bucket(hashes)
        return self.packed[at >> 2] >> ((at & 3) * 2).astype(np.uint8) & 3


def count_levels(docs: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray],
                 thresholds: tuple[int, int, int], buckets_per_byte: float) -> Levels:
    """Count the 64-bit hashes that ``hashes_of`` finds in batches of ``docs``.

    Needs a column ``text``, by whose size the batches are cut. An empty table
    gives level 0 everywhere.
    """
    size = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * buckets_per_byte
    bits = int(np.clip(round(np.log2(max(size, 1))), LEAST_BITS, MOST_BITS))
    levels = Levels(bits, int(size))
    blocks = 1 << (bits - BLOCK_BITS)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in sized_batches(batches, "text", BATCH_BYTES):
            held.append(levels.bucket(hashes_of(batch)).astype(np.uint32))
            number += len(held[-1])
            if number >= PLACES_SENT:
                yield by_block(np.concatenate(held))
                held, number = [], 0
        if number:
            yield by_block(np.concatenate(held))

    def by_block(at: np.ndarray) -> pa.RecordBatch:
        at.sort()
        edges = np.searchsorted(at, np.arange(blocks + 1, dtype=np.int64) << BLOCK_BITS)
        data = pa.Array.from_buffers(pa.binary(), blocks, [
            None, pa.py_buffer((edges * 2).astype(np.int32)), pa.py_buffer(at.astype(np.uint16))])
        used = pa.array(np.flatnonzero(np.diff(edges)))
        return pa.RecordBatch.from_arrays([used.cast(pa.int32()), data.take(used)], names=["block", "places"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their block, so one block is counted at a time.
        current, counts = None, np.zeros(1 << BLOCK_BITS, np.int64)
        for batch in batches:
            for block, places in zip(batch["block"].to_pylist(), batch["places"]):
                if block != current:
                    if current is not None:
                        yield row(current, counts)
                    current, counts = block, np.zeros(1 << BLOCK_BITS, np.int64)
                counts += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=len(counts))
        if current is not None:
            yield row(current, counts)

    def row(block: int, counts: np.ndarray) -> pa.RecordBatch:
        level = np.searchsorted(np.array(thresholds), counts, "right").astype(np.uint8).reshape(-1, 4)
        packed = level[:, 0] | level[:, 1] << 2 | level[:, 2] << 4 | level[:, 3] << 6
        return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "levels": [packed.tobytes()]})

    found = (docs.mapInArrow(locate, "block int, places binary").repartition("block")
             .sortWithinPartitions("block").mapInArrow(add_up, "block int, levels binary"))
    size = 1 << (BLOCK_BITS - 2)
    for r in found.collect():  # one row per block
        levels.packed[r["block"] * size:(r["block"] + 1) * size] = np.frombuffer(r["levels"], np.uint8)
    return levels


