"""Products with the most similar audience, within one percent of an exact search.

Products are divided by the nearest of some sampled directions, and each is first
compared with products of its own division only. Where all neighbours found there
have a similarity of 0.99 or more, no search could do one percent better. The
rest, products far from most others, are sought in every division that may hold
something better by more than one percent. However many products there are, only
so many can lie that far apart, so this second search stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventide.operators.behavior import PORTRAIT_COLUMNS
from eventide.sinks.tables import write_table

NEIGHBOURS = 5
EXACT_SHARE = 0.99  # of the similarity that an exact search finds
DIVISION, MOST_PIVOTS = 1000, 4096  # products per pivot, as long as there are not too many pivots
BLOCK = 4096  # products compared with each other in one task
SOUGHT = 20_000  # products sought in one pass


def matrix(directions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(directions, pa.ChunkedArray):
        directions = directions.combine_chunks()
    return directions.flatten().to_numpy().reshape(-1, len(PORTRAIT_COLUMNS))


def nearest(own: np.ndarray, own_ids: np.ndarray, others: np.ndarray, ids: np.ndarray,
            n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and similarities of the ``n`` most similar others of each row, itself left out."""
    for start in range(0, len(own), 256):
        alike = np.minimum(own[start:start + 256] @ others.T, 1.0)
        alike[own_ids[start:start + 256, None] == ids] = -1
        top = np.argpartition(-alike, min(n, len(ids) - 1), axis=1)[:, :n]
        for row, places in zip(alike, top):
            places = places[row[places] >= 0]
            places = places[np.argsort(-row[places], kind="stable")]
            yield ids[places], row[places]


def similar_products(profiles: DataFrame, out: str, n: int = NEIGHBOURS, division: int = DIVISION) -> DataFrame:
    """(product_id, rank_no, similar_id, similarity) of the ``n`` others most like each product.

    ``profiles`` has the audience counts and their norm, which is above 0 for
    products that take part. Intermediate tables go to ``out``.
    """
    direction = F.array(*(F.col(c) / F.sqrt("norm") for c in PORTRAIT_COLUMNS))
    products = write_table(profiles.where("norm > 0").select("product_id", direction.alias("direction")),
                           f"{out}/directions")
    n_pivots = min(MOST_PIVOTS, max(1, products.count() // division))
    sample = products.orderBy(F.xxhash64("product_id")).limit(n_pivots).collect()
    if not sample:
        return products.sparkSession.createDataFrame([], "product_id long, rank_no int, similar_id long, similarity double")
    pivots = np.array([r["direction"] for r in sample])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = matrix(batch["direction"]) @ pivots.T
            yield (batch.append_column("division", pa.array(alike.argmax(1), pa.int64()))
                   .append_column("to_pivot", pa.array(alike.max(1, initial=-1))))

    divided = write_table(products.mapInArrow(
        divide, "product_id long, direction array<double>, division long, to_pivot double"), f"{out}/divided")
    sizes = {r["division"]: r for r in divided.groupBy("division").agg(  # one row per pivot
        F.count("*").alias("size"), F.min("to_pivot").alias("widest")).collect()}
    parts = F.element_at(F.create_map(*(F.lit(v) for d, r in sizes.items() for v in (d, -(-r["size"] // BLOCK)))),
                         F.col("division"))

    def compare(block: pa.Table) -> pa.Table:
        own, ids = matrix(block["direction"]), block["product_id"].to_numpy()
        found = list(nearest(own, ids, own, ids, n))
        kind = pa.list_(pa.struct([("similar_id", pa.int64()), ("similarity", pa.float64())]))
        return pa.table({"product_id": block["product_id"], "direction": block["direction"],
                         "least": [float(s[-1]) if len(s) == n else -1.0 for _, s in found],
                         "found": pa.array([[{"similar_id": int(i), "similarity": float(x)} for i, x in zip(*f)]
                                            for f in found], kind)})

    compared = write_table(
        divided.groupBy("division", F.pmod(F.xxhash64("product_id"), parts).alias("part")).applyInArrow(
            compare, "product_id long, direction array<double>, least double, "
                     "found array<struct<similar_id: long, similarity: double>>"), f"{out}/compared")
    result = (compared.where(F.col("least") >= EXACT_SHARE)
              .select("product_id", F.posexplode("found").alias("rank_no", "near"))
              .select("product_id", "rank_no", "near.*"))
    widest = np.array([sizes[d]["widest"] if d in sizes else 1.0 for d in range(len(pivots))])
    for rows in in_blocks(compared.where(F.col("least") < EXACT_SHARE).select("product_id", "direction", "least")):
        result = result.unionByName(seek(divided, rows, pivots, widest, n))
    return result


def in_blocks(rows: DataFrame, size: int = SOUGHT) -> Iterator[list[Row]]:
    held: list[Row] = []
    for row in rows.toLocalIterator():
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def seek(divided: DataFrame, rows: list[Row], pivots: np.ndarray, widest: np.ndarray, n: int) -> DataFrame:
    """The ``n`` products most like each of ``rows``, from all divisions that may matter."""
    sought, ids = np.array([r["direction"] for r in rows]), np.array([r["product_id"] for r in rows])
    least = np.array([r["least"] for r in rows])
    # Nothing in a division is closer than its pivot's angle less the angle of its widest member.
    angle = np.arccos(np.clip(sought @ pivots.T, -1, 1)) - np.arccos(np.clip(widest, -1, 1)) - 1e-7
    may_matter = np.cos(np.maximum(angle, 0)) * EXACT_SHARE > least[:, None]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, others = matrix(batch["direction"]), batch["product_id"].to_numpy()
            division = batch["division"].to_numpy()
            for d in np.unique(division):
                inside, who = division == d, np.flatnonzero(may_matter[:, d])
                if len(who):
                    found = list(nearest(sought[who], ids[who], directions[inside], others[inside], n))
                    sizes = [len(i) for i, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[who], sizes)), pa.array(np.concatenate([i for i, _ in found])),
                         pa.array(np.concatenate([s for _, s in found]))],
                        names=["product_id", "similar_id", "similarity"])

    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "similar_id")
    return (divided.select("product_id", "direction", "division")
            .mapInArrow(look, "product_id long, similar_id long, similarity double")
            .withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= n)
            .select("product_id", (F.col("rank_no") - 1).alias("rank_no"), "similar_id", "similarity"))
