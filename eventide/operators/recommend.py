"""Products that fit a shopper's profile and that they have not acted on yet.

Products of the same country, color and style fit a shopper equally well. So only
these kinds are scored for each shopper, and products are looked up in the best
kinds alone, the most popular first, until enough of them are new to the shopper.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventide.operators.similar import in_blocks
from eventide.sinks.tables import write_table

DIMENSIONS = ("country", "color", "style")
PICKS = 5
KINDS = 50_000  # scored in one pass


def recommend_products(pairs: DataFrame, portrait: DataFrame, products: DataFrame, out: str,
                       n: int = PICKS, kinds_at_once: int = KINDS) -> DataFrame:
    """(user_id, product_id, match, rank_no) of the ``n`` best new products for each shopper.

    ``pairs`` has the number of events ``times`` per user_id and product_id,
    ``portrait`` those per user_id, dimension and value. A product's match is the
    sum of the shopper's times for its three attributes, and must be above 0.
    Equal matches go by popularity, then by product_id. Intermediate tables go to
    ``out``.
    """
    uses = pairs.groupBy("product_id").agg(F.sum("times").alias("uses"))
    kind = F.to_json(F.struct(*DIMENSIONS)).alias("kind")  # leaves out nulls
    catalog = write_table(products.select("product_id", *DIMENSIONS, kind).join(uses, "product_id", "left")
                          .withColumn("uses", F.coalesce("uses", F.lit(0))), f"{out}/catalog")
    first = F.struct((-F.col("uses")).alias("uses"), "product_id")
    kinds = catalog.groupBy("kind", *DIMENSIONS).agg(F.count("*").alias("size"), F.min(first).alias("first"))
    known = pairs.join(catalog.select("product_id", "kind"), "product_id").groupBy("user_id", "kind").count()
    # One row per shopper: as many entries as there are attribute values and kinds.
    shoppers = (portrait.groupBy("user_id").agg(F.collect_list(F.struct("dimension", "value", "times")).alias("likes"))
                .join(known.groupBy("user_id").agg(F.collect_list(F.struct("kind", "count")).alias("known")), "user_id"))
    shoppers = write_table(shoppers, f"{out}/shoppers")
    opened = None
    for rows in in_blocks(kinds, kinds_at_once):
        part = open_kinds(shoppers, rows, n)
        opened = part if opened is None else opened.unionByName(part)
    if opened is None:
        return products.sparkSession.createDataFrame([], "user_id long, product_id long, match long, rank_no int")
    opened = write_table(opened, f"{out}/opened")
    deepest = opened.agg(F.max("depth")).first()[0] or 0
    popular = Window.partitionBy("kind").orderBy(F.col("uses").desc(), "product_id")
    shelf = (catalog.select("kind", "product_id", "uses").withColumn("place", F.row_number().over(popular))
             .where(F.col("place") <= deepest))
    best = Window.partitionBy("user_id").orderBy(F.col("match").desc(), F.col("uses").desc(), "product_id")
    return (opened.select("user_id", "match", "kind", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("place"))
            .join(shelf, ["kind", "place"])
            .join(pairs.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
            .withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= n)
            .select("user_id", "product_id", "match", (F.col("rank_no") - 1).alias("rank_no")))


def open_kinds(shoppers: DataFrame, kinds: list[Row], n: int) -> DataFrame:
    """The kinds that may hold a shopper's best ``n`` new products, and how deep to look.

    From the best kind down, two things end the search: better kinds hold enough
    new products, or enough kinds before are wholly new to the shopper, as their
    most popular products come first then.
    """
    kinds = sorted(kinds, key=lambda r: tuple(r["first"]))  # of equal matches the most popular first
    names = pa.array([r["kind"] for r in kinds])
    number = {r["kind"]: i for i, r in enumerate(kinds)}
    size = np.array([r["size"] for r in kinds])
    code: dict[tuple[str, str | None], int] = {}
    values = np.array([[code.setdefault((d, r[d]), len(code)) for d in DIMENSIONS] for r in kinds])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, picked, matches, depths = [], [], [], []
            for user, likes, known in zip(*(batch[c].to_pylist() for c in ("user_id", "likes", "known"))):
                times = np.zeros(len(code), np.int64)
                for like in likes:
                    if (at := code.get((like["dimension"], like["value"]))) is not None:
                        times[at] = like["times"]
                seen = np.zeros(len(size), np.int64)
                for k in known:
                    if k["kind"] in number:
                        seen[number[k["kind"]]] = k["count"]
                match = times[values].sum(1)
                order = np.argsort(-match, kind="stable")
                order = order[:np.count_nonzero(match)]
                new = np.cumsum(size[order] - seen[order])
                level = np.searchsorted(-match[order], -match[order])  # where equal matches begin
                before = np.where(level > 0, new[level - 1], 0)
                fresh = np.cumsum(seen[order] == 0) - (seen[order] == 0)
                order = order[(before < n) & (fresh < n)]
                users += [user] * len(order)
                picked.append(order)
                matches.append(match[order])
                depths.append(np.minimum(size[order], n + seen[order]))
            if users:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(users, pa.int64()), names.take(pa.array(np.concatenate(picked))),
                     pa.array(np.concatenate(matches)), pa.array(np.concatenate(depths), pa.int32())],
                    names=["user_id", "kind", "match", "depth"])

    return shoppers.mapInArrow(score, "user_id long, kind string, match long, depth int")
