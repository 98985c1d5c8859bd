"""A tamper-evident manifest of a table: one hash tree per group, and one over them.

Every parent keeps a copy of its hash state from before each child. To learn what
the root would be with another child, the state from before that child goes on
with the replacement and the siblings to its right; those to its left are never
hashed again.

Digests are 64 hexadecimal characters. Trees are built in pieces of three levels,
so a task never holds more than 4,096 leaves, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import land

RUN = 16  # children of a node
LEVELS = 3  # that one task builds
PIECE = RUN ** LEVELS
HEX = 64

NODES = "tree long, position long, size long, digest string"
PATHS = "tree long, position long, path array<struct<slot: int, children: string>>"


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value as its byte count, a colon and its text; null as ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


class Parent:
    """A node with the digests of its children and the hash state before each."""

    def __init__(self, children: bytes):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for at in range(0, len(children), HEX):
            self.states.append(state.copy())
            state.update(children[at:at + HEX])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """This node's digest if the child in ``slot`` were ``replacement``."""
        state = self.states[slot].copy()
        state.update(replacement + self.children[(slot + 1) * HEX:])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[:slot * HEX] + self.children[(slot + 1) * HEX:]


def height(size: int) -> int:
    """Levels above the leaves of a tree; a lone leaf has none."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents of consecutive nodes, level by level."""
    row, grown = "".join(digests).encode(), []
    for _ in range(levels):
        grown.append([Parent(row[i:i + RUN * HEX]) for i in range(0, len(row), RUN * HEX)])
        row = b"".join(p.digest for p in grown[-1])
    return grown


def place(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, ``position`` (from 0) and ``size``: their place in their group.

    Rows are dealt by ranges of (group, order), so a large group is spread over
    many tasks; what each range holds of a group gives the place of its first row.
    """
    keys = [F.col(c).asc_nulls_first() for c in group + order]
    rows = land(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("row", F.monotonically_increasing_id()), "manifest_rows")
    rows = rows.withColumn("part", F.shiftrightunsigned("row", 33))
    whole = Window.partitionBy(*group)
    parts = (rows.groupBy(*group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select(*(F.col(c).alias(f"of_{c}") for c in group), F.col("part").alias("of_part"),
                     F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                     (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    same = F.col("part") == F.col("of_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return (rows.join(parts, same).withColumn("position", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift", "of_part", *(f"of_{c}" for c in group)))


def piece() -> Column:
    return F.floor(F.col("position") / PIECE).cast("long").alias("piece")


def climb(nodes: DataFrame) -> DataFrame:
    """The nodes three levels up, or the tops of smaller trees."""
    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        size = rows["size"][0].as_py()
        grown = grow(rows["digest"].to_pylist(), min(LEVELS, height(size)))
        return pa.table({"tree": rows["tree"][:1], "position": pa.array([rows["position"][0].as_py() // PIECE]),
                         "size": pa.array([-(-size // PIECE)]), "digest": [grown[-1][0].digest.decode()]})

    grown = nodes.where("size > 1").groupBy("tree", piece()).applyInArrow(top, NODES)
    return grown.unionByName(nodes.where("size = 1"))


def rounds(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every third level, from the leaves to the one top of each tree."""
    found = [leaves.select("tree", "position", "size", "digest")]
    while len(found) == 1 or (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(land(climb(found[-1]), "manifest_nodes"))
    return found


def path_above(rows: pa.Table) -> list[dict]:
    return rows["path"][0].as_py()


def descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path from each node to the root: its slot and the children, level by level.

    ``above`` has the paths of the nodes three levels up.
    """
    def paths(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, rest = rows.sort_by("position"), path_above(upper)
        grown = grow(rows["digest"].to_pylist(), min(LEVELS, height(rows["size"][0].as_py())))
        found = [[{"slot": i // RUN ** k % RUN, "children": level[i // RUN ** (k + 1)].children.decode()}
                  for k, level in enumerate(grown)] + rest for i in range(rows.num_rows)]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.string())]))
        return pa.table({"tree": rows["tree"], "position": rows["position"], "path": pa.array(found, kind)})

    return nodes.groupBy("tree", piece()).cogroup(above.groupBy("tree", "position")).applyInArrow(paths, PATHS)


def paths_below(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the nodes of ``levels[0]``, given those of the tops."""
    for nodes in reversed(levels[:-1]):
        above = land(descend(nodes, above), "manifest_paths")
    return above


def verify(records: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Check each record against the root of the manifest over all of them.

    ``records`` has ``leaf``, the digest that went into the manifest, and
    ``found``, the digest of the record as it is now (null: unchanged). The
    leaves of a ``group`` are in ascending ``order``, and groups are in order as
    well, nulls first. Returns (order, leaf, subroot, root, proof_sha256,
    folded_root, verified): the tops of the group's tree and of all, a digest of
    the siblings on the way up, and the root that follows from ``found``.

    Records that are equal in group and order are put in order of their digests.
    Without records there is no root and no row. Other columns are not read.
    """
    records = land(records.select(F.col(group).alias("group"), F.col(order).alias("key"), "leaf", "found"),
                   "manifest_leaves")
    leaves = place(records, ["group"], ["key", "leaf", "found"])
    trees = rounds(leaves.withColumnRenamed("leaf", "digest"))
    groups = land(place(trees[-1].select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), "digest"),
                        ["all"], ["group_tree"]), "manifest_groups")
    over = rounds(groups)
    root = over[-1].select("tree", "position", F.array().cast("array<struct<slot: int, children: string>>")
                           .alias("path"))
    above = (paths_below(over, root).join(groups.select("position", "group_tree"), "position")
             .select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("position"), "path"))
    above = paths_below(trees[1:], above)
    schema = (f"`{order}` {records.schema['key'].dataType.simpleString()}, leaf string, subroot string, "
              "root string, proof_sha256 string, folded_root string, verified boolean")

    def fold(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        leaf, levels = rows["leaf"].to_pylist(), height(rows["size"][0].as_py())
        grown = grow(leaf, min(LEVELS, levels))
        rest = [(Parent(step["children"].encode()), step["slot"]) for step in path_above(upper)]
        tops = [*(level[0].digest.decode() for level in grown[-1:]), *(p.digest.decode() for p, _ in rest)]
        subroot = leaf[0] if levels == 0 else tops[max(0, levels - LEVELS)]
        root = tops[-1] if tops else subroot
        proofs, folded = [], []
        for i, now in enumerate(rows["found"].to_pylist()):
            value, siblings = (now or leaf[i]).encode(), hashlib.sha256()
            inside = [(level[i // RUN ** (k + 1)], i // RUN ** k % RUN) for k, level in enumerate(grown)]
            for parent, slot in inside + rest:
                value = parent.fold(slot, value)
                siblings.update(parent.siblings(slot))
            proofs.append(siblings.hexdigest())
            folded.append(value.decode())
        n = rows.num_rows
        return pa.table({order: rows["key"], "leaf": rows["leaf"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return (leaves.select("tree", "position", "size", "key", "leaf", "found").groupBy("tree", piece())
            .cogroup(above.groupBy("tree", "position")).applyInArrow(fold, schema))
