"""A Merkle manifest of a dataset: a hash that vouches for every row, and a witness for each row.

The rows of a group, in the order of their keys, are the leaves of a tree in which every run of
``ARITY`` consecutive nodes has one parent; the groups' roots form a last tree.  Whoever knows the
root can check any row with its witness: the hashes beside the path from the row to the root.

Leaves are appended in blocks that end where a subtree ends, so all blocks are built side by side.
A new leaf gets a partial witness at once, and each later sibling that completes a run extends it.
The blocks' roots are appended in the same way, and so on until a group has a single node; a
leaf's witness then goes on with that of its block.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskwell.llm.common import stored
from maskwell.operators.integrity import key_ranges

ARITY = 8
HEIGHT = 4  # levels of a block, which has up to 8^4 nodes
PATH = "array<struct<left string, right string>>"


def leaf(*values: Column | str) -> Column:
    """The hash of a row: of the UTF-8 length and text of each value, ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof(path: Column) -> Column:
    """One hash over all siblings of a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf leads to by its witness."""
    return F.aggregate(path, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


class Block:
    """A tree that grows at its right end.

    ``open`` has the nodes of each level that still wait for siblings, with the witnesses of
    the leaves below them."""

    def __init__(self, height: int):
        self.height = height
        self.open: list[list[tuple[str, list]]] = [[] for _ in range(height + 1)]

    def append(self, node: str) -> list[tuple[str, str]]:
        """Add a leaf; returns its witness, which grows as later siblings come."""
        witness: list[tuple[str, str]] = []
        self._add(0, node, [witness])
        return witness

    def _add(self, level: int, node: str, witnesses: list) -> None:
        self.open[level].append((node, witnesses))
        if level < self.height and len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        whole = "".join(node for node, _ in run)
        for i, (node, witnesses) in enumerate(run):
            step = whole[:i * len(node)], whole[(i + 1) * len(node):]
            for witness in witnesses:
                witness.append(step)
        self._add(level + 1, sha256(whole.encode()).hexdigest(), [w for _, below in run for w in below])

    def close(self) -> str:
        """Complete the last runs, which may be short, and return the root."""
        for level in range(self.height):
            if self.open[level]:
                self._complete(level)
        return self.open[self.height][0][0]


def _height(nodes: int) -> int:
    """Levels above ``nodes`` leaves."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // ARITY), height + 1
    return height


def _build(nodes: pa.Table, height: int) -> pa.Table:
    """The root of a block and the witness of each of its nodes."""
    nodes = nodes.sort_by("position")
    block = Block(min(height, _height(nodes["total"][0].as_py())))
    paths = [block.append(node) for node in nodes["node"].to_pylist()]
    root = block.close()
    sides = [pa.array([step[i] for path in paths for step in path], pa.string()) for i in (0, 1)]
    path = pa.ListArray.from_arrays(pa.array([i * block.height for i in range(len(paths) + 1)], pa.int32()),
                                    pa.StructArray.from_arrays(sides, ["left", "right"]))
    return nodes.select(["tree", "position"]).append_column("block_root", pa.array([root] * len(paths))).append_column(
        "path", path)


def _grow(nodes: DataFrame, height: int) -> DataFrame:
    """``tree, position, root, path`` for the nodes (``tree, position, total, node``) of many trees."""
    size = ARITY**height
    block = F.floor(F.col("position") / size).alias("block")
    built = stored(nodes.groupBy("tree", block).applyInArrow(
        lambda block: _build(block, height), f"tree long, position long, block_root string, path {PATH}"), "merkle_blocks")
    if nodes.where(F.col("total") > size).isEmpty():
        return built.withColumnRenamed("block_root", "root")
    total = F.ceil(F.col("total") / size).alias("total")
    blocks = (nodes.where(F.col("position") % size == 0).select("tree", "position", total)
              .join(built, ["tree", "position"]).select("tree", block.alias("position"), "total", F.col("block_root").alias("node")))
    above = _grow(stored(blocks, "merkle_roots"), height).select("tree", F.col("position").alias("block"), "root", F.col("path").alias("rest"))
    return (built.withColumn("block", block).join(above, ["tree", "block"])
            .select("tree", "position", "root", F.concat("path", "rest").alias("path")))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``position``, their place in their group by key, and ``total``, its rows.

    Ranges of the key are numbered side by side, and their counts give each range its start."""
    number = F.coalesce(F.col("id").cast("double"), F.lit(-sys.float_info.max))
    ranges = max(2, int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    leaves = key_ranges(leaves.withColumn("number", number), "number", ranges).withColumnRenamed("__range", "range")
    before = Window.partitionBy("tree").orderBy("range")
    starts = (leaves.groupBy("tree", "range").agg(F.count("*").alias("n"))
              .select("tree", "range", (F.sum("n").over(before) - F.col("n")).alias("start"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("total")))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy("id", "leaf"))
    return (leaves.withColumn("place", place).join(starts, ["tree", "range"])
            .withColumn("position", F.col("start") + F.col("place") - 1).drop("number", "range", "place", "start"))


def manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang",
             carry: Sequence[str] = (), height: int = HEIGHT) -> DataFrame:
    """``key, leaf, subroot, root, path`` and the columns of ``carry`` for every row.

    ``leaf`` is the hash of the row's ``columns``, ``subroot`` vouches for its group and ``root``
    for all.  ``path`` is the witness: for each level, the hashes of the siblings before and after
    the node.  ``fold(leaf, path)`` gives the root.

    Null keys come first, and rows with equal keys in the order of their hashes.  Null is a group
    like any other and comes first.  The keys are numbers.  An empty table has no root.
    ``height`` sets the size of the blocks and changes no result."""
    kinds = docs.select(F.col(group).alias("kind")).distinct()
    # one row for each group
    kinds = stored(kinds.select("kind", (F.row_number().over(Window.orderBy("kind")) - 1).cast("long").alias("tree")),
                   "merkle_groups")
    rows = docs.select(F.col(key).alias("id"), F.col(group).alias("of"), leaf(*columns).alias("leaf"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    leaves = stored(rows.join(kinds, F.col("of").eqNullSafe(F.col("kind"))).drop("of", "kind"), "merkle_leaves")
    leaves = stored(_numbered(leaves), "merkle_positions")
    trees = _grow(leaves.select("tree", "position", "total", F.col("leaf").alias("node")), height)
    trees = trees.withColumnRenamed("root", "subroot")
    groups = trees.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(kinds.count()).cast("long").alias("total"),
        F.col("subroot").alias("node"))
    top = _grow(stored(groups, "merkle_subroots"), height).select(F.col("position").alias("tree"), "root", F.col("path").alias("rest"))
    return (leaves.join(trees, ["tree", "position"]).join(top, "tree")
            .select(F.col("id").alias(key), "leaf", "subroot", "root", F.concat("path", "rest").alias("path"),
                    *[F.col("carried")[c].alias(c) for c in carry]))
