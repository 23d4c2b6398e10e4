"""Merkle manifest of a table: one root hash for all rows, and for every row the hashes that prove it belongs.

Each row's values are hashed to a leaf. The leaves of a group (a source, say)
stand in order, and every ``fanout`` consecutive ones become the hash of their
hashes, level by level, until one is left: the group's subroot. The subroots
become the root in the same way. Two copies of a dataset are equal if their
roots are; a changed row is found by folding its hash with its siblings'.

A level is a self-join: each node computes the index of the sibling in slot
zero by subtracting its own slot, meets that sibling there, and the
slot-zero rows emit the parents. Runs hold at most ``fanout`` nodes, so a
group with a third of all rows is spread like any other. The way back down
hands every node the siblings above it, so rows of one run share them until
the very last step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import materialise
from forecourt.operators.ranking import with_positions


# Hex digits of a hash.
_DIGITS = 64


def _value(column: Column) -> Column:
    """A value as text that cannot be mistaken for another: "-" for null, else its byte count, a colon and itself."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values in this order, as lower-case hex digits."""
    return F.sha2(F.concat(*map(_value, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all sibling hashes in ``path``, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Slot-zero nodes with all nodes of their run: (tree, first, size, run)."""
    slot = F.col("at") % fanout
    zero = nodes.where(slot == 0).select("tree", F.col("at").alias("first"), "size")
    sibling = nodes.select("tree", (F.col("at") - slot).alias("first"),
                           F.struct(slot.alias("slot"), "hash", "kept").alias("node"))
    return (zero.join(sibling, ["tree", "first"]).groupBy("tree", "first", "size")
            .agg(F.array_sort(F.collect_list("node"), lambda a, b: (a["slot"] - b["slot"]).cast("int")).alias("run")))


def _hashes(run: Column) -> Column:
    return F.array_join(F.transform(run, lambda node: node["hash"]), "")


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """(nodes of every level, runs of every level but the last), up to the level where each tree has one node."""
    levels, runs = [nodes], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs.append(materialise(_runs(levels[-1].where("size > 1"), fanout)))
        levels.append(runs[-1].select(
            "tree", (F.col("first") / fanout).cast("long").alias("at"),
            F.ceil(F.col("size") / fanout).alias("size"), F.sha2(_hashes(F.col("run")), 256).alias("hash"),
            F.lit(None).cast(nodes.schema["kept"].dataType).alias("kept")))
        largest = -(-largest // fanout)
    return levels, runs


def _last_nodes(levels: list[DataFrame]) -> DataFrame:
    """(tree, hash) of the one node that each tree comes down to."""
    ends = [nodes.where("size = 1").select("tree", "hash") for nodes in levels]
    return reduce(DataFrame.unionByName, ends)


def _paths(levels: list[DataFrame], runs: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(hash, kept, path) of the nodes of the lowest level, with the other columns of ``tops``.

    ``tops`` has for every tree the path from its last node on.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    below = None
    for k in reversed(range(len(levels))):
        here = levels[k].where("size = 1").join(tops, "tree").select("tree", "at", "hash", "kept", "path", *carried)
        if k < len(runs):
            above = below.select("tree", (F.col("at") * fanout).alias("first"), "path", *carried)
            opened = (runs[k].join(above, ["tree", "first"])
                      .select("tree", "first", "path", *carried, _hashes(F.col("run")).alias("all"), F.explode("run").alias("node")))
            cut = F.col("node.slot") * _DIGITS
            siblings = F.struct(F.substring("all", F.lit(1), cut).alias("before"),
                                F.substring("all", cut + _DIGITS + 1, F.length("all")).alias("after"))
            here = here.unionByName(opened.select(
                "tree", (F.col("first") + F.col("node.slot")).alias("at"), "node.hash", "node.kept",
                F.concat(F.array(siblings), "path").alias("path"), *carried))
        below = here
    return below.drop("tree", "at")


def merkle_manifest(docs: DataFrame, columns: list[str], group: str, order: str, keep: list[str] | None = None,
                    fanout: int = 16) -> DataFrame:
    """(the columns in ``keep``, leaf, subroot, root, path) of every row of ``docs``.

    A leaf hashes the values of ``columns``. Rows of one ``group`` value stand
    in ascending ``order``; groups stand in byte order, null first. ``path``
    has one element per level, from the leaf to the root: the hashes of the
    node's siblings ``before`` and ``after`` it. A run with one node still is
    hashed; a tree with one node is that node. ``keep`` is ``order`` alone by
    default. Nulls count as values of their own. Equal rows are leaves each,
    rows equal in ``order`` stand in order of their leaves. An empty table
    gives no rows.
    """
    keep = keep or [order]
    tree = _value(F.col(group))
    rows = materialise(docs.select(tree.alias("tree"), F.col(group).alias("group"), F.col(order).alias("order"),
                                   row_hash(*map(F.col, columns)).alias("hash"), F.struct(*keep).alias("kept")))
    placed = with_positions(rows, ["group", "order", "hash"], "position")
    spans = placed.groupBy("tree").agg(F.min("position").alias("begin"), F.count(F.lit(1)).alias("size"))
    nodes = materialise(placed.join(spans, "tree")
                        .select("tree", (F.col("position") - F.col("begin")).alias("at"), "size", "hash", "kept"))
    levels, runs = _levels(nodes, fanout)

    subroots = _last_nodes(levels).join(rows.select("tree", "group").distinct(), "tree")
    numbered = materialise(with_positions(subroots, ["group"], "position"))
    upper = numbered.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("at"),
                            F.lit(numbered.count()).cast("long").alias("size"), "hash",
                            F.struct(F.col("tree").alias("tree")).alias("kept"))
    upper_levels, upper_runs = _levels(upper, fanout)
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    root = _last_nodes(upper_levels).select("tree", no_path.alias("path"), F.col("hash").alias("root"))
    tops = materialise(_paths(upper_levels, upper_runs, root, fanout)
                       .select("kept.tree", "path", F.col("hash").alias("subroot"), "root"))
    return (_paths(levels, runs, tops, fanout)
            .select("kept.*", F.col("hash").alias("leaf"), "subroot", "root", "path"))
