"""The Merkle manifest against a plain one built row by row. The texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from forecourt.llm.manifest import fold, merkle_manifest, proof_hash, row_hash

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def plain_path(levels: list[list[str]], at: int, fanout: int) -> list[tuple[str, str]]:
    path = []
    for nodes in levels[:-1]:
        run = nodes[at // fanout * fanout:at // fanout * fanout + fanout]
        path.append(("".join(run[:at % fanout]), "".join(run[at % fanout + 1:])))
        at //= fanout
    return path


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_a_plain_tree(spark, fanout):
    sizes = {None: 5, "": 1, "-": 17, "a": 260, "é": 16, "z": 33, "Z": 2}
    rows = [(1000 * k + i, source, None if i % 7 == 0 else f"text {i}" * (i % 3))
            for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("hash", F.lit("a clashing name"))
    got = {r.doc_id: r for r in merkle_manifest(docs, COLUMNS, "source", "doc_id", fanout=fanout)
           .withColumn("proof", proof_hash(F.col("path"))).withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(r) for r in rows if r[1] == s], fanout) for s in order}
    top = plain_tree([trees[s][-1][0] for s in order], fanout)
    assert len(got) == len(rows)
    for k, source in enumerate(order):
        for at, row in enumerate(r for r in rows if r[1] == source):
            path = plain_path(trees[source], at, fanout) + plain_path(top, k, fanout)
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (leaf_of(row), trees[source][-1][0], top[-1][0])
            assert [tuple(p) for p in found.path] == path and found.folded == found.root
            assert found.proof == digest(*(a + b for a, b in path))


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    now = docs.withColumn("now", row_hash(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))))
    rows = merkle_manifest(now, COLUMNS, "source", "doc_id", ["doc_id", "now"])
    bad = rows.where(fold(F.col("now"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [7]


def test_repeated_rows_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, None)], "doc_id long, source string, text string")
    rows = merkle_manifest(docs, COLUMNS, "source", "doc_id").collect()
    assert len(rows) == 3 and {r.root for r in rows} == {digest(leaf_of((None,) * 3), *[leaf_of((1, None, "a"))] * 2)}
    alone = merkle_manifest(docs.where("doc_id is null"), COLUMNS, "source", "doc_id").collect()
    assert [(r.leaf == r.subroot == r.root, r.path) for r in alone] == [(True, [])]
    assert merkle_manifest(docs.limit(0), COLUMNS, "source", "doc_id").count() == 0
