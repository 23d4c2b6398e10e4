"""Near-duplicate documents through an inverted join on MinHash signature coordinates.

1. Every text becomes the set of its word shingles and a MinHash signature of
   ``COORDINATES`` values. Texts with equal sets are one class from here on,
   so copies cost nothing further.
2. Classes are posted under the values of three coordinates at a time. Two
   classes count as candidates when at least ``MATCHES`` coordinates collide.
   The coordinates are dealt into ``GROUPS`` groups, so few that one of them
   then holds three collisions: only threes within a group need a list, and
   unrelated texts seldom share one.
3. Lists are not expanded into pairs. Each list has a leader, its first class,
   and every member is compared with it on the full shingle sets. Members that
   turn out too far from their leader are compared with the leader's other
   members by signature, in blocks of bounded size. Only candidates that no link
   joins yet are then compared on their texts, and a block returns only as many
   links as join its members up.
4. The links' connected components, spread back over the copies, are the result.

At the default similarity of 0.8, a pair exactly on the threshold is missed
with a probability below one in 100,000 (the chance of fewer than 15
collisions in 32); every link that is reported was confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import components
from forecourt.llm.text import blocks, mix, shingles, words
from forecourt.operators.common import materialise

COORDINATES = 32
MATCHES = 15
GROUPS = (MATCHES - 1) // 2
MEMBERS_PER_BLOCK = 256
SIGNATURES_PER_BLOCK = 4096


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for block in blocks(texts):
        hashes, row = shingles(words(block), block.rows, size)
        cut = np.searchsorted(row, np.arange(block.rows + 1))
        for i in range(block.rows):
            yield np.unique(hashes[cut[i]:cut[i + 1]])


def signature(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash values as 32-bit integers; long sets are taken in pieces of bounded size."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 8192):
        low = np.minimum(low, np.multiply.outer(multipliers, values[at:at + 8192]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _profile(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            counts, keys, marks = [], [], []
            for values in shingle_sets(batch.column(1), size):
                counts.append(len(values))
                order = np.arange(1, len(values) + 1, dtype=np.uint64)
                keys.append(int(mix(values * (order * np.uint64(2) + np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
                marks.append(signature(values, multipliers))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(marks) + 1) * COORDINATES, pa.int32()),
                                             pa.array(np.concatenate(marks) if marks else [], pa.int32()))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), lists],
                                  ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirm(size: int, percent: int):
    """Compare a leader's text with those of one block of its members."""
    def run(table: pa.Table) -> pa.Table:
        names = table.column("member").to_numpy()
        leader = int(np.flatnonzero(names == table.column("leader")[0].as_py())[0])
        own = next(shingle_sets(table.column("text").slice(leader, 1), size))
        linked = [_similar(own, member, percent) for member in shingle_sets(table.column("text"), size)]
        return table.select(["leader", "member"]).append_column("linked", pa.array(linked, pa.bool_())) \
            .filter(pa.array(names != names[leader]))
    return run


def _meet(part_size: int):
    """Parts of a block whose texts must be compared: ``part_size`` queries at most against as many members.

    Only candidates that lie in different components are taken.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("component")
        component = table.column("component").to_numpy()
        marks = np.ascontiguousarray(pc.list_flatten(table.column("signature")).to_numpy().reshape(-1, COORDINATES).T)
        n, part = len(component), np.arange(len(component)) // part_size
        asked, met = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(np.asarray(table.column("query"))):
            agree = (marks == marks[:, i:i + 1]).sum(axis=0, dtype=np.uint8)
            near = np.flatnonzero((agree >= MATCHES) & (component != component[i]))
            pair_of_parts = part[i] * n + part[near]
            asked.append(np.unique(pair_of_parts) * n + i)
            met.append(pair_of_parts * n + near)
        asked = np.unique(np.concatenate(asked))
        placed = np.union1d(asked, np.concatenate(met))
        return (table.select(["leader", "stray_block", "block", "member", "component"]).take(pa.array(placed % n))
                .append_column("part", pa.array(placed // n)).append_column("query", pa.array(np.isin(placed, asked))))
    return run


def _join_up(size: int, percent: int):
    """Links that join up the components in one part of a block: its queries against all its members."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, group = table.column("member").to_numpy(), table.column("component").to_numpy().copy()
        sets = list(shingle_sets(table.column("text"), size))
        lengths = np.array([len(s) for s in sets])
        joined = np.concatenate(sets)
        cut = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        left, right = [], []
        for i in np.flatnonzero(np.asarray(table.column("query"))):
            at = np.minimum(np.searchsorted(sets[i], joined), lengths[i] - 1)
            common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), cut)
            for j in np.flatnonzero(100 * common >= percent * (lengths + lengths[i] - common)):
                if group[i] != group[j]:
                    left.append(ids[i])
                    right.append(ids[j])
                    group[group == group[i]] = group[j]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})
    return run


def _collisions(a: str, b: str) -> Column:
    """How many coordinates of two signatures agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _stars(classes: DataFrame) -> DataFrame:
    """(leader, member) pairs of the lists of classes with three values of a group in common."""
    threes = [three for group in range(GROUPS) for three in combinations(range(group, COORDINATES, GROUPS), 3)]
    keys = F.array(*[F.xxhash64(F.lit(i), *[F.col("values")[k] for k in three]) for i, three in enumerate(threes)])
    posts = classes.select("doc_id", F.explode(keys).alias("key")).repartition("key")
    leaders = posts.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    return (posts.join(leaders, "key").select("leader", F.col("doc_id").alias("member"))
            .where(F.col("leader") != F.col("member")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored. Two documents are linked when their sets of ``shingle_words``-word
    shingles (A-Z lower-cased) have at least ``percent`` per cent of their
    union in common. ``component_id`` is the smallest doc_id reachable over
    links, the document itself included, and ``kept`` marks that document.
    A text with fewer words counts as one shingle; a null text or one without
    words has no shingles and is linked with nothing. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = materialise(texts.mapInArrow(_profile(shingle_words),
                                            "doc_id long, n_shingles long, set_key long, signature array<int>"))
    filled = profiles.where(F.col("n_shingles") > 0)
    same_set = filled.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("class_id"))
    members = filled.join(same_set, ["n_shingles", "set_key"]).select("doc_id", "class_id")
    classes = materialise(profiles.join(same_set.select(F.col("class_id").alias("doc_id")), "doc_id")
                          .select("doc_id", F.col("signature").alias("values")))

    stars = _stars(classes)
    pairs = materialise(stars.join(classes.toDF("leader", "leader_values"), "leader")
                        .join(classes.toDF("member", "member_values"), "member")
                        .select("leader", "member",
                                (_collisions("leader_values", "member_values") >= MATCHES).alias("candidate")))
    candidates = pairs.where("candidate").select("leader", "member")
    # A leader's text goes once to every block of its members, instead of along with each of them.
    block_of = F.pmod(F.xxhash64("member"), F.ceil(F.col("members") / MEMBERS_PER_BLOCK)).cast("int")
    blocked = (candidates.join(candidates.groupBy("leader").agg(F.count(F.lit(1)).alias("members")), "leader")
               .select("leader", block_of.alias("block"), "member"))
    heads = blocked.select("leader", "block").distinct().select("leader", "block", F.col("leader").alias("member"))
    compared = materialise(blocked.unionAll(heads).join(texts.toDF("member", "text"), "member")
                           .select("leader", "block", "member", "text").groupBy("leader", "block")
                           .applyInArrow(_confirm(shingle_words, percent), "leader long, member long, linked boolean"))
    links = compared.where("linked").select(F.col("leader").alias("a"), F.col("member").alias("b"))

    near = compared.where("linked").select("leader", "member", F.lit(False).alias("apart"))
    apart = (pairs.join(compared.where("linked"), ["leader", "member"], "left_anti")
             .select("leader", "member", F.lit(True).alias("apart")))
    sizes = near.unionAll(apart).groupBy("leader").agg(F.count(F.lit(1)).alias("members"),
                                                       F.count_if("apart").alias("strays"))
    open_stars = sizes.where((F.col("strays") > 0) & (F.col("members") > 1))
    joined = components(links)
    marks = (classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select(F.col("doc_id").alias("member"), F.coalesce("component", "doc_id").alias("component"),
                     F.col("values").alias("signature")))
    more = _rim_links(near.unionAll(apart).join(open_stars, "leader"), marks, texts, shingle_words, percent)

    reached = components(joined.unionAll(more))
    return (profiles.join(members, "doc_id", "left")
            .join(reached.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _rim_links(rows: DataFrame, marks: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links of members that are apart from their leader, found block by block.

    The strays of a star form blocks of bounded size, and so do all its
    members; each block of strays meets each block of members in a group of its own.
    """
    def of(count: str) -> Column:
        return F.ceil(F.col(count) / SIGNATURES_PER_BLOCK).cast("int")

    spread = F.xxhash64("member")
    strays = (rows.where("apart").withColumn("stray_block", F.pmod(spread, of("strays")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), of("members") - 1))))
    others = (rows.withColumn("block", F.pmod(spread, of("members")).cast("int"))
              .withColumn("stray_block", F.explode(F.sequence(F.lit(0), of("strays") - 1))))
    group = ["leader", "stray_block", "block"]
    # A stray that falls into both blocks of a group is needed once.
    placed = (strays.select(*group, "member", F.lit(True).alias("query"))
              .unionAll(others.select(*group, "member", F.lit(False).alias("query")))
              .groupBy(*group, "member").agg(F.max("query").alias("query")))
    met = (placed.join(marks, "member").select(*group, "member", "query", "component", "signature").groupBy(*group)
           .applyInArrow(_meet(MEMBERS_PER_BLOCK), "leader long, stray_block int, block int, member long, component long, "
                                                   "part long, query boolean"))
    return (met.join(texts.toDF("member", "text"), "member").select(*group, "part", "member", "component", "query", "text")
            .groupBy(*group, "part").applyInArrow(_join_up(shingle_words, percent), "a long, b long"))
