"""Mix sources to target weights under a token budget.

Documents hang in a tree, such as domain, language, source. The budget flows
from the root to the leaves by weight. A branch never gets more than its
documents can give in the allowed number of epochs; what it leaves is shared
among its siblings by weight, and only what all siblings together cannot take
goes back to the level above. Each leaf then reads its documents in a seeded
order, a new one for each epoch, until its budget is used.

Everything is DataFrame expressions. A leaf's running sum of tokens is taken
over buckets of the seeded order and then inside a bucket; both grow with the
square root of the leaf, so a source with a third of all rows fills no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.common import materialise

# Leaf budgets are sent to every executor up to this many rows (a few megabytes); beyond, Spark joins by shuffle.
BROADCAST_LEAVES = 50_000


def word_count(text: str) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _named_weight(level: str, weights: dict[str, dict[str | None, float]]) -> Column:
    """The weight that a value of ``level`` is named with, null for a value without an entry of its own."""
    named = {value: weight for value, weight in weights[level].items() if value is not None}
    if not named:
        return F.lit(None).cast("double")
    return F.element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), F.col(level)).cast("double")


def _weight(level: str, parent: list[str], weights: dict[str, dict[str | None, float]]) -> Column:
    if not weights.get(level):
        return F.lit(1.0)
    own = _named_weight(level, weights)
    others = F.count(F.when(own.isNull(), 1)).over(Window.partitionBy(*parent, F.lit(0)))
    return F.coalesce(own, F.lit(float(weights[level].get(None, 0.0))) / F.greatest(others, F.lit(1)))


def _weighted(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]]) -> DataFrame:
    """The leaves that can be read: none of the branches above them weighs nothing."""
    for level in levels:
        if weights.get(level):
            rest = F.lit(float(weights[level].get(None, 0.0)))
            leaves = leaves.where(F.coalesce(_named_weight(level, weights), rest) > 0)
    return leaves


def _share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Give each parent's ``budget`` to its children by ``weight``, none above its ``capacity``.

    Children are filled in order of capacity per weight. Before child i, the
    level that the rest could reach is (budget - capacities before) / (weights
    from i on); its maximum is where the water stands.
    """
    order = Window.partitionBy(*parent, F.lit(0)).orderBy("fill", *[c for c in children.columns if c not in parent][:1])
    before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
    onwards = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("reach").over(Window.partitionBy(*parent, F.lit(0)))
    return (children.where(F.col("weight") > 0).withColumn("fill", F.col("capacity") / F.col("weight"))
            .withColumn("reach", (F.col("budget") - F.coalesce(before, F.lit(0.0))) / onwards)
            .withColumn("budget", F.least(F.col("capacity"), F.col("weight") * level)).drop("fill", "reach"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]], target: float,
                 epochs: int) -> DataFrame:
    """(levels..., tokens, docs, budget): how many tokens each leaf gives. ``leaves`` has its tokens and docs."""
    leaves = _weighted(leaves, levels, weights)  # else a branch would be given a budget for tokens that are never read
    budgets = None
    for depth in range(1, len(levels) + 1):
        parent = levels[:depth - 1]
        nodes = (leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * float(epochs)).alias("capacity"))
                 .withColumn("weight", _weight(levels[depth - 1], parent, weights)))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(target)))
        else:
            nodes = nodes.join(budgets, parent)
        # Level names come first in each table, so the tie-break of equal fills is the child's own name.
        nodes = nodes.select(levels[depth - 1], *parent, "capacity", "weight", "budget")
        budgets = _share_out(nodes, parent).select(*levels[:depth], "budget")
    return leaves.join(budgets, levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]], share: float = 0.5,
                epochs: int = 2, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """(doc_id, levels..., epoch, n_tokens, taken_tokens): the documents to read, once per epoch that reads them.

    ``docs`` needs ``doc_id`` (unique) and the columns named by ``levels``,
    from the root's children to the leaves; a null there is a value of its
    own, "(none)". ``weights`` maps a level to weights by value: a level without an
    entry weighs its values equally; within an entry, the values it does not name share the weight of the
    key None equally, and weigh nothing without that key. The target is ``share`` of all tokens, counted by
    ``tokens`` (words of ``text`` unless given). ``taken_tokens`` is below ``n_tokens`` only for the
    document in which a leaf's budget ends.
    Documents without tokens are never read; an empty table gives an empty result.
    """
    counted = materialise(docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
                                                  for c in levels],
                                      (word_count("text") if tokens is None else tokens).alias("n_tokens"))
                          .where(F.col("n_tokens") > 0))
    leaves = materialise(counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")))
    target = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    budgets = leaf_budgets(leaves, levels, weights, target, epochs).where(F.col("budget") >= 1)
    if leaves.count() <= BROADCAST_LEAVES:
        budgets = F.broadcast(budgets)  # else the documents of a large leaf would meet in one task

    full = F.floor(F.col("budget") / F.col("tokens"))
    reads = (counted.join(budgets, levels)
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), full)))
             .withColumn("left", F.round(F.col("budget") - F.col("epoch") * F.col("tokens")).cast("long")))
    columns = ["doc_id", *levels, F.col("epoch").cast("int").alias("epoch"), "n_tokens"]
    whole = reads.where(F.col("left") >= F.col("tokens")).select(*columns, F.col("n_tokens").alias("taken_tokens"))

    place = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    buckets = F.ceil(F.sqrt("docs"))
    last = (reads.where((F.col("left") > 0) & (F.col("left") < F.col("tokens"))).withColumn("place", place)
            .withColumn("bucket", F.least(F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * buckets), buckets - 1)))
    sums = last.groupBy(*levels, "bucket").agg(F.sum("n_tokens").alias("in_bucket"))
    earlier = F.sum("in_bucket").over(Window.partitionBy(*levels).orderBy("bucket")) - F.col("in_bucket")
    starts = sums.select(*levels, "bucket", earlier.alias("earlier"))
    inside = F.sum("n_tokens").over(Window.partitionBy(*levels, "bucket").orderBy("place", "doc_id")
                                    .rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    part = (last.join(starts.where(F.col("earlier").isNotNull()), [*levels, "bucket"])
            .where(F.col("earlier") < F.col("left")).withColumn("room", F.col("left") - F.col("earlier") - inside)
            .where(F.col("room") > 0).select(*columns, F.least("n_tokens", "room").alias("taken_tokens")))
    return whole.unionAll(part)
