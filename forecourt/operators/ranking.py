"""Ordered numbering and per-group top-k without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.common import materialise

# Low bits of monotonically_increasing_id that hold the row's index within its partition.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[str | Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in a total order, without a single-partition window.

    Rows are range-partitioned on the order (so a hot value is split across
    tasks by the sampled bounds) and sorted within each partition. Each row's
    index inside its partition comes from ``monotonically_increasing_id``; the
    rows before each partition are a running sum over the per-partition counts,
    a table with one row per partition that is broadcast back. The tagged rows
    are checkpointed once, because the sampled bounds differ between two
    evaluations of the same plan. The order must be total (unique) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialise(sorted_df.withColumn("__mid", F.monotonically_increasing_id())
                         .withColumn("__part", F.shiftright("__mid", _ROW_BITS))
                         .withColumn("__idx", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: this window is tiny by construction.
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__before") + F.col("__idx") + F.lit(1))
            .drop("__mid", "__part", "__idx", "__before"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    tiebreak: str, rank_name: str = "ranking", salt_buckets: int = 64) -> DataFrame:
    """The first k rows per group in a total order, ranked 1..k.

    A first pass keeps the top k inside each (group, salt) sub-group, where the
    salt is a hash of the tie-break column; a second pass ranks the at most
    ``salt_buckets * k`` survivors per group. No window ever holds more than a
    salt bucket of one group, so a group holding a large share of the rows is
    spread over many tasks.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(tiebreak), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_name, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_name) <= k))
