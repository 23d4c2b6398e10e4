"""Small relational building blocks used across the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def once_per_sale(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sales once per ``sale_id``.

    Rows that share a sale_id are identical copies, so removing repeated rows
    keeps exactly one row per sale. The columns are narrowed first so the
    de-duplicating shuffle only carries what the caller needs, and a plain
    distinct plans as a hash aggregate even over text columns, where keeping
    the first row per id would need a sort-based aggregate.
    """
    if columns is not None:
        keep = ["sale_id"] + [c for c in columns if c != "sale_id"]
        sales = sales.select(*keep)
    return sales.distinct()


def first_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the lowest ``order`` value per key.

    Implemented as a grouped minimum joined back, not as a window: the
    aggregate combines map-side, so a key that holds a large share of the rows
    does not land whole in one task.
    """
    winners = df.groupBy(*key).agg(F.min(order).alias("__first"))
    return (df.join(winners, key, "inner")
            .where(F.col(order) == F.col("__first"))
            .drop("__first"))


def once_per_invoice(deliveries: DataFrame) -> DataFrame:
    """Deliveries once per ``invoice_number``: the row with the lowest ``delivery_id``.

    A re-sent delivery repeats the invoice under a later id; the original wins.
    """
    return first_per_key(deliveries, ["invoice_number"], "delivery_id")


def join_present(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Left join on a column that is often null.

    Rows without a value cannot match, so they skip the join instead of meeting in one task.
    """
    matched = df.where(F.col(column).isNotNull()).join(other, column, "left")
    return matched.unionByName(df.where(F.col(column).isNull()), allowMissingColumns=True)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster names shared storage every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary folder serves.
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage for checkpoints")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the session's checkpoint folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where one decision feeds several outputs, so every output sees the
    same rows even when tasks are retried or executors are lost.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise_and_free(df: DataFrame) -> DataFrame:
    """``materialise`` for large steps: the shuffle files that led to the rows are deleted once the rows are stored.

    Otherwise they stay until the driver happens to collect its garbage, so steps that follow each other add up on disk.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return materialise(df.select("*"))  # a new DataFrame, as each keeps the setting it was made under
    finally:
        spark.conf.set(setting, before)
