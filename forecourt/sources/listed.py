"""Tables of parquet folders that a small list names.

A change writes new folders first and then enters them in the list, in one
write of one file. Until then readers see the old folders, and what an
interrupted change left behind is never read. Replaced folders stay where they
are, so queries that began earlier can finish; remove them when none is left.
One writer at a time; any number of readers.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.tables import read_or_empty

_ENTRY = "version long, table_name string, part string, path string, row_count long, current boolean"


class Part(NamedTuple):
    """One folder of a table: which part of it, where, and how many rows."""

    table: str
    part: str
    path: str
    row_count: int


class ListedTables:
    """The tables below ``path``, as the list stood when this object was made or last changed them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        entries = read_or_empty(spark, f"{self.path}/list", _ENTRY)
        last = F.max_by(F.struct("table_name", "part", "row_count", "current"), "version")
        # One row per folder reaches the driver, as when Spark lists a table's files.
        rows = entries.groupBy("path").agg(F.max("version").alias("version"), last.alias("e")).collect()
        self.version = max((r.version for r in rows), default=0)
        self._parts = [Part(r.e.table_name, r.e.part, r.path, r.e.row_count) for r in rows if r.e.current]

    def parts(self, table: str) -> list[Part]:
        return [p for p in self._parts if p.table == table]

    def read(self, table: str, schema: str, parts: list[Part] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        paths = [p.path for p in (self.parts(table) if parts is None else parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, part: Column, order: dict[str, Column] | None = None, **options) -> list[Part]:
        """Write rows to a new folder per value of ``part``, not yet in the list; files are sorted by the keys in ``order``."""
        out = f"{self.path}/{table}-{uuid.uuid4().hex}"
        # Sorted by part first, as the writer would otherwise sort again and lose the order.
        order = order or {}
        sorted_rows = rows.withColumns({"part": part.cast("string"), **order}).sortWithinPartitions("part", *order).drop(*order)
        sorted_rows.write.options(**options).partitionBy("part").parquet(out)
        written = self.spark.read.schema("part string").parquet(out).groupBy("part").count().collect()
        return [Part(table, r["part"], f"{out}/part={r['part']}", r["count"]) for r in written]

    def change(self, added: list[Part], dropped: list[Part]) -> None:
        """Enter written parts in the list and take replaced ones off it, in one step."""
        if not added and not dropped:
            return
        rows = [(self.version + 1, *p, True) for p in added] + [(self.version + 1, *p, False) for p in dropped]
        self.spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.path}/list")
        self.version += 1
        self._parts = [p for p in self._parts if p not in dropped] + added
