"""A stored sales table that takes many small additions and is tidied from time to time.

Tidying merges the additions into blocks of consecutive sale ids and rewrites
only the blocks that they touch. A page by position reads the blocks that
hold it, found from their row counts. Inside a block, rows are sorted by a key that
interleaves the bits of time, station and customer, and cut into small row
groups, so a filter on any of the three skips most of them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.sources.listed import ListedTables
from forecourt.sources.schemas import FUEL_SALE, ddl

_SALES, _ADDED = "fuel_sale", "fuel_sale_added"
_COLUMNS = ddl(FUEL_SALE)
# Each of the three columns is cut into 16 ranges of about equal size: four bits.
_BITS = 4


def _cuts(rows: DataFrame, keys: list[Column]) -> list[list[int]]:
    """For each key, the values that cut its rows into 16 ranges."""
    shares = [i / (1 << _BITS) for i in range(1, 1 << _BITS)]
    found = rows.agg(*[F.percentile_approx(key, shares, 1000) for key in keys]).first()
    return [sorted(set(cuts or [])) for cuts in found]


def interleaved(rows: DataFrame) -> Column:
    """A sort key that keeps rows close in time, station and customer together."""
    keys = [F.unix_date(F.to_date("sale_datetime")), F.col("station_id"), F.col("customer_id")]
    ranges = [reduce(add, [F.coalesce((key >= cut).cast("int"), F.lit(0)) for cut in cuts], F.lit(0))
              for key, cuts in zip(keys, _cuts(rows, keys))]
    return reduce(add, [F.shiftleft(F.shiftright(of, bit).bitwiseAND(1), len(keys) * bit + k)
                        for k, of in enumerate(ranges) for bit in range(_BITS)])


class SalesStore:
    """The sales table below ``path``. ``block_ids`` bounds a block's rows and must stay the same for a table."""

    def __init__(self, spark: SparkSession, path: str, block_ids: int = 4_000_000, row_group_bytes: int = 8 << 20) -> None:
        self.tables = ListedTables(spark, path)
        self.block_ids, self.row_group_bytes = block_ids, row_group_bytes

    def add(self, sales: DataFrame) -> None:
        """Add sales as they come. A sale_id that is stored already keeps its stored row."""
        rows = sales.select(*FUEL_SALE.fieldNames(), F.lit(self.tables.version + 1).cast("long").alias("added"))
        self.tables.change(self.tables.write(_ADDED, rows, F.lit("all")), [])

    def _rows(self) -> DataFrame:
        """Every stored row with the version that added it; tidied rows come before all additions."""
        columns = f"{_COLUMNS}, added long"
        return (self.tables.read(_SALES, _COLUMNS).withColumn("added", F.lit(0).cast("long"))
                .unionAll(self.tables.read(_ADDED, columns)))

    def _block(self) -> Column:
        return F.floor(F.col("sale_id") / F.lit(self.block_ids)).cast("long")

    def read(self) -> DataFrame:
        """Every sale once per sale_id, tidied or not."""
        return self._once(self._rows()) if self.tables.parts(_ADDED) else self.tables.read(_SALES, _COLUMNS)

    @staticmethod
    def _once(rows: DataFrame, *near: str) -> DataFrame:
        """The first-added row per sale_id."""
        first = Window.partitionBy(*near, "sale_id").orderBy("added", F.xxhash64(*FUEL_SALE.fieldNames()))
        return rows.withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth", "added")

    def tidy(self) -> None:
        """Merge all additions into the blocks; blocks without additions are neither read nor written."""
        additions = self.tables.parts(_ADDED)
        if not additions:
            return
        added = self.tables.read(_ADDED, f"{_COLUMNS}, added long")
        touched = {str(r.block) for r in added.select(self._block().alias("block")).distinct().collect()}
        old = [p for p in self.tables.parts(_SALES) if p.part in touched]
        rows = (self.tables.read(_SALES, _COLUMNS, old).withColumn("added", F.lit(0).cast("long")).unionAll(added)
                .withColumn("block", self._block()))
        key = interleaved(rows)
        # One shuffle: rows of a block meet in one task, which the block's width bounds, and are numbered and sorted there.
        merged = self._once(rows.repartition("block"), "block").drop("block")
        written = self.tables.write(_SALES, merged, self._block(), {"near": key}, **{"parquet.block.size": str(self.row_group_bytes)})
        self.tables.change(written, old + additions)

    def page(self, skip: int, n: int) -> DataFrame:
        """The ``n`` sales after the first ``skip`` in sale_id order, read from the blocks that hold them."""
        if self.tables.parts(_ADDED):
            raise RuntimeError("additions have no position yet; tidy the table first")
        held, before, start = [], 0, None
        for part in sorted(self.tables.parts(_SALES), key=lambda p: int(p.part)):
            if before < skip + n and before + part.row_count > skip:
                start = before if start is None else start
                held.append(part)
            before += part.row_count
        return self.tables.read(_SALES, _COLUMNS, held).orderBy("sale_id").offset(skip - (start or 0)).limit(n)


# The table after its later file was added, as an SQL statement (DuckDB dialect) for the tests.
MAINTAINED_SALES_SQL = """
SELECT DISTINCT * FROM fuel_sale
UNION ALL SELECT DISTINCT * FROM fuel_sale_next WHERE sale_id NOT IN (SELECT sale_id FROM fuel_sale)
"""
