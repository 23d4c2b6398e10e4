"""Physical layouts that let lookups skip data.

Parquet has no secondary indexes. Instead the fact tables are written in
folders per quarter (or month) and, inside each file, sorted by the columns
lookups filter on, so parquet min/max statistics let a station or time filter
skip row groups. Rows are range-partitioned on the full sort key before the
write, so one busy quarter or station is split over many tasks and files
rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import quarter_start
from forecourt.operators.common import once_per_sale


def clustered_write(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    partitions: int | None = None, mode: str = "errorifexists", once: bool = False) -> None:
    """Write ``df`` in folders per ``partition_by``, each file sorted by ``sort_by``.

    With ``once``, rows that are equal in all columns are written once. Equal
    rows fall into the same range, so this takes no shuffle of its own.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = partition_by + sort_by
    ranged = df.repartitionByRange(n, *keys)
    ((ranged.distinct() if once else ranged)
     .sortWithinPartitions(*keys)
     .write.mode(mode).partitionBy(*partition_by).parquet(path))


def sales_with_quarter(sales: DataFrame) -> DataFrame:
    """Sales once per sale id, with the first day of their quarter (null without a time)."""
    return once_per_sale(sales).withColumn("quarter_start", quarter_start("sale_datetime"))


def layout_sales_by_quarter(sales: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write sales in folders per quarter, sorted by station then time within files."""
    clustered_write(sales_with_quarter(sales), path, ["quarter_start"], ["station_id", "sale_datetime"], mode=mode)


def append_sales(sales: DataFrame, path: str) -> None:
    """Append sale rows to a sales table laid out by quarter, adding files only to the quarters they fall in.

    Existing files are never rewritten, so appending a batch of posted sales
    costs the size of the batch, not of the table.
    """
    n = max(1, int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = ["quarter_start", "station_id", "sale_datetime"]
    (sales.withColumn("quarter_start", quarter_start("sale_datetime"))
     .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("append").partitionBy("quarter_start").parquet(path))


def read_sales_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    """Read sales written by :func:`layout_sales_by_quarter`; quarter filters prune folders."""
    from forecourt.sources.schemas import FUEL_SALE, ddl
    df = spark.read.option("basePath", path).schema(ddl(FUEL_SALE) + ", quarter_start date").parquet(path)
    return df.select(*FUEL_SALE.fieldNames(), "quarter_start")


# The rows the quarter layout holds, as an SQL statement (DuckDB dialect) for the tests.
SALES_BY_QUARTER_SQL = """
SELECT DISTINCT *, CAST(date_trunc('quarter', sale_datetime) AS DATE) AS quarter_start FROM fuel_sale
"""
