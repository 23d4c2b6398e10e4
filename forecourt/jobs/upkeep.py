"""Jobs that keep stored tables current and quick to read as later files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.common import scratch_path
from forecourt.operators.performance_store import PerformanceStore
from forecourt.operators.sales_store import SalesStore
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.tables import Network, table_path


def _later_sales(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["fuel_sale"]).parquet(table_path(folder, "fuel_sale_next"))


def maintain_sales_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Add the folder's sales and its later sales file to the stored table at ``out_path``, tidy it and read it back.

    A sale that is stored already is not added again, so the job can be
    repeated. Without ``out_path`` a new table below the checkpoint folder is used.
    """
    store = SalesStore(spark, out_path or scratch_path(spark, "sales"))
    store.add(Network(spark, folder).fuel_sale)
    store.add(_later_sales(spark, folder))
    store.tidy()
    return store.read()


def refresh_quarterly_performance(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Performance figures of every quarter after the later sales file, redoing only the quarters in which it adds sales.

    ``out_path`` holds the figures between runs; the first run builds them.
    Without it a new table below the checkpoint folder is used.
    """
    n = Network(spark, folder)
    store = PerformanceStore(spark, out_path or scratch_path(spark, "performance"))
    store.build(n.fuel_sale, n.fuel_delivery)
    store.add(_later_sales(spark, folder), n.fuel_sale, n.fuel_delivery)
    return store.read()
