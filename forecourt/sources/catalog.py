"""Declaring the network's tables in a catalog and publishing them for SQL.

``declare_tables`` creates the eight typed tables (plus the sale-request and
column-change tables) in a database if they do not exist, as parquet tables at
a given location, so SQL users and other engines see the declared columns and
types. ``register_views`` publishes a folder's tables as temporary views under
their own names, which is how the reports can be queried with ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.schemas import RAW_SCHEMAS, ddl
from forecourt.sources.tables import read_table


def declare_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and any missing table under ``location``; returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in RAW_SCHEMAS.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl(schema)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        names.append(f"{database}.{name}")
    return names


def register_views(spark: SparkSession, folder: str, tables=tuple(RAW_SCHEMAS)) -> dict[str, DataFrame]:
    """Publish a folder's tables as temporary views named after the tables."""
    views = {}
    for name in tables:
        df = read_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        views[name] = df
    return views
