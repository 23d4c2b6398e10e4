"""Readers of the network's tables.

Every table lives as parquet under one folder, ``<folder>/<name>.parquet``.
Readers always pass the declared schema, so a feed with extra or reordered
columns still yields the declared types, and Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the network with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw(spark: SparkSession, path: str, name: str, as_of=None) -> DataFrame:
    """Read a raw feed for loading: declared types, and defaults for absent columns.

    Only the file footers are read to learn which columns the feed carries. A
    column the feed omits takes its default (``now`` means the load time); a
    column present but null stays null.
    """
    from forecourt.sources.schemas import SPECS

    schema = RAW_SCHEMAS[name]
    present = set(spark.read.parquet(path).schema.fieldNames())
    df = spark.read.schema(schema).parquet(path)
    spec = SPECS.get(name)
    if spec is None:
        return df
    load_time = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    cols = []
    for field in schema.fields:
        if field.name in present or field.name not in spec.defaults:
            cols.append(F.col(field.name))
        else:
            default = spec.defaults[field.name]
            value = load_time if default == "now" else F.lit(default)
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read parquet with a given schema; a folder that was never written reads as no rows."""
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing folder is caught here
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


class Network:
    """The tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
