"""Update and delete jobs over a folder's tables.

Each job returns its outcome rows. Given ``out_path`` it writes the tables it
changed, and only those, under new folders; inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.loads import NetworkLoad
from forecourt.operators import mutations
from forecourt.sources.schemas import NETWORK_TABLES
from forecourt.sources.tables import Network


def _tables(n: Network) -> dict[str, DataFrame]:
    return {name: n.table(name) for name in NETWORK_TABLES}


def _accepted_parents(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ids that each parent table's load accepts; only those that a change needs are computed."""
    loads = NetworkLoad(spark, folder)
    return {parent: loads.result(parent).keys() for parent in sorted({parent for parent, _ in mutations.REFERENCED_KEYS})}


def _write(result: mutations.UpdateResult, out_path: str | None) -> None:
    if out_path:
        for table in sorted(result.changed):
            result.tables[table].write.parquet(f"{out_path.rstrip('/')}/{table}")


def apply_column_updates(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Apply the folder's ``column_update`` table in change order; one outcome per change."""
    n = Network(spark, folder)
    result = mutations.apply_changes(_tables(n), n.column_update, _accepted_parents(spark, folder))
    _write(result, out_path)
    return result.outcomes.orderBy("change_id")


def update_table_column(spark: SparkSession, folder: str, table: str | None = None, key_column: str | None = None,
                        key_value: str | None = None, column: str | None = None, new_value: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Set one column in the rows whose key column matches; one outcome row.

    Without arguments it applies the earliest requested change of the folder's
    ``column_update`` table on its own.
    """
    n = Network(spark, folder)
    if table is None:
        change = n.column_update.orderBy("change_id").limit(1)
    else:
        change = spark.createDataFrame(
            [(1, table, key_column, None if key_value is None else str(key_value), column,
              None if new_value is None else str(new_value))],
            "change_id long, table_name string, key_column string, key_value string, column_name string, "
            "new_value string")
    result = mutations.apply_changes(_tables(n), change, _accepted_parents(spark, folder))
    status = result.outcomes.select("success", "reason", "rows_matched")
    _write(result, out_path)
    return status


def _ids(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id long")


def delete_stations_cascade(spark: SparkSession, folder: str, station_ids=None,
                            out_path: str | None = None) -> DataFrame:
    """Delete stations with their tanks unless referred to; by default every station is tried."""
    n = Network(spark, folder)
    ids = (_ids(spark, station_ids) if station_ids is not None
           else n.station.select("station_id"))
    outcomes, stations, tanks = mutations.delete_stations_cascade(n.station, n.station_fuel, n.employee,
                                                                   n.fuel_sale, n.fuel_delivery, ids)
    if out_path:
        stations.write.parquet(f"{out_path.rstrip('/')}/station")
        tanks.write.parquet(f"{out_path.rstrip('/')}/station_fuel")
    return outcomes


def delete_customers_set_null(spark: SparkSession, folder: str, customer_ids=None,
                              out_path: str | None = None) -> DataFrame:
    """Delete customers and anonymise their sales; by default the customers marked inactive."""
    n = Network(spark, folder)
    ids = (_ids(spark, customer_ids) if customer_ids is not None
           else n.fuel_customer.where(F.col("is_active") == F.lit(False)).select("customer_id"))
    outcomes, customers, sales = mutations.delete_customers_set_null(n.fuel_customer, n.fuel_sale, ids)
    if out_path:
        customers.write.parquet(f"{out_path.rstrip('/')}/fuel_customer")
        sales.write.parquet(f"{out_path.rstrip('/')}/fuel_sale")
    return outcomes


def delete_parents_restrict(spark: SparkSession, folder: str, parent: str = "fuel_type", ids=None,
                            out_path: str | None = None) -> DataFrame:
    """Delete parents nothing refers to; by default tries every row of the parent table."""
    n = Network(spark, folder)
    tables = _tables(n)
    key = mutations.SPECS[parent].key
    wanted = _ids(spark, ids) if ids is not None else tables[parent].select(key)
    outcomes, remaining = mutations.delete_parents_restrict(tables, parent, wanted)
    if out_path:
        remaining.write.parquet(f"{out_path.rstrip('/')}/{parent}")
    return outcomes
