"""Sale posting jobs: resolve, screen, allocate, number and post a folder's sale requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import posting
from forecourt.operators.common import materialise, once_per_sale
from forecourt.sources.tables import Network, read_or_empty


def _resolved(n: Network) -> DataFrame:
    once = posting.first_arrivals(n.sale_request)
    return posting.resolve_keys(once, n.station, n.fuel_type, n.station_fuel, n.employee, n.fuel_customer)


def resolve_sale_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    r = _resolved(Network(spark, folder))
    return r.select("request_id", "station_id", "fuel_type_id", "station_fuel_id", "employee_id", "customer_id")


def screen_sale_requests(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return posting.screen(_resolved(n), n.station_fuel).select("request_id", "reason")


def allocate_tank_stock(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    screened = materialise(posting.screen(_resolved(n), n.station_fuel))
    return posting.allocation_view(screened)


def assign_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    once = posting.first_arrivals(n.sale_request)
    return posting.next_sale_ids(once, n.fuel_sale)


def post_sale_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Post the folder's sale requests; with ``out_path``, write the outcomes, new sales and lowered tanks.

    The three tables of a run go to a folder of its own below ``out_path``, and
    the run counts once ``complete`` names it, which is written last: a sale
    and its draw are there together or not at all. After a failure, run the
    job again; what the failed run left is never read. A completed posting is
    not repeated. Read the tables with :func:`posted_tables`.

    Only the new sale rows are written (``new_fuel_sale``, in folders per
    quarter, ready for :func:`forecourt.sources.layout.append_sales`); the
    stored sales are never rewritten. The tanks, a dimension-sized table, are
    written whole with their stock lowered.
    """
    if out_path and not read_or_empty(spark, f"{out_path.rstrip('/')}/complete", "run string").isEmpty():
        return posted_tables(spark, out_path)["sale_outcome"]
    n = Network(spark, folder)
    result = posting.post_sales(n.sale_request, n.station, n.fuel_type, n.station_fuel, n.employee,
                                n.fuel_customer, n.fuel_sale)
    if out_path:
        from forecourt.sources.layout import append_sales
        run = f"run-{uuid.uuid4().hex}"
        base = f"{out_path.rstrip('/')}/{run}"
        result.outcomes.write.parquet(f"{base}/sale_outcome")
        append_sales(result.sales, f"{base}/new_fuel_sale")
        result.tanks.write.parquet(f"{base}/station_fuel")
        spark.createDataFrame([(run,)], "run string").coalesce(1).write.parquet(f"{out_path.rstrip('/')}/complete")
    return result.outcomes


def posted_tables(spark: SparkSession, out_path: str) -> dict[str, DataFrame]:
    """``sale_outcome``, ``new_fuel_sale`` and ``station_fuel`` of the completed posting below ``out_path``."""
    base = out_path.rstrip("/")
    run = spark.read.schema("run string").parquet(f"{base}/complete").first().run
    return {name: spark.read.parquet(f"{base}/{run}/{name}") for name in ("sale_outcome", "new_fuel_sale", "station_fuel")}


def add_posted_sales(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Post the folder's sale requests and return the sales table with the new sales in it.

    With ``store``, sales and tank stock are kept there and every run adds a
    part to them: the first run takes over the folder's sales and tanks,
    each run adds only new sales and the lowered tanks. A part counts once
    ``parts`` names it, which is written last, so sales and stock change
    together or not at all. Requests posted by an earlier run are skipped:
    after a failure, or by mistake, the job can run again. Runs must not
    overlap. Read the tables with :func:`stored_tables`.
    """
    n = Network(spark, folder)
    requests, tanks, sales = n.sale_request, n.station_fuel, once_per_sale(n.fuel_sale)
    if store:
        if not _parts(spark, store):
            none_posted = requests.select("request_id").limit(0)
            _add_part(spark, store, {"fuel_sale": sales, "station_fuel": tanks, "posted_request": none_posted})
        stored = stored_tables(spark, store)
        tanks, sales = stored["station_fuel"], stored["fuel_sale"]
        requests = requests.join(stored["posted_request"], "request_id", "left_anti")
    result = posting.post_sales(requests, n.station, n.fuel_type, tanks, n.employee, n.fuel_customer, sales, gapless=True)
    if store:
        _add_part(spark, store, {"fuel_sale": result.sales, "station_fuel": result.tanks,
                                 "posted_request": result.outcomes.select("request_id")})
        return stored_tables(spark, store)["fuel_sale"]
    return sales.unionByName(result.sales)


def _parts(spark: SparkSession, store: str) -> list[str]:
    """Names of the store's complete parts, oldest first (one per posting run)."""
    rows = read_or_empty(spark, f"{store.rstrip('/')}/parts", "number int, part string").orderBy("number").collect()
    return [r.part for r in rows]


def _add_part(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    base, number = store.rstrip("/"), len(_parts(spark, store))
    part = f"{number:06d}-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{base}/{name}/{part}")
    spark.createDataFrame([(number, part)], "number int, part string").coalesce(1).write.mode("append").parquet(f"{base}/parts")


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """``fuel_sale``, ``station_fuel`` as of the newest part, and the ids of the requests posted so far."""
    base, parts = store.rstrip("/"), _parts(spark, store)

    def read(name: str, of: list[str]) -> DataFrame:
        return spark.read.parquet(*[f"{base}/{name}/{part}" for part in of])

    return {"fuel_sale": read("fuel_sale", parts), "station_fuel": read("station_fuel", parts[-1:]),
            "posted_request": read("posted_request", parts)}


def posted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sale rows a posting run would append."""
    n = Network(spark, folder)
    return posting.post_sales(n.sale_request, n.station, n.fuel_type, n.station_fuel, n.employee,
                              n.fuel_customer, n.fuel_sale).sales
