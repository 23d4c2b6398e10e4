"""The network's whole day as one job that can be run again after a failure.

Each step writes its tables to a new folder and is then entered in a list of
finished steps, in one small write. A repeated run takes over the steps in the
list and starts with the first that is missing; what a failed step left behind
is never read, so nothing counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs._params import now
from forecourt.operators import mutations, posting
from forecourt.operators.common import scratch_path
from forecourt.operators.loading import load_table
from forecourt.plans import reports
from forecourt.sources.layout import append_sales
from forecourt.sources.schemas import NETWORK_TABLES, SPECS
from forecourt.sources.tables import Network, read_or_empty, read_raw, table_path

_STEP_COLUMNS = "number int, step string, table_name string, paths array<string>"


class Steps:
    """The finished steps of a run below ``out_path``, and where its tables lie after them."""

    def __init__(self, spark: SparkSession, out_path: str) -> None:
        self.spark, self.base = spark, out_path.rstrip("/")
        self.tables: dict[str, list[str]] = {}
        self.done: set[str] = set()
        for row in read_or_empty(spark, f"{self.base}/steps", _STEP_COLUMNS).orderBy("number").collect():  # a few per step
            self.done.add(row.step)
            self.tables[row.table_name] = row.paths

    def run(self, step: str, work: Callable[[str], dict[str, list[str]]]) -> None:
        """Do a step unless it is finished. ``work`` writes below the given folder and returns the paths of its tables."""
        if step in self.done:
            return
        written = work(f"{self.base}/{step}-{uuid.uuid4().hex}")
        self.finish(step, written)

    def finish(self, step: str, written: dict[str, list[str]]) -> None:
        rows = [(len(self.done), step, table, paths) for table, paths in written.items()]
        self.spark.createDataFrame(rows, _STEP_COLUMNS).coalesce(1).write.mode("append").parquet(f"{self.base}/steps")
        self.done.add(step)
        self.tables |= written

    def read(self, table: str) -> DataFrame:
        """A table as it stands after the finished steps."""
        if table not in SPECS:
            return self.spark.read.parquet(*self.tables[table])
        columns = mutations.stored_columns(table)
        reader = self.spark.read.schema(", ".join(f"{name} {dtype.simpleString()}" for name, dtype in columns.items()))
        return reduce(DataFrame.unionByName, [reader.parquet(path).select(*columns) for path in self.tables[table]])


def network_after_run(spark: SparkSession, out_path: str) -> dict[str, DataFrame]:
    """The eight tables as the run below ``out_path`` left them."""
    steps = Steps(spark, out_path)
    return {table: steps.read(table) for table in NETWORK_TABLES}


def nightly_network_run(spark: SparkSession, folder: str, out_path: str | None = None, as_of=None) -> DataFrame:
    """Load all tables, apply column changes, post sale requests, and report on the result.

    Each step works on what the earlier ones left, so a refused row takes no
    part in anything later. Returns the quarterly performance report, which is
    also published as the view ``quarterly_performance``. ``out_path`` gets the
    eight tables, the refused rows with the rules they broke
    (``<table>_quarantine``), an outcome per column change and per sale
    request, and the report. After a failure, run the job again with the same
    ``out_path``. Without one, a new folder below the checkpoint folder is used.
    """
    as_of = as_of or now()
    steps = Steps(spark, out_path or scratch_path(spark, "nightly"))
    n = Network(spark, folder)

    def load(base: str) -> dict[str, list[str]]:
        written = {}
        for table in NETWORK_TABLES:  # parents come first
            parents = {fk.column: spark.read.parquet(f"{base}/{fk.parent}").select(fk.parent_key)
                       for fk in SPECS[table].foreign_keys}
            load_table(read_raw(spark, table_path(folder, table), table, as_of), table, parents).write(base)
            written |= {name: [f"{base}/{name}"] for name in (table, f"{table}_quarantine")}
        return written

    def change(base: str) -> dict[str, list[str]]:
        result = mutations.apply_changes({table: steps.read(table) for table in NETWORK_TABLES}, n.column_update)
        result.outcomes.write.parquet(f"{base}/column_update_outcome")
        for table in result.changed:
            result.tables[table].write.parquet(f"{base}/{table}")
        return {name: [f"{base}/{name}"] for name in ("column_update_outcome", *result.changed)}

    def post(base: str) -> dict[str, list[str]]:
        tables = [steps.read(t) for t in ("station", "fuel_type", "station_fuel", "employee", "fuel_customer", "fuel_sale")]
        result = posting.post_sales(n.sale_request, *tables)
        result.outcomes.write.parquet(f"{base}/sale_outcome")
        result.tanks.write.parquet(f"{base}/station_fuel")
        append_sales(result.sales, f"{base}/fuel_sale")
        return {"sale_outcome": [f"{base}/sale_outcome"], "station_fuel": [f"{base}/station_fuel"],
                "fuel_sale": [*steps.tables["fuel_sale"], f"{base}/fuel_sale"]}

    def report(base: str) -> dict[str, list[str]]:
        rows = reports.quarterly_performance_report(steps.read("fuel_sale"), steps.read("fuel_delivery"),
                                                    steps.read("station"), steps.read("fuel_type"), as_of=as_of)
        rows.write.parquet(f"{base}/quarterly_performance")
        return {"quarterly_performance": [f"{base}/quarterly_performance"]}

    for name, work in (("load", load), ("change", change), ("post", post), ("report", report)):
        steps.run(name, work)
    return reports.publish_report(reports.in_report_order(steps.read("quarterly_performance")))
