"""The quarter layout round-trips every sale and lets a quarter filter read one folder."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from forecourt.plans.lookups import sales_in_range
from forecourt.sources.layout import layout_sales_by_quarter, read_sales_by_quarter
from forecourt.sources.tables import read_table

from compare import rows_of_spark


def test_round_trip_and_pruning(spark, data_dir, tmp_out):
    sales = read_table(spark, f"{data_dir}/odd", "fuel_sale")
    path = os.path.join(tmp_out, "sales")
    layout_sales_by_quarter(sales, path)
    back = read_sales_by_quarter(spark, path)
    assert rows_of_spark(back.drop("quarter_start")) == rows_of_spark(sales.dropDuplicates(["sale_id"]))
    nulls = back.where(F.col("sale_datetime").isNull())
    assert nulls.where(F.col("quarter_start").isNotNull()).count() == 0
    one = back.where(F.col("quarter_start") == F.lit(dt.date(2026, 10, 1)))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(quarter_start" in plan and "= 2026-10-01)" in plan
    assert one.count() == sales.dropDuplicates(["sale_id"]).where(
        (F.col("sale_datetime") >= F.lit("2026-10-01").cast("timestamp_ntz"))
        & (F.col("sale_datetime") < F.lit("2027-01-01").cast("timestamp_ntz"))).count()


def test_time_range_reaches_the_scan(spark, data_dir):
    sales = read_table(spark, f"{data_dir}/sf0.001", "fuel_sale")
    df = sales_in_range(sales, dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))
    plan = _formatted(df)
    assert "GreaterThanOrEqual(sale_datetime" in plan and "LessThan(sale_datetime" in plan
    assert "SortAggregate" not in plan


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
