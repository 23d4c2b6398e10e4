"""Stored tables that grow: same rows as a rebuild, only what changed is written, and lookups skip data."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from forecourt.jobs import upkeep
from forecourt.operators.performance_store import PerformanceStore
from forecourt.operators.sales_store import SalesStore
from forecourt.sources.listed import ListedTables
from forecourt.sources.tables import read_table

from compare import rows_of_spark


def test_repeated_refresh_writes_nothing_and_failed_one_counts_nothing_twice(spark, data_dir, tmp_out, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    whole = rows_of_spark(upkeep.refresh_quarterly_performance(spark, folder, f"{tmp_out}/whole"))
    files = set(glob.glob(f"{tmp_out}/whole/**/*.parquet", recursive=True))
    assert rows_of_spark(upkeep.refresh_quarterly_performance(spark, folder, f"{tmp_out}/whole")) == whole
    assert set(glob.glob(f"{tmp_out}/whole/**/*.parquet", recursive=True)) == files

    sales, deliveries = read_table(spark, folder, "fuel_sale"), read_table(spark, folder, "fuel_delivery")
    store = PerformanceStore(spark, f"{tmp_out}/broken")
    store.build(sales, deliveries)
    before, parts = rows_of_spark(store.read()), {p.part: p.path for p in store.tables.parts("figures")}
    change = ListedTables.change

    def fail(*_):
        raise OSError("made-up failure before the list is written")

    monkeypatch.setattr(ListedTables, "change", fail)
    with pytest.raises(OSError):
        upkeep.refresh_quarterly_performance(spark, folder, f"{tmp_out}/broken")
    monkeypatch.setattr(ListedTables, "change", change)
    assert rows_of_spark(PerformanceStore(spark, f"{tmp_out}/broken").read()) == before
    assert rows_of_spark(upkeep.refresh_quarterly_performance(spark, folder, f"{tmp_out}/broken")) == whole
    after = PerformanceStore(spark, f"{tmp_out}/broken")
    gained = {f"{r.year}-{r.quarter}" for r in after.read().where("changed").collect()}
    assert gained and {p.part for p in after.tables.parts("figures") if parts.get(p.part) != p.path} == gained


def test_tidied_sales_keep_their_rows_pages_and_untouched_blocks(spark, data_dir, tmp_out):
    sales = read_table(spark, f"{data_dir}/sf0.01", "fuel_sale")
    ordered = sorted({tuple(r) for r in sales.collect()})
    third = ordered[len(ordered) // 3][0]
    store = SalesStore(spark, tmp_out, block_ids=10_000, row_group_bytes=64 << 10)
    for part in (sales.where(f"sale_id < {third}"), sales.where(f"sale_id >= {third}"), sales.where("sale_id % 7 = 0")):
        store.add(part)
    untidied = rows_of_spark(store.read())
    reader = SalesStore(spark, tmp_out).read()
    store.tidy()
    assert rows_of_spark(store.read()) == untidied == rows_of_spark(reader) == rows_of_spark(sales.distinct())
    for skip, n in ((0, 5), (len(ordered) // 2, 50), (len(ordered) - 3, 10), (len(ordered) + 5, 10)):
        assert [tuple(r) for r in store.page(skip, n).collect()] == ordered[skip:skip + n]
    assert len(store.page(len(ordered) // 2, 1).inputFiles()) == 1 < len(store.tables.parts("fuel_sale"))

    before = {p.part: p.path for p in store.tables.parts("fuel_sale")}
    last = ordered[-1][0]
    store.add(sales.where(f"sale_id = {last}").selectExpr(*[f"{'sale_id + 1' if c == 'sale_id' else c} AS {c}" for c in sales.columns]))
    with pytest.raises(RuntimeError, match="tidy"):
        store.page(0, 1)
    store.tidy()
    store.tidy()
    assert store.read().count() == len(ordered) + 1
    changed = {p.part for p in store.tables.parts("fuel_sale") if before.get(p.part) != p.path}
    assert changed == {str((last + 1) // 10_000)}


def test_lookups_on_any_of_three_columns_skip_row_groups(spark, data_dir, tmp_out):
    store = SalesStore(spark, tmp_out, row_group_bytes=64 << 10)
    sales = read_table(spark, f"{data_dir}/sf0.1", "fuel_sale")
    store.add(sales)
    store.tidy()
    columns = ["station_id", "customer_id", "sale_datetime"]
    wanted = sales.selectExpr(*[f"percentile_approx({c}, 0.3)" for c in columns]).first()
    footers = [pq.read_metadata(path.removeprefix("file://")) for path in store.read().inputFiles()]
    groups = [f.row_group(i) for f in footers for i in range(f.num_row_groups)]
    for column, value in zip(columns, wanted):
        stats = [g.column(footers[0].schema.names.index(column)).statistics for g in groups]
        held = sum(s.has_min_max and s.min <= value <= s.max for s in stats)
        assert len(groups) >= 20 and 0 < held <= len(groups) / 3, (column, held, len(groups))
