"""Jobs that write: loads, posting, updates and the strict audit."""

from __future__ import annotations

import os

import pytest

from forecourt.jobs import mutations as mutation_jobs
from forecourt.jobs import posting as posting_jobs
from forecourt.jobs import quality as quality_jobs
from forecourt.operators.quality import IntegrityError

from compare import rows_of_spark


def test_posting_writes_consistent_outputs_and_reruns_identically(spark, data_dir, tmp_out):
    folder = f"{data_dir}/sf0.001"
    first = rows_of_spark(posting_jobs.post_sale_requests(spark, folder, out_path=os.path.join(tmp_out, "a")))
    second = rows_of_spark(posting_jobs.post_sale_requests(spark, folder, out_path=os.path.join(tmp_out, "b")))
    assert first == second
    posted = posting_jobs.posted_tables(spark, os.path.join(tmp_out, "a"))
    outcomes = posted["sale_outcome"]
    new_sales = posted["new_fuel_sale"]
    tanks = posted["station_fuel"]
    stored = spark.read.parquet(f"{folder}/fuel_sale.parquet")
    assert new_sales.join(stored.select("sale_id"), "sale_id", "left_semi").count() == 0
    assert new_sales.count() == outcomes.where("success").count()
    assert rows_of_spark(new_sales.select("sale_id")) == rows_of_spark(
        outcomes.where("success").select("transaction_id"))
    before = spark.read.parquet(f"{folder}/station_fuel.parquet").groupBy().sum("current_quantity").first()[0]
    after = tanks.groupBy().sum("current_quantity").first()[0]
    drawn = posting_jobs.allocate_tank_stock(spark, folder).groupBy().sum("draw").first()[0]
    assert before - after == drawn


def test_updates_write_only_changed_tables(spark, data_dir, tmp_out):
    folder = f"{data_dir}/sf0.001"
    outcomes = mutation_jobs.apply_column_updates(spark, folder, out_path=tmp_out)
    changed = {r["table_name"] for r in outcomes.join(spark.read.parquet(f"{folder}/column_update.parquet"),
                                                      "change_id").where("success").select("table_name").collect()}
    assert set(os.listdir(tmp_out)) == changed


def test_strict_audit_fails_on_broken_rules(spark, data_dir, tmp_out):
    with pytest.raises(IntegrityError):
        quality_jobs.integrity_audit(spark, f"{data_dir}/odd", findings_path=tmp_out, strict=True)
    assert "check_foreign_keys" in os.listdir(tmp_out)


def test_posting_that_fails_between_writes_is_made_up_for(spark, data_dir, tmp_out, monkeypatch):
    from forecourt.sources import layout
    folder, write = f"{data_dir}/sf0.001", layout.append_sales

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(layout, "append_sales", fail)
    with pytest.raises(OSError):
        posting_jobs.post_sale_requests(spark, folder, out_path=tmp_out)
    monkeypatch.setattr(layout, "append_sales", write)
    for _ in range(2):  # the second call finds the posting complete
        outcomes = posting_jobs.post_sale_requests(spark, folder, out_path=tmp_out)
    posted = posting_jobs.posted_tables(spark, tmp_out)
    assert posted["new_fuel_sale"].count() == outcomes.where("success").count() > 0
    assert posted["new_fuel_sale"].groupBy("sale_id").count().where("count > 1").count() == 0
    before = spark.read.parquet(f"{folder}/station_fuel.parquet").groupBy().sum("current_quantity").first()[0]
    drawn = posting_jobs.allocate_tank_stock(spark, folder).groupBy().sum("draw").first()[0]
    assert before - posted["station_fuel"].groupBy().sum("current_quantity").first()[0] == drawn
