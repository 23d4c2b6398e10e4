"""Declared tables keep their types; published views answer SQL."""

from __future__ import annotations

from forecourt.sources.catalog import declare_tables, register_views
from forecourt.sources.schemas import FUEL_SALE


def test_declared_tables_have_the_declared_schema(spark, tmp_out):
    names = declare_tables(spark, "forecourt_test_db", f"{tmp_out}/tables")
    assert "forecourt_test_db.fuel_sale" in names
    fields = {f.name: f.dataType for f in spark.table("forecourt_test_db.fuel_sale").schema.fields}
    assert fields == {f.name: f.dataType for f in FUEL_SALE.fields}
    declare_tables(spark, "forecourt_test_db", f"{tmp_out}/tables")
    spark.sql("DROP DATABASE forecourt_test_db CASCADE")


def test_views_answer_sql(spark, sf_small):
    register_views(spark, sf_small, ["fuel_sale"])
    n = spark.sql("SELECT count(DISTINCT sale_id) AS n FROM fuel_sale").first()["n"]
    assert n == spark.read.parquet(f"{sf_small}/fuel_sale.parquet").select("sale_id").distinct().count()
