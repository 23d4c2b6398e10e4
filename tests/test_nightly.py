"""The nightly run: what it writes, and that failures at any step change nothing."""

from __future__ import annotations

import pytest

from forecourt.jobs import nightly


def test_a_run_that_fails_at_every_step_ends_like_one_that_does_not(spark, sf_small, tmp_path, monkeypatch):
    whole = nightly.nightly_network_run(spark, sf_small, str(tmp_path / "whole"), as_of="2027-01-08")
    expected = [tuple(r)[:19] for r in whole.collect()]
    finish, failed = nightly.Steps.finish, set()

    def fail_once(self, step, written):
        if step not in failed:
            failed.add(step)
            raise OSError(f"made-up failure at the end of {step}")
        finish(self, step, written)

    monkeypatch.setattr(nightly.Steps, "finish", fail_once)
    out = str(tmp_path / "broken")
    for step in ("load", "change", "post", "report"):
        with pytest.raises(OSError, match=step):
            nightly.nightly_network_run(spark, sf_small, out, as_of="2027-01-08")
    assert [tuple(r)[:19] for r in nightly.nightly_network_run(spark, sf_small, out, as_of="2027-01-08").collect()] == expected
    assert expected and expected == [tuple(r)[:19] for r in spark.table("quarterly_performance").collect()]

    a, b = nightly.network_after_run(spark, str(tmp_path / "whole")), nightly.network_after_run(spark, out)
    for table in ("fuel_sale", "station_fuel", "station"):
        fixed = [c for c in a[table].columns if c not in ("created_at", "updated_at")]
        assert a[table].select(fixed).exceptAll(b[table].select(fixed)).isEmpty() and a[table].count() == b[table].count()
    steps = nightly.Steps(spark, out)
    assert steps.read("column_update_outcome").count() == spark.read.parquet(f"{sf_small}/column_update.parquet").count()
    posted = steps.read("sale_outcome").where("success").count()
    loaded = spark.read.parquet(steps.tables["fuel_sale"][0]).count()
    assert posted > 0 and b["fuel_sale"].count() == b["fuel_sale"].select("sale_id").distinct().count() == loaded + posted
