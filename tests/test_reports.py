"""The quarterly performance report on a worked example, its plan, and its parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from forecourt.plans import reports
from forecourt.sources.schemas import FUEL_DELIVERY, FUEL_SALE, FUEL_TYPE, STATION
from forecourt.sources.tables import Network

D = Decimal


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


@pytest.fixture(scope="module")
def tables(spark):
    stations = spark.createDataFrame([
        _row(STATION, station_id=1, station_name="North", city="A", state_province="X"),
        _row(STATION, station_id=2, station_name="South", city="B", state_province="Y")], STATION)
    fuels = spark.createDataFrame([_row(FUEL_TYPE, fuel_type_id=1, fuel_name="Diesel"),
                                   _row(FUEL_TYPE, fuel_type_id=2, fuel_name="Petrol")], FUEL_TYPE)
    t = dt.datetime
    sale_rows = [(1, 1, 1, 1, t(2025, 4, 1, 0, 0, 0), "10.00", "4.00", "40.00"),
                 (2, 1, 1, 1, t(2025, 5, 10, 9, 0, 0), "20.00", "4.10", "82.00"),
                 (3, 1, 1, None, t(2025, 6, 30, 23, 59, 59), "5.00", "4.20", "21.00"),
                 (4, 1, 2, None, t(2025, 4, 15, 9, 0, 0), "10.00", "3.00", "30.00"),
                 (5, 2, 1, 2, t(2025, 5, 1, 9, 0, 0), "8.00", "5.00", "40.00"),
                 (6, 2, 1, 2, t(2025, 3, 31, 23, 59, 59), "99.00", "5.00", "495.00"),
                 (7, 2, 1, 2, t(2024, 5, 1, 9, 0, 0), "99.00", "5.00", "495.00")]
    sales = spark.createDataFrame(
        [_row(FUEL_SALE, sale_id=i, station_id=s, fuel_type_id=f, customer_id=c, employee_id=1, sale_datetime=ts,
              quantity_sold=D(q), unit_price=D(p), total_amount=D(a), payment_method="CARD")
         for i, s, f, c, ts, q, p, a in sale_rows], FUEL_SALE)
    delivery_rows = [(1, 1, 1, t(2025, 4, 2), "20.00", "50.00", True), (2, 1, 1, t(2025, 5, 2), "16.00", "40.00", True),
                     (3, 1, 1, t(2025, 7, 1), "10.00", "25.00", True), (4, 1, 2, t(2025, 4, 3), "10.00", "25.00", False),
                     (5, 1, 2, t(2025, 4, 4), "10.00", "25.00", None), (6, 2, 1, t(2025, 4, 4), "40.00", "100.00", True),
                     (7, 2, 2, t(2025, 4, 5), "10.00", "25.00", True)]
    deliveries = spark.createDataFrame(
        [_row(FUEL_DELIVERY, delivery_id=i, station_id=s, supplier_id=1, fuel_type_id=f, delivery_date=ts,
              quantity=D(q), unit_price=D("2.50"), total_cost=D(c), invoice_number=f"INV-{i}", is_received=r)
         for i, s, f, ts, q, c, r in delivery_rows], FUEL_DELIVERY)
    return sales, deliveries, stations, fuels


def test_worked_example(tables):
    sales, deliveries, stations, fuels = tables
    report = reports.quarterly_performance_report(sales, deliveries, stations, fuels, as_of="2025-08-01")
    got = [tuple(r)[:19] for r in report.collect()]
    assert got == [
        (1, "North", "A", "X", "Diesel", 2025, 3, D("35.00"), D("143.00"), 1, 3, D("4.100000"), D("36.00"),
         D("90.00"), 2, D("53.00"), D("58.89"), D("17.50"), D("143.00")),
        (1, "North", "A", "X", "Petrol", 2025, 3, D("10.00"), D("30.00"), 0, 1, D("3.000000"), D("0.00"),
         D("0.00"), 0, D("30.00"), None, D("10.00"), D("30.00")),
        (2, "South", "B", "Y", "Diesel", 2025, 3, D("8.00"), D("40.00"), 1, 1, D("5.000000"), D("40.00"),
         D("100.00"), 1, D("-60.00"), D("-60.00"), D("8.00"), D("40.00")),
    ]
    assert report.columns == reports.REPORT_COLUMNS


def test_no_sales_gives_no_rows(tables):
    sales, deliveries, stations, fuels = tables
    assert reports.quarterly_performance_report(sales.limit(0), deliveries, stations, fuels).count() == 0


def test_best_and_worst(tables):
    sales, deliveries, stations, fuels = tables
    report = reports.quarterly_performance_report(sales, deliveries, stations, fuels, as_of="2025-08-01")
    rows = {(r["side"], r["ranking"]): (r["station_id"], r["gross_profit"])
            for r in reports.best_and_worst_stations(report, 1).collect()}
    assert rows == {("best", 1): (1, D("83.00")), ("worst", 1): (2, D("-60.00"))}


def test_plan_stays_in_the_jvm_and_pushes_the_period(spark, sf_mid):
    n = Network(spark, sf_mid)
    report = reports.quarterly_performance_report(n.fuel_sale, n.fuel_delivery, n.station, n.fuel_type)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan
    assert "GreaterThanOrEqual(sale_datetime" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql_except_run_time(spark, data_dir, scale):
    from compare import diff, duck, rows_of_spark, rows_of_sql
    from forecourt.jobs.reports import quarterly_performance_report
    folder = f"{data_dir}/{scale}"
    got = rows_of_spark(quarterly_performance_report(spark, folder).drop("report_generated_at"))
    want = rows_of_sql(duck(folder), reports.QUARTERLY_PERFORMANCE_SQL)
    assert got == want, diff(got, want)


def test_a_resent_delivery_never_counts(tables):
    sales, deliveries, stations, fuels = tables
    first = deliveries.first().asDict()

    def sent(number, invoice, when, received):
        return tuple((first | {"delivery_id": number, "invoice_number": invoice, "delivery_date": when, "is_received": received,
                               "quantity": D("1.00"), "total_cost": D("1.00")})[f.name] for f in FUEL_DELIVERY.fields)

    t = dt.datetime
    resent = sales.sparkSession.createDataFrame([
        sent(20, "A", t(2025, 5, 1), False), sent(21, "A", t(2025, 5, 1), True),    # the original was not received
        sent(22, "B", t(2025, 3, 1), True), sent(23, "B", t(2025, 5, 1), True),     # the original is of another quarter
        sent(24, "C", t(2025, 5, 1), True), sent(25, "C", t(2025, 5, 2), False)], FUEL_DELIVERY)
    counted = reports.quarterly_deliveries(resent, 2025, 2).collect()
    assert [(r.delivery_count, r.total_delivery_cost) for r in counted] == [(1, D("1.00"))]
    before = reports.quarterly_performance_report(sales, deliveries, stations, fuels, as_of="2025-08-01")
    after = reports.quarterly_performance_report(sales, deliveries.unionByName(resent), stations, fuels, as_of="2025-08-01")
    slices = [reports.performance_slice(r, "A", "Diesel").collect() for r in (before, after)]
    assert [(len(s), s[0].station_id, s[0].delivery_count, s[0].total_delivery_cost) for s in slices] == [
        (1, 1, 2, D("90.00")), (1, 1, 3, D("91.00"))]
    worst = reports.best_and_worst_stations(after, 1).where("side = 'best'").first()
    assert worst.gross_profit == D("82.00")
