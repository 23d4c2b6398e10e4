"""Integrity checks over whole tables.

A relational store refuses a bad row at write time. Here the same rules run
over whole tables and return the offending rows, so a load can quarantine
them and a steward can see them. A check fails only when its predicate is
false: a null passes, as SQL table checks do.

Every check is a narrow projection or an aggregate keyed on the row id or
natural key; none collects a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import (
    available_percentage, fails, fits_percentage, full_address, full_name, percentage, ts_lit,
)
from forecourt.operators.common import join_present, materialise
from forecourt.sources.schemas import (
    EARLIEST_DELIVERY, MIN_HOURLY_RATE, PAYMENT_METHODS, SPECS, TableSpec,
)


def with_derived(df: DataFrame, table: str) -> DataFrame:
    """Add the derived columns of a table (full address, full name, fill percentage)."""
    if table == "station":
        return df.withColumn("full_address", full_address())
    if table == "fuel_customer":
        return df.withColumn("full_name", full_name())
    if table == "station_fuel":
        return df.withColumn("available_percentage", available_percentage())
    return df


# ---------------------------------------------------------------- row rules

def business_hours_ok() -> Column:
    """A site is 24-hour, or closes after it opens (``HH:mm:ss`` text compared as text)."""
    return ~(F.col("is_24hr") == F.lit(False)) | (F.col("closing_time") > F.col("opening_time"))


def delivery_date_ok() -> Column:
    return F.col("delivery_date") > ts_lit(EARLIEST_DELIVERY)


def quantity_sold_ok() -> Column:
    return F.col("quantity_sold") > 0


def capacity_ok() -> Column:
    return F.col("capacity") > 0


def hourly_rate_ok() -> Column:
    return F.col("hourly_rate") >= F.lit(Decimal(MIN_HOURLY_RATE))


def payment_method_ok() -> Column:
    return F.col("payment_method").isin(*PAYMENT_METHODS)


def employment_period_ok() -> Column:
    return F.col("termination_date").isNull() | (F.col("termination_date") > F.col("hire_date"))


def percentage_fits_ok() -> Column:
    return fits_percentage(percentage("current_quantity", "capacity"))


def table_rules(table: str) -> list[tuple[str, Column]]:
    """Rules beyond not-null and length: (rule name, predicate that must not be false)."""
    rules = {
        "station": [("business_hours", business_hours_ok())],
        "employee": [("hourly_rate", hourly_rate_ok()), ("employment_period", employment_period_ok())],
        "station_fuel": [("capacity", capacity_ok()), ("available_percentage", percentage_fits_ok())],
        "fuel_delivery": [("delivery_date", delivery_date_ok())],
        "fuel_sale": [("quantity_sold", quantity_sold_ok()), ("payment_method", payment_method_ok())],
    }
    return rules.get(table, [])


def row_violations(spec: TableSpec) -> list[tuple[str, Column]]:
    """Every row rule of a table as (rule name, column that is true when the row breaks it)."""
    out: list[tuple[str, Column]] = []
    for c in spec.required:
        out.append((f"required:{c}", F.col(c).isNull()))
    for c, limit in {**spec.text_limits, **spec.derived_limits}.items():
        out.append((f"length:{c}", F.coalesce(F.char_length(c) > limit, F.lit(False))))
    for name, ok in table_rules(spec.name):
        out.append((name, fails(ok)))
    return out


def broken_rules(spec: TableSpec) -> Column:
    """An array of the names of the row rules a row breaks (empty when it passes)."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in row_violations(spec)]))


# ---------------------------------------------------------------- table checks

def _one_per_row(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def check_required_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column) for every null in a required column."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        any_null = F.lit(False)
        for c in spec.required:
            any_null = any_null | F.col(c).isNull()
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
        # The null test reaches the scan, where row groups without nulls are skipped by their statistics.
        parts.append(df.where(any_null).select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
                                               F.explode(missing).alias("column_name")))
    return _one_per_row(_union(parts))


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column, length) for text over its limit and percentages over decimal(5,2)."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        derived = with_derived(df, name) if spec.derived_limits else df
        limits = {**spec.text_limits, **spec.derived_limits}
        entries = [F.when(F.char_length(c) > limit, F.struct(F.lit(c).alias("column_name"),
                                                              F.char_length(c).cast("int").alias("text_length")))
                   for c, limit in limits.items()]
        if name == "station_fuel":
            entries.append(F.when(fails(percentage_fits_ok()),
                                  F.struct(F.lit("available_percentage").alias("column_name"),
                                           F.lit(None).cast("int").alias("text_length"))))
        if not entries:
            continue
        bad = F.array_compact(F.array(*entries))
        parts.append(derived.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"),
                                    F.explode(bad).alias("b"))
                     .select("table_name", "row_id", "b.column_name", "b.text_length"))
    return _one_per_row(_union(parts))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, id, occurrences, identical) for ids held by more than one row, and null ids.

    The first pass counts ids alone; only the few repeated ids are compared
    column by column, after a semi-join.
    """
    parts = []
    for name, df in tables.items():
        key = SPECS[name].key
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = counts.where((F.col("n") > 1) | F.col(key).isNull()).select(key)
        dup_rows = df.join(repeated, df[key].eqNullSafe(repeated[key]), "left_semi")
        parts.append(dup_rows.groupBy(key).agg(
            F.count(F.lit(1)).alias("occurrences"),
            (F.count_distinct(F.struct(*df.columns)) == 1).alias("identical"))
            .select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "occurrences", "identical"))
    return _union(parts)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, key value, ids) for natural key values held by two or more distinct ids."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        for ukey in spec.unique_keys:
            present = df.where(F.lit(True) if not ukey else _all_not_null(ukey))
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in ukey])
            pairs = (present.select(value.alias("key_value"), F.col(spec.key).alias("id"))
                     .where(F.col("id").isNotNull()).distinct())
            # Count first; only values held by two or more ids have their ids gathered.
            repeated = pairs.groupBy("key_value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
            grouped = (pairs.join(repeated.select("key_value"), "key_value", "left_semi")
                       .groupBy("key_value").agg(F.array_sort(F.collect_list("id")).alias("ids")))
            parts.append(grouped.select(F.lit(name).alias("table_name"), "key_value", "ids"))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column, missing id) for references to parents that do not exist."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            parent_ids = tables[fk.parent].select(F.col(fk.parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
            child = df.select(F.col(spec.key).alias("row_id"), F.col(fk.column).alias("missing_id")) \
                      .where(F.col("missing_id").isNotNull())
            orphans = child.join(parent_ids, child["missing_id"] == parent_ids["__pk"], "left_anti")
            parts.append(orphans.select(F.lit(name).alias("table_name"), "row_id",
                                        F.lit(fk.column).alias("column_name"), "missing_id"))
    return _one_per_row(_union(parts))


def check_delivery_date(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(fails(delivery_date_ok())).select("delivery_id", "delivery_date")


def check_quantity_sold(sales: DataFrame) -> DataFrame:
    return _one_per_row(sales.where(fails(quantity_sold_ok())).select("sale_id", "quantity_sold"))


def check_capacity(tanks: DataFrame) -> DataFrame:
    return tanks.where(fails(capacity_ok())).select("station_fuel_id", "capacity")


def check_hourly_rate(employees: DataFrame) -> DataFrame:
    return employees.where(fails(hourly_rate_ok())).select("employee_id", "hourly_rate")


def check_payment_method(sales: DataFrame) -> DataFrame:
    return _one_per_row(sales.where(fails(payment_method_ok())).select("sale_id", "payment_method"))


def check_business_hours(stations: DataFrame) -> DataFrame:
    return (stations.where(fails(business_hours_ok()))
            .select("station_id", "opening_time", "closing_time", "is_24hr"))


def check_employment_period(employees: DataFrame) -> DataFrame:
    return employees.where(fails(employment_period_ok())).select("employee_id", "hire_date", "termination_date")


# ---------------------------------------------------------------- audit

@dataclass
class AuditResult:
    summary: DataFrame
    findings: dict[str, DataFrame]


# Single-table checks: check name -> (table, finder).
_SINGLE_CHECKS = {
    "check_delivery_date": ("fuel_delivery", check_delivery_date),
    "check_quantity_sold": ("fuel_sale", check_quantity_sold),
    "check_capacity": ("station_fuel", check_capacity),
    "check_hourly_rate": ("employee", check_hourly_rate),
    "check_payment_method": ("fuel_sale", check_payment_method),
    "check_business_hours": ("station", check_business_hours),
    "check_employment_period": ("employee", check_employment_period),
}

# The audit's check that a kind of row rule counts for; other rules have a check of their own name.
_CHECK_OF_RULE = {"required": "check_required_columns", "length": "check_type_bounds",
                  "available_percentage": "check_type_bounds"}


def _table_audit(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, violations, table_rows) of one table, from one row per id."""
    spec = SPECS[name]
    rows = with_derived(tables[name], name) if spec.derived_limits else tables[name]
    rules: dict[str, list[Column]] = {"check_required_columns": [], "check_type_bounds": []}
    for rule, bad in row_violations(spec):
        kind = rule.split(":")[0]
        rules.setdefault(_CHECK_OF_RULE.get(kind, f"check_{kind}"), []).append(bad)
    for fk in spec.foreign_keys:
        if fk.parent in tables:
            flag = f"__has_{fk.column}"
            parent = (tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
                      .where(F.col(fk.column).isNotNull()).distinct().withColumn(flag, F.lit(True)))
            rows = rows.join(parent, fk.column, "left") if fk.column in spec.required else join_present(rows, parent, fk.column)
            rules.setdefault("check_foreign_keys", []).append(F.col(fk.column).isNotNull() & F.col(flag).isNull())
    broken = {check: reduce(Column.__or__, bad, F.lit(False)) for check, bad in rules.items()}
    per_id = (rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key)
              .agg((F.count(F.lit(1)) > 1).alias("check_primary_keys"), *[F.max(bad).alias(c) for c, bad in broken.items()]))
    checks = ["check_primary_keys", *broken]
    counts = per_id.agg(F.count(F.lit(1)).alias("table_rows"), *[F.count_if(c).alias(c) for c in checks])
    return (counts.select("table_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations"))
                                                            for c in checks])).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.check_name", "c.violations", "table_rows"))


def _unique_key_audit(name: str, df: DataFrame) -> DataFrame:
    """(table_name, shared): how many ids hold a natural key value that another id holds too."""
    spec = SPECS[name]
    shared = []
    for key in spec.unique_keys:
        pairs = df.where(_all_not_null([*key, spec.key])).select(*key, F.col(spec.key).alias("id")).distinct()
        repeated = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared.append(pairs.join(repeated, list(key), "left_semi").select("id"))
    return _union(shared).agg(F.count_distinct("id").alias("violations")).select(F.lit(name).alias("table_name"), "violations")


def integrity_audit(tables: dict[str, DataFrame]) -> AuditResult:
    """Counts of rows breaking each of the twelve checks, per table, including zero counts.

    The counts come from one pass over each table, and one more over the
    columns of its natural keys. ``findings`` holds each check's offending
    rows, for writing or inspection; they are computed only when used.
    """
    findings = {
        "check_required_columns": check_required_columns(tables),
        "check_type_bounds": check_type_bounds(tables),
        "check_primary_keys": check_primary_keys(tables),
        "check_unique_keys": check_unique_keys(tables),
        "check_foreign_keys": check_foreign_keys(tables),
    }
    findings |= {check: finder(tables[table]) for check, (table, finder) in _SINGLE_CHECKS.items() if table in tables}
    counts = materialise(_union([_table_audit(name, tables) for name in tables]))
    keyed = [name for name in tables if SPECS[name].unique_keys]
    columns = ["check_name", "table_name", "violations", "table_rows"]
    summary = counts.select(columns)
    if keyed:
        sizes = counts.select("table_name", "table_rows").distinct()
        summary = summary.unionByName(_union([_unique_key_audit(name, tables[name]) for name in keyed])
                                      .join(sizes, "table_name")
                                      .withColumn("check_name", F.lit("check_unique_keys")).select(columns))
    return AuditResult(summary, findings)


def write_findings(result: AuditResult, path: str, mode: str = "errorifexists") -> None:
    """Write each check's offending rows to ``<path>/<check name>``, tagged with the rule name."""
    for check, df in result.findings.items():
        df.withColumn("rule", F.lit(check)).write.mode(mode).parquet(f"{path.rstrip('/')}/{check}")


class IntegrityError(RuntimeError):
    """Raised by a strict audit when any rule is broken."""


def assert_clean(summary: DataFrame) -> None:
    """Fail when any check found a violation (one small aggregate reaches the driver)."""
    broken = summary.where(F.col("violations") > 0).select("check_name", "table_name", "violations").collect()
    if broken:
        listed = ", ".join(f"{r['check_name']}/{r['table_name']}={r['violations']}" for r in broken)
        raise IntegrityError(f"integrity rules broken: {listed}")


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The single-table checks as SQL statements (DuckDB dialect); the tests check the checks above against them.

CHECK_DELIVERY_DATE_SQL = """
SELECT delivery_id, delivery_date FROM fuel_delivery WHERE delivery_date <= TIMESTAMP '2024-01-01 00:00:00'
"""

CHECK_QUANTITY_SOLD_SQL = """
SELECT DISTINCT sale_id, quantity_sold FROM fuel_sale WHERE quantity_sold <= 0
"""

CHECK_CAPACITY_SQL = """
SELECT station_fuel_id, capacity FROM station_fuel WHERE capacity <= 0
"""

CHECK_HOURLY_RATE_SQL = """
SELECT employee_id, hourly_rate FROM employee WHERE hourly_rate < 15.00
"""

CHECK_PAYMENT_METHOD_SQL = """
SELECT DISTINCT sale_id, payment_method FROM fuel_sale
WHERE payment_method NOT IN ('CASH', 'CARD', 'LOYALTY_POINTS')
"""

CHECK_BUSINESS_HOURS_SQL = """
SELECT station_id, opening_time, closing_time, is_24hr FROM station
WHERE is_24hr = false AND closing_time <= opening_time
"""

CHECK_EMPLOYMENT_PERIOD_SQL = """
SELECT employee_id, hire_date, termination_date FROM employee
WHERE termination_date IS NOT NULL AND termination_date <= hire_date
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'fuel_type' AS table_name, fuel_name AS key_value, fuel_type_id AS id FROM fuel_type
   WHERE fuel_name IS NOT NULL
  UNION ALL SELECT 'fuel_supplier', supplier_name, supplier_id FROM fuel_supplier WHERE supplier_name IS NOT NULL
  UNION ALL SELECT 'fuel_customer', email, customer_id FROM fuel_customer WHERE email IS NOT NULL
  UNION ALL SELECT 'employee', email, employee_id FROM employee WHERE email IS NOT NULL
  UNION ALL SELECT 'station_fuel', CAST(station_id AS VARCHAR) || '|' || CAST(fuel_type_id AS VARCHAR),
                   station_fuel_id FROM station_fuel WHERE station_id IS NOT NULL AND fuel_type_id IS NOT NULL
  UNION ALL SELECT 'fuel_delivery', invoice_number, delivery_id FROM fuel_delivery WHERE invoice_number IS NOT NULL)
SELECT table_name, key_value, list_sort(list(DISTINCT id)) AS ids FROM k WHERE id IS NOT NULL
GROUP BY table_name, key_value HAVING count(DISTINCT id) >= 2
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH r AS (
  SELECT 'employee' AS table_name, employee_id AS row_id, 'station_id' AS column_name, station_id AS missing_id
    FROM employee WHERE station_id NOT IN (SELECT station_id FROM station WHERE station_id IS NOT NULL)
  UNION ALL SELECT 'station_fuel', station_fuel_id, 'station_id', station_id FROM station_fuel
    WHERE station_id NOT IN (SELECT station_id FROM station WHERE station_id IS NOT NULL)
  UNION ALL SELECT 'station_fuel', station_fuel_id, 'fuel_type_id', fuel_type_id FROM station_fuel
    WHERE fuel_type_id NOT IN (SELECT fuel_type_id FROM fuel_type WHERE fuel_type_id IS NOT NULL)
  UNION ALL SELECT 'fuel_delivery', delivery_id, 'station_id', station_id FROM fuel_delivery
    WHERE station_id NOT IN (SELECT station_id FROM station WHERE station_id IS NOT NULL)
  UNION ALL SELECT 'fuel_delivery', delivery_id, 'supplier_id', supplier_id FROM fuel_delivery
    WHERE supplier_id NOT IN (SELECT supplier_id FROM fuel_supplier WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'fuel_delivery', delivery_id, 'fuel_type_id', fuel_type_id FROM fuel_delivery
    WHERE fuel_type_id NOT IN (SELECT fuel_type_id FROM fuel_type WHERE fuel_type_id IS NOT NULL)
  UNION ALL SELECT 'fuel_sale', sale_id, 'station_id', station_id FROM fuel_sale
    WHERE station_id NOT IN (SELECT station_id FROM station WHERE station_id IS NOT NULL)
  UNION ALL SELECT 'fuel_sale', sale_id, 'fuel_type_id', fuel_type_id FROM fuel_sale
    WHERE fuel_type_id NOT IN (SELECT fuel_type_id FROM fuel_type WHERE fuel_type_id IS NOT NULL)
  UNION ALL SELECT 'fuel_sale', sale_id, 'customer_id', customer_id FROM fuel_sale
    WHERE customer_id NOT IN (SELECT customer_id FROM fuel_customer WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'fuel_sale', sale_id, 'employee_id', employee_id FROM fuel_sale
    WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL))
SELECT DISTINCT * FROM r
"""


def _required_columns_sql() -> str:
    parts = [f"SELECT '{name}' AS table_name, {spec.key} AS row_id, '{c}' AS column_name FROM {name} "
             f"WHERE {c} IS NULL" for name, spec in SPECS.items() for c in spec.required]
    return "\nUNION\n".join(parts)


def _type_bounds_sql() -> str:
    derived = {"full_address": "address || ', ' || city || ', ' || state_province || ' ' || postal_code || ', ' "
                               "|| country",
               "full_name": "first_name || ' ' || last_name"}
    parts = []
    for name, spec in SPECS.items():
        for c, limit in {**spec.text_limits, **spec.derived_limits}.items():
            expr = derived.get(c, c)
            parts.append(f"SELECT '{name}' AS table_name, {spec.key} AS row_id, '{c}' AS column_name, "
                         f"CAST(length({expr}) AS INTEGER) AS text_length FROM {name} WHERE length({expr}) > {limit}")
    parts.append("SELECT 'station_fuel', station_fuel_id, 'available_percentage', CAST(NULL AS INTEGER) "
                 "FROM station_fuel WHERE capacity <> 0 AND abs(sign(current_quantity) * "
                 "((2 * abs(CAST(current_quantity AS HUGEINT)) * 10000 + capacity) // (2 * capacity))) >= 99999.5")
    return "\nUNION\n".join(parts)


def _primary_keys_sql() -> str:
    parts = []
    for name, spec in SPECS.items():
        cols = ", ".join(spec.columns)
        parts.append(f"SELECT '{name}' AS table_name, {spec.key} AS id, count(*) AS occurrences, "
                     f"count(DISTINCT ({cols})) = 1 AS identical FROM {name} GROUP BY {spec.key} "
                     f"HAVING count(*) > 1 OR {spec.key} IS NULL")
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = _required_columns_sql()
CHECK_TYPE_BOUNDS_SQL = _type_bounds_sql()
CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()


def _integrity_audit_sql() -> str:
    singles = {"check_delivery_date": ("fuel_delivery", CHECK_DELIVERY_DATE_SQL, "delivery_id"),
               "check_quantity_sold": ("fuel_sale", CHECK_QUANTITY_SOLD_SQL, "sale_id"),
               "check_capacity": ("station_fuel", CHECK_CAPACITY_SQL, "station_fuel_id"),
               "check_hourly_rate": ("employee", CHECK_HOURLY_RATE_SQL, "employee_id"),
               "check_payment_method": ("fuel_sale", CHECK_PAYMENT_METHOD_SQL, "sale_id"),
               "check_business_hours": ("station", CHECK_BUSINESS_HOURS_SQL, "station_id"),
               "check_employment_period": ("employee", CHECK_EMPLOYMENT_PERIOD_SQL, "employee_id")}
    found = [f"SELECT 'check_required_columns' AS check_name, table_name, row_id AS id FROM ({CHECK_REQUIRED_COLUMNS_SQL})",
             f"SELECT 'check_type_bounds', table_name, row_id FROM ({CHECK_TYPE_BOUNDS_SQL})",
             f"SELECT 'check_primary_keys', table_name, id FROM ({CHECK_PRIMARY_KEYS_SQL})",
             f"SELECT 'check_unique_keys', table_name, unnest(ids) FROM ({CHECK_UNIQUE_KEYS_SQL})",
             f"SELECT 'check_foreign_keys', table_name, row_id FROM ({CHECK_FOREIGN_KEYS_SQL})"]
    found += [f"SELECT '{check}', '{table}', {key} FROM ({sql})" for check, (table, sql, key) in singles.items()]
    covered = []
    for name, spec in SPECS.items():
        covered += [("check_required_columns", name), ("check_type_bounds", name), ("check_primary_keys", name)]
        if spec.unique_keys:
            covered.append(("check_unique_keys", name))
        if spec.foreign_keys:
            covered.append(("check_foreign_keys", name))
    covered += [(check, table) for check, (table, _, _) in singles.items()]
    grid = ", ".join(f"('{c}', '{t}')" for c, t in covered)
    sizes = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(DISTINCT {spec.key}) AS table_rows FROM {name}"
                               for name, spec in SPECS.items())
    return (f"WITH found AS ({' UNION ALL '.join(found)}),\n"
            f"counts AS (SELECT check_name, table_name, count(DISTINCT id) AS violations FROM found "
            f"WHERE id IS NOT NULL GROUP BY ALL),\n"
            f"grid(check_name, table_name) AS (VALUES {grid}),\n"
            f"sizes AS ({sizes})\n"
            f"SELECT g.check_name, g.table_name, coalesce(c.violations, 0) AS violations, s.table_rows "
            f"FROM grid g LEFT JOIN counts c USING (check_name, table_name) LEFT JOIN sizes s USING (table_name)")


INTEGRITY_AUDIT_SQL = _integrity_audit_sql()
