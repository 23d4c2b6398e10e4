"""Keyed column updates and referential deletes.

**Updates.** A change asks to set one column to a new value in every row of a
table whose key column equals a key value. Names are checked first, then the
value is read as the column's type, then the changed rows must still pass the
table's load rules (uniqueness and parents included); a change applies to all
its rows or to none. A table of changes applies one at a time in ``change_id``
order, each against the tables as the earlier successful changes left them.

All changes of a table are judged together, in rounds of joins. A round takes
for granted which changes apply to which rows, replays every row's history
from that with one window, and judges each change on the rows as they stood
just before it: does its key match, does the changed row pass the rules, does
another row hold its new unique value at that time. The verdicts feed the next
round, until one repeats them. A verdict depends on earlier changes only, so
each round settles at least the next change of every chain, and the verdicts
that repeat are those of one change at a time. Most chains hold no refusal
that matters to a later change, so two or three rounds are enough whatever
their length. A change to a third of a table is spread over its rows.

**Deletes.** Deleting parents is a semi-join to find blocking children and an
anti-join to drop the rest; a cascade also drops the station's tanks, and
deleting customers sets their sales' customer to null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.common import join_present, materialise
from forecourt.operators.quality import row_violations, with_derived
from forecourt.sources.schemas import DERIVED_COLUMNS, SPECS

# Parent tables' id columns that other tables point to; they cannot be updated.
REFERENCED_KEYS = {(fk.parent, fk.parent_key) for spec in SPECS.values() for fk in spec.foreign_keys}

DERIVED_TYPES = {"full_address": T.StringType(), "full_name": T.StringType(),
                 "available_percentage": T.DecimalType(5, 2)}

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_TRUE = ("true", "t", "yes", "y", "1")
_FALSE = ("false", "f", "no", "n", "0")


def stored_columns(table: str) -> dict[str, T.DataType]:
    cols = {f.name: f.dataType for f in SPECS[table].schema.fields}
    for d in DERIVED_COLUMNS.get(table, ()):
        cols[d] = DERIVED_TYPES[d]
    return cols


def parse_text(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Read text as ``dtype``: (canonical text of the typed value, whether it reads).

    Numbers take an optional sign and exponent, booleans true/t/yes/y/1 and
    false/f/no/n/0 in any case, dates ``yyyy-MM-dd``; surrounding blanks are
    ignored except for text columns. A null value reads as null.
    """
    v = F.trim(value)
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(v)
        typed = F.when(low.isin(*_TRUE), F.lit(True)).when(low.isin(*_FALSE), F.lit(False))
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        as_dec = F.when(v.rlike(_NUMBER), v.try_cast("decimal(38,10)"))
        integral = as_dec == F.floor(as_dec)
        typed = F.when(integral, as_dec.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        typed = F.when(v.rlike(_NUMBER), v.try_cast("decimal(38,10)").try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        typed = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
    else:
        typed = v.try_cast(dtype)
    return typed.cast("string"), value.isNull() | typed.isNotNull()


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


# Every stored column's type, keyed by "table.column".
_COLUMN_TYPES = {f"{t}.{c}": _type_name(d) for t in SPECS for c, d in stored_columns(t).items()}
_TYPES = {_type_name(d): d for t in SPECS for d in stored_columns(t).values()}


def _by_table_column(changes: DataFrame, column_field: str, value_field: str) -> tuple[Column, Column]:
    """Canonical text and readability of ``value_field`` read as the type of (table_name, column_field).

    The column's type is looked up in a literal map, so the parse is one
    branch per distinct type rather than one per column.
    """
    lookup = F.create_map(*[x for k, v in _COLUMN_TYPES.items() for x in (F.lit(k), F.lit(v))])
    type_name = F.element_at(lookup, F.concat(F.col("table_name"), F.lit("."), F.col(column_field)))
    canon, ok = None, None
    for name, dtype in _TYPES.items():
        cond = type_name == name
        c, k = parse_text(F.col(value_field), dtype)
        canon = F.when(cond, c) if canon is None else canon.when(cond, c)
        ok = F.when(cond, k) if ok is None else ok.when(cond, k)
    return canon, ok


def screen_changes(changes: DataFrame) -> DataFrame:
    """Add the name checks (``early_reason``), and the canonical key and new value."""
    known_tables = list(SPECS)
    col_known = F.lit(False)
    key_known = F.lit(False)
    derived = F.lit(False)
    referenced = F.lit(False)
    for table in SPECS:
        t = F.col("table_name") == table
        cols = list(stored_columns(table))
        key_known = key_known | (t & F.col("key_column").isin(*cols))
        col_known = col_known | (t & F.col("column_name").isin(*cols))
        if DERIVED_COLUMNS.get(table):
            derived = derived | (t & F.col("column_name").isin(*DERIVED_COLUMNS[table]))
    for parent, key in REFERENCED_KEYS:
        referenced = referenced | ((F.col("table_name") == parent) & (F.col("column_name") == key))
    early = (F.when(~F.coalesce(F.col("table_name").isin(*known_tables), F.lit(False)), "unknown_table")
             .when(~F.coalesce(key_known, F.lit(False)), "unknown_key_column")
             .when(~F.coalesce(col_known, F.lit(False)), "unknown_column")
             .when(derived, "derived_column")
             .when(referenced, "referenced_key"))
    key_canon, key_ok = _by_table_column(changes, "key_column", "key_value")
    new_canon, new_ok = _by_table_column(changes, "column_name", "new_value")
    return changes.select(
        "change_id", "table_name", "key_column", "key_value", "column_name", "new_value",
        early.alias("early_reason"),
        F.when(key_ok & F.col("key_value").isNotNull(), key_canon).alias("key_canon"),
        new_canon.alias("new_canon"), F.coalesce(new_ok, F.lit(False)).alias("new_ok"))


# ---------------------------------------------------------------- ordered changes, set by set

@dataclass
class UpdateResult:
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    changed: set[str]


def _exists(df: DataFrame, value: str, flag: str, ids: DataFrame) -> DataFrame:
    """Add ``flag``: whether ``value`` is null or among ``ids``."""
    known = ids.select(F.col(ids.columns[0]).cast("string").alias(value)).distinct().withColumn("__known", F.lit(True))
    joined = join_present(df, known, value)
    return joined.withColumn(flag, F.col(value).isNull() | F.coalesce("__known", F.lit(False))).drop("__known")


def _matching_pairs(rows: DataFrame, changes: DataFrame, key: str, key_columns: list[str]) -> DataFrame:
    """(__row, __change, __now): which rows a change's key matches, now or after an earlier change has set that value."""
    values = F.array(*[F.struct(F.lit(c).alias("__key_column"), F.col(c).cast("string").alias("__key")) for c in key_columns])
    keyed = changes.where(F.col("__key").isNotNull())
    now = (rows.select(F.col(key).alias("__row"), F.explode(values).alias("v")).select("__row", "v.*").distinct()
           .join(keyed.select("__change", "__key_column", "__key"), ["__key_column", "__key"])
           .select("__row", "__change"))
    # What a change sets can make its rows match a later change.
    sets = keyed.select(F.col("__change").alias("__by"), F.col("__column").alias("__key_column"), F.col("__new").alias("__key"))
    leads = materialise(sets.join(keyed.select("__change", "__key_column", "__key"), ["__key_column", "__key"])
                        .where(F.col("__by") < F.col("__change")).select("__by", "__change"))
    pairs = found = materialise(now.withColumn("__now", F.lit(True)))
    while not leads.isEmpty():
        found = materialise(found.select("__row", F.col("__change").alias("__by")).join(leads, "__by")
                            .select("__row", "__change").distinct().join(pairs, ["__row", "__change"], "left_anti")
                            .withColumn("__now", F.lit(False)))
        if found.isEmpty():
            break
        pairs = pairs.unionByName(found)
    return pairs


def _judge(pairs: DataFrame, flags: DataFrame, table: str, texts: list[str]) -> DataFrame:
    """Judge every pair of row and change on the row as the changes applied before leave it.

    ``flags`` says which pairs are taken to apply. Gives, per pair, whether
    the change's key matches the row then (``__matched``), whether the changed row
    breaks a row rule or lacks a parent (``__broken``), and the changed row's ``texts``.
    """
    spec = SPECS[table]
    before = Window.partitionBy("__row").orderBy("__change").rowsBetween(Window.unboundedPreceding, -1)

    def latest(column: str, value: Column) -> Column:
        return F.last(F.when(F.col("__applied") & (F.col("__column") == column), F.struct(value.alias("v"))), True).over(before)

    types = {f.name: f.dataType for f in spec.schema.fields}
    parents = [fk.column for fk in spec.foreign_keys if f"__has_{fk.column}" in pairs.columns]
    seen = pairs.join(flags, ["__row", "__change"]).select(
        "*", *[latest(c, F.col("__new").try_cast(t)).alias(f"__set_{c}") for c, t in types.items()],
        *[latest(c, F.col("__new_exists")).alias(f"__set_has_{c}") for c in parents])
    state = seen.withColumns(
        {c: F.when(F.col(f"__set_{c}").isNotNull(), F.col(f"__set_{c}.v")).otherwise(F.col(c)) for c in types}
        | {f"__has_{c}": F.coalesce(F.col(f"__set_has_{c}.v"), F.col(f"__has_{c}")) for c in parents})
    state = with_derived(state, table)
    value = F.coalesce(*[F.when(F.col("__key_column") == c, F.col(c).cast("string")) for c in stored_columns(table)])
    state = state.withColumn("__matched", F.coalesce(value == F.col("__key"), F.lit(False)))
    trial = with_derived(state.withColumns(
        {c: F.when(F.col("__column") == c, F.col("__new").try_cast(t)).otherwise(F.col(c)) for c, t in types.items()}
        | {f"__has_{c}": F.when(F.col("__column") == c, F.col("__new_exists")).otherwise(F.col(f"__has_{c}"))
           for c in parents}), table)
    bad = [bad for _, bad in row_violations(spec)] + [~F.col(f"__has_{c}") for c in parents]
    return trial.select("__row", "__change", "__column", "__applied", "__matched",
                        reduce(Column.__or__, bad).alias("__broken"), *[F.col(c).cast("string").alias(c) for c in texts])


def _collisions(judged: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The changes that would give a row a value of ``key`` that another row holds at that time.

    A value is held from the change that set it to the one that replaced it; only changes that set a
    column of the key are judged, so repeats that are there already block nothing else.
    """
    sets = judged.where(F.col("__column").isin(*key))
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in key])
    asked = sets.where("__matched").where(present).select("__row", "__change", *key)
    within = asked.groupBy("__change", *key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__change")
    steps = Window.partitionBy("__row").orderBy("__change")
    written = sets.where("__applied").select("__row", *key, F.col("__change").alias("__from"),
                                             F.lead("__change").over(steps).alias("__until"))
    first = written.groupBy("__row").agg(F.min("__from").alias("__until"))
    held = (stored.join(first, "__row", "left").withColumn("__from", F.lit(None).cast("long"))
            .unionByName(written).where(present).withColumnRenamed("__row", "__holder"))
    others = (asked.join(held, list(key))
              .where((F.col("__holder") != F.col("__row")) & (F.col("__from").isNull() | (F.col("__from") < F.col("__change")))
                     & (F.col("__until").isNull() | (F.col("__until") >= F.col("__change"))))
              .select("__change", F.col("__holder").alias("__row")))
    return within.unionByName(others.join(asked.select("__change", "__row"), ["__change", "__row"], "left_anti")
                              .select("__change")).distinct()


def _apply_to_table(table: str, df: DataFrame, changes: DataFrame,
                    parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(outcomes, changed rows with the id they are stored under as ``__row``) of one table's changes."""
    spec = SPECS[table]
    used = changes.agg(F.collect_set("__key_column"), F.collect_set("__column")).first()  # names of columns
    columns = list(stored_columns(table))
    key_columns, set_columns = [c for c in columns if c in used[0]], set(used[1])
    matches = _matching_pairs(df, changes, spec.key, key_columns) if key_columns else None
    if matches is None:
        none = changes.select("__change", F.lit(0).cast("long").alias("__rows"), F.lit(False).alias("__refused"))
        return none, df.limit(0).withColumn("__row", F.col(spec.key))

    touched = df.select(*spec.columns).join(matches.select(F.col("__row").alias(spec.key)).distinct(), spec.key, "left_semi") \
        .distinct().withColumn("__row", F.col(spec.key))
    changes = changes.withColumn("__new_exists", F.lit(True))
    for fk in spec.foreign_keys:
        if fk.parent in parents:
            touched = _exists(touched.withColumn("__v", F.col(fk.column).cast("string")), "__v", f"__has_{fk.column}",
                              parents[fk.parent]).drop("__v")
            if fk.column in set_columns:
                changes = _exists(changes.withColumn("__v", F.when(F.col("__column") == fk.column, F.col("__new"))), "__v",
                                  "__found", parents[fk.parent]) \
                    .withColumn("__new_exists", F.col("__new_exists") & F.col("__found")).drop("__v", "__found")
    pairs = materialise(matches.join(changes, "__change").join(touched, "__row"))
    flags = pairs.select("__row", "__change", (F.col("__now") & F.col("__sound")).alias("__applied"))
    pairs = pairs.drop("__now")

    keys = [key for key in [(spec.key,), *spec.unique_keys] if set(key) & set_columns]
    texts = sorted({c for key in keys for c in key})
    holders = {}
    for key in keys:
        new = [changes.where(F.col("__column") == c).select(F.col("__new").alias(c)).distinct() for c in key if c in set_columns]
        rows = df.select(F.col(spec.key).alias("__row"), *[F.col(c).cast("string").alias(c) for c in key]).distinct()
        # Only rows with a value that some change sets can be in its way; touched rows count whatever they hold.
        near = [rows.join(n, n.columns[0], "left_semi").select(rows.columns) for n in new]
        holders[key] = materialise(reduce(DataFrame.unionByName, near).distinct())

    while True:
        judged = materialise(_judge(pairs, flags, table, texts))
        verdict = judged.groupBy("__change").agg(F.count_if("__matched").alias("__rows"),
                                                 F.max(F.col("__matched") & F.col("__broken")).alias("__refused"))
        if keys:
            blocked = reduce(DataFrame.unionByName, [_collisions(judged, holders[key], key) for key in keys]).distinct()
            verdict = (verdict.join(blocked.withColumn("__blocked", F.lit(True)), "__change", "left")
                       .withColumn("__refused", F.col("__refused") | F.coalesce("__blocked", F.lit(False))).drop("__blocked"))
        verdict = materialise(verdict)
        accepted = changes.where("__sound").select("__change").join(verdict.where(~F.col("__refused")), "__change", "left_semi")
        flags = (judged.select("__row", "__change", "__matched", F.col("__applied").alias("__before"))
                 .join(accepted.withColumn("__ok", F.lit(True)), "__change", "left")
                 .select("__row", "__change", "__before",
                         (F.col("__matched") & F.coalesce("__ok", F.lit(False))).alias("__applied")))
        if flags.where(F.col("__before") != F.col("__applied")).isEmpty():
            break
        flags = flags.drop("__before")

    last = {c: F.max(F.when(F.col("__column") == c, F.struct("__change", "__new")))["__new"] for c in set_columns & set(spec.columns)}
    was_set = {c: F.max(F.col("__column") == c) for c in last}
    applied = pairs.select("__row", "__change", "__column", "__new").join(flags.where("__applied"), ["__row", "__change"])
    if not last:
        return verdict, df.limit(0).withColumn("__row", F.col(spec.key))
    finals = applied.groupBy("__row").agg(*[v.alias(f"__last_{c}") for c, v in last.items()],
                                          *[v.alias(f"__was_{c}") for c, v in was_set.items()])
    types = stored_columns(table)
    changed = touched.select("__row", *spec.columns).join(finals, "__row").select("__row", *[
        F.when(F.col(f"__was_{c}"), F.col(f"__last_{c}").try_cast(types[c])).otherwise(F.col(c)).alias(c) if c in last else F.col(c)
        for c in spec.columns])
    return verdict, with_derived(changed, table).select("__row", *columns)


def apply_changes(tables: dict[str, DataFrame], changes: DataFrame,
                  parents: dict[str, DataFrame] | None = None) -> UpdateResult:
    """Apply a table of changes (change_id, table_name, key_column, key_value, column_name, new_value).

    ``parents`` gives, by table name, the ids that the table's own load
    accepts; without it, every stored id counts as a parent.
    """
    screened = materialise(screen_changes(changes))
    named = {r["table_name"] for r in screened.select("table_name").distinct().collect()}  # at most one per spelling
    accepted = {t: (parents or {}).get(t, tables[t].select(SPECS[t].key)) for t in tables}
    new_tables, changed_tables = dict(tables), set()
    verdicts = screened.limit(0).select("change_id", F.lit(0).cast("long").alias("__rows"), F.lit(False).alias("__refused"))
    for table in SPECS:
        if table not in tables or table not in named:
            continue
        df = tables[table]
        if not set(DERIVED_COLUMNS.get(table, ())) <= set(df.columns):
            df = with_derived(df, table)
        df = df.select(*stored_columns(table))
        mine = screened.where(F.col("table_name") == table).select(
            F.col("change_id").alias("__change"), F.col("key_column").alias("__key_column"), F.col("key_canon").alias("__key"),
            F.col("column_name").alias("__column"), F.col("new_canon").alias("__new"),
            (F.col("early_reason").isNull() & F.col("new_ok")).alias("__sound"))
        verdict, rows = _apply_to_table(table, df, mine, accepted)
        verdicts = verdicts.unionByName(verdict.select(F.col("__change").alias("change_id"), "__rows", "__refused"))
        rows = materialise(rows)
        if not rows.isEmpty():
            changed_tables.add(table)
            # A change may have given a row a new id, so the old row is found by the stored one.
            untouched = df.join(rows.select(F.col("__row").alias(SPECS[table].key)), SPECS[table].key, "left_anti")
            new_tables[table] = untouched.unionByName(rows.drop("__row"))
    rows_matched = F.coalesce("__rows", F.lit(0)).cast("bigint")
    reason = (F.when(F.col("early_reason").isNotNull(), F.col("early_reason"))
              .when(~F.coalesce(F.col("table_name").isin(*tables), F.lit(False)), "unknown_table")
              .when(rows_matched == 0, "no_match").when(~F.col("new_ok"), "bad_value")
              .when(F.col("__refused"), "rule_broken").otherwise("ok"))
    outcomes = materialise(screened.join(verdicts, "change_id", "left").select(
        "change_id", (reason == "ok").alias("success"), reason.alias("reason"), rows_matched.alias("rows_matched")))
    return UpdateResult(outcomes, new_tables, changed_tables)


# ---------------------------------------------------------------- deletes

def delete_stations_cascade(stations: DataFrame, tanks: DataFrame, employees: DataFrame, sales: DataFrame,
                            deliveries: DataFrame, station_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, stations, tanks): delete stations with their tanks unless staff, sales or deliveries refer to them."""
    ids = station_ids.select(F.col(station_ids.columns[0]).cast("long").alias("station_id")).distinct()
    found = ids.join(stations.select("station_id").distinct().withColumn("found", F.lit(True)), "station_id", "left")
    blockers = None
    for name, child in (("employee", employees), ("fuel_delivery", deliveries), ("fuel_sale", sales)):
        hit = child.select("station_id").join(ids, "station_id", "left_semi").distinct() \
            .withColumn("blocker", F.lit(name))
        blockers = hit if blockers is None else blockers.unionByName(hit)
    blocked = blockers.groupBy("station_id").agg(F.array_sort(F.collect_set("blocker")).alias("blocked_by"))
    tank_counts = tanks.join(ids, "station_id", "left_semi").groupBy("station_id") \
        .agg(F.count(F.lit(1)).alias("__tanks"))
    out = (found.join(blocked, "station_id", "left").join(tank_counts, "station_id", "left")
           .select("station_id", F.coalesce("found", F.lit(False)).alias("found"),
                   F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"), "__tanks"))
    deleted = F.col("found") & (F.size("blocked_by") == 0)
    outcomes = out.select("station_id", "found", "blocked_by", deleted.alias("deleted"),
                          F.when(deleted, F.coalesce("__tanks", F.lit(0))).otherwise(F.lit(0))
                          .cast("bigint").alias("tanks_removed"))
    gone = outcomes.where("deleted").select("station_id")
    return (outcomes, stations.join(gone, "station_id", "left_anti"), tanks.join(gone, "station_id", "left_anti"))


def delete_customers_set_null(customers: DataFrame, sales: DataFrame,
                              customer_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, customers, sales): delete customers; their sales stay with a null customer."""
    ids = customer_ids.select(F.col(customer_ids.columns[0]).cast("long").alias("customer_id")).distinct()
    found = customers.select("customer_id").distinct().withColumn("deleted", F.lit(True))
    touched = (sales.join(ids, "customer_id", "left_semi").groupBy("customer_id")
               .agg(F.count_distinct("sale_id").alias("sales_anonymised")))
    outcomes = (ids.join(found, "customer_id", "left").join(touched, "customer_id", "left")
                .select("customer_id", F.coalesce("deleted", F.lit(False)).alias("deleted"),
                        F.coalesce("sales_anonymised", F.lit(0)).cast("bigint").alias("sales_anonymised")))
    flagged = ids.withColumn("__gone", F.lit(True))
    new_sales = (join_present(sales, flagged, "customer_id")
                 .withColumn("customer_id", F.when(F.col("__gone"), F.lit(None).cast("long"))
                             .otherwise(F.col("customer_id")))
                 .select(*sales.columns))
    return outcomes, customers.join(ids, "customer_id", "left_anti"), new_sales


# Children of each parent that can be deleted only when nothing refers to it.
RESTRICT_CHILDREN = {
    "fuel_type": (("station_fuel", "fuel_type_id"), ("fuel_delivery", "fuel_type_id"), ("fuel_sale", "fuel_type_id")),
    "fuel_supplier": (("fuel_delivery", "supplier_id"),),
    "employee": (("fuel_sale", "employee_id"),),
}


def delete_parents_restrict(tables: dict[str, DataFrame], parent: str,
                            ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, parent table): delete parent rows only when no child row refers to them."""
    key = SPECS[parent].key
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
    found = tables[parent].select(F.col(key).alias("id")).distinct().withColumn("found", F.lit(True))
    counts = None
    for child, col in RESTRICT_CHILDREN[parent]:
        df = tables[child]
        if child == "fuel_sale":
            df = df.select("sale_id", col).distinct()
        c = (df.select(F.col(col).alias("id")).join(wanted, "id", "left_semi")
             .groupBy("id").agg(F.count(F.lit(1)).alias("n")))
        counts = c if counts is None else counts.unionByName(c)
    children = counts.groupBy("id").agg(F.sum("n").alias("children"))
    outcomes = (wanted.join(found, "id", "left").join(children, "id", "left")
                .select("id", F.coalesce("found", F.lit(False)).alias("found"),
                        F.coalesce("children", F.lit(0)).cast("bigint").alias("children")))
    outcomes = outcomes.withColumn("deleted", F.col("found") & (F.col("children") == 0))
    gone = outcomes.where("deleted").select(F.col("id").alias(key))
    return outcomes, tables[parent].join(gone, key, "left_anti")



# The deletes' outcomes at the jobs' default ids, as SQL statements (DuckDB dialect) for the tests: every
# station, the customers flagged inactive, and every fuel type.

DELETE_STATIONS_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT station_id FROM station WHERE station_id IS NOT NULL),
b AS (SELECT station_id, 'employee' AS t FROM employee
      UNION SELECT station_id, 'fuel_delivery' FROM fuel_delivery
      UNION SELECT station_id, 'fuel_sale' FROM fuel_sale),
bl AS (SELECT station_id, list_sort(list(DISTINCT t)) AS blocked_by FROM b GROUP BY station_id),
tk AS (SELECT station_id, count(*) AS n FROM station_fuel GROUP BY station_id)
SELECT ids.station_id, true AS found, coalesce(bl.blocked_by, []) AS blocked_by, bl.blocked_by IS NULL AS deleted,
       CASE WHEN bl.blocked_by IS NULL THEN coalesce(tk.n, 0) ELSE 0 END AS tanks_removed
FROM ids LEFT JOIN bl USING (station_id) LEFT JOIN tk USING (station_id)
"""

DELETE_CUSTOMERS_SET_NULL_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM fuel_customer WHERE is_active = false),
s AS (SELECT customer_id, count(DISTINCT sale_id) AS n FROM fuel_sale GROUP BY customer_id)
SELECT ids.customer_id, true AS deleted, coalesce(s.n, 0) AS sales_anonymised FROM ids LEFT JOIN s USING (customer_id)
"""

DELETE_FUEL_TYPES_RESTRICT_SQL = """
WITH ids AS (SELECT DISTINCT fuel_type_id AS id FROM fuel_type),
c AS (SELECT fuel_type_id AS id FROM station_fuel
      UNION ALL SELECT fuel_type_id FROM fuel_delivery
      UNION ALL SELECT fuel_type_id FROM (SELECT DISTINCT sale_id, fuel_type_id FROM fuel_sale)),
n AS (SELECT id, count(*) AS children FROM c GROUP BY id)
SELECT ids.id, true AS found, coalesce(n.children, 0) AS children, coalesce(n.children, 0) = 0 AS deleted
FROM ids LEFT JOIN n USING (id)
"""
