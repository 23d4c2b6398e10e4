"""Grouping customer records that belong to one person.

Two records are linked when their normalised emails are equal (surrounding
white space removed, lower-cased) or their phones have the same digits.
Groups are the connected components of those links.

The links are never materialised as pairs. Each record is joined to its
keys (an email key and a phone key), giving a bipartite graph of records and
keys, and components are found by min-label propagation: every key takes the
smallest label of its records, every record the smallest label of its keys,
and every record then jumps to its label's label, until no label changes.
The grouped minimums combine map-side, so a key shared by very many records
does not land whole in one task, and the jumps keep the number of steps
logarithmic in the longest chain of links. Each step's labels are
checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import join_present, materialise, once_per_sale


def record_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key): one row per non-empty normalised email or phone of a record."""
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    keys = F.array(F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
                   F.when(F.length(phone) > 0, F.concat(F.lit("p:"), phone)))
    return (customers.select("customer_id", F.explode(F.array_compact(keys)).alias("key"))
            .where(F.col("customer_id").isNotNull()).distinct())


def connected_groups(edges: DataFrame, member: str = "customer_id", key: str = "key") -> DataFrame:
    """(member, group_id): the smallest member of each member's connected group.

    ``edges`` links members to keys; two members are connected when a chain
    of shared keys joins them. Each step spreads the smallest label across
    every key (two grouped minimums), then lets each member jump to its
    label's own label, which halves the remaining distance along a chain, so
    long chains settle in a number of steps that grows with the logarithm of
    their length rather than with the length.
    """
    edges = materialise(edges.select(member, key))
    labels = edges.select(member).distinct().withColumn("label", F.col(member))
    while True:
        key_min = (edges.join(labels, member).groupBy(key).agg(F.min("label").alias("key_label")))
        proposed = (edges.join(key_min, key).groupBy(member).agg(F.min("key_label").alias("proposed")))
        spread = labels.join(proposed, member, "left").select(
            member, "label", F.least("label", F.coalesce("proposed", "label")).alias("spread"))
        hop = spread.select(F.col(member).alias("__via"), F.col("spread").alias("__hop"))
        jumped = (spread.join(hop, spread["spread"] == hop["__via"], "left")
                  .select(member, "label", F.least("spread", F.coalesce("__hop", "spread")).alias("new_label")))
        new_labels = materialise(jumped.select(member, F.col("new_label").alias("label"),
                                               (F.col("new_label") < F.col("label")).alias("__moved")))
        moved = new_labels.where(F.col("__moved")).limit(1).count()
        labels = new_labels.drop("__moved")
        if moved == 0:
            return labels.select(member, F.col("label").alias("group_id"))


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more linked records: group_id and group_size."""
    groups = connected_groups(record_keys(customers))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes.where(F.col("group_size") >= 2), "group_id")
            .select("customer_id", "group_id", F.col("group_size").cast("bigint")))


ADDRESS = ["address", "city", "state_province", "postal_code", "country"]


def kept_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) for every record: the smallest id among the records of the same person."""
    groups = connected_groups(record_keys(customers))
    return (customers.select("customer_id").join(groups, "customer_id", "left")
            .select("customer_id", F.coalesce("group_id", "customer_id").alias("kept_id")))


def merge_customers(customers: DataFrame, sales: DataFrame, kept: DataFrame) -> DataFrame:
    """One record per person of ``kept``, with the purchases of all its records.

    Name, email and phone are those of the kept record. The address comes whole from the first
    record that has one; a flag is true if any record says so.
    """
    head = ["first_name", "last_name", "email", "phone"]
    merged = customers.join(kept, "customer_id").groupBy("kept_id").agg(
        F.min_by(F.struct(*head), "customer_id").alias("head"),
        F.min_by(F.struct(*ADDRESS), F.struct(F.col("address").isNull(), "customer_id")).alias("place"),
        F.min("registration_date").alias("registration_date"),
        F.bool_or("has_loyalty_card").alias("has_loyalty_card"), F.bool_or("is_active").alias("is_active"),
        F.count(F.lit(1)).alias("merged_records"))
    # Summed per record first, so a frequent buyer's sales do not meet in the join.
    bought = (once_per_sale(sales.where(F.col("customer_id").isNotNull()), ["customer_id", "total_amount"])
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_amount").alias("spent"))
              .join(kept, "customer_id").groupBy("kept_id")
              .agg(F.sum("purchases").alias("purchases"), F.sum("spent").alias("spent")))
    return merged.join(bought, "kept_id", "left").select(
        F.col("kept_id").alias("customer_id"), "head.*", "place.*", "registration_date", "has_loyalty_card", "is_active",
        "merged_records", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchase_count"),
        F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"))


def move_purchases(sales: DataFrame, kept: DataFrame) -> DataFrame:
    """Sales with each merged customer replaced by the kept one; anonymous and unknown customers stay."""
    moved = kept.where(F.col("kept_id") != F.col("customer_id"))
    return (join_present(sales, moved, "customer_id")
            .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(sales.columns))


# The same groups as an SQL statement (DuckDB dialect): linked pairs and their transitive closure. Fine for
# testing on small tables; the job above never forms pairs.
CUSTOMER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'e:' || lower(trim(email, E' \\t\\n\\r')) AS key FROM fuel_customer
   WHERE email IS NOT NULL AND length(trim(email, E' \\t\\n\\r')) > 0
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM fuel_customer
   WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) > 0),
e AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b USING (key)),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS customer_id, min(b) AS group_id FROM r GROUP BY a),
s AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT g.customer_id, g.group_id, s.group_size FROM g JOIN s USING (group_id) WHERE s.group_size >= 2
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH g AS ({CUSTOMER_DUPLICATE_GROUPS_SQL}),
m AS (SELECT c.*, coalesce(g.group_id, c.customer_id) AS kept FROM fuel_customer c LEFT JOIN g USING (customer_id)),
a AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY kept ORDER BY address IS NULL, customer_id) = 1),
t AS (SELECT kept, min(registration_date) AS registered, bool_or(has_loyalty_card) AS card, bool_or(is_active) AS active,
             count(*) AS records FROM m GROUP BY kept),
s AS (SELECT kept, count(*) AS purchases, sum(total_amount) AS spent
      FROM (SELECT DISTINCT * FROM fuel_sale) JOIN m USING (customer_id) GROUP BY kept)
SELECT h.customer_id, h.first_name, h.last_name, h.email, h.phone, a.address, a.city, a.state_province, a.postal_code,
       a.country, t.registered, t.card, t.active, t.records, coalesce(s.purchases, 0), coalesce(s.spent, 0)
FROM fuel_customer h JOIN t ON t.kept = h.customer_id JOIN a ON a.kept = h.customer_id LEFT JOIN s ON s.kept = h.customer_id
"""
