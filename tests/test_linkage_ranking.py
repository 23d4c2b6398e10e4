"""Record linkage against a plain union-find, and ordered numbering and top-k against Python."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from forecourt.operators.linkage import customer_duplicate_groups
from forecourt.operators.ranking import top_k_per_group, with_positions


def _union_find_groups(customers: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    for cid, email, phone in zip(customers["customer_id"], customers["email"], customers["phone"]):
        keys = []
        if isinstance(email, str) and email.strip():
            keys.append("e:" + email.strip().lower())
        if isinstance(phone, str) and re.sub(r"[^0-9]", "", phone):
            keys.append("p:" + re.sub(r"[^0-9]", "", phone))
        find(int(cid))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(int(cid))
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = int(cid)
    members: dict[int, list[int]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m}


def test_groups_match_union_find(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r["customer_id"]: (r["group_id"], r["group_size"])
           for r in customer_duplicate_groups(spark.read.parquet(f"{folder}/fuel_customer.parquet")).collect()}
    want = _union_find_groups(pd.read_parquet(f"{folder}/fuel_customer.parquet"))
    assert got == want and len(got) > 0


def test_chains_link_transitively(spark):
    # Made-up records: 1-2 share an email (case and blanks differ), 2-3 share phone digits, 4 stands alone.
    df = spark.createDataFrame([(1, "A@x.com", "111"), (2, " a@x.com", "(22) 2"), (3, "c@x.com", "222"),
                                (4, "d@x.com", "")], "customer_id long, email string, phone string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in customer_duplicate_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_long_chains_settle_in_few_steps(spark):
    from forecourt.operators.linkage import connected_groups
    # A chain of 300 made-up records: record i shares a key with record i + 1.
    edges = spark.createDataFrame([(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(299)],
                                  "customer_id long, key string")
    groups = connected_groups(edges)
    assert {r["group_id"] for r in groups.collect()} == {0}
    assert groups.count() == 300


def test_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select(F.col("id"), F.pmod(F.col("id") * 7919, F.lit(5000)).alias("k"))
    got = {r["k"]: r["pos"] for r in with_positions(df, ["k"], name="pos", partitions=7).collect()}
    assert got == {k: k + 1 for k in range(5000)}


def test_top_k_matches_sorting(spark):
    rows = [(g, i, (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = {(r["g"], r["ranking"]): r["i"]
           for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("i")], 4, tiebreak="i", salt_buckets=5).collect()}
    want = {}
    for g in range(3):
        ordered = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[2], x[1]))[:4]
        want.update({(g, n + 1): x[1] for n, x in enumerate(ordered)})
    assert got == want
