"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators.dedup import pick_max
from stratum.operators.graph import connected_components, linked_components
from stratum.operators.itemsets import frequent_itemsets
from stratum.operators.ranking import exact_percentiles, top_k, value_ranks

values = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                            st.one_of(st.none(), st.integers(-1000, 1000))), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values)
def test_value_ranks_count_strictly_smaller(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.v): (r.cnt, r.n_below, r.n_group) for r in value_ranks(df, ["g"], "v").collect()}
    by_g = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by_g[g].append(v)
    want = {(g, v): (vs.count(v), sum(x < v for x in vs), len(vs)) for g, vs in by_g.items() for v in set(vs)}
    assert got == want


def test_value_ranks_on_decimals_dates_and_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", Decimal(rnd.randint(-5000, 500000)) / 100) for _ in range(3000)]
    rows += [("cold", Decimal(rnd.randint(0, 100))) for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {(r.g, r.v): r.n_below for r in value_ranks(df, ["g"], "v").collect()}
    for g in ("hot", "cold"):
        vs = sorted(v for gg, v in rows if gg == g)
        for v in set(vs):
            assert got[(g, v)] == sum(x < v for x in vs)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=80))
def test_nearest_rank_percentiles(spark, vs):
    df = spark.createDataFrame([("g", v) for v in vs], "g string, v int")
    r = exact_percentiles(df, ["g"], "v", [50, 90, 99], ["p50", "p90", "p99"]).first()
    s = sorted(vs)
    for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
        assert got == s[math.ceil(p * len(s) / 100) - 1]


def test_top_k_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), f"k{i:04d}", rnd.randint(0, 30)) for i in range(800)]
    df = spark.createDataFrame(rows, "g string, key string, v int")
    got = {(r.g, r["rank"]): r.key for r in
           top_k(df, ["g"], [F.col("v").desc(), F.col("key").asc()], 7, salt_col="key", salt_buckets=8).collect()}
    for g in ("x", "y", None):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        assert [got[(g, i + 1)] for i in range(len(ranked))] == [r[1] for r in ranked]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9), st.sampled_from(["p", "q", "r"])),
                min_size=1, max_size=40), st.randoms())
def test_pick_max_ignores_row_order(spark, rows, rnd):
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = pick_max(spark.createDataFrame(rows, "k int, v int, s string"), ["k"], [F.col("v")])
    b = pick_max(spark.createDataFrame(shuffled, "k int, v int, s string"), ["k"], [F.col("v")])
    want = {k: max((v, s) for kk, v, s in rows if kk == k) for k in {r[0] for r in rows}}
    assert {r.k: (r.v, r.s) for r in a.collect()} == want == {r.k: (r.v, r.s) for r in b.collect()}


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = defaultdict(list)
    for e, k in edges:
        by_key[k].append(e)
        find(e)
    for es in by_key.values():
        for e in es[1:]:
            ra, rb = find(es[0]), find(e)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for e in parent:
        comp[find(e)].append(e)
    return {e: min(m) for m in comp.values() for e in m}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain plus random links and one key shared by many entities.
    edges = [(f"e{i:03d}", f"k{i}") for i in range(40)] + [(f"e{i + 1:03d}", f"k{i}") for i in range(39)]
    edges += [(f"e{rnd.randint(100, 300):03d}", f"r{rnd.randint(0, 60)}") for _ in range(200)]
    edges += [(f"e{i:03d}", "hub") for i in range(400, 480)]
    got = {r.entity: r.component for r in
           connected_components(spark.createDataFrame(edges, "entity string, key string")).collect()}
    assert got == union_find_components(edges)


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    chain = list(zip(order, order[1:])) + [(1000, 1000), (1001, 1002), (None, 7)]
    got = {r.node: r.component for r in linked_components(
        spark.createDataFrame(chain, "left long, right long")).collect()}
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1001, 1002: 1001}


def brute_itemsets(baskets, min_count):
    found, level = {}, [frozenset([i]) for i in {i for b in baskets for i in b}]
    size = 1
    while level:
        counts = Counter(s for b in baskets for s in level if s <= b)
        freq = [s for s in level if counts[s] >= min_count]
        if size >= 2:
            found.update({tuple(sorted(s)): counts[s] for s in freq})
        size += 1
        items = sorted({i for s in freq for i in s})
        level = [frozenset(c) for c in combinations(items, size)
                 if all(frozenset(x) in set(freq) for x in combinations(c, size - 1))]
    return found


def test_frequent_itemsets_match_brute_force(spark):
    rnd = random.Random(5)
    baskets = []
    for o in range(300):
        b = {f"p{rnd.randint(0, 12)}" for _ in range(rnd.randint(1, 6))}
        if o % 3 == 0:
            b |= {"p1", "p2", "p3"}
        baskets.append(b)
    rows = [(o, p) for o, b in enumerate(baskets) for p in b] + [(0, "p1")]  # a repeated line counts once
    got = {tuple(r["items"]): r.orders for r in
           frequent_itemsets(spark.createDataFrame(rows, "basket int, item string"), 20).collect()}
    assert got == brute_itemsets(baskets, 20)


def test_order_lines_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    from stratum.plans import silver

    lines = spark.range(1000).select((F.col("id") % 400).alias("order_id"))
    monkeypatch.setattr(silver, "LINES_PER_TASK", 20)
    dealt = silver.deal_by_order(lines, 1000)
    assert dealt.rdd.getNumPartitions() == 50
    assert dealt.withColumn("task", F.spark_partition_id()).distinct().count() == 400
