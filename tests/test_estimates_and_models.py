"""Jobs without an exact SQL statement: sketches within their error bounds,
graph and itemset jobs against brute force, models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.plans import baskets as B
from stratum.plans import gold as G
from stratum.plans import models as M
from stratum.plans import products as P
from stratum.plans import sales
from stratum.plans import silver as S
from tests.conftest import data_root
from tests.test_operators import brute_itemsets, union_find_components

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_customer_estimates_within_5_percent(spark, dataset):
    root = data_root(dataset)
    lines = S.silver_lines_df(spark, root)
    exact = {(r.order_date, r.currency): (r.lines, r.n) for r in lines.groupBy("order_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("n")).collect()}
    est = {(r.order_date, r.currency): (r.lines, r.est_customers)
           for r in sales.approx_distinct_customers_daily(spark, root).collect()}
    assert est.keys() == exact.keys()
    for k, (lines_n, n) in exact.items():
        assert est[k][0] == lines_n
        assert abs(est[k][1] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_quantiles_within_5_percent_and_range(spark, dataset):
    root = data_root(dataset)
    fact = G.fact_df(spark, root)
    exact = {r.currency: r for r in sales.order_value_percentiles_of(fact).collect()}
    vals = sales.order_values(fact).groupBy("currency").agg(F.min("order_value").alias("lo")).collect()
    lo = {r.currency: float(r.lo) for r in vals}
    for r in sales.approx_order_value_quantiles_of(fact).collect():
        e = exact[r.currency]
        assert r.orders == e.orders
        for p in ("p50", "p90", "p99"):
            want, got = float(e[p]), r[p]
            assert abs(got - want) <= 0.05 * abs(want)
            assert lo[r.currency] <= got <= float(e.max_value)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_bounds(spark, dataset):
    lines = S.silver_lines_df(spark, data_root(dataset))
    counts = Counter(r.product_id for r in lines.select("product_id").collect())
    total = sum(counts.values())
    got = {r.product_id: r.est_share for r in P.heavy_hitters(lines).collect()}
    assert got.keys() == {pid for pid, n in counts.items() if pid is not None and n / total > 0.01}
    assert all(abs(share - counts[pid] / total) <= 1e-9 for pid, share in got.items())


@pytest.mark.parametrize("dataset", DATASETS)
def test_identity_clusters_match_union_find(spark, dataset):
    raw = spark.read.parquet(f"{data_root(dataset)}/raw_customers.parquet").collect()
    edges = []
    for r in raw:
        if r.customer_id is None or not r.customer_id.strip() or r.phone is None or not r.phone.strip():
            continue
        digits = "".join(ch for ch in r.phone if ch.isdigit())[-10:]
        if len(digits) >= 7:
            edges.append((r.customer_id.strip(" ").upper(), digits))
    comp = union_find_components(edges)
    sizes = Counter(comp.values())
    want = {e: (c, sizes[c]) for e, c in comp.items() if sizes[c] >= 2}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in B.customer_identity_clusters(spark, data_root(dataset)).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_frequent_itemsets_job_matches_brute_force(spark, dataset):
    lines = S.silver_lines_df(spark, data_root(dataset))
    baskets = defaultdict(set)
    for r in lines.select("order_id", "product_id").collect():
        baskets[r.order_id].add(r.product_id)
    want = brute_itemsets(list(baskets.values()), 20)
    got = {tuple(r.itemset.split(",")): r.orders for r in B.itemsets(lines).collect()}
    assert got == want


def test_segments_one_row_per_buyer_with_valid_segment(spark):
    fact = G.fact_df(spark, data_root("sf0.001"))
    seg = M.segments(fact, k=4).collect()
    buyers = {r.customer_id for r in fact.select("customer_id").distinct().collect()}
    assert {r.customer_id for r in seg} == buyers and len(seg) == len(buyers)
    assert {r.segment for r in seg} <= set(range(4))


def test_propensity_beats_chance_on_held_out_period(spark):
    out, auc = M.propensity(M.calendar_lines(spark, data_root("sf0.01")), G.dim_customer_df(spark, data_root("sf0.01")))
    probs = [r.probability for r in out.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert auc > 0.5


def test_forecast_covers_next_month_and_backtest_total_is_close(spark):
    fact = G.fact_df(spark, data_root("sf0.01"))
    fc = M.demand_forecast(fact)
    end = fact.agg(F.max("order_date")).first()[0]
    dates = {r.forecast_date for r in fc.select("forecast_date").distinct().collect()}
    assert min(dates).day == 1 and (min(dates).month - end.month) % 12 == 1
    wape, total_error = M.forecast_backtest(fact)
    assert math.isfinite(wape) and abs(total_error) <= 0.5


def test_forecast_follows_last_years_drop_after_the_holidays(spark):
    # Made up for the test: 10 units a day, 20 in November and December.
    units = spark.sql("""SELECT 'TOY' AS category_code, 'USD' AS currency, d AS order_date, IF(month(d) >= 11, 20, 10) AS units
                         FROM (SELECT explode(sequence(DATE'2024-01-01', DATE'2025-12-31')) AS d)""")
    end, january = F.lit("2025-12-31").cast("date"), F.lit("2026-01-01").cast("date")
    got = M.forecast_month(units, end, january).collect()
    assert len(got) == 31 and all(abs(r.forecast_units - 10) < 0.2 for r in got)
