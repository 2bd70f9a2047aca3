"""Sales by every subset of dimensions against plain counting."""

from __future__ import annotations

from datetime import date

from stratum.plans.reach import DIMENSIONS, SUBSETS, cube


def test_cube_counts_orders_and_customers_once_in_each_group_without_copying_orders(spark):
    # Order 1 has two categories, order 2 two customers and two months, order 3 no category and no channel.
    lines = [(1, "C1", date(2025, 1, 5), "TOY", "web"), (1, "C1", date(2025, 1, 5), "BOOK", "web"), (1, "C1", date(2025, 1, 6), "BOOK", "web"),
             (2, "C1", date(2025, 1, 31), "TOY", "app"), (2, "C2", date(2025, 2, 1), "TOY", "app"), (3, "C3", date(2025, 2, 1), None, None)]
    fact = spark.createDataFrame([(*x, "USD", 2, 5) for x in lines], "order_id long, customer_id string, order_date date, category_code string, "
                                 "channel string, currency string, quantity int, total_amount int")
    countries = {"C1": "DE", "C2": "FR"}
    result = cube(fact, spark.createDataFrame(list(countries.items()), "customer_id string, country_code string"))
    groups = {}
    for order, customer, day, category, channel in lines:
        row = dict(zip(DIMENSIONS, (day.replace(day=1), category, countries.get(customer, "Unknown"), channel)))
        for s in SUBSETS:
            key = (",".join(s) or "all", *(row[d] if d in s else None for d in DIMENSIONS))
            groups.setdefault(key, []).append((order, customer))
    expected = {(*k, "USD", len(v), 2 * len(v), 5 * len(v), len({o for o, _ in v}), len({c for _, c in v})) for k, v in groups.items()}
    got = result.collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert "Expand" not in result._jdf.queryExecution().optimizedPlan().toString()
