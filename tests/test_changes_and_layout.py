"""The change feed and file withdrawal against facts built anew, and the bounds of the clustered layout."""

from __future__ import annotations

from datetime import date

from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.plans.layout import read_clustered_fact, write_clustered_fact
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from tests.conftest import data_root


def _tables(spark, dataset):
    raw = stable(S.read_raw(spark, data_root(dataset), "raw_order_items").where("order_id % 8 = 1"))
    return raw, stable(G.dim_product_df(spark, data_root(dataset)))


def _fact(raw, products):
    return {(r.order_id, r.item_seq): r for r in G.build_fact_order_items(S.clean_order_items(raw), products).collect()}


def test_filtered_reads_open_few_files(spark, tmp_path):
    fact = stable(G.fact_df(spark, data_root("sf0.001")))
    lake = Lakehouse(spark, root=str(tmp_path))
    files = write_clustered_fact(lake, fact).collect()
    rows = fact.select("customer_id", "order_date").collect()
    assert len(files) == 64 and sum(f.lines for f in files) == len(rows)
    assert max(f.lines for f in files) <= 2 * len(rows) / 64
    for column in ("customer_id", "order_date"):
        values = {r[column] for r in rows}
        opened = sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for v in values for f in files)
        assert opened / len(values) <= 0.3 * 64
    someone, day = rows[5]
    for filters in ({"customer_id": someone}, {"order_date": day}, {"customer_id": someone, "order_date": date(1999, 1, 1)}):
        want = [r for r in rows if all(r[c] == v for c, v in filters.items())]
        assert read_clustered_fact(lake, **filters).count() == len(want)
