"""Approximate reports against exact answers, within the bounds they promise."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from comparison import data_root
from starling.plans import sketches
from starling.plans.model import RetailModel
from starling.sources.store import TableStore


@pytest.fixture(scope="module")
def fact(spark):
    rows = RetailModel(spark, os.path.join(data_root(), "sf0.01")).fact
    return rows, rows.select("order_month", "customer_id", "order_id", "product_id", "total_price").collect()


def test_distinct_customers_are_within_five_percent(fact):
    buyers = defaultdict(set)
    for r in fact[1]:
        buyers[r["order_month"]].add(r["customer_id"])
    found = {r["order_month"]: r["customers_estimate"] for r in sketches.distinct_customers_estimate(fact[0]).collect()}
    assert found.keys() == buyers.keys()
    assert all(abs(found[m] - len(b - {None})) <= 0.05 * len(b - {None}) for m, b in buyers.items())


def test_quantiles_are_within_one_percent_of_rank(fact):
    orders = defaultdict(lambda: defaultdict(int))
    for r in fact[1]:
        if r["order_month"] is not None:
            orders[r["order_month"]][r["order_id"]] += r["total_price"] or 0
    for r in sketches.order_value_quantiles(fact[0]).collect():
        values = sorted(float(v) for v in orders[r["order_month"]].values())
        assert r["orders"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = bisect_left(values, r[name] - 1e-6) + 1, bisect_right(values, r[name] + 1e-6)
            assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


def test_heavy_products_are_all_there(fact):
    lines = defaultdict(int)
    for r in fact[1]:
        lines[r["product_id"]] += 1
    total = len(fact[1])
    found = {r["product_id"]: r["lines_estimate"] for r in sketches.heavy_products(fact[0]).collect()}
    assert {p for p, n in lines.items() if n >= 0.01 * total} <= found.keys()
    assert all(lines[p] >= 0.009 * total and abs(lines[p] - n) <= 0.001 * total for p, n in found.items())


def test_spans_are_answered_from_summaries_that_loads_renew(spark, scratch_dir):
    rows = [(f"2023-{m:02}", c) for m in range(1, 7) for c in range(m * 300, m * 300 + 2000)]
    fact = spark.createDataFrame([*rows, (None, 1), ("2023-01", 300)], "order_month string, customer_id long")
    store = TableStore(spark, scratch_dir)
    sketches.renew_buyer_summaries(store, fact.where("order_month != '2023-03'"))
    sketches.renew_buyer_summaries(store, fact.where("order_month IN ('2023-03', '2023-05')"), ["2023-03"])  # reads one month
    found = {(r["from_month"], r["to_month"]): r for r in sketches.buyers_by_span(store).collect()}
    assert len(found) == 21
    for (first, last), r in found.items():
        span = [(m, c) for m, c in [*rows, ("2023-01", 300)] if first <= m <= last]
        assert r["lines"] == len(span) and abs(r["customers_estimate"] / len({c for _, c in span}) - 1) < 0.05
    sketches.renew_buyer_summaries(store, fact.limit(0), ["2023-06"])
    assert sketches.buyers_by_span(store).count() == 15
