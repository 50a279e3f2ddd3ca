"""Seeded random landings, made up for the test, against the DuckDB statements of the clean tables."""

import datetime as dt
import os
import random
import tempfile

import pytest

from comparison import duck_rows, spark_rows
from retail_rows import SCHEMAS
from starling.plans import model, quality, tables

STATUSES = ["shipped", " Delivered ", "LATE", "late\t", "pending", "delivered ", None, "Shipped"]
PRICES = [19.99, 0.0, -3.5, 0.004, 1.005, None, 250.0, 7.125]


def maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def landings(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    base = dt.datetime(2023, 1, 1)

    def versions(key_count, make):
        rows = []
        for k in range(1, key_count + 1):
            for v in range(rng.randint(1, 3)):
                ts = base + dt.timedelta(days=rng.randint(0, 400), seconds=v)
                row = make(k, ts)
                rows.append(row)
                if rng.random() < 0.1:
                    rows.append(row)                      # the same load landed twice
        return rows

    def day():
        d = base.date() + dt.timedelta(days=rng.randint(-30, 400))
        return rng.choice([d.isoformat(), f"{d.isoformat()} 10:15:00", None])

    return {
        "customers": versions(30, lambda k, ts: (k, maybe(rng, rng.choice(["Oslo", "OSLO", "Porto "])), day(),
                                                 maybe(rng, f"c{k}@example.test"), ts)),
        "products": versions(12, lambda k, ts: (k, maybe(rng, rng.randint(1, 4)), maybe(rng, rng.randint(1, 3)),
                                                rng.choice(PRICES), maybe(rng, f"item {k}"), ts)),
        "orders": versions(60, lambda k, ts: (k, maybe(rng, rng.randint(1, 35)), maybe(rng, rng.randint(1, 4)), day(),
                                              maybe(rng, rng.randint(1, 3), 0.7), ts)),
        "order_items": versions(200, lambda k, ts: (k, maybe(rng, rng.randint(1, 65)), maybe(rng, rng.randint(1, 14)),
                                                    maybe(rng, rng.choice([1, 2, 3, 0, -1, 20])),
                                                    rng.choice(PRICES), ts)),
        "payments": versions(60, lambda k, ts: (k, maybe(rng, rng.randint(1, 65)), rng.choice(PRICES),
                                                maybe(rng, rng.choice(["card", "Card ", " PayPal"])), ts)),
        "shipments": versions(60, lambda k, ts: (k, maybe(rng, rng.randint(1, 65)), rng.choice(STATUSES),
                                                 maybe(rng, "ACME"), ts)),
        "returns": versions(40, lambda k, ts: (k, maybe(rng, rng.randint(1, 210)), rng.choice(PRICES),
                                               maybe(rng, "broken"), ts)),
    }


@pytest.fixture(scope="module", params=[11, 12, 13])
def landing_dir(spark, request):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for entity, rows in landings(request.param).items():
        spark.createDataFrame(rows, SCHEMAS[entity]).write.parquet(os.path.join(folder, f"raw_{entity}.parquet"))
    return folder


@pytest.mark.parametrize("fn,sql", [
    (tables.silver_orders, model.SILVER_ORDERS_SQL),
    (tables.silver_order_items, model.SILVER_ORDER_ITEMS_SQL),
    (tables.silver_shipments, model.SILVER_SHIPMENTS_SQL),
    (tables.silver_returns, model.SILVER_RETURNS_SQL),
    (tables.fact_order_items, model.FACT_ORDER_ITEMS_SQL),
    (quality.orphan_report, quality.ORPHAN_REPORT_SQL),
    (quality.quarantine_rejects, quality.QUARANTINE_REJECTS_SQL),
])
def test_random_landings_match(spark, landing_dir, fn, sql):
    cols, expected = duck_rows(landing_dir, sql)
    df = fn(spark, landing_dir)
    assert df.columns == cols
    assert spark_rows(df) == expected


def test_clean_tables_have_no_orphans(spark, landing_dir):
    m = model.RetailModel(spark, landing_dir)
    s = m.silver
    checks = [("orders", "customer_id", "customers"), ("order_items", "order_id", "orders"),
              ("order_items", "product_id", "products"), ("payments", "order_id", "orders"),
              ("shipments", "order_id", "orders"), ("returns", "order_item_id", "order_items")]
    for child, col, parent in checks:
        parent_key = {"customers": "customer_id", "orders": "order_id", "products": "product_id",
                      "order_items": "order_item_id"}[parent]
        keys = s[parent].select(s[parent][parent_key].alias(col))
        assert s[child].join(keys, col, "left_anti").count() == 0
