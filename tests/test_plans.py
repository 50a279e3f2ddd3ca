"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest

from comparison import data_root
from starling.operators.dedup import latest_per_key
from starling.plans import silver
from starling.plans.model import RetailModel
from starling.plans.spec import SPECS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def folder():
    return os.path.join(data_root(), "sf0.001")


def test_newest_version_is_limited_before_the_shuffle(spark):
    raw = RetailModel(spark, folder()).raw("order_items")
    text = plan_text(latest_per_key(raw, "order_item_id"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_catalogue_keys_are_broadcast_only_under_the_bound(spark, no_auto_broadcast):
    m = RetailModel(spark, folder())
    parents = {"orders": m.silver["orders"], "products": m.silver["products"]}
    small = silver.clean(SPECS["order_items"], m.raw("order_items"), parents)
    assert "BroadcastExchange" in plan_text(small)
    capped = silver.clean(SPECS["order_items"], m.raw("order_items"), parents, broadcast_max_keys=0)
    assert "BroadcastExchange" not in plan_text(capped)


def test_scans_read_only_needed_columns(spark):
    fact = RetailModel(spark, folder()).fact
    scans = [line for line in plan_text(fact.groupBy("order_month").count()).splitlines() if "FileScan" in line]
    assert scans and not any("product_name" in s or "email" in s or "city" in s for s in scans)
