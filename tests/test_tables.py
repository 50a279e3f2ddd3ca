"""Clean and star tables as jobs: what they store, log, publish and keep."""

import logging
import os

import pytest

from comparison import data_root
from retail_rows import frames
from starling.plans import gold, layers, tables
from starling.sources.store import TableStore


@pytest.fixture
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "tables"))


@pytest.fixture
def landed(spark, scratch_dir):
    for entity, rows in frames(spark).items():
        rows.write.parquet(os.path.join(scratch_dir, f"raw_{entity}.parquet"))
    return scratch_dir


def test_a_clean_table_is_stored_after_its_ancestors_with_counts_of_each_step(spark, store, landed, caplog):
    with caplog.at_level(logging.INFO, logger="starling"):
        returned = tables.silver_order_items(spark, landed, store)
    stored = store.read("silver_order_items")
    assert sorted(returned.collect()) == sorted(stored.collect())
    assert [e for e in ("customers", "products", "orders", "returns") if store.exists(f"silver_{e}")] == [
        "customers", "products", "orders"]
    counts = next(r.args for r in caplog.records if r.args and "order_items" in r.args)[1]
    assert counts["rows_in"] >= counts["rows_deduped"] > counts["rows_valid"] == 6
    assert counts["rows_with_product_id"] == 5 and counts["rows_with_order_id"] == counts["rows_out"] == 4


def test_star_tables_are_stored(spark, store, landed):
    fact = tables.fact_order_items(spark, landed, store)
    assert fact.columns == list(gold.FACT_COLUMNS) and fact.count() == store.read("fact_order_items").count() == 4
    assert tables.dim_customers(spark, landed, store).count() == store.read("dim_customers").count() > 0


def test_a_parent_without_rows_leaves_its_children_empty(spark, store):
    raw = frames(spark)
    raw["customers"] = raw["customers"].limit(0)
    results = {r.table_name: r.rows for r in layers.run_silver_layer(store, raw)}
    assert results["customers"] == results["orders"] == results["order_items"] == results["returns"] == 0
    assert results["products"] > 0


def test_a_refreshed_table_is_found_under_the_same_name(spark, store):
    store.replace(spark.range(3), "published_numbers")
    assert not store.is_published("published_numbers")
    store.publish("published_numbers")
    for rows, refreshing in ((5, store), (7, TableStore(spark, store.root))):  # also by another job
        refreshing.replace(spark.range(rows), "published_numbers")
        assert spark.sql("SELECT count(*) FROM published_numbers").first()[0] == rows
    TableStore(spark, f"{store.root}-other").replace(spark.range(1), "published_numbers")
    assert spark.sql("SELECT count(*) FROM published_numbers").first()[0] == 7


def test_only_own_versions_beyond_the_newest_are_removed(spark, store):
    store.replace(spark.range(1), "numbers")
    later = TableStore(spark, store.root)
    for rows in (2, 3, 4):
        later.replace(spark.range(rows), "numbers")
    before = later.version_paths("numbers")
    assert later.remove_old_versions("numbers", keep=2) == before[1:2]
    assert later.remove_old_versions("numbers", keep=2) == []
    assert [spark.read.parquet(p).count() for p in later.version_paths("numbers")] == [1, 3, 4]
    assert later.read("numbers").count() == 4


def test_clustered_fact_lets_look_ups_by_either_column_skip_files(spark, store):
    source = os.path.join(data_root(), "sf0.001")
    files = tables.fact_clustered_layout(spark, source, store=store).collect()
    fact, stored = store.read("fact_order_items", gold.FACT_COLUMNS), store.read("fact_order_items_clustered")
    assert stored.columns == fact.columns and sorted(stored.collect()) == sorted(fact.collect())
    assert 48 <= len(files) <= 80 and sum(f["lines"] for f in files) == fact.count()
    for column in tables.LOOKUP_COLUMNS:
        values = [r[0] for r in fact.select(column).collect()]
        read = sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for v in values for f in files) / len(values) / len(files)
        assert read <= 0.3


def test_sales_cube_multiplies_lines_only_for_its_subtotals(spark, store, landed):
    cube = tables.star_sales_cube(spark, landed, store)
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    total = cube.where("NOT by_year AND NOT by_category AND NOT by_signup_year").first()
    fact = store.read("fact_order_items")
    assert (total["orders"], total["customers"]) == tuple(fact.select(column).distinct().count() for column in ("order_id", "customer_id"))
