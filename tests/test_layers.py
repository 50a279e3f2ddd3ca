"""Layer jobs: failures stay isolated, failed tables keep their contents, reruns are idempotent."""

import os

import pytest

from retail_rows import T1, frames
from starling.plans import layers
from starling.sources.raw import ENTITIES
from starling.sources.store import TableStore


@pytest.fixture
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "tables"))


def statuses(results):
    return {r.table_name: r.status for r in results}


def test_bronze_failure_does_not_stop_other_tables_and_keeps_old_contents(spark, store):
    good = frames(spark)
    assert set(statuses(layers.run_bronze_layer(store, good)).values()) == {"ok"}
    before = store.read("bronze_payments").count()
    broken = dict(good, payments=good["payments"].drop("amount"),
                  customers=spark.createDataFrame([(None, "X", None, None, T1)], good["customers"].schema))
    with pytest.raises(layers.LayerFailed) as info:
        layers.run_bronze_layer(store, broken)
    results = {r.table_name: r for r in info.value.results}
    assert results["payments"].status == "failed" and "['amount']" in results["payments"].error
    assert results["customers"].status == "failed" and "check_nulls" in results["customers"].error
    assert all(results[e].status == "ok" for e in ENTITIES if e not in ("payments", "customers"))
    assert store.read("bronze_payments").count() == before


def test_bronze_checks_emptiness_first(spark, store):
    empty = spark.createDataFrame([], "x INT")
    with pytest.raises(ValueError, match="check_not_empty"):
        layers.ingest_bronze(store, "orders", empty)


def test_bronze_keeps_rows_unchanged_and_stamps_missing_times(spark, store):
    raw = frames(spark)["orders"].drop("ingestion_timestamp")
    layers.ingest_bronze(store, "orders", raw)
    out = store.read("bronze_orders")
    assert out.count() == raw.count()
    assert out.where("ingestion_timestamp IS NULL").count() == 0


def test_silver_failure_skips_descendants(spark, store):
    raw = frames(spark, {"orders": [(100, 1, 7, "not a date", None, T1)]})
    results = layers.run_silver_layer(store, raw, raise_on_failure=False)
    st = statuses(results)
    assert st == {"customers": "ok", "products": "ok", "orders": "failed", "order_items": "skipped",
                  "payments": "skipped", "shipments": "skipped", "returns": "skipped"}
    skipped = {r.table_name: r.error for r in results}
    assert "orders" in skipped["order_items"] and "order_items" in skipped["returns"]
    assert not store.exists("silver_order_items")


def test_gold_fact_is_partitioned_by_month_and_dimensions_checked(spark, store):
    raw = frames(spark)
    layers.run_silver_layer(store, raw)
    silver = {e: store.read(f"silver_{e}") for e in ENTITIES}
    results = layers.run_gold_layer(store, silver)
    assert statuses(results) == {"fact_order_items": "ok", "dim_products": "ok", "dim_customers": "ok",
                                 "dim_date": "ok"}
    path = store.current_path("fact_order_items")
    months = sorted(n for n in os.listdir(path.removeprefix("file:")) if n.startswith("order_month="))
    assert months == ["order_month=2020-02", "order_month=2024-02", "order_month=__HIVE_DEFAULT_PARTITION__"]
    fact = store.read("fact_order_items", list(layers.gold.FACT_COLUMNS))
    assert fact.count() == 4
    dup = silver["products"].unionByName(silver["products"])
    before = store.read("dim_products").count()
    results = layers.run_gold_layer(store, dict(silver, products=dup), raise_on_failure=False)
    failed = {r.table_name: r for r in results}["dim_products"]
    assert failed.status == "failed" and "duplicate" in failed.error
    assert store.read("dim_products").count() == before


def test_refresh_rerun_is_idempotent(spark, store):
    raw = frames(spark)
    first = [(r.layer, r.table_name, r.status, r.rows) for r in layers.run_refresh(store, raw)]
    fact1 = store.read("fact_order_items", list(layers.gold.FACT_COLUMNS))
    second = [(r.layer, r.table_name, r.status, r.rows) for r in layers.run_refresh(store, raw)]
    fact2 = store.read("fact_order_items", list(layers.gold.FACT_COLUMNS))
    assert first == second and len(first) == 18
    assert fact1.exceptAll(fact2).count() == 0 and fact2.exceptAll(fact1).count() == 0


def test_refresh_skips_later_layers_after_a_failure(spark, store):
    raw = frames(spark)
    raw["returns"] = raw["returns"].drop("refund")
    results = layers.run_refresh(store, raw)
    by_layer = {}
    for r in results:
        by_layer.setdefault(r.layer, set()).add(r.status)
    assert by_layer == {"bronze": {"ok", "failed"}, "silver": {"skipped"}, "gold": {"skipped"}}


def test_fact_losing_lines_fails_and_keeps_the_old_fact(spark, store):
    raw = frames(spark)
    layers.run_silver_layer(store, raw)
    silver = {e: store.read(f"silver_{e}") for e in ENTITIES}
    layers.run_gold_layer(store, silver)
    before = store.read("fact_order_items").count()
    orphan_lines = silver["order_items"].unionByName(
        silver["order_items"].limit(1).withColumn("order_item_id", layers.F.lit(9999).cast("bigint"))
        .withColumn("order_id", layers.F.lit(424242).cast("bigint")))
    results = layers.run_gold_layer(store, dict(silver, order_items=orphan_lines), raise_on_failure=False)
    fact = {r.table_name: r for r in results}["fact_order_items"]
    assert fact.status == "failed" and "check_row_count" in fact.error
    assert store.read("fact_order_items").count() == before


def test_an_unreadable_table_fails_only_the_builds_that_read_it(spark, store, scratch_dir):
    for entity, rows in frames(spark).items():
        rows.write.parquet(os.path.join(scratch_dir, f"raw_{entity}.parquet"))
    layers.silver_layer(spark, scratch_dir, store)
    for entity, failed in (("payments", []), ("products", ["dim_products"])):
        folder = store.current_path(layers.silver_table(entity)).removeprefix("file:")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"deliberately damaged for this test")
                os.path.exists(crc := os.path.join(folder, f".{name}.crc")) and os.remove(crc)
        status = {r["table_name"]: r["status"] for r in layers.gold_layer(spark, scratch_dir, store, raise_on_failure=False).collect()}
        assert [table for table, state in status.items() if state != "ok"] == failed
