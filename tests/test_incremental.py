"""Incremental loads: retries never double rows, merges in any order equal the batch build."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from retail_rows import SCHEMAS, frames
from starling.operators.changes import KeyedTable, count_changes
from starling.operators.upsert import LatestVersionTable
from starling.plans import gold, incremental, silver
from starling.plans.spec import ORDER_ITEMS
from starling.sources.store import TableStore


@pytest.fixture
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "tables"))


def day(n, hour=3):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)


# Order-line landings over four nights: later nights amend earlier lines; one night lands twice.
LINES = [
    (1000, 100, 10, 2, 19.99, day(0)), (1001, 100, 13, 3, 1.005, day(0)), (1002, 101, 10, 1, 20.0, day(0)),
    (1000, 100, 10, 1, 19.99, day(1)),           # qty amended
    (1002, 101, 10, 1, -1.0, day(2)),            # newest version fails: the line disappears
    (1006, 104, 12, 1, 0.004, day(2)), (1006, 104, 12, 1, 0.004, day(2)),
    (1001, 101, 13, 3, 1.005, day(3)),           # moves to an order in another month
    (1007, 100, 10, 5, 2.5, day(3, 23)),
]


def lines(spark, rows=LINES):
    return spark.createDataFrame(rows, SCHEMAS["order_items"])


def parents(spark):
    cleaned = silver.clean_all(frames(spark))
    return cleaned["orders"], cleaned["products"]


def batch_build(spark, raw_lines):
    orders, products = parents(spark)
    return silver.clean(ORDER_ITEMS, raw_lines, {"orders": orders, "products": products})


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_retried_batches_replace_themselves(spark, store):
    loads = incremental.with_batch_ids(lines(spark))
    incremental.append_batches(store, loads)
    incremental.append_batches(store, loads.where(F.col("batch_id") == "2024-03-03"))
    incremental.append_batches(store, loads.where(F.col("batch_id") == "2024-03-01"))
    stored = store.read_slices(incremental.BRONZE_BATCHES_TABLE, loads.columns, slice_col="batch_id")
    assert same_rows(stored, loads)


def test_batch_checks_run_before_anything_is_replaced(spark, store):
    loads = incremental.with_batch_ids(lines(spark))
    incremental.append_batches(store, loads)
    bad = loads.withColumn("order_item_id", F.lit(None).cast("bigint"))
    with pytest.raises(ValueError, match="check_nulls"):
        incremental.append_batches(store, bad)
    stored = store.read_slices(incremental.BRONZE_BATCHES_TABLE, loads.columns, slice_col="batch_id")
    assert same_rows(stored, loads)


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_in_any_order_and_grouping_equal_the_batch_build(spark, store, seed):
    rng = random.Random(seed)
    rows = list(LINES)
    rng.shuffle(rows)
    state = LatestVersionTable(store, f"state_{seed}", ORDER_ITEMS.key, bucket_width=2)
    cut = rng.randint(1, len(rows) - 1)
    for part in (rows[:cut], rows[cut:], rows[:cut]):       # the first part lands again
        with state.merge(lines(spark, part)):
            pass
    orders, products = parents(spark)
    merged = incremental.current_order_items(state.read().select(*lines(spark).columns), orders, products)
    assert same_rows(merged, batch_build(spark, lines(spark)))


def test_merge_reports_before_and_after(spark, store):
    state = LatestVersionTable(store, "state_ba", ORDER_ITEMS.key, bucket_width=2)
    with state.merge(lines(spark, LINES[:3])):
        pass
    with state.merge(lines(spark, [LINES[3], LINES[0]])) as (before, after):
        assert sorted((r["order_item_id"], r["qty"]) for r in before.collect()) == [(1000, 2)]
        assert sorted((r["order_item_id"], r["qty"]) for r in after.collect()) == [(1000, 1)]


def test_rows_of_a_new_table_are_written_once(spark, store):
    state, clean = LatestVersionTable(store, "newest_lines", "order_item_id"), KeyedTable(store, "clean_lines", "order_item_id", width=4)
    with pytest.raises(KeyError), state.merge(lines(spark)) as (_, after):
        raise KeyError
    assert not state.exists() and not any(os.scandir(f"{store.slices_dir('newest_lines')}/_bucket=0"))
    with state.merge(lines(spark)) as (before, after):
        assert before.isEmpty() and not state.exists()
        written = set(after.inputFiles())
        changes, staged = clean.stage_first(after)
        assert count_changes(changes) == {"inserted": 5, "updated": 0, "deleted": 0}
        changed = set(changes.inputFiles())
    store.publish_slices(staged)
    assert set(state.read().inputFiles()) == written
    stored = clean.read(after.columns)
    assert set(stored.inputFiles()) == changed and same_rows(stored, state.read().select(*after.columns))


def test_month_refresh_rewrites_only_touched_months(spark, store):
    orders, products = parents(spark)
    state = LatestVersionTable(store, "fact_state", ORDER_ITEMS.key, bucket_width=2)
    months = incremental.refresh_fact_months(store, state, lines(spark, LINES[:3]), orders, products)
    assert sorted(months, key=str) == sorted(["2020-02", "2024-02"], key=str)
    base = os.path.join(store.slices_dir(incremental.FACT_MONTHS_TABLE).removeprefix("file:"))
    untouched = os.path.join(base, "order_month=2024-02")
    stamp = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    touched = incremental.refresh_fact_months(store, state, lines(spark, [LINES[3]]), orders, products)
    assert touched == ["2020-02"]
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == stamp
    for row in LINES[4:]:
        incremental.refresh_fact_months(store, state, lines(spark, [row]), orders, products)
    stored = store.read_slices(incremental.FACT_MONTHS_TABLE, list(gold.FACT_COLUMNS), slice_col="order_month")
    expected = gold.fact_order_items(batch_build(spark, lines(spark)), orders)
    assert same_rows(stored, expected)


def test_line_of_a_redated_order_moves_to_its_new_month(spark, store):
    orders, products = parents(spark)
    state = LatestVersionTable(store, "redated_state", ORDER_ITEMS.key, bucket_width=2)
    incremental.refresh_fact_months(store, state, lines(spark, LINES[:3]), orders, products, name="redated_fact")
    moved = orders.withColumn("order_date", F.date_add("order_date", 60))
    incremental.refresh_fact_months(store, state, lines(spark, LINES[:3]), moved, products, name="redated_fact")
    stored = store.read_slices("redated_fact", list(gold.FACT_COLUMNS), slice_col="order_month")
    assert same_rows(stored, gold.fact_order_items(batch_build(spark, lines(spark, LINES[:3])), moved))


def test_slice_values_are_read_as_written(spark, store):
    store.replace_slices(spark.createDataFrame([("007", 1), ("8", 2)], "run STRING, n INT"), "runs", "run")
    assert sorted(r["run"] for r in store.read_slices("runs", slice_col="run").collect()) == ["007", "8"]


def test_history_comes_first_and_then_single_nights(spark):
    days = [f"2024-01-0{i}" for i in (1, 2, 3, 4, 5)]
    loads = spark.createDataFrame([(d,) for d in days], "batch_id STRING")
    assert [[r[0] for r in part.collect()] for part in incremental.backfill_and_nights(loads, 2)] == [days[:3], days[3:4], days[4:]]


@pytest.mark.parametrize("step", ["slices", "_publish"])
def test_stopped_replacement_leaves_all_slices_as_before(spark, store, monkeypatch, step):
    rows = lambda n: spark.createDataFrame([("a", n), ("b", n)], "run STRING, n INT")
    read = lambda: sorted(tuple(r) for r in store.read_slices("stopped", ["run", "n"], slice_col="run").collect())

    def stop(*_):
        raise KeyboardInterrupt

    store.replace_slices(rows(1), "stopped", "run")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, step, stop)
        store.replace_slices(rows(2), "stopped", "run")
    assert read() == [("a", 1), ("b", 1)]
    store.replace_slices(rows(3).where("run = 'a'"), "stopped", "run", emptied=["b"])
    assert read() == [("a", 3)]
    store.replace_slices(rows(4).limit(0), "stopped", "run", emptied=["a"])
    assert read() == []


def test_month_refresh_reads_stored_parents(spark, store, scratch_dir):
    for entity, rows in frames(spark).items():
        rows.write.parquet(os.path.join(scratch_dir, f"raw_{entity}.parquet"))
    assert incremental.fact_incremental_month_refresh(spark, scratch_dir, store).count() == 4
    assert store.exists("parent_orders") and store.exists("parent_products")
