"""Streams over landing files: any arrival order and batching, restarts, and replayed batches."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from retail_rows import SCHEMAS, frames
from starling.plans import gold, silver
from starling.plans.spec import ORDER_ITEMS
from starling.sources.store import TableStore
from starling.streaming import landing
from test_incremental import LINES, lines



def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_order_lines_stream_in_any_order_and_survive_a_restart(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    cleaned = silver.clean_all(frames(spark))
    orders, products = cleaned["orders"], cleaned["products"]
    rows = list(LINES)
    random.Random(3).shuffle(rows)
    drop = os.path.join(scratch_dir, "landing")
    for i, row in enumerate(rows[:5]):
        land(spark, drop, f"part-{i}", [row], SCHEMAS["order_items"])
    landing_files = os.path.join(drop, "*", "*.parquet")
    first = landing.start_order_line_stream(spark, landing_files, store, orders, products, "state",
                                            daily_name="daily", max_files_per_trigger=2, clean_name="clean", rejected_name="rejected")
    for i, row in enumerate(rows[5:], start=5):         # more files land after a stop
        land(spark, drop, f"part-{i}", [row], SCHEMAS["order_items"])
    second = landing.start_order_line_stream(spark, landing_files, store, orders, products, "state",
                                             daily_name="daily", max_files_per_trigger=2, clean_name="clean", rejected_name="rejected")
    expected = silver.clean(ORDER_ITEMS, lines(spark), {"orders": orders, "products": products})
    for got in (second.current(), second.following["clean"].read()):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejected = {r["order_item_id"]: (r["reason"], r["price"]) for r in second.following["rejected"].read().collect()}
    assert rejected == {1002: ("rule:price", -1.0)}
    fact = gold.fact_order_items(expected, orders)
    daily_expected = fact.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.sum("total_price").cast("decimal(20,2)").alias("revenue"))
    daily = store.read("daily", ["order_date", "lines", "revenue"])
    assert daily.exceptAll(daily_expected).count() == 0 and daily_expected.exceptAll(daily).count() == 0
    assert first is not second


def test_a_line_that_landed_before_its_order_counts_after_a_restart(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    cleaned = silver.clean_all(frames(spark))
    orders, products = cleaned["orders"], cleaned["products"]
    drop, at = os.path.join(scratch_dir, "landing"), LINES[0][-1]
    days = []
    for name, line, known in (("a", (1, 100, 10, 2, 5.0, at), orders.where("order_id != 100")),
                              ("b", (2, 101, 10, 1, 7.0, at), orders),
                              ("c", (1, 100, 10, 3, 5.0, LINES[-1][-1] + dt.timedelta(days=900)), orders)):
        land(spark, drop, name, [line], SCHEMAS["order_items"])
        landing.start_order_line_stream(spark, os.path.join(drop, "*", "*.parquet"), store, known, products, "state", "daily")
        days.append(sorted((r["lines"], float(r["revenue"])) for r in store.read("daily").collect()))
    assert days == [[], [(1, 7.0), (1, 10.0)], [(1, 7.0), (1, 15.0)]]


def test_replayed_batch_is_applied_once(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    cleaned = silver.clean_all(frames(spark))
    handler = landing.OrderLineUpserts(store, cleaned["orders"], cleaned["products"], "state", "daily", 2)
    batch = lines(spark, LINES[:3])
    handler(batch, 0)
    once = store.read("daily").collect()
    handler(batch, 0)                                    # the same batch again after a stop
    assert sorted(store.read("daily").collect()) == sorted(once)


def test_shipment_status_moves_between_counts(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    t = [r[-1] for r in LINES]
    rows = [(1, 100, "pending", "ACME", t[0]), (2, 100, "Shipped ", "ACME", t[0]), (3, 101, None, None, t[0]),
            (1, 100, "delivered", "ACME", t[3]), (1, 100, "pending", "ACME", t[0])]
    handler = landing.ShipmentStatusCounts(store, "ship_state", "ship_counts", 2)
    schema = SCHEMAS["shipments"]
    handler(spark.createDataFrame(rows[:3], schema), 0)
    handler(spark.createDataFrame(rows[3:], schema), 1)  # a status change and a late older version
    handler(spark.createDataFrame(rows[3:], schema), 1)  # replayed
    counts = {r["status"]: r["shipments"] for r in store.read("ship_counts").collect()}
    assert counts == {"delivered": 1, "shipped": 1, None: 1}
