"""Silver cleaning and the star schema on hand-sized rows with a known outcome per rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retail_rows import T1, frames
from starling.functions.scalars import parse_date
from starling.plans import gold, silver
from starling.plans.fulfilment import category_returns, net_revenue
from starling.plans.spec import SPECS


def keys(df, key):
    return sorted(r[0] for r in df.select(key).collect())


@pytest.fixture
def cleaned(spark):
    return silver.clean_all(frames(spark))


def test_newest_version_wins_and_copies_collapse(cleaned):
    rows = {r["customer_id"]: r for r in cleaned["customers"].collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["city"] == "Porto" and rows[1]["signup_date"] == dt.date(2020, 1, 15)
    assert rows[2]["city"] is None and rows[3]["signup_date"] is None


def test_rules_test_only_the_newest_version(cleaned):
    prices = {r["product_id"]: r["price"] for r in cleaned["products"].collect()}
    assert prices == {10: Decimal("19.99"), 12: Decimal("0.00"), 13: Decimal("1.01")}


def test_orders_need_a_known_customer(cleaned):
    assert keys(cleaned["orders"], "order_id") == [100, 101, 104]


def test_line_totals_use_the_rounded_price_and_drops_cascade(cleaned):
    totals = {r["order_item_id"]: r["total_price"] for r in cleaned["order_items"].collect()}
    assert totals == {1000: Decimal("39.98"), 1001: Decimal("3.03"), 1002: Decimal("20.00"), 1006: Decimal("0.00")}


def test_payments_shipments_returns(cleaned):
    assert keys(cleaned["payments"], "payment_id") == [1, 4]
    statuses = {r["shipment_id"]: r["status"] for r in cleaned["shipments"].collect()}
    assert statuses == {1: "delivered", 2: "late"}
    assert keys(cleaned["returns"], "return_id") == [1, 4]


def test_fact_rows_and_total(cleaned):
    fact = gold.fact_order_items(cleaned["order_items"], cleaned["orders"])
    assert list(fact.columns) == list(gold.FACT_COLUMNS)
    rows = fact.collect()
    assert len(rows) == 4
    assert sum(r["total_price"] for r in rows) == Decimal("63.01")
    assert sorted({r["order_month"] for r in rows}, key=str) == sorted({"2020-02", "2024-02", None}, key=str)


def test_cleaning_twice_keeps_all_but_sub_cent_prices(spark, cleaned):
    # The rule tests the stored value, so a price below half a cent passes once,
    # becomes 0.00, and fails a second pass; every other line is unchanged.
    again = silver.clean(SPECS["order_items"], cleaned["order_items"].drop("total_price"),
                         {"orders": cleaned["orders"], "products": cleaned["products"]})
    assert again.exceptAll(cleaned["order_items"]).count() == 0
    lost = cleaned["order_items"].exceptAll(again).collect()
    assert [r["order_item_id"] for r in lost] == [1006]


def test_result_does_not_depend_on_partitioning(spark):
    raw = frames(spark)
    one = silver.clean_all({e: df.coalesce(1) for e, df in raw.items()})
    many = silver.clean_all({e: df.repartition(7) for e, df in raw.items()})
    for e in one:
        assert one[e].exceptAll(many[e]).count() == 0 and many[e].exceptAll(one[e]).count() == 0


def test_malformed_date_fails_strict_and_is_null_when_lenient(spark):
    raw = frames(spark, {"customers": [(1, "Lisbon", "01/02/2020", None, T1)]})
    with pytest.raises(PySparkException, match="unparseable date"):
        silver.clean(SPECS["customers"], raw["customers"]).collect()
    lenient = silver.clean(SPECS["customers"], raw["customers"], strict=False).first()
    assert lenient["signup_date"] is None


def test_money_that_does_not_fit_fails_strict(spark):
    raw = frames(spark, {"products": [(10, 1, 100, 100000000.0, "big", T1)]})
    with pytest.raises(PySparkException, match="does not fit"):
        silver.clean(SPECS["products"], raw["products"]).collect()
    assert silver.clean(SPECS["products"], raw["products"], strict=False).first()["price"] is None


def test_nan_passes_the_rule_and_becomes_null(spark):
    raw = frames(spark, {"products": [(10, 1, 100, float("nan"), "nan", T1)]})
    row = silver.clean(SPECS["products"], raw["products"]).first()
    assert row["product_id"] == 10 and row["price"] is None


def test_calendar_spans_the_data(spark, cleaned):
    cal = gold.calendar_between_data(cleaned["orders"], "order_date")
    dates = [r["date"] for r in cal.orderBy("date").collect()]
    assert dates[0] == dt.date(2020, 2, 29) and dates[-1] == dt.date(2024, 2, 1)
    assert len(dates) == (dt.date(2024, 2, 1) - dt.date(2020, 2, 29)).days + 1


def test_fixed_calendar(spark):
    cal = gold.dim_date(spark)
    assert cal.count() == 1492
    first = cal.where(F.col("date") == F.lit(dt.date(2020, 1, 1))).first()
    assert (first["year"], first["month"], first["day"], first["month_name"], first["day_name"], first["quarter"],
            first["year_month"]) == (2020, 1, 1, "January", "Wednesday", 1, "2020-01")


@pytest.mark.parametrize("text", ["2023", "2023-5-1", "2023-05-01 garbage", " 2023-05-01", "2023-02-30", "2023-05-01 25:00:00"])
def test_text_of_another_shape_is_no_date(spark, text):
    frame = spark.createDataFrame([(text,)], "d STRING")
    assert frame.select(parse_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="unparseable date"):
        frame.select(parse_date("d")).collect()


def test_line_returned_with_an_unknown_refund_counts_as_returned(spark):
    fact = spark.createDataFrame([(1, 5, "2024-01", 10.0), (2, 5, "2024-01", 10.0)],
                                 "order_item_id BIGINT, product_id BIGINT, order_month STRING, total_price DOUBLE")
    returns = spark.createDataFrame([(1, None)], "order_item_id BIGINT, refund DECIMAL(10,2)")
    assert net_revenue(fact, returns).first()["returned_lines"] == 1
    products = spark.createDataFrame([(5, 3)], "product_id BIGINT, category_id INT")
    assert category_returns(fact, products, returns).first()["return_rate"] == 0.5


def test_parents_keys_stay_spread_over_tasks(spark):
    lines = spark.range(20000).withColumnRenamed("id", "order_item_id")
    returns = spark.range(40).selectExpr("id AS return_id", "id * 1000 AS order_item_id", "1D AS refund", "TIMESTAMP '2023-01-01' AS ingestion_timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = silver.annotate(SPECS["returns"], returns, {"order_items": lines}).select("return_id", "_has0", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r["return_id"] for r in tagged if r["_has0"]) == list(range(20)) and len(tagged) == 40
    assert len({r["task"] for r in tagged}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
