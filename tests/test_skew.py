"""Results stay whole and exact when one product and one order hold a third of all order lines."""

import os

import pytest
from pyspark.sql import functions as F

from comparison import data_root, duck_rows, spark_rows
from starling.plans import basket, model, sales, tables
from starling.sources.raw import ENTITIES


@pytest.fixture(scope="module")
def skewed_dir(spark):
    """sf0.001 landings plus extra lines, made up for the test, on one hot product and one hot order."""
    import tempfile
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for e in ENTITIES:
        if e != "order_items":
            spark.read.parquet(f"{src}/raw_{e}.parquet").write.parquet(f"{out}/raw_{e}.parquet")
    items = spark.read.parquet(f"{src}/raw_order_items.parquet")
    hot_product = items.groupBy("product_id").count().orderBy(F.desc("count")).first()["product_id"]
    hot_order = items.groupBy("order_id").count().orderBy(F.desc("count")).first()["order_id"]
    top_id = items.agg(F.max("order_item_id")).first()[0]
    n = items.count()
    extra = (items.limit(n).withColumn("order_item_id", F.col("order_item_id") + F.lit(top_id))
             .withColumn("product_id", F.when(F.col("qty") % 2 == 0, F.lit(hot_product)).otherwise(F.col("product_id")))
             .withColumn("order_id", F.lit(hot_order)))
    items.unionByName(extra).write.parquet(f"{out}/raw_order_items.parquet")
    return out


@pytest.mark.parametrize("fn,sql", [
    (tables.silver_order_items, model.SILVER_ORDER_ITEMS_SQL),
    (sales.revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    (basket.product_pair_counts, basket.PRODUCT_PAIR_COUNTS_SQL),
])
def test_skewed_results_match(spark, skewed_dir, fn, sql):
    cols, expected = duck_rows(skewed_dir, sql)
    df = fn(spark, skewed_dir)
    assert df.columns == cols
    assert spark_rows(df) == expected
