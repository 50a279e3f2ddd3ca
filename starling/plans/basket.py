"""Market-basket report: products bought together in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.basket import pair_counts
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel


def product_pairs(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of distinct products in at least ``min_orders`` orders, with support and confidence."""
    pairs = pair_counts(fact, "order_id", "product_id", min_orders)
    total_orders = fact.agg(F.count_distinct("order_id")).scalar()
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").alias("orders"), F.col("baskets_a").alias("orders_a"), F.col("baskets_b").alias("orders_b"),
        (F.col("baskets") / total_orders).alias("support"),
        (F.col("baskets") / F.col("baskets_a")).alias("confidence"),
    )


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market basket: pairs of products bought together in at least 5 orders, with support."""
    return product_pairs(RetailModel(spark, source_dir).fact, 5)


# The report stated in DuckDB SQL over the raw tables, for tests.
PRODUCT_PAIR_COUNTS_SQL = RETAIL_MODEL_SQL + """,
items AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
freq AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders::BIGINT AS orders, fa.n::BIGINT AS orders_a, fb.n::BIGINT AS orders_b,
       p.orders / (SELECT count(DISTINCT order_id) FROM fact_order_items) AS support, p.orders / fa.n AS confidence
FROM pairs p JOIN freq fa ON fa.product_id = p.product_a JOIN freq fb ON fb.product_id = p.product_b
"""
