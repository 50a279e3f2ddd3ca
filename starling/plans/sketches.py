"""Approximate measures over the fact: distinct buyers, order-value quantiles, heavy products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.model import RetailModel
from starling.sources.store import TableStore

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_customers_estimate(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct buyers per order month."""
    return fact.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate count of distinct buying customers per order month."""
    return distinct_customers_estimate(RetailModel(spark, source_dir).fact)


def order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and sketched median, 90th and 99th percentile of order value per month."""
    orders = fact.where(F.col("order_month").isNotNull()).groupBy("order_month", "order_id").agg(
        F.sum("total_price").cast("double").alias("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "order_month", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of order value per order month."""
    return order_value_quantiles(RetailModel(spark, source_dir).fact)


def heavy_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all order lines, with their line counts.

    Per-product counts are a partial aggregate whose size is bounded by the
    catalogue, so they are computed exactly: an exact count meets any error
    bound a sketch would, at the cost of one shuffle of catalogue size.
    """
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("lines") >= F.lit(share) * total).select(
        "product_id", F.col("lines").cast("double").alias("lines_estimate")
    )


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that each make up at least 1% of all order lines, with their line counts."""
    return heavy_products(RetailModel(spark, source_dir).fact)


# --- distinct buyers of any span, from stored monthly summaries ------------------------------------------

BUYERS_TABLE = "buyers_by_month"
SKETCH_BITS = 14  # 2^14 registers: a standard error under 1%


def renew_buyer_summaries(store: TableStore, fact: DataFrame, months: Sequence[str] | None = None) -> None:
    """Store lines and a mergeable sketch of the buyers of each of ``months``, those that a load touched, or of all.

    Only those months' lines are read, and other months' summaries stay as they are. A month left without lines loses its summary.
    """
    lines = fact.where(F.col("order_month").isNotNull() if months is None else F.col("order_month").isin(list(months)))
    summaries = lines.groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    store.replace_slices(summaries, BUYERS_TABLE, "order_month", num_partitions=1, emptied=months or ())


def buyers_by_span(store: TableStore) -> DataFrame:
    """(from_month, to_month, lines, customers_estimate) of every span between two stored months, from the summaries alone."""
    months = store.read_slices(BUYERS_TABLE, ["order_month", "lines", "buyers"], "order_month").where(F.col("order_month").isNotNull())
    known = months.agg(F.sort_array(F.collect_set("order_month")).alias("known"))  # as many as months have passed
    # a month counts in every span that starts by it and ends with it or later
    spans = months.join(F.broadcast(known), F.size("known") > 0)
    spans = spans.withColumn("from_month", F.explode(F.expr("filter(known, m -> m <= order_month)")))
    spans = spans.withColumn("to_month", F.explode(F.expr("filter(known, m -> m >= order_month)")))
    return spans.groupBy("from_month", "to_month").agg(F.sum("lines").alias("lines"),
                                                        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("customers_estimate"))


def buyers_in_any_period(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct buyers in any span of months, answered from stored monthly summaries."""
    store = store or TableStore.for_source(spark, source_dir)
    renew_buyer_summaries(store, RetailModel(spark, source_dir).fact)
    return buyers_by_span(store)
