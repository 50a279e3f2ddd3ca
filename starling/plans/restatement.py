"""How revenue changed after each month's books closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.scalars import month_label, parse_date
from starling.operators.history import current_until
from starling.operators.keys import DEFAULT_BROADCAST_KEYS
from starling.plans import silver
from starling.plans.model import RetailModel
from starling.plans.sales import SUM_MONEY
from starling.plans.spec import SPECS

CLOSE_DAYS = 5  # a month's books close so many days after its end, at 00:00 UTC


def closing_lines(m: RetailModel, close_days: int = CLOSE_DAYS) -> DataFrame:
    """(order_item_id, order_month, total_price) of the fact's lines as each month's books closed.

    An order's date tells when its month closed, so each order version meets one moment only. The order's customer and the
    versions of lines and products are those that were current then; this is one pass over all versions, not a fact for each month.
    """
    orders = current_until(m.raw("orders"), "order_id").withColumn("order_date", parse_date("order_date", m.strict))
    after_month = F.unix_date(F.date_add(F.last_day("order_date"), 1 + close_days))
    orders = orders.withColumn("closed", F.timestamp_seconds(after_month.cast("long") * 86400)).where(_current())
    customers = m.raw("customers").groupBy("customer_id").agg(F.min("ingestion_timestamp").alias("known_since"))
    orders = orders.join(customers, "customer_id").where("known_since < closed").select("order_id", "closed", month_label("order_date").alias("order_month"))

    lines, products = SPECS["order_items"], SPECS["products"]
    sold = silver.apply_types(lines, current_until(m.raw("order_items"), lines.key).where(silver.rules_pass(lines)), m.strict)
    sold = sold.join(orders, "order_id").where(_current()).select(lines.key, "product_id", "order_month", "closed", "total_price")
    catalogue = current_until(m.raw("products"), products.key).where(silver.rules_pass(products))
    catalogue = catalogue.select(products.key, "ingestion_timestamp", "current_until")
    if catalogue.count() <= DEFAULT_BROADCAST_KEYS // 4:
        catalogue = F.broadcast(catalogue)
    return sold.join(catalogue, products.key).where(_current()).select(lines.key, "order_month", "total_price")


def _current() -> Column:
    """A version had landed before the books closed, and none of its successors had."""
    return (F.col("ingestion_timestamp") < F.col("closed")) & (F.col("current_until").isNull() | (F.col("current_until") >= F.col("closed")))


def restated_revenue(closing: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue of each month as closed and as it is now, and what lines that came, went or changed since make of the difference."""
    keys = ["order_item_id", "order_month"]
    then, now = closing.select(*keys, F.struct("total_price").alias("then")), fact.select(*keys, F.struct("total_price").alias("now"))
    both = then.join(now, keys, "full_outer").where(F.col("order_month").isNotNull())
    closed, current = (F.coalesce(f"{side}.total_price", F.lit(0)) for side in ("then", "now"))

    def total(value: Column, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(SUM_MONEY)

    new, gone = F.col("then").isNull(), F.col("now").isNull()
    return both.groupBy("order_month").agg(
        total(closed).alias("closed_revenue"), total(current, new).alias("added_revenue"), total(closed, gone).alias("removed_revenue"),
        total(current - closed, ~new & ~gone).alias("amended_revenue"), total(current).alias("current_revenue"))


def revenue_restatement_by_month(spark: SparkSession, source_dir: str, close_days: int = CLOSE_DAYS) -> DataFrame:
    """How each month's revenue changed after its books closed, through late, dropped and amended order lines."""
    m = RetailModel(spark, source_dir)
    return restated_revenue(closing_lines(m, close_days), m.fact)
