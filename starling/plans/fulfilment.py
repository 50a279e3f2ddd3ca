"""Payment, shipment and return reports over the clean tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starling.functions.scalars import fold_text, month_label, parse_date, utc_date
from starling.operators.dedup import latest_per_key
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel
from starling.plans.sales import SUM_MONEY

NET_MONEY = DecimalType(21, 2)


def _zero(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast(SUM_MONEY)


# --- payments ---------------------------------------------------------------------

def reconcile_payments(silver_orders: DataFrame, fact: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Per clean order: its line total, what was paid, how many payments, the difference and a status."""
    totals = fact.groupBy("order_id").agg(F.sum("total_price").alias("order_total"))
    paid = silver_payments.groupBy("order_id").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    joined = silver_orders.select("order_id").join(totals, "order_id", "left").join(paid, "order_id", "left")
    order_total, paid_col = _zero("order_total"), _zero("paid")
    return joined.select(
        "order_id",
        order_total.alias("order_total"),
        paid_col.alias("paid"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        (paid_col - order_total).cast(NET_MONEY).alias("difference"),
        F.when(F.col("payments").isNull(), "unpaid")
        .when(paid_col == order_total, "matched")
        .when(paid_col < order_total, "underpaid")
        .otherwise("overpaid").alias("status"),
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each clean order's line total against what was paid for it."""
    m = RetailModel(spark, source_dir)
    return reconcile_payments(m.silver["orders"], m.fact, m.silver["payments"])


def paid_without_shipment(silver_orders: DataFrame, silver_payments: DataFrame,
                          silver_shipments: DataFrame) -> DataFrame:
    """Clean orders with at least one clean payment and no clean shipment."""
    paid = silver_payments.groupBy("order_id").agg(F.sum("amount").cast(SUM_MONEY).alias("paid"))
    shipped = silver_shipments.select("order_id")
    return (
        silver_orders.select("order_id", "order_date", "store_id")
        .join(paid, "order_id", "inner")
        .join(shipped, "order_id", "left_anti")
    )


def paid_unshipped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that were paid but have no clean shipment, for follow-up."""
    m = RetailModel(spark, source_dir)
    return paid_without_shipment(m.silver["orders"], m.silver["payments"], m.silver["shipments"])


def method_mix(silver_payments: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Payments and amount per (order month, payment method folded to one spelling)."""
    joined = silver_payments.join(silver_orders.select("order_id", "order_date"), "order_id", "inner")
    return joined.groupBy(
        month_label("order_date").alias("order_month"), fold_text("payment_method").alias("method")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(SUM_MONEY).alias("amount"))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per method per order month, methods folded to one spelling."""
    m = RetailModel(spark, source_dir)
    return method_mix(m.silver["payments"], m.silver["orders"])


# --- shipments --------------------------------------------------------------------

def _status_counts(df: DataFrame, group: str) -> DataFrame:
    s = F.col("status")
    out = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(s == "delivered").alias("delivered"),
        F.count_if(s == "late").alias("late"),
        F.count_if(s == "shipped").alias("shipped"),
    )
    return out.withColumn(
        "late_rate",
        F.when((F.col("late") + F.col("delivered")) == 0, F.lit(None).cast("double"))
        .otherwise(F.col("late") / (F.col("late") + F.col("delivered"))),
    )


def status_by_month(silver_shipments: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Clean shipments and distinct orders per (order month, status)."""
    joined = silver_shipments.join(silver_orders.select("order_id", "order_date"), "order_id", "inner")
    per_order = joined.groupBy(month_label("order_date").alias("order_month"), "status", "order_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_order.groupBy("order_month", "status").agg(
        F.sum("n").cast("bigint").alias("shipments"), F.count(F.lit(1)).alias("orders")
    )


def shipment_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of clean shipments per status per order month."""
    m = RetailModel(spark, source_dir)
    return status_by_month(m.silver["shipments"], m.silver["orders"])


def late_rate_by_store(silver_shipments: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Shipments, status counts and late rate per store."""
    joined = silver_shipments.join(silver_orders.select("order_id", "store_id"), "order_id", "inner")
    return _status_counts(joined, "store_id")


def late_shipment_rate_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late delivery rate per store, for service reviews."""
    m = RetailModel(spark, source_dir)
    return late_rate_by_store(m.silver["shipments"], m.silver["orders"])


def carrier_stats(silver_shipments: DataFrame) -> DataFrame:
    """Shipments, status counts and late rate per carrier exactly as stored."""
    return _status_counts(silver_shipments, "carrier")


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and late counts per carrier."""
    return carrier_stats(RetailModel(spark, source_dir).silver["shipments"])


def fulfilment_state(silver_orders: DataFrame, silver_shipments: DataFrame) -> DataFrame:
    """One state per clean order: no_shipment, late, delivered or in_progress."""
    s = F.col("status")
    per_order = silver_shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(s == "late").alias("_late"),
        F.count_if(s == "delivered").alias("_delivered"),
    )
    joined = silver_orders.select("order_id").join(per_order, "order_id", "left")
    n = F.coalesce("shipments", F.lit(0)).cast("bigint")
    return joined.select(
        "order_id", n.alias("shipments"),
        F.when(n == 0, "no_shipment").when(F.col("_late") > 0, "late")
        .when(F.col("_delivered") == n, "delivered").otherwise("in_progress").alias("state"),
    )


def order_fulfilment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fulfilment state per clean order from all its clean shipments."""
    m = RetailModel(spark, source_dir)
    return fulfilment_state(m.silver["orders"], m.silver["shipments"])


# --- order lifecycle ----------------------------------------------------------------

SHIPMENT_STEPS = ("shipped", "delivered", "late")


def milestones(raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per clean order, when it was placed, paid, shipped, delivered, reported late and returned: the first landing of each.

    Payments and returns count if their newest version is clean. Shipments all count, whatever became of them later, and
    belong to the order that their newest version names.
    """
    landed = F.min("ingestion_timestamp")
    placed = raw["orders"].groupBy("order_id").agg(landed.alias("placed_at"))
    paid = (silver["payments"].select("payment_id", "order_id")
            .join(raw["payments"].groupBy("payment_id").agg(landed.alias("at")), "payment_id")
            .groupBy("order_id").agg(F.min("at").alias("paid_at")))
    steps = [f"{step}_at" for step in SHIPMENT_STEPS]
    reported = [F.min(F.when(fold_text("status") == step, F.col("ingestion_timestamp"))).alias(f"{step}_at") for step in SHIPMENT_STEPS]
    newest_order = F.max(F.struct("ingestion_timestamp", "order_id"))["order_id"].alias("order_id")
    sent = (raw["shipments"].groupBy("shipment_id").agg(newest_order, *reported)
            .groupBy("order_id").agg(*(F.min(step).alias(step) for step in steps)))
    returned = (silver["returns"].select("return_id", "order_item_id")
                .join(raw["returns"].groupBy("return_id").agg(landed.alias("at")), "return_id")
                .groupBy("order_item_id").agg(F.min("at").alias("at"))
                .join(silver["order_items"].select("order_item_id", "order_id"), "order_item_id")
                .groupBy("order_id").agg(F.min("at").alias("returned_at")))
    orders = silver["orders"].select("order_id", "customer_id", "order_date")
    for moments in (placed, paid, sent, returned):
        orders = orders.join(moments, "order_id", "left")
    return orders.select("order_id", "customer_id", "order_date", "placed_at", "paid_at", *steps, "returned_at")


def order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each clean order reached each step of its life, to find where orders get stuck."""
    m = RetailModel(spark, source_dir)
    return milestones({entity: m.raw(entity) for entity in ("orders", "payments", "shipments", "returns")}, m.silver)


ORDER_MILESTONES_SQL = RETAIL_MODEL_SQL + """,
placed AS (SELECT order_id, min(ingestion_timestamp) AS placed_at FROM raw_orders GROUP BY 1),
paid AS (
  SELECT p.order_id, min(r.ingestion_timestamp) AS paid_at
  FROM silver_payments p JOIN raw_payments r ON r.payment_id = p.payment_id GROUP BY 1),
sent AS (
  SELECT s.order_id,
         min(r.ingestion_timestamp) FILTER (WHERE lower(trim(r.status, ' ')) = 'shipped') AS shipped_at,
         min(r.ingestion_timestamp) FILTER (WHERE lower(trim(r.status, ' ')) = 'delivered') AS delivered_at,
         min(r.ingestion_timestamp) FILTER (WHERE lower(trim(r.status, ' ')) = 'late') AS late_at
  FROM latest_shipments s JOIN raw_shipments r ON r.shipment_id = s.shipment_id GROUP BY 1),
returned AS (
  SELECT i.order_id, min(r.ingestion_timestamp) AS returned_at
  FROM silver_returns s JOIN raw_returns r ON r.return_id = s.return_id
  JOIN silver_order_items i ON i.order_item_id = s.order_item_id GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, placed_at, paid_at, shipped_at, delivered_at, late_at, returned_at
FROM silver_orders o LEFT JOIN placed USING (order_id) LEFT JOIN paid USING (order_id)
LEFT JOIN sent USING (order_id) LEFT JOIN returned USING (order_id)
"""


# --- returns -----------------------------------------------------------------------

def refunds_over_line_total(silver_returns: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Clean returns whose refund, or whose line's summed refunds, exceed the line total."""
    per_line = silver_returns.groupBy("order_item_id").agg(F.sum("refund").cast(SUM_MONEY).alias("line_refunds"))
    joined = (
        silver_returns.select("return_id", "order_item_id", "refund")
        .join(silver_order_items.select("order_item_id", "total_price"), "order_item_id", "inner")
        .join(per_line, "order_item_id", "inner")
    )
    return joined.where(
        (F.col("refund") > F.col("total_price")) | (F.col("line_refunds") > F.col("total_price"))
    ).select(
        "return_id", "order_item_id", "refund", "total_price",
        (F.col("refund") - F.col("total_price")).cast(DecimalType(11, 2)).alias("excess"),
        "line_refunds",
    )


def refund_exceeds_line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """List clean returns whose refund is larger than the line total of the returned line."""
    m = RetailModel(spark, source_dir)
    return refunds_over_line_total(m.silver["returns"], m.silver["order_items"])


def _line_refunds(silver_returns: DataFrame) -> DataFrame:
    """Refunds per returned line; ``returned`` also marks lines whose refund is not known."""
    return silver_returns.groupBy("order_item_id").agg(F.sum("refund").alias("refund"), F.lit(True).alias("returned"))


def net_revenue(fact: DataFrame, silver_returns: DataFrame) -> DataFrame:
    """Gross, refunds (in the month of the returned line), net and returned lines per order month."""
    lines = fact.select("order_item_id", "order_month", "total_price").join(
        _line_refunds(silver_returns), "order_item_id", "left"
    )
    out = lines.groupBy("order_month").agg(
        F.sum("total_price").cast(SUM_MONEY).alias("gross"),
        _zero(F.sum("refund")).alias("refunds"),
        F.count("returned").alias("returned_lines"),
    )
    return out.select(
        "order_month", "gross", "refunds", (F.col("gross") - F.col("refunds")).cast(NET_MONEY).alias("net"),
        "returned_lines",
    )


def net_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sales minus refunds per order month of the returned lines."""
    m = RetailModel(spark, source_dir)
    return net_revenue(m.fact, m.silver["returns"])


def category_returns(fact: DataFrame, dim_products: DataFrame, silver_returns: DataFrame) -> DataFrame:
    """Lines, returned lines, return rate, revenue and refunds per product category."""
    lines = fact.select("order_item_id", "product_id", "total_price").join(
        _line_refunds(silver_returns), "order_item_id", "left"
    )
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("returned").alias("returned_lines"),
        F.sum("total_price").alias("revenue"),
        F.sum("refund").alias("refunds"),
    )
    joined = per_product.join(dim_products.select("product_id", "category_id"), "product_id", "left")
    out = joined.groupBy("category_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("returned_lines").cast("bigint").alias("returned_lines"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        _zero(F.sum("refunds")).alias("refunds"),
    )
    return out.select(
        "category_id", "lines", "returned_lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"), "revenue", "refunds",
    )


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sold lines that were returned, and refunds, per product category."""
    m = RetailModel(spark, source_dir)
    return category_returns(m.fact, m.dim_products, m.silver["returns"])


# --- landing lag ------------------------------------------------------------------

def landing_lag(raw_orders: DataFrame, strict: bool = True) -> DataFrame:
    """Per order month: orders, those landing within a day of the order day, later ones, and the worst lag.

    Each order counts once, at its first landing.
    """
    first = latest_per_key(raw_orders.select("order_id", "order_date", "ingestion_timestamp"), "order_id",
                           newest=False)
    dated = first.select(parse_date("order_date", strict).alias("d"), utc_date("ingestion_timestamp").alias("landed"))
    dated = dated.where(F.col("d").isNotNull()).select(
        month_label("d").alias("order_month"), F.datediff("landed", "d").alias("lag_days")
    )
    return dated.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("lag_days") <= 1).alias("on_time"),
        F.count_if(F.col("lag_days") > 1).alias("late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def ingestion_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-data monitor: how long orders take to land after the order day, per order month."""
    return landing_lag(RetailModel(spark, source_dir).raw("orders"))


# --- the reports stated in DuckDB SQL over the raw tables, for tests -----------------

PAYMENT_RECONCILIATION_SQL = RETAIL_MODEL_SQL + """,
totals AS (SELECT order_id, sum(total_price) AS order_total FROM fact_order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(amount) AS paid, count(*) AS payments FROM silver_payments GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(t.order_total, 0) AS DECIMAL(20,2)) AS order_total,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid, coalesce(p.payments, 0)::BIGINT AS payments,
       CAST(coalesce(p.paid, 0) - coalesce(t.order_total, 0) AS DECIMAL(21,2)) AS difference,
       CASE WHEN p.payments IS NULL THEN 'unpaid'
            WHEN coalesce(p.paid, 0) = coalesce(t.order_total, 0) THEN 'matched'
            WHEN coalesce(p.paid, 0) < coalesce(t.order_total, 0) THEN 'underpaid' ELSE 'overpaid' END AS status
FROM silver_orders o LEFT JOIN totals t ON t.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id
"""

PAID_UNSHIPPED_ORDERS_SQL = RETAIL_MODEL_SQL + """
SELECT o.order_id, o.order_date, o.store_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS paid
FROM silver_orders o JOIN silver_payments p ON p.order_id = o.order_id
WHERE o.order_id NOT IN (SELECT order_id FROM silver_shipments)
GROUP BY o.order_id, o.order_date, o.store_id
"""

PAYMENT_METHOD_MIX_SQL = RETAIL_MODEL_SQL + """
SELECT strftime(o.order_date, '%Y-%m') AS order_month, lower(trim(p.payment_method, ' ')) AS method,
       count(*)::BIGINT AS payments, CAST(sum(p.amount) AS DECIMAL(20,2)) AS amount
FROM silver_payments p JOIN silver_orders o ON o.order_id = p.order_id
GROUP BY 1, 2
"""

SHIPMENT_STATUS_BY_MONTH_SQL = RETAIL_MODEL_SQL + """
SELECT strftime(o.order_date, '%Y-%m') AS order_month, s.status, count(*)::BIGINT AS shipments,
       count(DISTINCT s.order_id)::BIGINT AS orders
FROM silver_shipments s JOIN silver_orders o ON o.order_id = s.order_id
GROUP BY 1, 2
"""

LATE_SHIPMENT_RATE_BY_STORE_SQL = RETAIL_MODEL_SQL + """,
counts AS (
  SELECT o.store_id, count(*)::BIGINT AS shipments,
         count(*) FILTER (WHERE s.status = 'delivered')::BIGINT AS delivered,
         count(*) FILTER (WHERE s.status = 'late')::BIGINT AS late,
         count(*) FILTER (WHERE s.status = 'shipped')::BIGINT AS shipped
  FROM silver_shipments s JOIN silver_orders o ON o.order_id = s.order_id GROUP BY o.store_id)
SELECT *, CASE WHEN late + delivered = 0 THEN NULL ELSE late / (late + delivered) END AS late_rate FROM counts
"""

CARRIER_PERFORMANCE_SQL = RETAIL_MODEL_SQL + """,
counts AS (
  SELECT carrier, count(*)::BIGINT AS shipments,
         count(*) FILTER (WHERE status = 'delivered')::BIGINT AS delivered,
         count(*) FILTER (WHERE status = 'late')::BIGINT AS late,
         count(*) FILTER (WHERE status = 'shipped')::BIGINT AS shipped
  FROM silver_shipments GROUP BY carrier)
SELECT *, CASE WHEN late + delivered = 0 THEN NULL ELSE late / (late + delivered) END AS late_rate FROM counts
"""

ORDER_FULFILMENT_STATUS_SQL = RETAIL_MODEL_SQL + """,
per_order AS (
  SELECT order_id, count(*) AS n, count(*) FILTER (WHERE status = 'late') AS late,
         count(*) FILTER (WHERE status = 'delivered') AS delivered
  FROM silver_shipments GROUP BY order_id)
SELECT o.order_id, coalesce(p.n, 0)::BIGINT AS shipments,
       CASE WHEN p.n IS NULL THEN 'no_shipment' WHEN p.late > 0 THEN 'late'
            WHEN p.delivered = p.n THEN 'delivered' ELSE 'in_progress' END AS state
FROM silver_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
"""

REFUND_EXCEEDS_LINE_TOTAL_SQL = RETAIL_MODEL_SQL + """,
per_line AS (SELECT order_item_id, CAST(sum(refund) AS DECIMAL(20,2)) AS line_refunds
             FROM silver_returns GROUP BY order_item_id)
SELECT r.return_id, r.order_item_id, r.refund, i.total_price,
       CAST(r.refund - i.total_price AS DECIMAL(11,2)) AS excess, l.line_refunds
FROM silver_returns r JOIN silver_order_items i ON i.order_item_id = r.order_item_id
JOIN per_line l ON l.order_item_id = r.order_item_id
WHERE r.refund > i.total_price OR l.line_refunds > i.total_price
"""

NET_REVENUE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
per_line AS (SELECT order_item_id, sum(refund) AS refund FROM silver_returns GROUP BY order_item_id)
SELECT f.order_month, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS gross,
       CAST(coalesce(sum(l.refund), 0) AS DECIMAL(20,2)) AS refunds,
       CAST(sum(f.total_price) - coalesce(sum(l.refund), 0) AS DECIMAL(21,2)) AS net,
       count(l.order_item_id)::BIGINT AS returned_lines
FROM fact_order_items f LEFT JOIN per_line l ON l.order_item_id = f.order_item_id
GROUP BY f.order_month
"""

RETURN_RATE_BY_CATEGORY_SQL = RETAIL_MODEL_SQL + """,
per_line AS (SELECT order_item_id, sum(refund) AS refund FROM silver_returns GROUP BY order_item_id)
SELECT p.category_id, count(*)::BIGINT AS lines, count(l.order_item_id)::BIGINT AS returned_lines,
       count(l.order_item_id) / count(*) AS return_rate, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(l.refund), 0) AS DECIMAL(20,2)) AS refunds
FROM fact_order_items f LEFT JOIN dim_products p ON p.product_id = f.product_id
LEFT JOIN per_line l ON l.order_item_id = f.order_item_id
GROUP BY p.category_id
"""

INGESTION_LAG_REPORT_SQL = """
WITH first_landing AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp ASC) = 1),
dated AS (
  SELECT CAST(substr(order_date, 1, 10) AS DATE) AS d,
         CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS landed
  FROM first_landing WHERE order_date IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS order_month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE date_diff('day', d, landed) <= 1)::BIGINT AS on_time,
       count(*) FILTER (WHERE date_diff('day', d, landed) > 1)::BIGINT AS late,
       CAST(max(date_diff('day', d, landed)) AS INTEGER) AS max_lag_days
FROM dated GROUP BY 1
"""
