"""Sales reports over the order-line fact.

Each report has a DataFrame form that takes the star-schema tables and a job
form ``(spark, source_dir)`` that builds them from the raw landings first.

Scale notes. Counts of distinct orders are taken by first aggregating the
fact to one row per order (a partial aggregate before the shuffle, so a month
or store holding a third of all lines is reduced in the map tasks), then
counting those rows. Joins to the product dimension happen after the fact has
been reduced to product grain, so the hot product never meets a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starling.functions.scalars import months_between_labels
from starling.operators.ranking import top_k_with_ties
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel

SUM_MONEY = DecimalType(20, 2)


def _money_sum(col: str, alias: str | None = None) -> F.Column:
    return F.sum(col).cast(SUM_MONEY).alias(alias or col)


def _zero_money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias(col)


def order_totals(fact: DataFrame, *group: str) -> DataFrame:
    """One row per order (and ``group`` columns): its lines, units and exact value."""
    return fact.groupBy(*group, "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


# --- by month ---------------------------------------------------------------------

def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per order month; the NULL month is its own row."""
    per_order = order_totals(fact, "order_month")
    return per_order.groupBy("order_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        _money_sum("revenue"),
    )


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales from the cleaned star schema: lines, orders, units and revenue per order month."""
    return monthly_revenue(RetailModel(spark, source_dir).fact)


def category_month_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, units and revenue per (order month, product category)."""
    per_product = fact.groupBy("order_month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("total_price").alias("revenue")
    )
    joined = per_product.join(dim_products.select("product_id", "category_id"), "product_id", "left")
    return joined.groupBy("order_month", "category_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        _money_sum("revenue"),
    )


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product category per order month."""
    m = RetailModel(spark, source_dir)
    return category_month_revenue(m.fact, m.dim_products)


def supplier_month_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products sold, lines, units and revenue per (order month, supplier)."""
    per_product = fact.groupBy("order_month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("total_price").alias("revenue")
    )
    joined = per_product.join(dim_products.select("product_id", "supplier_id"), "product_id", "left")
    return joined.groupBy("order_month", "supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        _money_sum("revenue"),
    ).select("order_month", "supplier_id", "products", "lines", "units", "revenue")


def supplier_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per supplier per order month, for supplier reviews."""
    m = RetailModel(spark, source_dir)
    return supplier_month_revenue(m.fact, m.dim_products)


def average_order_value(fact: DataFrame) -> DataFrame:
    """Orders, revenue, mean and largest order value and mean lines per order month."""
    per_order = order_totals(fact, "order_month")
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("revenue"),
        F.sum("lines").alias("_lines"),
        F.max("revenue").cast(SUM_MONEY).alias("max_order_value"),
    ).select(
        "order_month", "orders", "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
        (F.col("_lines") / F.col("orders")).cast("double").alias("avg_lines"),
        "max_order_value",
    )


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average basket value and size per order month."""
    return average_order_value(RetailModel(spark, source_dir).fact)


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per number of lines in an order."""
    per_order = order_totals(fact)
    return per_order.groupBy(F.col("lines").cast("bigint").alias("basket_lines")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        _money_sum("revenue"),
    )


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have one, two, three or more lines, with their units and revenue."""
    return basket_sizes(RetailModel(spark, source_dir).fact)


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per month with the running total and growth over the calendar month before.

    The window runs over one row per month, a few hundred rows at most.
    """
    monthly = fact.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.sum("total_price").cast(SUM_MONEY).alias("revenue")
    )
    w = Window.orderBy("order_month")
    prev_month = F.lag("order_month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.select(
        "order_month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(DecimalType(30, 2))
        .alias("cumulative_revenue"),
        F.when(months_between_labels(F.col("order_month"), prev_month) == 1, prev_rev).cast(SUM_MONEY)
        .alias("prev_revenue"),
    )
    return out.withColumn(
        "growth",
        F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None).cast("double")).otherwise(
            (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double")
        ),
    )


def revenue_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue growth and running total across the order months."""
    return monthly_growth(RetailModel(spark, source_dir).fact)


# --- by calendar --------------------------------------------------------------------

def quarterly_sales(fact: DataFrame) -> DataFrame:
    """Orders, buying customers, lines and revenue per calendar quarter of the order date."""
    dated = fact.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        "order_id", "customer_id", "total_price",
    )
    per_order = dated.groupBy("year", "quarter", "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue")
    )
    return per_order.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
        _money_sum("revenue"),
    )


def sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly sales: revenue, orders and buying customers per calendar quarter."""
    return quarterly_sales(RetailModel(spark, source_dir).fact)


def weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar days, lines and revenue per weekday, averaging revenue over every calendar day."""
    daily = fact.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue")
    )
    joined = dim_date.select("date", "day_name").join(daily, "date", "left")
    out = joined.groupBy("day_name").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )
    return out.select(
        "day_name", "calendar_days", "lines", "revenue",
        (F.col("revenue").cast("double") / F.col("calendar_days")).alias("avg_daily_revenue"),
    )


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per weekday, with calendar days without sales counted in the averages."""
    m = RetailModel(spark, source_dir)
    return weekday_sales(m.fact, m.dim_date)


def daily_store_sales(fact: DataFrame, silver_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Orders and revenue per (store, calendar day) with explicit zero days.

    The store-by-day grid is generated per store from the calendar bounds, so
    its size is stores times days; NULL store is one store of its own.
    """
    lines = fact.select("order_id", "order_date", "total_price").join(
        silver_orders.select("order_id", "store_id"), "order_id", "inner"
    )
    stores = lines.select("store_id").distinct()
    in_calendar = lines.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    per_order = in_calendar.groupBy("store_id", "order_date", "order_id").agg(F.sum("total_price").alias("revenue"))
    daily = per_order.groupBy("store_id", F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    grid = stores.select(
        "store_id", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    joined = grid.join(
        daily.withColumnRenamed("store_id", "_store").withColumnRenamed("date", "_date"),
        grid["store_id"].eqNullSafe(F.col("_store")) & (grid["date"] == F.col("_date")),
        "left",
    )
    return joined.select(
        "store_id", "date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        _zero_money("revenue"),
    )


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per store over the whole calendar, with explicit zero days."""
    m = RetailModel(spark, source_dir)
    return daily_store_sales(m.fact, m.silver["orders"], m.calendar_start, m.calendar_end)


def dates_outside_calendar(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Always three rows: fact lines with a NULL date, before the calendar, after it."""
    d = F.col("order_date")
    cases = {"null_date": d.isNull(), "before_calendar": d < F.lit(start), "after_calendar": d > F.lit(end)}
    aggs = []
    for i, cond in enumerate(cases.values()):
        aggs.append(F.count_if(cond).alias(f"l{i}"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("total_price"))), F.lit(0)).cast(SUM_MONEY).alias(f"r{i}"))
    wide = fact.agg(*aggs)
    pairs = ", ".join(f"'{name}', l{i}, r{i}" for i, name in enumerate(cases))
    return wide.selectExpr(f"stack({len(cases)}, {pairs}) AS (issue, lines, revenue)")


def fact_dates_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check of fact lines whose order date the fixed calendar does not cover."""
    m = RetailModel(spark, source_dir)
    return dates_outside_calendar(m.fact, m.calendar_start, m.calendar_end)


# --- products -------------------------------------------------------------------------

def product_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.sum("total_price").cast(SUM_MONEY).alias("revenue"),
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by revenue; every product with rank <= k, ties sharing a rank."""
    ranked = top_k_with_ties(product_totals(fact), "revenue", k)
    return ranked.join(dim_products.select("product_id", "category_id"), "product_id", "left").select(
        "product_id", "category_id", "revenue", "units", "lines", "rank"
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-selling products by revenue over the whole history (top 10, ties kept)."""
    m = RetailModel(spark, source_dir)
    return top_products(m.fact, m.dim_products, 10)


def top_products_monthly(fact: DataFrame, k: int = 3) -> DataFrame:
    """Per order month, the products with revenue rank <= k; ties share a rank."""
    per = fact.where(F.col("order_month").isNotNull()).groupBy("order_month", "product_id").agg(
        F.sum("total_price").cast(SUM_MONEY).alias("revenue")
    )
    w = Window.partitionBy("order_month").orderBy(F.col("revenue").desc())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "order_month", "product_id", "revenue", F.col("rank").cast("int")
    )


def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling products of each order month by revenue, ties kept."""
    return top_products_monthly(RetailModel(spark, source_dir).fact, 3)


# --- the reports stated in DuckDB SQL over the raw tables, for tests -----------------
REVENUE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """
SELECT order_month, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       sum(qty)::BIGINT AS units, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items GROUP BY order_month
"""

REVENUE_BY_CATEGORY_MONTH_SQL = RETAIL_MODEL_SQL + """
SELECT f.order_month, p.category_id, count(*)::BIGINT AS lines, sum(f.qty)::BIGINT AS units,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY f.order_month, p.category_id
"""

SUPPLIER_REVENUE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """
SELECT f.order_month, p.supplier_id, count(DISTINCT f.product_id)::BIGINT AS products, count(*)::BIGINT AS lines,
       sum(f.qty)::BIGINT AS units, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY f.order_month, p.supplier_id
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
per_order AS (
  SELECT order_month, order_id, count(*) AS lines, sum(total_price) AS value
  FROM fact_order_items GROUP BY order_month, order_id)
SELECT order_month, count(*)::BIGINT AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value, sum(lines) / count(*) AS avg_lines,
       CAST(max(value) AS DECIMAL(20,2)) AS max_order_value
FROM per_order GROUP BY order_month
"""

BASKET_SIZE_DISTRIBUTION_SQL = RETAIL_MODEL_SQL + """,
per_order AS (
  SELECT order_id, count(*) AS lines, sum(qty) AS units, sum(total_price) AS value
  FROM fact_order_items GROUP BY order_id)
SELECT lines::BIGINT AS basket_lines, count(*)::BIGINT AS orders, sum(units)::BIGINT AS units,
       CAST(sum(value) AS DECIMAL(20,2)) AS revenue
FROM per_order GROUP BY lines
"""

REVENUE_GROWTH_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
monthly AS (
  SELECT order_month, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
  FROM fact_order_items WHERE order_month IS NOT NULL GROUP BY order_month),
with_prev AS (
  SELECT m.order_month, m.revenue,
         CAST(sum(m.revenue) OVER (ORDER BY m.order_month) AS DECIMAL(30,2)) AS cumulative_revenue,
         p.revenue AS prev_revenue
  FROM monthly m LEFT JOIN monthly p
    ON p.order_month = strftime(strptime(m.order_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m'))
SELECT order_month, revenue, cumulative_revenue, prev_revenue,
       CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
            ELSE CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth
FROM with_prev
"""

SALES_BY_QUARTER_SQL = RETAIL_MODEL_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       count(*)::BIGINT AS lines, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_WEEKDAY_SQL = RETAIL_MODEL_SQL + """,
daily AS (
  SELECT order_date, count(*) AS lines, sum(total_price) AS revenue
  FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT d.day_name, count(*)::BIGINT AS calendar_days, coalesce(sum(s.lines), 0)::BIGINT AS lines,
       CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM dim_date d LEFT JOIN daily s ON s.order_date = d.date
GROUP BY d.day_name
"""

STORE_DAILY_SALES_SQL = RETAIL_MODEL_SQL + """,
lines AS (
  SELECT f.order_id, f.order_date, f.total_price, o.store_id
  FROM fact_order_items f JOIN silver_orders o ON f.order_id = o.order_id),
stores AS (SELECT DISTINCT store_id FROM lines),
daily AS (
  SELECT store_id, order_date, count(DISTINCT order_id) AS orders, sum(total_price) AS revenue
  FROM lines WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2024-01-31'
  GROUP BY store_id, order_date)
SELECT s.store_id, d.date, coalesce(x.orders, 0)::BIGINT AS orders,
       CAST(coalesce(x.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM stores s CROSS JOIN dim_date d
LEFT JOIN daily x ON x.store_id IS NOT DISTINCT FROM s.store_id AND x.order_date = d.date
"""

FACT_DATES_OUTSIDE_CALENDAR_SQL = RETAIL_MODEL_SQL + """,
issues AS (
  SELECT 'null_date' AS issue UNION ALL SELECT 'before_calendar' UNION ALL SELECT 'after_calendar'),
tagged AS (
  SELECT CASE WHEN order_date IS NULL THEN 'null_date'
              WHEN order_date < DATE '2020-01-01' THEN 'before_calendar'
              WHEN order_date > DATE '2024-01-31' THEN 'after_calendar' END AS issue, total_price
  FROM fact_order_items)
SELECT i.issue, count(t.issue)::BIGINT AS lines, CAST(coalesce(sum(t.total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM issues i LEFT JOIN tagged t ON t.issue = i.issue GROUP BY i.issue
"""

TOP_PRODUCTS_BY_REVENUE_SQL = RETAIL_MODEL_SQL + """,
per_product AS (
  SELECT product_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, sum(qty)::BIGINT AS units,
         count(*)::BIGINT AS lines
  FROM fact_order_items GROUP BY product_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per_product)
SELECT r.product_id, p.category_id, r.revenue, r.units, r.lines, r.rank
FROM ranked r LEFT JOIN dim_products p ON p.product_id = r.product_id WHERE r.rank <= 10
"""

TOP_PRODUCTS_PER_MONTH_SQL = RETAIL_MODEL_SQL + """,
per AS (
  SELECT order_month, product_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
  FROM fact_order_items WHERE order_month IS NOT NULL GROUP BY order_month, product_id),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT order_month, product_id, revenue, rank FROM ranked WHERE rank <= 3
"""
