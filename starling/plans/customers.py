"""Customer reports over the fact and the customer dimension.

Per-customer measures are computed by aggregating the fact to one row per
(customer, order) and then per customer before any join, so joins to the
customer dimension see one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starling.functions.scalars import months_between_labels
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel
from starling.plans.sales import SUM_MONEY

NET_MONEY = DecimalType(21, 2)


def customer_orders(fact: DataFrame) -> DataFrame:
    """One row per (customer, order): order month, order date, lines and value."""
    return fact.groupBy("customer_id", "order_id").agg(
        F.first("order_month", ignorenulls=True).alias("order_month"),
        F.first("order_date", ignorenulls=True).alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
    )


def city_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue per city exactly as stored; the current city counts for all orders."""
    per_customer = customer_orders(fact).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    joined = per_customer.join(dim_customers.select("customer_id", "city"), "customer_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
    )


def city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer's current city as recorded."""
    m = RetailModel(spark, source_dir)
    return city_sales(m.fact, m.dim_customers)


def lifetime_value(fact: DataFrame, silver_returns: DataFrame) -> DataFrame:
    """Orders, lines, revenue, refunds, net revenue and first and last order date per customer."""
    per_customer = customer_orders(fact).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    refunds = (
        silver_returns.groupBy("order_item_id").agg(F.sum("refund").alias("refund"))
        .join(fact.select("order_item_id", "customer_id"), "order_item_id", "inner")
        .groupBy("customer_id").agg(F.sum("refund").alias("refunds"))
    )
    out = per_customer.join(refunds, "customer_id", "left")
    refunds_col = F.coalesce(F.col("refunds"), F.lit(0)).cast(SUM_MONEY)
    return out.select(
        "customer_id", "orders", "lines", "revenue",
        refunds_col.alias("refunds"),
        (F.col("revenue") - refunds_col).cast(NET_MONEY).alias("net_revenue"),
        "first_order_date", "last_order_date",
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer lifetime summary: orders, lines, spend, refunds, first and last order dates."""
    m = RetailModel(spark, source_dir)
    return lifetime_value(m.fact, m.silver["returns"])


def cohorts(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Share of each signup-month cohort buying in each later month."""
    cust = dim_customers.where(F.col("signup_month").isNotNull()).select("customer_id", "signup_month")
    sizes = cust.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = fact.where(F.col("order_month").isNotNull()).select("customer_id", "order_month").distinct()
    joined = active_months.join(cust, "customer_id", "inner").select(
        "signup_month", "customer_id",
        months_between_labels("order_month", "signup_month").alias("months_since"),
    ).where(F.col("months_since") >= 0)
    active = joined.groupBy("signup_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "signup_month", "inner").select(
        "signup_month", F.col("months_since").cast("int"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup-month cohorts: share of each cohort buying in each later month."""
    m = RetailModel(spark, source_dir)
    return cohorts(m.fact, m.dim_customers)


def _customer_months(fact: DataFrame) -> DataFrame:
    months = fact.where(F.col("order_month").isNotNull()).select("customer_id", "order_month").distinct()
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("first_month"))
    return months.join(first, "customer_id", "inner")


def new_and_returning(fact: DataFrame) -> DataFrame:
    """Buyers per order month split into first-time and returning customers."""
    cm = _customer_months(fact)
    return cm.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("order_month") == F.col("first_month")).alias("new_buyers"),
    ).select("order_month", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per order month split into first-time and returning customers."""
    return new_and_returning(RetailModel(spark, source_dir).fact)


def repeat_rate(fact: DataFrame) -> DataFrame:
    """Per first-order month: customers, those with two or more orders, and their share."""
    per_customer = (
        fact.where(F.col("order_month").isNotNull())
        .groupBy("customer_id", "order_id").agg(F.min("order_month").alias("order_month"))
        .groupBy("customer_id").agg(F.min("order_month").alias("first_month"), F.count(F.lit(1)).alias("orders"))
    )
    return per_customer.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeaters")
    ).select("first_month", "customers", "repeaters", (F.col("repeaters") / F.col("customers")).alias("rate"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who order again, by the month of their first order."""
    return repeat_rate(RetailModel(spark, source_dir).fact)


def rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores per customer, scored against the latest order date."""
    dated = fact.where(F.col("order_date").isNotNull())
    as_of = dated.agg(F.max("order_date")).scalar()
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_price").cast(SUM_MONEY).alias("monetary"),
    )
    recency = F.datediff(as_of, F.col("last_order_date"))
    scored = per_customer.select(
        "customer_id", recency.cast("int").alias("recency_days"), "frequency", "monetary",
    ).withColumns({
        "r_score": F.when(F.col("recency_days") <= 30, 5).when(F.col("recency_days") <= 90, 4)
        .when(F.col("recency_days") <= 180, 3).when(F.col("recency_days") <= 365, 2).otherwise(1),
        "f_score": F.when(F.col("frequency") >= 6, 5).when(F.col("frequency") >= 4, 4)
        .otherwise(F.col("frequency")).cast("int"),
        "m_score": F.when(F.col("monetary") < 50, 1).when(F.col("monetary") < 200, 2)
        .when(F.col("monetary") < 500, 3).when(F.col("monetary") < 1000, 4).otherwise(5),
    })
    return scored.withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                            F.col("m_score").cast("string"))
    )


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer for campaign targeting."""
    return rfm(RetailModel(spark, source_dir).fact)


def first_order_delay(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days from signup to the first dated order per customer; negative values are kept."""
    first = fact.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    cust = dim_customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    return first.join(cust, "customer_id", "inner").select(
        "customer_id", "signup_date", "first_order_date",
        F.datediff("first_order_date", "signup_date").cast("int").alias("days_to_first_order"),
    )


def signup_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each customer took from signup to first purchase."""
    m = RetailModel(spark, source_dir)
    return first_order_delay(m.fact, m.dim_customers)


def inactive(fact: DataFrame, dim_customers: DataFrame, days: int = 90) -> DataFrame:
    """Customers whose last dated order is more than ``days`` before the latest order date, or who never ordered."""
    dated = fact.where(F.col("order_date").isNotNull())
    as_of = dated.agg(F.max("order_date")).scalar()
    last = dated.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    joined = dim_customers.select("customer_id").join(last, "customer_id", "left")
    gap = F.datediff(as_of, F.col("last_order_date"))
    return joined.where(F.col("last_order_date").isNull() | (gap > days)).select(
        "customer_id", "last_order_date", gap.cast("int").alias("days_inactive")
    )


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who have not ordered for 90 days before the latest order date, or never ordered."""
    m = RetailModel(spark, source_dir)
    return inactive(m.fact, m.dim_customers, 90)


def promotion_share(fact: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Orders and revenue per order month, and the part of each that used a promotion."""
    per_order = fact.groupBy("order_month", "order_id").agg(F.sum("total_price").alias("revenue"))
    joined = per_order.join(silver_orders.select("order_id", "promotion_id"), "order_id", "left")
    promo = F.col("promotion_id").isNotNull()
    out = joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(promo).alias("promo_orders"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(promo, F.col("revenue"))), F.lit(0)).cast(SUM_MONEY).alias("promo_revenue"),
    )
    return out.withColumn(
        "promo_share",
        F.when(F.col("revenue") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("promo_revenue").cast("double") / F.col("revenue").cast("double")),
    )


def promotion_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders and revenue that used a promotion, per order month."""
    m = RetailModel(spark, source_dir)
    return promotion_share(m.fact, m.silver["orders"])


# --- the reports stated in DuckDB SQL over the raw tables, for tests -----------------

CITY_REVENUE_SQL = RETAIL_MODEL_SQL + """
SELECT c.city, count(DISTINCT f.customer_id)::BIGINT AS customers, count(DISTINCT f.order_id)::BIGINT AS orders,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items f LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
GROUP BY c.city
"""

CUSTOMER_LIFETIME_VALUE_SQL = RETAIL_MODEL_SQL + """,
base AS (
  SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM fact_order_items GROUP BY customer_id),
refunds AS (
  SELECT f.customer_id, sum(r.refund) AS refunds
  FROM silver_returns r JOIN fact_order_items f ON f.order_item_id = r.order_item_id GROUP BY f.customer_id)
SELECT b.customer_id, b.orders, b.lines, b.revenue,
       CAST(coalesce(r.refunds, 0) AS DECIMAL(20,2)) AS refunds,
       CAST(b.revenue - coalesce(r.refunds, 0) AS DECIMAL(21,2)) AS net_revenue,
       b.first_order_date, b.last_order_date
FROM base b LEFT JOIN refunds r ON r.customer_id = b.customer_id
"""

COHORT_RETENTION_SQL = RETAIL_MODEL_SQL + """,
cust AS (SELECT customer_id, signup_month FROM dim_customers WHERE signup_month IS NOT NULL),
sizes AS (SELECT signup_month, count(*)::BIGINT AS cohort_size FROM cust GROUP BY signup_month),
active AS (
  SELECT c.signup_month,
         CAST((CAST(substr(f.order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.order_month, 6, 2) AS INTEGER))
            - (CAST(substr(c.signup_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.signup_month, 6, 2) AS INTEGER))
            AS INTEGER) AS months_since,
         f.customer_id
  FROM fact_order_items f JOIN cust c ON c.customer_id = f.customer_id
  WHERE f.order_month IS NOT NULL)
SELECT a.signup_month, a.months_since, s.cohort_size, count(DISTINCT a.customer_id)::BIGINT AS active_customers,
       count(DISTINCT a.customer_id) / s.cohort_size AS retention
FROM active a JOIN sizes s ON s.signup_month = a.signup_month
WHERE a.months_since >= 0
GROUP BY a.signup_month, a.months_since, s.cohort_size
"""

NEW_VS_RETURNING_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
months AS (SELECT DISTINCT customer_id, order_month FROM fact_order_items WHERE order_month IS NOT NULL),
firsts AS (SELECT customer_id, min(order_month) AS first_month FROM months GROUP BY customer_id)
SELECT m.order_month, count(*)::BIGINT AS buyers,
       count(*) FILTER (WHERE m.order_month = f.first_month)::BIGINT AS new_buyers,
       count(*) FILTER (WHERE m.order_month <> f.first_month)::BIGINT AS returning_buyers
FROM months m JOIN firsts f ON f.customer_id = m.customer_id GROUP BY m.order_month
"""

REPEAT_PURCHASE_RATE_SQL = RETAIL_MODEL_SQL + """,
per_customer AS (
  SELECT customer_id, min(order_month) AS first_month, count(DISTINCT order_id) AS orders
  FROM fact_order_items WHERE order_month IS NOT NULL GROUP BY customer_id)
SELECT first_month, count(*)::BIGINT AS customers, count(*) FILTER (WHERE orders >= 2)::BIGINT AS repeaters,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS rate
FROM per_customer GROUP BY first_month
"""

RFM_SEGMENTS_SQL = RETAIL_MODEL_SQL + """,
dated AS (SELECT * FROM fact_order_items WHERE order_date IS NOT NULL),
per_customer AS (
  SELECT customer_id,
         CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM dated)) AS INTEGER) AS recency_days,
         count(DISTINCT order_id)::BIGINT AS frequency, CAST(sum(total_price) AS DECIMAL(20,2)) AS monetary
  FROM dated GROUP BY customer_id),
scored AS (
  SELECT *,
         CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 90 THEN 4 WHEN recency_days <= 180 THEN 3
              WHEN recency_days <= 365 THEN 2 ELSE 1 END AS r_score,
         CASE WHEN frequency >= 6 THEN 5 WHEN frequency >= 4 THEN 4 ELSE frequency END AS f_score,
         CASE WHEN monetary < 50 THEN 1 WHEN monetary < 200 THEN 2 WHEN monetary < 500 THEN 3
              WHEN monetary < 1000 THEN 4 ELSE 5 END AS m_score
  FROM per_customer)
SELECT customer_id, recency_days, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
       CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM scored
"""

SIGNUP_TO_FIRST_ORDER_SQL = RETAIL_MODEL_SQL + """,
firsts AS (
  SELECT customer_id, min(order_date) AS first_order_date
  FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, f.first_order_date,
       CAST(date_diff('day', c.signup_date, f.first_order_date) AS INTEGER) AS days_to_first_order
FROM firsts f JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE c.signup_date IS NOT NULL
"""

INACTIVE_CUSTOMERS_SQL = RETAIL_MODEL_SQL + """,
dated AS (SELECT * FROM fact_order_items WHERE order_date IS NOT NULL),
last AS (SELECT customer_id, max(order_date) AS last_order_date FROM dated GROUP BY customer_id),
joined AS (
  SELECT c.customer_id, l.last_order_date,
         CAST(date_diff('day', l.last_order_date, (SELECT max(order_date) FROM dated)) AS INTEGER) AS days_inactive
  FROM dim_customers c LEFT JOIN last l ON l.customer_id = c.customer_id)
SELECT * FROM joined WHERE last_order_date IS NULL OR days_inactive > 90
"""

PROMOTION_SHARE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
per_order AS (
  SELECT f.order_month, f.order_id, sum(f.total_price) AS revenue, any_value(o.promotion_id) AS promotion_id
  FROM fact_order_items f JOIN silver_orders o ON o.order_id = f.order_id GROUP BY f.order_month, f.order_id),
monthly AS (
  SELECT order_month, count(*)::BIGINT AS orders,
         count(*) FILTER (WHERE promotion_id IS NOT NULL)::BIGINT AS promo_orders,
         CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
         CAST(coalesce(sum(revenue) FILTER (WHERE promotion_id IS NOT NULL), 0) AS DECIMAL(20,2)) AS promo_revenue
  FROM per_order GROUP BY order_month)
SELECT *, CASE WHEN revenue = 0 THEN NULL ELSE CAST(promo_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END
          AS promo_share
FROM monthly
"""
