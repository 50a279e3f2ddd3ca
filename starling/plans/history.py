"""Stored type 2 histories of customer city and product list price, and sales by the city as of ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starling.functions.scalars import month_label, parse_date, to_money, utc_date
from starling.operators.checks import check_unique
from starling.operators.history import change_periods, daily_periods
from starling.operators.keys import DEFAULT_BROADCAST_KEYS
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel
from starling.sources.raw import read_raw
from starling.sources.store import TableStore


def city_history(raw_customers: DataFrame, strict: bool = True) -> DataFrame:
    """One row per period in which a customer's city stayed the same."""
    periods = change_periods(
        raw_customers, "customer_id", {"city": F.col("city")},
        {"signup_date": parse_date("signup_date", strict)},
    )
    return periods.select("customer_id", "city", "signup_date", "valid_from", "valid_to", "is_current")


def customer_city_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of customer city, stored and read back."""
    store = store or TableStore.for_source(spark, source_dir)
    store.replace(city_history(read_raw(spark, source_dir, "customers")), "customer_city_history",
                  cluster_by="customer_id")
    return store.read("customer_city_history")


def price_history(raw_products: DataFrame, strict: bool = True) -> DataFrame:
    """One row per period in which a product's list price (as exact money, no value rule) stayed the same."""
    periods = change_periods(raw_products, "product_id", {"price": to_money("price", strict)})
    return periods.select("product_id", "price", "valid_from", "valid_to", "is_current")


def product_price_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of product list price, stored and read back."""
    store = store or TableStore.for_source(spark, source_dir)
    store.replace(price_history(read_raw(spark, source_dir, "products")), "product_price_history",
                  cluster_by="product_id")
    return store.read("product_price_history")


# The histories stated in DuckDB SQL over the raw tables, for tests.
CUSTOMER_CITY_HISTORY_SQL = """
WITH versions AS (
  SELECT customer_id, ingestion_timestamp, any_value(city) AS city, any_value(signup_date) AS signup_date
  FROM raw_customers GROUP BY customer_id, ingestion_timestamp),
flagged AS (
  SELECT *, lag(city) OVER w AS prev_city, row_number() OVER w AS rn
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)),
starts AS (SELECT * FROM flagged WHERE rn = 1 OR city IS DISTINCT FROM prev_city)
SELECT customer_id, city, CAST(substr(signup_date, 1, 10) AS DATE) AS signup_date, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp) AS valid_to,
       lead(ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp) IS NULL AS is_current
FROM starts
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH versions AS (
  SELECT product_id, ingestion_timestamp,
         CASE WHEN isnan(any_value(price)) OR isinf(any_value(price)) THEN NULL
              ELSE CAST(CAST(any_value(price) AS VARCHAR) AS DECIMAL(10,2)) END AS price
  FROM raw_products GROUP BY product_id, ingestion_timestamp),
flagged AS (
  SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
  FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_timestamp)),
starts AS (SELECT * FROM flagged WHERE rn = 1 OR price IS DISTINCT FROM prev_price)
SELECT product_id, price, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) AS valid_to,
       lead(ingestion_timestamp) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) IS NULL AS is_current
FROM starts
"""


def city_at_order_time(fact: DataFrame, raw_customers: DataFrame, strict: bool = True) -> DataFrame:
    """Customers, orders and revenue per city as recorded when each order was placed.

    An as-of join of each order with its customer's city periods: the city of
    the latest period that landed on or before the order day (UTC); an order
    dated before the customer's first landing takes the first recorded city,
    and an order without a date the current one. The join is on the customer
    and fans out only by that customer's periods, whose number is bounded by
    the loads; a customer with very many orders is a skewed join partition
    that adaptive execution splits.
    """
    periods = city_history(raw_customers, strict).select(
        "customer_id", F.struct("city").alias("c"), "valid_from",
        utc_date("valid_from").alias("from_day"),
    )
    orders = fact.groupBy("customer_id", "order_id").agg(
        F.first("order_date", ignorenulls=True).alias("order_date"), F.sum("total_price").alias("revenue")
    )
    joined = orders.join(periods, "customer_id", "inner")
    chosen = joined.groupBy("customer_id", "order_id", "order_date", "revenue").agg(
        F.max_by("c", F.when(F.col("from_day") <= F.col("order_date"), F.col("valid_from"))).alias("as_of"),
        F.min_by("c", "valid_from").alias("first"),
        F.max_by("c", "valid_from").alias("current"),
    )
    city = (F.when(F.col("order_date").isNull(), F.col("current.city"))
            .when(F.col("as_of").isNotNull(), F.col("as_of.city"))
            .otherwise(F.col("first.city")))
    per_city_customer = chosen.select(city.alias("city"), "customer_id", "revenue").groupBy("city", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    return per_city_customer.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(DecimalType(20, 2)).alias("revenue"),
    )


def city_revenue_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the city each customer had recorded when ordering, from the city history."""
    m = RetailModel(spark, source_dir)
    return city_at_order_time(m.fact, m.raw("customers"), m.strict)


CITY_REVENUE_AS_ORDERED_SQL = RETAIL_MODEL_SQL + """,
versions AS (
  SELECT customer_id, ingestion_timestamp, any_value(city) AS city
  FROM raw_customers GROUP BY customer_id, ingestion_timestamp),
flagged AS (
  SELECT *, lag(city) OVER w AS prev_city, row_number() OVER w AS rn
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)),
periods AS (
  SELECT customer_id, city, ingestion_timestamp AS valid_from,
         CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS from_day
  FROM flagged WHERE rn = 1 OR city IS DISTINCT FROM prev_city),
per_order AS (
  SELECT customer_id, order_id, any_value(order_date) AS order_date, sum(total_price) AS revenue
  FROM fact_order_items GROUP BY customer_id, order_id),
chosen AS (
  SELECT o.customer_id, o.order_id, o.revenue,
         CASE WHEN o.order_date IS NULL THEN
                (SELECT p.city FROM periods p WHERE p.customer_id = o.customer_id ORDER BY p.valid_from DESC LIMIT 1)
              WHEN EXISTS (SELECT 1 FROM periods p WHERE p.customer_id = o.customer_id AND p.from_day <= o.order_date)
              THEN (SELECT p.city FROM periods p WHERE p.customer_id = o.customer_id AND p.from_day <= o.order_date
                    ORDER BY p.valid_from DESC LIMIT 1)
              ELSE (SELECT p.city FROM periods p WHERE p.customer_id = o.customer_id ORDER BY p.valid_from LIMIT 1)
         END AS city
  FROM per_order o)
SELECT city, count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM chosen GROUP BY city
"""


# --- histories by day, for facts to join as of their own date ----------------------------------------

def customer_versions(raw_customers: DataFrame, strict: bool = True) -> DataFrame:
    """The customer dimension with one row for each period in which the city stayed the same; the signup date is today's."""
    newest = F.max_by(parse_date("signup_date", strict), "ingestion_timestamp").over(Window.partitionBy("customer_id"))
    periods = daily_periods(raw_customers.withColumn("_signup", newest), "customer_id", {"city": F.col("city")}, {"signup_date": F.col("_signup")})
    return periods.select("customer_id", F.col("version").alias("customer_version"), "city", "signup_date",
                          month_label("signup_date").alias("signup_month"), "valid_from", "valid_to", "is_current")


def scd2_dim_customers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored customer dimension with city periods, if no version of a customer stands twice."""
    store, key = store or TableStore.for_source(spark, source_dir), ["customer_id", "customer_version"]
    path, _ = store.stage(customer_versions(read_raw(spark, source_dir, "customers")), "scd2_dim_customers", cluster_by=key)
    try:
        check_unique(spark.read.parquet(path).select(F.struct(*key).alias("key")), "key")
    except ValueError:
        store.discard(path)
        raise
    store.commit(path)
    return store.read("scd2_dim_customers")


def discounts(fact: DataFrame, raw_products: DataFrame, strict: bool = True) -> DataFrame:
    """What each month's lines were charged against the list prices of their order dates."""
    listed = daily_periods(raw_products, "product_id", {"list_price": to_money("price", strict)}).select("product_id", "list_price", "valid_from", "valid_to")
    if listed.count() <= DEFAULT_BROADCAST_KEYS // 4:
        listed = F.broadcast(listed)  # a hot product's lines then stay where they are
    valid = (F.col("order_date") >= F.col("valid_from")) & (F.col("order_date") < F.col("valid_to"))
    lines = fact.alias("f").join(listed.alias("l"), (F.col("f.product_id") == F.col("l.product_id")) & valid, "left")
    priced = F.col("order_date").isNotNull() & F.col("price").isNotNull() & F.coalesce(F.col("list_price") > 0, F.lit(False))
    money = lambda value: F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast(DecimalType(20, 2))
    months = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(priced).alias("priced_lines"), F.count_if(priced & (F.col("price") < F.col("list_price"))).alias("discounted_lines"),
        money(F.col("qty") * F.col("list_price")).alias("list_revenue"), money(F.col("total_price")).alias("charged_revenue"))
    rate = 1 - F.col("charged_revenue").cast("double") / F.col("list_revenue").cast("double")
    return months.withColumn("discount_rate", F.when(F.col("list_revenue") != 0, rate))


def discount_from_list_price_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount of each order month's lines from the list price valid on the order date."""
    m = RetailModel(spark, source_dir)
    return discounts(m.fact, m.raw("products"), m.strict)


SCD2_DIM_CUSTOMERS_SQL = """
WITH daily AS (
  SELECT customer_id, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day, city FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', ingestion_timestamp) AS DATE) ORDER BY ingestion_timestamp DESC) = 1),
starts AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w),
newest AS (
  SELECT customer_id, CAST(substr(signup_date, 1, 10) AS DATE) AS signup_date FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC) = 1)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS customer_version, city, signup_date, strftime(signup_date, '%Y-%m') AS signup_month,
       CASE WHEN row_number() OVER w = 1 THEN DATE '1900-01-01' ELSE day END AS valid_from,
       coalesce(lead(day) OVER w, DATE '9999-12-31') AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM starts JOIN newest USING (customer_id) WINDOW w AS (PARTITION BY customer_id ORDER BY day)
"""

DISCOUNT_FROM_LIST_PRICE_BY_MONTH_SQL = RETAIL_MODEL_SQL + """,
daily AS (
  SELECT product_id, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day,
         CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) END AS list_price
  FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY product_id, CAST(timezone('UTC', ingestion_timestamp) AS DATE) ORDER BY ingestion_timestamp DESC) = 1),
listed AS (
  SELECT f.order_month, f.qty, f.price, f.total_price, f.order_date,
         coalesce((SELECT {'p': d.list_price} FROM daily d WHERE d.product_id = f.product_id AND d.day <= f.order_date ORDER BY d.day DESC LIMIT 1),
                  (SELECT {'p': d.list_price} FROM daily d WHERE d.product_id = f.product_id ORDER BY d.day LIMIT 1)).p AS list_price
  FROM fact_order_items f),
priced AS (SELECT *, coalesce(order_date IS NOT NULL AND price IS NOT NULL AND list_price > 0, false) AS ok FROM listed),
months AS (
  SELECT order_month, count(*)::BIGINT AS lines, count(*) FILTER (ok) AS priced_lines, count(*) FILTER (ok AND price < list_price) AS discounted_lines,
         CAST(coalesce(sum(qty * list_price) FILTER (ok), 0) AS DECIMAL(20,2)) AS list_revenue,
         CAST(coalesce(sum(total_price) FILTER (ok), 0) AS DECIMAL(20,2)) AS charged_revenue
  FROM priced GROUP BY order_month)
SELECT *, CASE WHEN list_revenue <> 0 THEN 1 - charged_revenue::DOUBLE / list_revenue::DOUBLE END AS discount_rate FROM months
"""
