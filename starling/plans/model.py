"""The retail model over one folder of raw landings, built lazily.

``RetailModel`` composes the silver and gold DataFrames once per job, so a
report that needs the fact and a dimension plans both from the same raw scans
and Spark can reuse their shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.keys import DEFAULT_BROADCAST_KEYS, foreign_key_filter
from starling.plans import gold, silver
from starling.plans.spec import SPECS
from starling.sources.raw import ENTITIES, read_raw


class LazySilver(Mapping):
    """The silver DataFrames of a model, each planned on first use together with its parents only."""

    def __init__(self, model: "RetailModel"):
        self._model = model
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in self._built:
            spec = SPECS[entity]
            parents = {p: self[p] for p in spec.parents}
            self._built[entity] = silver.clean(spec, self._model.raw(entity), parents, self._model.strict)
        return self._built[entity]

    def __iter__(self):
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


class RetailModel:
    def __init__(self, spark: SparkSession, source_dir: str, strict: bool = True,
                 calendar_start: dt.date = gold.CALENDAR_START, calendar_end: dt.date = gold.CALENDAR_END,
                 landed_before: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.landed_before = landed_before

    def raw(self, entity: str) -> DataFrame:
        """The raw table; with ``landed_before`` only what had landed by then."""
        rows = read_raw(self.spark, self.source_dir, entity)
        return rows if self.landed_before is None else rows.where(F.col("ingestion_timestamp") < F.lit(self.landed_before))

    @cached_property
    def silver(self) -> "LazySilver":
        return LazySilver(self)

    @cached_property
    def fact(self) -> DataFrame:
        """The order-line fact with one join to the orders.

        The clean lines are the valid lines whose order and product are
        clean; the fact joins each to its order anyway, and orders are one
        row per key, so the inner join itself applies the order check and the
        largest table meets the orders once instead of twice.
        """
        spec = SPECS["order_items"]
        lines = silver.validated(spec, self.raw("order_items"), self.strict)
        lines = foreign_key_filter(lines, self.silver["products"], "product_id", "product_id",
                                   broadcast_max_keys=DEFAULT_BROADCAST_KEYS)
        return gold.fact_order_items(lines, self.silver["orders"])

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver["products"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver["customers"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.calendar_start, self.calendar_end)


# The same model stated in DuckDB SQL over the raw tables, as an independent
# statement of the rules for tests: newest version per key, value rules on
# the stored values, money through its printed decimal text, dates from their
# first ten characters, then keys checked against the parents' clean rows.
RETAIL_MODEL_SQL = """
WITH
latest_customers AS (
  SELECT * FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC) = 1),
silver_customers AS (
  SELECT customer_id, city, CAST(substr(signup_date, 1, 10) AS DATE) AS signup_date, email, ingestion_timestamp
  FROM latest_customers),
latest_products AS (
  SELECT * FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC) = 1),
silver_products AS (
  SELECT product_id, category_id, supplier_id,
         CASE WHEN isnan(price) OR isinf(price) THEN NULL
              ELSE CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) END AS price,
         product_name, ingestion_timestamp
  FROM latest_products WHERE price > 0),
latest_orders AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC) = 1),
silver_orders AS (
  SELECT order_id, customer_id, store_id, CAST(substr(order_date, 1, 10) AS DATE) AS order_date, promotion_id,
         ingestion_timestamp
  FROM latest_orders WHERE customer_id IN (SELECT customer_id FROM silver_customers)),
latest_order_items AS (
  SELECT * FROM raw_order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp DESC) = 1),
valid_order_items AS (
  SELECT order_item_id, order_id, product_id, qty,
         CASE WHEN isnan(price) OR isinf(price) THEN NULL
              ELSE CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) END AS price,
         ingestion_timestamp
  FROM latest_order_items WHERE price > 0 AND qty > 0),
silver_order_items AS (
  SELECT order_item_id, order_id, product_id, qty, price, ingestion_timestamp,
         CAST(qty * price AS DECIMAL(10,2)) AS total_price
  FROM valid_order_items
  WHERE order_id IN (SELECT order_id FROM silver_orders) AND product_id IN (SELECT product_id FROM silver_products)),
latest_payments AS (
  SELECT * FROM raw_payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingestion_timestamp DESC) = 1),
silver_payments AS (
  SELECT payment_id, order_id,
         CASE WHEN isnan(amount) OR isinf(amount) THEN NULL
              ELSE CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) END AS amount,
         payment_method, ingestion_timestamp
  FROM latest_payments WHERE amount > 0 AND order_id IN (SELECT order_id FROM silver_orders)),
latest_shipments AS (
  SELECT * FROM raw_shipments
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingestion_timestamp DESC) = 1),
silver_shipments AS (
  SELECT shipment_id, order_id, lower(trim(status, ' ')) AS status, carrier, ingestion_timestamp
  FROM latest_shipments
  WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late')
    AND order_id IN (SELECT order_id FROM silver_orders)),
latest_returns AS (
  SELECT * FROM raw_returns
  QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY ingestion_timestamp DESC) = 1),
silver_returns AS (
  SELECT return_id, order_item_id,
         CASE WHEN isnan(refund) OR isinf(refund) THEN NULL
              ELSE CAST(CAST(refund AS VARCHAR) AS DECIMAL(10,2)) END AS refund,
         reason, ingestion_timestamp
  FROM latest_returns
  WHERE refund > 0 AND order_item_id IN (SELECT order_item_id FROM silver_order_items)),
fact_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.order_date,
         strftime(o.order_date, '%Y-%m') AS order_month, i.qty, i.price, i.total_price
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id),
dim_products AS (SELECT product_id, category_id, supplier_id, price FROM silver_products),
dim_customers AS (
  SELECT customer_id, city, signup_date, strftime(signup_date, '%Y-%m') AS signup_month FROM silver_customers),
dim_date AS (
  SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, monthname(d) AS month_name, dayname(d) AS day_name,
         CAST(quarter(d) AS INTEGER) AS quarter, strftime(d, '%Y-%m') AS year_month
  FROM generate_series(DATE '2020-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS t(d))
"""


def landed_before_sql(moment: dt.datetime | None) -> str:
    """The model's statement over only the rows landed before ``moment``, or over all."""
    statement = RETAIL_MODEL_SQL
    for entity in SPECS if moment else ():
        landed = f"(SELECT * FROM raw_{entity} WHERE ingestion_timestamp < TIMESTAMPTZ '{moment:%Y-%m-%d} 00:00:00+00')"
        statement = statement.replace(f"FROM raw_{entity}\n", f"FROM {landed}\n")
    return statement



# --- queries and statements of the model's tables -----------------------------------

def calendar_for_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar spanning exactly the clean orders' dates, days without orders included."""
    return gold.calendar_between_data(RetailModel(spark, source_dir).silver["orders"], "order_date")


SILVER_CUSTOMERS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_products"
SILVER_ORDERS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_orders"
SILVER_ORDER_ITEMS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_order_items"
SILVER_PAYMENTS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_payments"
SILVER_SHIPMENTS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_shipments"
SILVER_RETURNS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM silver_returns"
FACT_ORDER_ITEMS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM fact_order_items"
DIM_PRODUCTS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM dim_products"
DIM_CUSTOMERS_SQL = RETAIL_MODEL_SQL + "SELECT * FROM dim_customers"
CALENDAR_FOR_ORDERS_SQL = RETAIL_MODEL_SQL + """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, monthname(d) AS month_name, dayname(d) AS day_name,
       CAST(quarter(d) AS INTEGER) AS quarter, strftime(d, '%Y-%m') AS year_month
FROM generate_series((SELECT min(order_date) FROM silver_orders), (SELECT max(order_date) FROM silver_orders),
                     INTERVAL 1 DAY) AS t(d)
"""
