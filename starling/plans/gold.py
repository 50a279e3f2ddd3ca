"""Gold star schema: the order-line fact and the product, customer and date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.scalars import calendar_columns, month_label

# Default span of the date dimension, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2024, 1, 31)

FACT_COLUMNS = ("order_item_id", "order_id", "product_id", "customer_id", "order_date", "order_month", "qty",
                "price", "total_price")


def fact_order_items(silver_order_items: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Each clean order line with its order's customer, date and month.

    An inner equi-join on ``order_id``; clean lines always have a clean order,
    so the join neither loses nor multiplies lines.
    """
    orders = silver_orders.select("order_id", "customer_id", "order_date")
    return silver_order_items.join(orders, "order_id", "inner").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        month_label("order_date").alias("order_month"),
        "qty",
        "price",
        "total_price",
    )


def dim_products(silver_products: DataFrame) -> DataFrame:
    """One row per clean product: id, category, supplier and list price."""
    return silver_products.select("product_id", "category_id", "supplier_id", "price")


def dim_customers(silver_customers: DataFrame) -> DataFrame:
    """One row per clean customer with the signup month."""
    return silver_customers.select(
        "customer_id", "city", "signup_date", month_label("signup_date").alias("signup_month")
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def with_calendar_columns(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Year, month, day, month and weekday names, quarter and ``yyyy-MM`` of each date."""
    return dates.select(*calendar_columns(date_col))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The fixed calendar dimension."""
    return with_calendar_columns(date_spine(spark, start, end))


def calendar_between_data(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows from the earliest to the latest non-NULL date of a column.

    The bounds come from one aggregate row and the days are generated from
    them, so the work is bounded by the span of days, not by the data.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")
    )
    return with_calendar_columns(spine)
