"""Clean and star tables as jobs of their own, their names for SQL users, and the fact's older versions.

Each table job builds the tables it depends on first, checks and replaces its own, and returns what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.layout import interleaved_ranks
from starling.plans import gold
from starling.plans.layers import (
    GOLD_TABLES, build_dimension, build_fact, build_silver, run_gold_layer, silver_table,
)
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel, landed_before_sql
from starling.plans.sales import SUM_MONEY
from starling.plans.spec import SPECS
from starling.sources.raw import read_raw
from starling.sources.store import TableStore


def with_ancestors(*entities: str) -> list[str]:
    """``entities`` and all tables that their key checks depend on, parents first."""
    needed = set(entities)
    for entity in reversed(SPECS):
        if entity in needed:
            needed.update(SPECS[entity].parents)
    return [entity for entity in SPECS if entity in needed]


def refresh_silver(spark: SparkSession, source_dir: str, store: TableStore | None, *entities: str) -> TableStore:
    """Replace the clean tables of ``entities`` and of their ancestors; a failure stops those after it."""
    store = store or TableStore.for_source(spark, source_dir)
    for entity in with_ancestors(*entities):
        parents = {p: store.read(silver_table(p)) for p in SPECS[entity].parents}
        build_silver(store, entity, read_raw(spark, source_dir, entity), parents)
    return store


def silver_customers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean customer master: newest version of each customer, signup date parsed to a date."""
    return refresh_silver(spark, source_dir, store, "customers").read(silver_table("customers"))


def silver_products(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean product catalogue: newest version of each product with a positive price, as exact money."""
    return refresh_silver(spark, source_dir, store, "products").read(silver_table("products"))


def silver_orders(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean orders: newest version per order, date parsed, only orders of known customers."""
    return refresh_silver(spark, source_dir, store, "orders").read(silver_table("orders"))


def silver_order_items(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean order lines: newest version, positive price and quantity, exact money and line total."""
    return refresh_silver(spark, source_dir, store, "order_items").read(silver_table("order_items"))


def silver_payments(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean payments: newest version, positive amount as exact money, only payments of kept orders."""
    return refresh_silver(spark, source_dir, store, "payments").read(silver_table("payments"))


def silver_shipments(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean shipments: newest status per shipment, normalised, shipped, delivered or late, for kept orders."""
    return refresh_silver(spark, source_dir, store, "shipments").read(silver_table("shipments"))


def silver_returns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean returns: newest version, positive refund as exact money, only returns of kept order lines."""
    return refresh_silver(spark, source_dir, store, "returns").read(silver_table("returns"))


def fact_order_items(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Order-line fact: each clean line with its order's customer, date and month, stored by month."""
    store = refresh_silver(spark, source_dir, store, "order_items")
    build_fact(store, store.read(silver_table("order_items")), store.read(silver_table("orders")))
    return store.read("fact_order_items", gold.FACT_COLUMNS)


def dim_products(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Product dimension, one row per clean product, stored in order of its key."""
    store = refresh_silver(spark, source_dir, store, "products")
    build_dimension(store, "dim_products", gold.dim_products(store.read(silver_table("products"))), "product_id")
    return store.read("dim_products")


def dim_customers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customer dimension with signup month, stored in order of its key."""
    store = refresh_silver(spark, source_dir, store, "customers")
    build_dimension(store, "dim_customers", gold.dim_customers(store.read(silver_table("customers"))), "customer_id")
    return store.read("dim_customers")


# --- SQL over the star tables by name ------------------------------------------------------

# Distinct orders and customers are counted by marking the first line of each, so all subtotals are plain sums and lines are
# shuffled once. An order has one date and one customer, and a customer one signup year, so only the other attributes part them.
STAR_SALES_CUBE = """
WITH lines AS (
  SELECT d.year, p.category_id, year(c.signup_date) AS signup_year, f.customer_id, f.order_id, f.total_price
  FROM fact_order_items f
  LEFT JOIN dim_date d ON f.order_date = d.date
  LEFT JOIN dim_products p ON f.product_id = p.product_id
  LEFT JOIN dim_customers c ON f.customer_id = c.customer_id),
marked AS (
  SELECT year, category_id, signup_year, total_price,
         row_number() OVER (PARTITION BY customer_id, order_id ORDER BY category_id) = 1 AS new_order,
         row_number() OVER (PARTITION BY customer_id, order_id, category_id ORDER BY year) = 1 AS new_order_category,
         row_number() OVER (PARTITION BY customer_id ORDER BY year, category_id) = 1 AS new_customer,
         row_number() OVER (PARTITION BY customer_id, year ORDER BY category_id) = 1 AS new_customer_year,
         row_number() OVER (PARTITION BY customer_id, category_id ORDER BY year) = 1 AS new_customer_category,
         row_number() OVER (PARTITION BY customer_id, year, category_id ORDER BY order_id) = 1 AS new_customer_year_category
  FROM lines)
SELECT grouping(year) = 0 AS by_year, grouping(category_id) = 0 AS by_category, grouping(signup_year) = 0 AS by_signup_year,
       year, category_id, signup_year,
       CASE WHEN grouping(category_id) = 0 THEN count_if(new_order_category) ELSE count_if(new_order) END AS orders,
       CASE WHEN grouping(year) = 0 AND grouping(category_id) = 0 THEN count_if(new_customer_year_category)
            WHEN grouping(year) = 0 THEN count_if(new_customer_year)
            WHEN grouping(category_id) = 0 THEN count_if(new_customer_category)
            ELSE count_if(new_customer) END AS customers,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM marked
GROUP BY CUBE (year, category_id, signup_year)
"""


def star_sales_cube(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sales by year, product category and customer signup year with all subtotals, in SQL over the star tables.

    The refreshed star tables are published under their own names, for this report and for any other SQL.
    """
    store = refresh_silver(spark, source_dir, store, "order_items")
    run_gold_layer(store, {e: store.read(silver_table(e)) for e in with_ancestors("order_items")})
    for name in GOLD_TABLES:
        store.publish(name)
    return spark.sql(STAR_SALES_CUBE)


# --- older versions of the fact -----------------------------------------------------------------

# Moments whose landed rows make up the fact's versions; the last version takes all rows.
VERSION_MOMENTS = tuple(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2021, 2022, 2023, 2024))


def fact_version_retention(spark: SparkSession, source_dir: str, keep: int = 3,
                           store: TableStore | None = None) -> DataFrame:
    """Store the fact as of successive moments, keep its newest ``keep`` versions, and report each version's contents."""
    store = store or TableStore.for_source(spark, source_dir)
    paths = []
    for moment in (*VERSION_MOMENTS, None):
        fact = RetailModel(spark, source_dir, landed_before=moment).fact
        store.replace(fact, "fact_order_items", partition_by="order_month", cluster_by="order_item_id")
        paths.append(store.current_path("fact_order_items"))
    store.remove_old_versions("fact_order_items", keep)
    kept = set(store.version_paths("fact_order_items"))
    report = None
    for version, path in enumerate(paths, start=1):
        status = "removed" if path not in kept else "current" if path == paths[-1] else "kept"
        if path in kept:
            row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"),
                                               F.coalesce(F.sum("total_price"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
        else:
            row = spark.range(1).select(F.lit(None).cast("long").alias("rows"), F.lit(None).cast(SUM_MONEY).alias("revenue"))
        row = row.select(F.lit(version).alias("version"), F.lit(status).alias("status"), "rows", "revenue")
        report = row if report is None else report.unionByName(row)
    return report


# --- a layout for look-ups by product and by customer ------------------------------------------------

LOOKUP_COLUMNS = ("product_id", "customer_id")


def fact_clustered_layout(spark: SparkSession, source_dir: str, files: int = 64, store: TableStore | None = None) -> DataFrame:
    """Store the fact once more in ``files`` files that each hold a narrow range of products and of customers; report the ranges.

    Readers that look for one product or one customer skip most files by the ranges in the files' own statistics.
    The line's id as last part of the order lets a product or customer with very many lines take several files.
    """
    store = store or TableStore.for_source(spark, source_dir)
    fact = fact_order_items(spark, source_dir, store)
    store.replace(fact, "fact_order_items_clustered", cluster_by=[interleaved_ranks(fact, LOOKUP_COLUMNS), "order_item_id"],
                  num_partitions=files)
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in LOOKUP_COLUMNS for f in (F.min, F.max)]
    stored = store.read("fact_order_items_clustered").groupBy(F.col("_metadata.file_path").alias("file"))
    # one row a file, so numbering them in one task is bounded by ``files``
    number = F.row_number().over(Window.orderBy("file")).alias("file_no")
    return stored.agg(F.count(F.lit(1)).alias("lines"), *ranges).where("lines > 0").select(number, "lines", *(f"{f}_{c}" for c in LOOKUP_COLUMNS for f in ("min", "max")))


# The two reports stated in DuckDB SQL over the raw tables, for tests.
STAR_SALES_CUBE_SQL = RETAIL_MODEL_SQL + """
SELECT grouping(d.year) = 0 AS by_year, grouping(p.category_id) = 0 AS by_category,
       grouping(year(c.signup_date)) = 0 AS by_signup_year,
       d.year, p.category_id, year(c.signup_date) AS signup_year,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items f
LEFT JOIN dim_date d ON f.order_date = d.date
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY CUBE (d.year, p.category_id, year(c.signup_date))
"""


FACT_VERSION_RETENTION_SQL = "\nUNION ALL\n".join(
    f"SELECT {version} AS version, '{status}' AS status, "
    + (f"(SELECT count(*) FROM ({landed_before_sql(moment)} SELECT * FROM fact_order_items))::BIGINT AS rows, "
       f"(SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) FROM "
       f"({landed_before_sql(moment)} SELECT * FROM fact_order_items)) AS revenue"
       if status != "removed" else "CAST(NULL AS BIGINT) AS rows, CAST(NULL AS DECIMAL(20,2)) AS revenue")
    for version, (moment, status) in enumerate(
        zip((*VERSION_MOMENTS, None), ("removed", "removed", "kept", "kept", "current")), start=1)
)
