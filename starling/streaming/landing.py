"""Structured Streaming jobs over landing files: upserted order lines, daily revenue, shipment statuses.

Each micro-batch is merged into a keyed latest-version table (see
``starling.operators.upsert``), so rows may arrive in any order and any
batching: a newer version replaces the stored one, an older or equal one
changes nothing, and nothing is dropped for arriving late. Derived tables
are updated inside the merge, before it commits, and carry the id of the
last batch they reflect, so a batch replayed after a stop is applied once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starling.functions.scalars import fold_text
from starling.operators.changes import KeyedTable
from starling.operators.upsert import DEFAULT_BUCKET_WIDTH, FollowingTable, LatestVersionTable
from starling.plans.incremental import current_order_items, rejected_order_items, stored_parents
from starling.plans.model import RETAIL_MODEL_SQL, SILVER_ORDER_ITEMS_SQL, RetailModel
from starling.plans.sales import SUM_MONEY
from starling.plans.spec import ORDER_ITEMS, SHIPMENTS
from starling.sources.raw import raw_path
from starling.sources.store import TableStore

log = logging.getLogger(__name__)



def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in a landing folder, or matching a file pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in landing for ch in "*?["):
        parts = landing.split("/")
        fixed = next(i for i, part in enumerate(parts) if any(ch in part for ch in "*?["))
        reader = reader.option("basePath", "/".join(parts[:fixed]) or "/")
    return reader.parquet(landing)


def landed_table_pattern(source_dir: str, entity: str) -> str:
    """A file pattern that streams one landed raw table."""
    return raw_path(source_dir, entity) + "*"


def _applied_through(store: TableStore, name: str) -> int:
    tag = store.current_tag(name)
    return int(tag) if tag is not None else -1


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- order lines -------------------------------------------------------------------------------

class OrderLineUpserts:
    """foreachBatch handler: merge order-line rows into the keyed table and keep daily revenue current."""

    def __init__(self, store: TableStore, silver_orders: DataFrame, silver_products: DataFrame,
                 state_name: str, daily_name: str | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                 strict: bool = True, clean_name: str | None = None, rejected_name: str | None = None):
        self.store = store
        self.orders = silver_orders
        self.products = silver_products
        self.state = LatestVersionTable(store, state_name, ORDER_ITEMS.key, bucket_width=bucket_width)
        self.daily_name = daily_name
        self.strict = strict
        builds = {clean_name: self.clean, rejected_name: lambda rows: rejected_order_items(rows, self.orders, self.products)}
        self.following = {name: FollowingTable(KeyedTable(store, name, ORDER_ITEMS.key, bucket_width), build)
                          for name, build in builds.items() if name}

    def clean(self, rows: DataFrame) -> DataFrame:
        return current_order_items(rows, self.orders, self.products, self.strict)

    def _day_totals(self, rows: DataFrame, sign: int) -> DataFrame:
        lines = self.clean(rows).join(self.orders.select("order_id", "order_date"), "order_id", "inner")
        return lines.groupBy("order_date").agg(
            (F.count(F.lit(1)) * sign).alias("lines"), (F.sum("total_price") * sign).alias("revenue")
        )

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        columns = [c for c in batch.columns]
        with self.state.merge(batch.select(*columns)) as (before, after):
            for table in self.following.values():
                table.follow(before, after)
            if self.daily_name and _applied_through(self.store, self.daily_name) < epoch:
                delta = self._day_totals(after, 1).unionByName(self._day_totals(before, -1))
                if self.store.exists(self.daily_name):
                    delta = self.store.read(self.daily_name).unionByName(delta)
                daily = delta.groupBy("order_date").agg(
                    F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast(SUM_MONEY).alias("revenue")
                ).where(F.col("lines") > 0)
                self.store.replace(daily, self.daily_name, num_partitions=1, tag=str(epoch))
        log.info("merged order-line batch %d", epoch)

    def recount(self, landed: DataFrame) -> None:
        """Bring stored tables in line with today's orders and products; ``landed`` tells the columns of order lines.

        Later batches then take back exactly what is counted, and lines whose order or product has arrived or changed
        since the last start count as they should. The last batch may have been counted but not stored; it
        counts as not applied, and applying it twice changes nothing.
        """
        for table in self.following.values():
            table.catch_up(self.state.read().select(*landed.columns) if self.state.exists() else landed.limit(0))
        if self.daily_name and self.state.exists():
            last = max(_applied_through(self.store, self.daily_name) - 1, -1)
            daily = self._day_totals(self.state.read(), 1)
            self.store.replace(daily.withColumn("revenue", F.col("revenue").cast(SUM_MONEY)), self.daily_name,
                               num_partitions=1, tag=str(last))

    def current(self) -> DataFrame:
        return self.clean(self.state.read())


def start_order_line_stream(spark: SparkSession, landing: str, store: TableStore, silver_orders: DataFrame,
                            silver_products: DataFrame, state_name: str, daily_name: str | None = None,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            bucket_width: int = DEFAULT_BUCKET_WIDTH, clean_name: str | None = None,
                            rejected_name: str | None = None) -> OrderLineUpserts:
    """Stream order-line landings into the keyed table, checkpointed next to it, and into the tables that follow from it."""
    landed = spark.read.parquet(landing if not landing.endswith("*") else landing[:-1])
    handler = OrderLineUpserts(store, silver_orders, silver_products, state_name, daily_name, bucket_width,
                               clean_name=clean_name, rejected_name=rejected_name)
    handler.recount(landed)
    stream = landing_stream(spark, landing, landed.schema, max_files_per_trigger)
    _run(stream, handler, f"{store.table_dir(state_name)}/_checkpoint", available_now)
    return handler


def streaming_order_items_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                                 landing: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the order-line landings into the clean order-line table; resumes from its checkpoint."""
    store = store or TableStore.for_source(spark, source_dir)
    orders, products = stored_parents(store, RetailModel(spark, source_dir))
    handler = start_order_line_stream(
        spark, landing or landed_table_pattern(source_dir, "order_items"), store, orders, products,
        "stream_order_items_state", max_files_per_trigger=max_files_per_trigger, clean_name="stream_order_items",
    )
    return handler.following["stream_order_items"].read()


def stream_quarantine_rejects(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                              landing: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines whose newest version fails a check, kept current from the stream with the first check they fail."""
    store = store or TableStore.for_source(spark, source_dir)
    orders, products = stored_parents(store, RetailModel(spark, source_dir))
    handler = start_order_line_stream(
        spark, landing or landed_table_pattern(source_dir, "order_items"), store, orders, products,
        "stream_quarantine_state", max_files_per_trigger=max_files_per_trigger, rejected_name="stream_rejected_order_items",
    )
    return handler.following["stream_rejected_order_items"].read()


def streaming_revenue_by_day(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                             landing: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines and revenue per order day, kept current as order lines stream in."""
    store = store or TableStore.for_source(spark, source_dir)
    orders, products = stored_parents(store, RetailModel(spark, source_dir))
    start_order_line_stream(
        spark, landing or landed_table_pattern(source_dir, "order_items"), store, orders, products,
        "stream_revenue_order_items_state", daily_name="stream_revenue_by_day",
        max_files_per_trigger=max_files_per_trigger,
    )
    return store.read("stream_revenue_by_day", ["order_date", "lines", "revenue"])


# --- shipments ----------------------------------------------------------------------------------

class ShipmentStatusCounts:
    """foreachBatch handler: keep each shipment's newest status and the count of shipments per status."""

    def __init__(self, store: TableStore, state_name: str, counts_name: str,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.store = store
        self.state = LatestVersionTable(store, state_name, SHIPMENTS.key, bucket_width=bucket_width)
        self.counts_name = counts_name

    @staticmethod
    def _by_status(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy(fold_text("status").alias("status")).agg((F.count(F.lit(1)) * sign).alias("shipments"))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        with self.state.merge(batch) as (before, after):
            if _applied_through(self.store, self.counts_name) < epoch:
                delta = self._by_status(after, 1).unionByName(self._by_status(before, -1))
                if self.store.exists(self.counts_name):
                    delta = self.store.read(self.counts_name).unionByName(delta)
                counts = delta.groupBy("status").agg(F.sum("shipments").cast("bigint").alias("shipments")).where(
                    F.col("shipments") > 0)
                self.store.replace(counts, self.counts_name, num_partitions=1, tag=str(epoch))
        log.info("merged shipment batch %d", epoch)


def streaming_shipment_status_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                                     landing: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Live count of shipments currently in each status; a status change moves a shipment between rows."""
    store = store or TableStore.for_source(spark, source_dir)
    landing = landing or landed_table_pattern(source_dir, "shipments")
    schema = spark.read.parquet(landing[:-1] if landing.endswith("*") else landing).schema
    handler = ShipmentStatusCounts(store, "stream_shipments_state", "stream_shipment_status_counts")
    _run(landing_stream(spark, landing, schema, max_files_per_trigger), handler,
         f"{store.table_dir('stream_shipments_state')}/_checkpoint", True)
    return store.read("stream_shipment_status_counts", ["status", "shipments"])


# The streaming results stated in DuckDB SQL over the raw tables, for tests: once every row has
# arrived they equal the batch computations.
STREAMING_ORDER_ITEMS_INGEST_SQL = SILVER_ORDER_ITEMS_SQL

STREAM_QUARANTINE_REJECTS_SQL = RETAIL_MODEL_SQL + """
SELECT order_item_id,
       CASE WHEN NOT coalesce(price > 0, false) THEN 'rule:price' WHEN NOT coalesce(qty > 0, false) THEN 'rule:qty'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM silver_orders) THEN 'fk:order_id'
            ELSE 'fk:product_id' END AS reason,
       order_id, product_id, qty, price, ingestion_timestamp
FROM latest_order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM silver_order_items)
"""

STREAMING_REVENUE_BY_DAY_SQL = RETAIL_MODEL_SQL + """
SELECT order_date, count(*)::BIGINT AS lines, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items GROUP BY order_date
"""

STREAMING_SHIPMENT_STATUS_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM raw_shipments
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingestion_timestamp DESC) = 1)
SELECT lower(trim(status, ' ')) AS status, count(*)::BIGINT AS shipments FROM latest GROUP BY 1
"""
