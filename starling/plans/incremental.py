"""Incremental loads: nightly bronze batches, silver upserts and month-partition fact refreshes.

Each job is idempotent: rerunning a load, or running loads in another order,
leaves the same tables, so a retry after a stop needs no cleanup.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.scalars import utc_date
from starling.operators.checks import check_required_columns
from starling.operators.changes import KeyedTable
from starling.operators.upsert import DEFAULT_BUCKET_WIDTH, FollowingTable, LatestVersionTable
from starling.plans import gold, silver
from starling.plans.gold import FACT_COLUMNS
from starling.plans.model import FACT_ORDER_ITEMS_SQL, SILVER_ORDER_ITEMS_SQL, RetailModel
from starling.plans.spec import ORDER_ITEMS
from starling.sources.raw import read_raw
from starling.sources.store import TableStore

log = logging.getLogger(__name__)

BATCH_COL = "batch_id"
BRONZE_BATCHES_TABLE = "bronze_order_items_batches"
ORDER_ITEMS_STATE_TABLE = "silver_order_items_state"
MERGED_ORDER_ITEMS_TABLE = "merged_order_items"
FACT_MONTHS_TABLE = "fact_order_items_by_month"
# Nightly loads that a job over a whole landing table applies one by one, after it took all older ones as a backfill.
NIGHTLY_LOADS = 3


def batch_id(ts: str | Column = "ingestion_timestamp") -> Column:
    """The nightly load a row belongs to: the UTC day it landed, as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def with_batch_ids(raw: DataFrame) -> DataFrame:
    return raw.withColumn(BATCH_COL, batch_id())


def backfill_and_nights(loads: DataFrame, nights: int = NIGHTLY_LOADS) -> Iterator[DataFrame]:
    """The history up to the last ``nights`` batches as one load, then each of those batches by itself."""
    latest = loads.select(BATCH_COL).distinct().orderBy(F.col(BATCH_COL).desc()).limit(nights + 1).collect()
    days = sorted(r[0] for r in latest)
    if len(days) > nights:
        yield loads.where(F.col(BATCH_COL) <= days.pop(0))
    for day in days:
        yield loads.where(F.col(BATCH_COL) == day)


# --- bronze batches ---------------------------------------------------------------------

def append_batches(store: TableStore, loads: DataFrame, name: str = BRONZE_BATCHES_TABLE) -> int:
    """Check the loads and replace each of their batches in the stored bronze table.

    Batches are slices of the table: a batch present in ``loads`` replaces
    its earlier attempt whole, other batches stay untouched, so a retried
    load never doubles its rows. The checks run before anything is replaced.
    """
    check_required_columns(loads, ORDER_ITEMS.required)
    stats = loads.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(ORDER_ITEMS.key).isNull()).alias("null_keys")).first()
    if stats["rows"] == 0:
        raise ValueError("check_not_empty failed: DataFrame is empty")
    if stats["null_keys"] > 0:
        raise ValueError(f"check_nulls failed: NULL values found {{'{ORDER_ITEMS.key}': {stats['null_keys']}}}")
    return store.replace_slices(loads, name, BATCH_COL, cluster_by=ORDER_ITEMS.key)


def incremental_bronze_append(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append each nightly load of order lines to bronze tagged with its batch id; returns the stored table."""
    store = store or TableStore.for_source(spark, source_dir)
    raw = read_raw(spark, source_dir, "order_items")
    for load in backfill_and_nights(with_batch_ids(raw)):
        append_batches(store, load)
    return store.read_slices(BRONZE_BATCHES_TABLE, [*raw.columns, BATCH_COL], slice_col=BATCH_COL)


# --- silver upsert -------------------------------------------------------------------------

def order_items_state(store: TableStore, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> LatestVersionTable:
    return LatestVersionTable(store, ORDER_ITEMS_STATE_TABLE, ORDER_ITEMS.key, bucket_width=bucket_width)


def current_order_items(state_rows: DataFrame, silver_orders: DataFrame, silver_products: DataFrame,
                        strict: bool = True) -> DataFrame:
    """Clean order lines from newest stored versions: value rules, exact money, key checks."""
    return silver.clean(ORDER_ITEMS, state_rows, {"orders": silver_orders, "products": silver_products},
                        strict, deduplicated=True)


def rejected_order_items(state_rows: DataFrame, silver_orders: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Newest stored versions that fail a check, as they landed, with the first check they fail as ``reason``."""
    tagged = silver.annotate(ORDER_ITEMS, state_rows, {"orders": silver_orders, "products": silver_products})
    tagged = tagged.withColumn("reason", silver.first_failed_check(ORDER_ITEMS)).where(F.col("reason").isNotNull())
    return tagged.select(ORDER_ITEMS.key, "reason", *(c for c in state_rows.columns if c != ORDER_ITEMS.key))


def stored_parents(store: TableStore, m: RetailModel) -> tuple[DataFrame, DataFrame]:
    """Clean orders and products, written once so that every merge reads them instead of computing them again."""
    store.replace(m.silver["orders"], "parent_orders", cluster_by="order_id")
    store.replace(m.silver["products"], "parent_products", cluster_by="product_id")
    return store.read("parent_orders"), store.read("parent_products")


def silver_upsert_merge(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Merge the order-line loads into the stored table by key: the history at once, then night by night.

    After each merge the stored table holds the clean order lines of all loads so far: new versions replace
    rows, or remove them where they fail a check.
    """
    store = store or TableStore.for_source(spark, source_dir)
    m = RetailModel(spark, source_dir)
    raw = m.raw("order_items")
    orders, products = stored_parents(store, m)
    state = order_items_state(store, bucket_width)
    lines = FollowingTable(KeyedTable(store, MERGED_ORDER_ITEMS_TABLE, ORDER_ITEMS.key, bucket_width),
                           lambda rows: current_order_items(rows, orders, products, m.strict))
    lines.catch_up(state.read().select(*raw.columns) if state.exists() else raw.limit(0))
    for load in backfill_and_nights(with_batch_ids(raw)):
        with state.merge(load.select(*raw.columns)) as (before, after):
            lines.follow(before, after)
    return lines.read()


# --- fact month refresh ------------------------------------------------------------------------

def _month_filter(months: list[str | None]) -> Column:
    named = [x for x in months if x is not None]
    cond = F.col("order_month").isin(named) if named else F.lit(False)
    if any(x is None for x in months):
        cond = cond | F.col("order_month").isNull()
    return cond


def refresh_fact_months(store: TableStore, state: LatestVersionTable, load: DataFrame, silver_orders: DataFrame,
                        silver_products: DataFrame, name: str = FACT_MONTHS_TABLE, strict: bool = True) -> list:
    """Merge a load of order lines and rewrite only the fact's order-month partitions it touched.

    Touched months are those that the stored fact has the load's lines in, which an order's new date may have
    changed since, and those they belong to now; each is rewritten whole from its stored rows minus the load's lines plus
    their new clean versions. Other months' files are not touched.
    """
    keys = load.select(ORDER_ITEMS.key).distinct()
    with state.merge(load) as (_, after), store.scratch() as written:
        # written once, since both the touched months and their new contents are read from it
        new_fact = written(gold.fact_order_items(current_order_items(after, silver_orders, silver_products, strict),
                                                 silver_orders))
        touched, stored = new_fact.select("order_month"), store.has_slices(name)
        if stored:
            # files are laid out by line id, so the load's range of ids skips most of them
            first, last = load.agg(F.min(ORDER_ITEMS.key), F.max(ORDER_ITEMS.key)).first()
            placed = (store.read_slices(name, [ORDER_ITEMS.key, "order_month"], slice_col="order_month")
                      .where(F.col(ORDER_ITEMS.key).between(first, last)).join(keys, ORDER_ITEMS.key, "left_semi"))
            touched = touched.union(placed.select("order_month"))
        months = [r[0] for r in touched.distinct().collect()]
        if not months:
            return []
        if stored:
            kept = (store.read_slices(name, list(FACT_COLUMNS), slice_col="order_month")
                    .where(_month_filter(months)).join(keys, ORDER_ITEMS.key, "left_anti"))
            contents = kept.unionByName(new_fact)
        else:
            contents = new_fact
        store.replace_slices(contents, name, "order_month", cluster_by="order_item_id", emptied=months)
    return months


def fact_incremental_month_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Apply the order-line loads in time order, the history at once and then night by night, refreshing only touched months."""
    store = store or TableStore.for_source(spark, source_dir)
    m = RetailModel(spark, source_dir)
    raw_cols = m.raw("order_items").columns
    loads = with_batch_ids(m.raw("order_items"))
    orders, products = stored_parents(store, m)
    state = LatestVersionTable(store, "fact_refresh_order_items_state", ORDER_ITEMS.key, bucket_width=bucket_width)
    for load in backfill_and_nights(loads):
        refresh_fact_months(store, state, load.select(*raw_cols), orders, products, strict=m.strict)
    return store.read_slices(FACT_MONTHS_TABLE, list(FACT_COLUMNS), slice_col="order_month")


# The jobs' end states stated in DuckDB SQL over the raw tables, for tests: after every load
# they equal the batch builds.
INCREMENTAL_BRONZE_APPEND_SQL = """
SELECT *, strftime(CAST(timezone('UTC', ingestion_timestamp) AS DATE), '%Y-%m-%d') AS batch_id FROM raw_order_items
"""
SILVER_UPSERT_MERGE_SQL = SILVER_ORDER_ITEMS_SQL
FACT_INCREMENTAL_MONTH_REFRESH_SQL = FACT_ORDER_ITEMS_SQL
