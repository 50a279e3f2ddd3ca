"""Data-quality reports over the raw landings and the clean tables.

Each report unions one small aggregate per table, so all seven tables are
checked in a single Spark job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.checks import (
    check_nulls, check_required_columns, combine_one_row, not_empty_report, null_counts_report,
    required_columns_report, row_count_report, uniqueness_report,
)
from starling.operators.profile import column_profile, repeat_profile, schema_drift
from starling.plans.model import RETAIL_MODEL_SQL, RetailModel
from starling.plans.silver import annotate, first_failed_check, passes_key_checks
from starling.plans.spec import SPECS
from starling.sources.raw import ENTITIES, read_all_raw
from starling.sources.store import TableStore


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_empty_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report form of the emptiness check: does each raw table hold at least one row."""
    raw = read_all_raw(spark, source_dir)
    return _union([not_empty_report(raw[e], e) for e in ENTITIES])


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report form of the structural check: which required columns each raw table lacks, and its extras."""
    raw = read_all_raw(spark, source_dir)
    return required_columns_report(spark, {e: (raw[e], SPECS[e].required) for e in ENTITIES})


def key_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report form of the NULL check on every required column of each raw table."""
    raw = read_all_raw(spark, source_dir)
    return _union([null_counts_report(raw[e], e, SPECS[e].required) for e in ENTITIES])


def assert_landings_valid(spark: SparkSession, source_dir: str) -> None:
    """Thin form of the structural and key checks: raise on the first failing table."""
    raw = read_all_raw(spark, source_dir)
    for e in ENTITIES:
        check_required_columns(raw[e], SPECS[e].required)
        check_nulls(raw[e], [SPECS[e].key])


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs and exact distinct values for every column of every raw table."""
    raw = read_all_raw(spark, source_dir)
    return _union([column_profile(raw[e], e) for e in ENTITIES])


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against actual column types of each raw table; reads only the schemas."""
    raw = read_all_raw(spark, source_dir)
    return schema_drift(spark, {e: (raw[e], SPECS[e].declared_types) for e in ENTITIES})


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and keys with several versions, per raw table."""
    raw = read_all_raw(spark, source_dir)
    return _union([repeat_profile(raw[e], e, SPECS[e].key) for e in ENTITIES])


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of the key of every silver table, both keyed dimensions and the fact."""
    m = RetailModel(spark, source_dir)
    frames = [uniqueness_report(m.silver[e], f"silver_{e}", SPECS[e].key) for e in ENTITIES]
    frames.append(uniqueness_report(m.dim_products, "dim_products", "product_id"))
    frames.append(uniqueness_report(m.dim_customers, "dim_customers", "customer_id"))
    frames.append(uniqueness_report(m.fact, "fact_order_items", "order_item_id"))
    return _union(frames)


def fact_row_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines against fact rows: the fact build must neither lose nor multiply lines."""
    m = RetailModel(spark, source_dir)
    return row_count_report(m.silver["order_items"], m.fact)


# --- silver step accounting ---------------------------------------------------------

def annotated_tables(m: RetailModel) -> dict[str, DataFrame]:
    """Newest version per key of each raw table, tagged with its silver fate."""
    return {e: annotate(SPECS[e], m.raw(e), {p: m.silver[p] for p in SPECS[e].parents}) for e in ENTITIES}


def step_counts(raw: DataFrame, tagged: DataFrame, entity: str) -> DataFrame:
    """Rows in, distinct keys, keys passing the value rules, keys kept after the key checks."""
    spec = SPECS[entity]
    valid = F.col("_rule").isNull()
    counts = combine_one_row([
        raw.agg(F.count(F.lit(1)).alias("rows_in")),
        tagged.agg(
            F.count(F.lit(1)).alias("rows_deduped"),
            F.count_if(valid).alias("rows_valid"),
            F.count_if(valid & passes_key_checks(spec)).alias("rows_out"),
        ),
    ])
    return counts.select(F.lit(entity).alias("table_name"), "rows_in", "rows_deduped", "rows_valid", "rows_out")


AUDIT_TABLE = "row_count_audit"


def row_count_audit(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Row counts of each silver build at each cleaning step, appended to the stored audit table.

    The audit table is sliced by run id; the rows of this run are returned.
    """
    m = RetailModel(spark, source_dir)
    tagged = annotated_tables(m)
    counts = _union([step_counts(m.raw(e), tagged[e], e) for e in ENTITIES])
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    store = store or TableStore.for_source(spark, source_dir)
    store.replace_slices(counts.withColumn("run_id", F.lit(run_id)), AUDIT_TABLE, "run_id", num_partitions=1)
    stored = store.read_slices(AUDIT_TABLE, slice_col="run_id")
    return stored.where(F.col("run_id") == run_id).select(
        "table_name", "rows_in", "rows_deduped", "rows_valid", "rows_out"
    )


def quarantine(m: RetailModel) -> DataFrame:
    """Every key the silver layer drops, with the first check it failed and its newest landing time."""
    tagged = annotated_tables(m)
    frames = []
    for e in ENTITIES:
        spec = SPECS[e]
        if not spec.rule_columns and not spec.foreign_keys:
            continue
        frames.append(
            tagged[e].select(
                F.lit(e).alias("table_name"), F.col(spec.key).alias("record_key"),
                first_failed_check(spec).alias("reason"), "ingestion_timestamp",
            ).where(F.col("reason").isNotNull())
        )
    return _union(frames)


QUARANTINE_TABLE = "quarantine_rejects"


def quarantine_rejects(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the quarantine of every key the silver layer drops, tagged with the first failed check."""
    store = store or TableStore.for_source(spark, source_dir)
    store.replace(quarantine(RetailModel(spark, source_dir)), QUARANTINE_TABLE,
                  cluster_by=("table_name", "record_key"))
    return store.read(QUARANTINE_TABLE)


def orphans(m: RetailModel) -> DataFrame:
    """Per key check of the silver layer: rows reaching it, NULL keys, keys without a parent.

    One aggregate per child table covers all of its key checks.
    """
    tagged = annotated_tables(m)
    frames = []
    for e in ENTITIES:
        spec = SPECS[e]
        if not spec.foreign_keys:
            continue
        aggs = []
        for i, fk in enumerate(spec.foreign_keys):
            reaching = F.col("_rule").isNull() & passes_key_checks(spec, i)
            key = F.col(fk.column)
            aggs += [
                F.count_if(reaching).alias(f"r{i}"),
                F.count_if(reaching & key.isNull()).alias(f"n{i}"),
                F.count_if(reaching & key.isNotNull() & ~F.col(f"_has{i}")).alias(f"o{i}"),
            ]
        rows = ", ".join(f"'{fk.column}', '{fk.parent}', r{i}, n{i}, o{i}" for i, fk in enumerate(spec.foreign_keys))
        frames.append(tagged[e].agg(*aggs).selectExpr(
            f"'{e}' AS child_table",
            f"stack({len(spec.foreign_keys)}, {rows}) AS (fk_column, parent_table, rows_checked, null_keys, orphan_keys)",
        ))
    return _union(frames)


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key health per relation: rows checked, NULL keys, keys whose parent is missing."""
    return orphans(RetailModel(spark, source_dir))


# --- the reports stated in DuckDB SQL over the raw tables, for tests -----------------
# Statements covering all seven tables are generated from the table specs.

NOT_EMPTY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, (SELECT count(*) FROM raw_{e}) > 0 AS has_rows" for e in ENTITIES
)

KEY_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM raw_{e}"
    for e in ENTITIES for c in SPECS[e].required
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_values "
    f"FROM raw_{e}"
    for e in ENTITIES for c in SPECS[e].declared_types
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, (SELECT count(*) FROM raw_{e})::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM raw_{e}))::BIGINT AS distinct_rows, "
    f"count(*)::BIGINT AS keys, count(*) FILTER (WHERE v >= 2)::BIGINT AS multi_version_keys, "
    f"coalesce(max(v), 0)::BIGINT AS max_versions "
    f"FROM (SELECT {SPECS[e].key}, count(DISTINCT ingestion_timestamp) AS v FROM raw_{e} GROUP BY 1)"
    for e in ENTITIES
)


def _unique_sql(table: str, label: str, key: str) -> str:
    distinct = f"count(DISTINCT {key}) + CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END"
    return (f"SELECT '{label}' AS table_name, count(*)::BIGINT AS rows, ({distinct})::BIGINT AS distinct_keys, "
            f"count(*) = {distinct} AS passed FROM {table}")


KEY_UNIQUENESS_CHECK_SQL = RETAIL_MODEL_SQL + "\nUNION ALL\n".join(
    [_unique_sql(f"silver_{e}", f"silver_{e}", SPECS[e].key) for e in ENTITIES]
    + [_unique_sql("dim_products", "dim_products", "product_id"),
       _unique_sql("dim_customers", "dim_customers", "customer_id"),
       _unique_sql("fact_order_items", "fact_order_items", "order_item_id")]
)

FACT_ROW_COUNT_CHECK_SQL = RETAIL_MODEL_SQL + """
SELECT (SELECT count(*) FROM silver_order_items)::BIGINT AS source_rows,
       (SELECT count(*) FROM fact_order_items)::BIGINT AS fact_rows,
       (SELECT count(*) FROM silver_order_items) = (SELECT count(*) FROM fact_order_items) AS passed
"""

# Rows of each table that reach its key checks: newest version passing the value rules.
_REACHING_SQL = RETAIL_MODEL_SQL + """,
reach_orders AS (SELECT * FROM latest_orders),
reach_order_items AS (SELECT * FROM latest_order_items WHERE price > 0 AND qty > 0),
reach_payments AS (SELECT * FROM latest_payments WHERE amount > 0),
reach_shipments AS (SELECT * FROM latest_shipments WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late')),
reach_returns AS (SELECT * FROM latest_returns WHERE refund > 0)
"""

ORPHAN_REPORT_SQL = _REACHING_SQL + """
SELECT 'orders' AS child_table, 'customer_id' AS fk_column, 'customers' AS parent_table, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM silver_customers))::BIGINT AS orphan_keys
FROM reach_orders
UNION ALL
SELECT 'order_items', 'order_id', 'orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders))
FROM reach_order_items
UNION ALL
SELECT 'order_items', 'product_id', 'products', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM silver_products))
FROM reach_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)
UNION ALL
SELECT 'payments', 'order_id', 'orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders))
FROM reach_payments
UNION ALL
SELECT 'shipments', 'order_id', 'orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders))
FROM reach_shipments
UNION ALL
SELECT 'returns', 'order_item_id', 'order_items', count(*), count(*) FILTER (WHERE order_item_id IS NULL),
       count(*) FILTER (WHERE order_item_id IS NOT NULL
                        AND order_item_id NOT IN (SELECT order_item_id FROM silver_order_items))
FROM reach_returns
"""

QUARANTINE_REJECTS_SQL = RETAIL_MODEL_SQL + """
SELECT 'products' AS table_name, product_id AS record_key, 'rule:price' AS reason, ingestion_timestamp
FROM latest_products WHERE product_id NOT IN (SELECT product_id FROM silver_products)
UNION ALL
SELECT 'orders', order_id, 'fk:customer_id', ingestion_timestamp
FROM latest_orders WHERE order_id NOT IN (SELECT order_id FROM silver_orders)
UNION ALL
SELECT 'order_items', order_item_id,
       CASE WHEN coalesce(price > 0, false) = false THEN 'rule:price'
            WHEN coalesce(qty > 0, false) = false THEN 'rule:qty'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM silver_orders) THEN 'fk:order_id'
            ELSE 'fk:product_id' END, ingestion_timestamp
FROM latest_order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM silver_order_items)
UNION ALL
SELECT 'payments', payment_id,
       CASE WHEN coalesce(amount > 0, false) = false THEN 'rule:amount' ELSE 'fk:order_id' END, ingestion_timestamp
FROM latest_payments WHERE payment_id NOT IN (SELECT payment_id FROM silver_payments)
UNION ALL
SELECT 'shipments', shipment_id,
       CASE WHEN coalesce(lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late'), false) = false
            THEN 'rule:status' ELSE 'fk:order_id' END, ingestion_timestamp
FROM latest_shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM silver_shipments)
UNION ALL
SELECT 'returns', return_id,
       CASE WHEN coalesce(refund > 0, false) = false THEN 'rule:refund' ELSE 'fk:order_item_id' END,
       ingestion_timestamp
FROM latest_returns WHERE return_id NOT IN (SELECT return_id FROM silver_returns)
"""

ROW_COUNT_AUDIT_SQL = RETAIL_MODEL_SQL + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers)::BIGINT AS rows_in,
       (SELECT count(*) FROM latest_customers)::BIGINT AS rows_deduped,
       (SELECT count(*) FROM latest_customers)::BIGINT AS rows_valid,
       (SELECT count(*) FROM silver_customers)::BIGINT AS rows_out
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM latest_products),
       (SELECT count(*) FROM latest_products WHERE price > 0), (SELECT count(*) FROM silver_products)
UNION ALL
SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM latest_orders),
       (SELECT count(*) FROM latest_orders), (SELECT count(*) FROM silver_orders)
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM latest_order_items),
       (SELECT count(*) FROM latest_order_items WHERE price > 0 AND qty > 0), (SELECT count(*) FROM silver_order_items)
UNION ALL
SELECT 'payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM latest_payments),
       (SELECT count(*) FROM latest_payments WHERE amount > 0), (SELECT count(*) FROM silver_payments)
UNION ALL
SELECT 'shipments', (SELECT count(*) FROM raw_shipments), (SELECT count(*) FROM latest_shipments),
       (SELECT count(*) FROM latest_shipments WHERE lower(trim(status, ' ')) IN ('shipped', 'delivered', 'late')),
       (SELECT count(*) FROM silver_shipments)
UNION ALL
SELECT 'returns', (SELECT count(*) FROM raw_returns), (SELECT count(*) FROM latest_returns),
       (SELECT count(*) FROM latest_returns WHERE refund > 0), (SELECT count(*) FROM silver_returns)
"""
