"""Layer jobs: land bronze, clean silver, build the gold star schema.

Every build stages a new version of its table and commits it only after its
checks pass, so a failed table keeps its previous contents and a rerun after
a stop yields the same tables. Row counts are collected with observed
metrics during the write itself rather than with extra passes.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starling.operators.checks import check_required_columns, check_unique
from starling.operators.dedup import latest_per_key
from starling.operators.keys import DEFAULT_BROADCAST_KEYS, foreign_key_filter
from starling.plans import gold
from starling.plans.silver import apply_types, key_checks, rules_pass
from starling.plans.model import RETAIL_MODEL_SQL
from starling.plans.spec import SPECS
from starling.sources.raw import ENTITIES, read_all_raw, read_raw
from starling.sources.store import TableStore, counts_of

log = logging.getLogger(__name__)

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
    StructField("error", StringType()),
])

GOLD_TABLES = ("fact_order_items", "dim_products", "dim_customers", "dim_date")
# Independent table builds submitted to Spark at the same time.
DEFAULT_PARALLELISM = 4


@dataclass
class BuildResult:
    table_name: str
    status: str
    rows: int | None = None
    error: str | None = None
    rows_in: int | None = None
    layer: str | None = None


class LayerFailed(RuntimeError):
    def __init__(self, layer: str, results: list[BuildResult]):
        failed = [r.table_name for r in results if r.status != "ok"]
        super().__init__(f"{layer} layer failed for: {failed}")
        self.results = results


def status_frame(spark: SparkSession, results: list[BuildResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.status, r.rows, r.error) for r in results], STATUS_SCHEMA)


def _finish(layer: str, results: list[BuildResult], raise_on_failure: bool) -> list[BuildResult]:
    if raise_on_failure and any(r.status != "ok" for r in results):
        raise LayerFailed(layer, results)
    return results


# --- bronze -------------------------------------------------------------------------

def bronze_table(entity: str) -> str:
    return f"bronze_{entity}"


def stamp_ingestion(df: DataFrame, run_start: dt.datetime) -> DataFrame:
    """Keep each row's landing stamp; rows without one get the run's start time."""
    start = F.lit(run_start).cast("timestamp")
    if "ingestion_timestamp" in df.columns:
        return df.withColumn("ingestion_timestamp", F.coalesce(F.col("ingestion_timestamp"), start))
    return df.withColumn("ingestion_timestamp", start)


def ingest_bronze(store: TableStore, entity: str, landed: DataFrame, run_start: dt.datetime | None = None) -> int:
    """Check a landing and replace the entity's bronze table with its rows unchanged.

    Checks, in order: at least one row, the required columns, no NULL key. The
    row count and the NULL-key count are observed while the new version is
    written, so the data is read once; the version is committed only when
    both checks pass, otherwise it is dropped and the old table stays.
    """
    spec = SPECS[entity]
    run_start = run_start or dt.datetime.now(dt.timezone.utc)
    if set(spec.required) - set(landed.columns):
        if landed.isEmpty():
            raise ValueError("check_not_empty failed: DataFrame is empty")
        check_required_columns(landed, spec.required)
    df = stamp_ingestion(landed, run_start)
    path, observed = store.stage(df, bronze_table(entity),
                                 metrics=[F.count_if(F.col(spec.key).isNull()).alias("null_keys")])
    if observed["rows"] == 0:
        store.discard(path)
        raise ValueError("check_not_empty failed: DataFrame is empty")
    if observed["null_keys"] > 0:
        store.discard(path)
        raise ValueError(f"check_nulls failed: NULL values found {{'{spec.key}': {observed['null_keys']}}}")
    store.commit(path)
    log.info("bronze %s: %d rows", entity, observed["rows"])
    return int(observed["rows"])


def run_independent(builds: dict, parallelism: int = DEFAULT_PARALLELISM) -> dict:
    """Run independent table builds as concurrent Spark jobs; returns each build's result or exception.

    Each build is a function that submits its own jobs; Spark schedules jobs
    from several threads side by side, so small tables do not leave the
    cluster idle while they run one after another.
    """
    def attempt(build):
        try:
            return build()
        except Exception as e:
            return e

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(attempt, build) for name, build in builds.items()}
        return {name: f.result() for name, f in futures.items()}


def run_bronze_layer(store: TableStore, landed: dict[str, DataFrame], raise_on_failure: bool = True,
                     run_start: dt.datetime | None = None,
                     parallelism: int = DEFAULT_PARALLELISM) -> list[BuildResult]:
    """Land every entity; a failing table does not stop the others."""
    run_start = run_start or dt.datetime.now(dt.timezone.utc)
    outcomes = run_independent(
        {e: (lambda e=e: ingest_bronze(store, e, landed[e], run_start)) for e in ENTITIES}, parallelism
    )
    results = []
    for entity in ENTITIES:
        out = outcomes[entity]
        if isinstance(out, Exception):
            log.error("bronze %s failed: %s", entity, out)
            results.append(BuildResult(entity, "failed", None, str(out), None, "bronze"))
        else:
            results.append(BuildResult(entity, "ok", out, None, out, "bronze"))
    return _finish("bronze", results, raise_on_failure)


def bronze_order_items(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land raw order lines as the bronze table after structural checks; returns the stored table."""
    store = store or TableStore.for_source(spark, source_dir)
    ingest_bronze(store, "order_items", read_raw(spark, source_dir, "order_items"))
    return store.read(bronze_table("order_items"))


def bronze_layer(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land all seven raw tables as bronze tables and report the status of each."""
    results = run_bronze_layer(store or TableStore.for_source(spark, source_dir), read_all_raw(spark, source_dir))
    return status_frame(spark, results)


# --- silver -------------------------------------------------------------------------

def silver_table(entity: str) -> str:
    return f"silver_{entity}"


def build_silver(store: TableStore, entity: str, bronze: DataFrame, parents: dict[str, DataFrame],
                 strict: bool = True, broadcast_max_keys: int = DEFAULT_BROADCAST_KEYS) -> dict:
    """Clean one entity into its silver table; returns and logs the row counts of each step.

    The counts (rows in, after dedup, after the value rules, after each key
    check, written) are observed during the single write.
    """
    spec, counts = SPECS[entity], {}

    def counted(df: DataFrame, step: str) -> DataFrame:
        counts[step] = Observation(f"{step}_{entity}_{uuid.uuid4().hex[:8]}")
        return df.observe(counts[step], F.count(F.lit(1)).alias("rows"))

    latest = counted(latest_per_key(counted(bronze, "rows_in"), spec.key), "rows_deduped")
    out = counted(apply_types(spec, latest.where(rules_pass(spec)), strict), "rows_valid")
    for fk in key_checks(spec):
        limit = broadcast_max_keys if SPECS[fk.parent].bounded else None
        out = counted(foreign_key_filter(out, parents[fk.parent], fk.column, fk.parent_column, limit),
                      f"rows_with_{fk.column}")
    rows = store.replace(out, silver_table(entity))
    counts = {"table_name": entity, **{step: int(counts_of(seen)["rows"]) for step, seen in counts.items()}, "rows_out": rows}
    log.info("silver %s: %s", entity, counts)
    return counts


def run_silver_layer(store: TableStore, bronze: dict[str, DataFrame], raise_on_failure: bool = True,
                     strict: bool = True) -> list[BuildResult]:
    """Clean all seven tables, parents first, each checked against its parents' table as just written.

    A failed build keeps its old table; its descendants are skipped, not written.
    """
    results: dict[str, BuildResult] = {}
    for entity, spec in SPECS.items():
        missing = [p for p in spec.parents if results[p].status != "ok"]
        if missing:
            results[entity] = BuildResult(entity, "skipped", None,
                                          f"skipped: missing dependencies {missing}", None, "silver")
            continue
        try:
            parents = {p: store.read(silver_table(p)) for p in spec.parents}
            counts = build_silver(store, entity, bronze[entity], parents, strict)
            results[entity] = BuildResult(entity, "ok", counts["rows_out"], None, counts["rows_in"], "silver")
        except Exception as e:
            log.error("silver %s failed: %s", entity, e)
            results[entity] = BuildResult(entity, "failed", None, str(e), None, "silver")
    return _finish("silver", list(results.values()), raise_on_failure)


def silver_layer(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build all seven silver tables from the landings, parents first; report status per table."""
    results = run_silver_layer(store or TableStore.for_source(spark, source_dir), read_all_raw(spark, source_dir))
    return status_frame(spark, results)


# --- gold ---------------------------------------------------------------------------------

def build_fact(store: TableStore, silver_order_items: DataFrame, silver_orders: DataFrame,
               source_rows: int | None = None) -> int:
    """Replace the fact, partitioned by order month, if it kept every clean line.

    The join runs once: the new version is staged with its row count observed
    during the write, compared with the clean order lines' count, and only
    then committed; a mismatch drops the staged version and the old fact stays.
    """
    fact = gold.fact_order_items(silver_order_items, silver_orders)
    expected = silver_order_items.count() if source_rows is None else source_rows
    path, observed = store.stage(fact, "fact_order_items", partition_by="order_month", cluster_by="order_item_id")
    if observed["rows"] != expected:
        store.discard(path)
        raise ValueError(f"check_row_count failed: expected {expected} rows, got {observed['rows']}")
    store.commit(path)
    return int(observed["rows"])


def build_dimension(store: TableStore, name: str, dim: DataFrame, key: str) -> int:
    """Replace a dimension laid out by its key if the key is unique.

    Uniqueness is checked on the staged version's key column, so the
    dimension is computed once; a duplicate drops the staged version.
    """
    path, observed = store.stage(dim, name, cluster_by=key)
    try:
        check_unique(store.spark.read.parquet(path).select(key), key)
    except ValueError:
        store.discard(path)
        raise
    store.commit(path)
    return int(observed["rows"])


class StoredSilver(Mapping):
    """The stored silver tables by entity, each opened when it is asked for."""

    def __init__(self, store: TableStore) -> None:
        self.store = store

    def __getitem__(self, entity: str) -> DataFrame:
        return self.store.read(silver_table(entity))

    def __iter__(self) -> Iterator[str]:
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


def run_gold_layer(store: TableStore, silver: Mapping[str, DataFrame], raise_on_failure: bool = True,
                   calendar_start: dt.date = gold.CALENDAR_START, calendar_end: dt.date = gold.CALENDAR_END,
                   silver_rows: dict[str, int] | None = None,
                   parallelism: int = DEFAULT_PARALLELISM) -> list[BuildResult]:
    """Build the fact and the three dimensions independently; a failure does not stop the others.

    ``silver_rows`` are the silver tables' row counts when already known.
    """
    spark = store.spark
    known = dict(silver_rows or {})

    def rows_of(entity: str) -> int:
        if entity not in known:
            known[entity] = silver[entity].count()
        return known[entity]

    builds = {
        "fact_order_items": (lambda: build_fact(store, silver["order_items"], silver["orders"],
                                                rows_of("order_items")), "order_items"),
        "dim_products": (lambda: build_dimension(store, "dim_products", gold.dim_products(silver["products"]),
                                                 "product_id"), "products"),
        "dim_customers": (lambda: build_dimension(store, "dim_customers",
                                                  gold.dim_customers(silver["customers"]), "customer_id"),
                          "customers"),
        "dim_date": (lambda: store.replace(gold.dim_date(spark, calendar_start, calendar_end), "dim_date"), None),
    }
    def counted(build, source):
        """The build, and the rows of its silver table; either failing fails this table alone."""
        return lambda: (build(), rows_of(source) if source else 0)

    outcomes = run_independent({name: counted(*build) for name, build in builds.items()}, parallelism)
    results = []
    for name in builds:
        out = outcomes[name]
        if isinstance(out, Exception):
            log.error("gold %s failed: %s", name, out)
            results.append(BuildResult(name, "failed", None, str(out), None, "gold"))
        else:
            results.append(BuildResult(name, "ok", out[0], None, out[1], "gold"))
    return _finish("gold", results, raise_on_failure)


def gold_layer(spark: SparkSession, source_dir: str, store: TableStore | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Build the star schema from the current silver tables; report status per table.

    Each build opens only the tables that it reads, so an unreadable one fails no other build.

    Silver tables are read from the store when it holds them all, and are
    built from the landings first otherwise.
    """
    store = store or TableStore.for_source(spark, source_dir)
    if not all(store.exists(silver_table(e)) for e in ENTITIES):
        run_silver_layer(store, read_all_raw(spark, source_dir))
    return status_frame(spark, run_gold_layer(store, StoredSilver(store), raise_on_failure))


# --- end to end ---------------------------------------------------------------------------

REFRESH_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
])


def run_refresh(store: TableStore, landed: dict[str, DataFrame]) -> list[BuildResult]:
    """Bronze, then silver, then gold, each only after the previous layer had no failure."""
    bronze = run_bronze_layer(store, landed, raise_on_failure=False)
    if all(r.status == "ok" for r in bronze):
        silver = run_silver_layer(store, {e: store.read(bronze_table(e)) for e in ENTITIES},
                                  raise_on_failure=False)
    else:
        silver = [BuildResult(e, "skipped", None, "skipped: bronze layer failed", None, "silver") for e in ENTITIES]
    if all(r.status == "ok" for r in silver):
        gold_results = run_gold_layer(store, StoredSilver(store), raise_on_failure=False, silver_rows={r.table_name: r.rows for r in silver})
    else:
        gold_results = [BuildResult(t, "skipped", None, "skipped: silver layer failed", None, "gold")
                        for t in GOLD_TABLES]
    return bronze + silver + gold_results


def raw_to_star_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """End-to-end run from raw landings to the star schema; one status row per (layer, table)."""
    results = run_refresh(store or TableStore.for_source(spark, source_dir), read_all_raw(spark, source_dir))
    return spark.createDataFrame([(r.layer, r.table_name, r.status, r.rows) for r in results], REFRESH_SCHEMA)


RUN_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("rows_in", LongType()),
    StructField("rows_out", LongType()),
    StructField("error", StringType()),
])

RUN_LOG_TABLE = "ingestion_run_log"


def ingestion_run_log(spark: SparkSession, source_dir: str, run_id: str = "refresh",
                      store: TableStore | None = None) -> DataFrame:
    """Run the end-to-end refresh under ``run_id`` and record it in the stored run log.

    The log is sliced by run id, so a rerun with the same id replaces that
    run's rows and earlier runs stay. Returns the given run's rows.
    """
    store = store or TableStore.for_source(spark, source_dir)
    results = run_refresh(store, read_all_raw(spark, source_dir))
    rows = [(run_id, r.layer, r.table_name, r.status, r.rows_in, r.rows if r.status == "ok" else None, r.error)
            for r in results]
    store.replace_slices(spark.createDataFrame(rows, RUN_LOG_SCHEMA), RUN_LOG_TABLE, "run_id", num_partitions=1)
    log_df = store.read_slices(RUN_LOG_TABLE, slice_col="run_id")
    return log_df.where(F.col("run_id") == run_id).select(*RUN_LOG_SCHEMA.fieldNames())


# --- the status reports stated in DuckDB SQL over the raw tables, for tests --------------
BRONZE_ORDER_ITEMS_SQL = "SELECT * FROM raw_order_items"

BRONZE_LAYER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, 'ok' AS status, (SELECT count(*) FROM raw_{e})::BIGINT AS rows, "
    f"CAST(NULL AS VARCHAR) AS error" for e in ENTITIES
)

SILVER_LAYER_SQL = RETAIL_MODEL_SQL + "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, 'ok' AS status, (SELECT count(*) FROM silver_{e})::BIGINT AS rows, "
    f"CAST(NULL AS VARCHAR) AS error" for e in ENTITIES
)

GOLD_LAYER_SQL = RETAIL_MODEL_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'ok' AS status, (SELECT count(*) FROM {t})::BIGINT AS rows, "
    f"CAST(NULL AS VARCHAR) AS error" for t in GOLD_TABLES
)

RAW_TO_STAR_REFRESH_SQL = RETAIL_MODEL_SQL + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{e}' AS table_name, 'ok' AS status, (SELECT count(*) FROM raw_{e})::BIGINT AS rows"
     for e in ENTITIES]
    + [f"SELECT 'silver', '{e}', 'ok', (SELECT count(*) FROM silver_{e})" for e in ENTITIES]
    + [f"SELECT 'gold', '{t}', 'ok', (SELECT count(*) FROM {t})" for t in GOLD_TABLES]
)

_GOLD_INPUTS = {"fact_order_items": "silver_order_items", "dim_products": "silver_products",
                "dim_customers": "silver_customers"}

INGESTION_RUN_LOG_SQL = RETAIL_MODEL_SQL + "\nUNION ALL\n".join(
    [f"SELECT 'refresh' AS run_id, 'bronze' AS layer, '{e}' AS table_name, 'ok' AS status, "
     f"(SELECT count(*) FROM raw_{e})::BIGINT AS rows_in, (SELECT count(*) FROM raw_{e})::BIGINT AS rows_out, "
     f"CAST(NULL AS VARCHAR) AS error" for e in ENTITIES]
    + [f"SELECT 'refresh', 'silver', '{e}', 'ok', (SELECT count(*) FROM raw_{e}), "
       f"(SELECT count(*) FROM silver_{e}), NULL" for e in ENTITIES]
    + [f"SELECT 'refresh', 'gold', '{t}', 'ok', (SELECT count(*) FROM {_GOLD_INPUTS[t]}), "
       f"(SELECT count(*) FROM {t}), NULL" for t in ("fact_order_items", "dim_products", "dim_customers")]
    + ["SELECT 'refresh', 'gold', 'dim_date', 'ok', 0, (SELECT count(*) FROM dim_date), NULL"]
)
