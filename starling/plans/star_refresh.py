"""Bronze, silver and star tables brought up to date with newly landed rows, without rebuilding them.

A load changes the newest versions of some keys. Those are cleaned anew, and so are rows whose parent entered or left its clean
table: from customers to orders, order lines, and their payments, shipments and returns. Only what differs is
merged into the stored tables, and from there into the fact's months and the dimensions.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starling.operators.changes import KeyedTable, compare, count_changes, side
from starling.operators.checks import check_required_columns
from starling.operators.keys import DEFAULT_BROADCAST_KEYS, foreign_key_filter
from starling.operators.upsert import DEFAULT_BUCKET_WIDTH, LatestVersionTable
from starling.plans import gold, silver
from starling.plans.model import RETAIL_MODEL_SQL, landed_before_sql
from starling.plans.spec import SPECS, TableSpec
from starling.sources.raw import ENTITIES, read_all_raw
from starling.sources.store import StagedSlices, TableStore, counts_of

log = logging.getLogger(__name__)

DIMENSIONS = {"dim_products": ("products", gold.dim_products), "dim_customers": ("customers", gold.dim_customers)}
REPORT = "layer string, table_name string, rows_before long, inserted long, updated long, deleted long, rows_after long"


class StarTables:
    """The stored bronze, silver and star tables of one retailer."""

    def __init__(self, store: TableStore, landing_columns: dict[str, list[str]], width: int = DEFAULT_BUCKET_WIDTH) -> None:
        self.store, self.spark, self.landing_columns = store, store.spark, landing_columns
        self.newest = {e: LatestVersionTable(store, f"newest_{e}", spec.key, bucket_width=width) for e, spec in SPECS.items()}
        self.silver = {e: KeyedTable(store, f"silver_{e}", spec.key, width) for e, spec in SPECS.items()}
        self.gold = {name: KeyedTable(store, name, SPECS[e].key, width) for name, (e, _) in DIMENSIONS.items()}
        self.gold["fact_order_items"] = KeyedTable(store, "fact_order_items", SPECS["order_items"].key, slice_col="order_month")

    def read(self, table: str, load_id: str | None = None) -> DataFrame:
        """A stored table by its name, such as ``silver_orders``; of a bronze table also one load's rows."""
        if table == "dim_date":
            return self.store.read(table)
        if load_id is not None:
            return self.store.read_slices(table, slice_col="_load").where(F.col("_load") == load_id).drop("_load")
        return self.store.read_slices(table, slice_col="order_month" if table == "fact_order_items" else None).drop("_keys", "_load")

    def _rows(self, table: str) -> int:
        stored = self.store.exists(table) if table == "dim_date" else self.store.has_slices(table)
        return self.read(table).count() if stored else 0

    def apply(self, load: dict[str, DataFrame], load_id: str) -> list[tuple]:
        """Bring all tables up to date with ``load``, the newly landed rows of each source; returns ``REPORT`` rows.

        All tables are staged first. They are then published children before parents, so a run that stops in between finds
        the parents' changes again when it is repeated, and does the rest. A repeated ``load_id`` replaces its rows in bronze.
        """
        tables = [("bronze", e, f"bronze_{e}") for e in ENTITIES] + [("silver", e, f"silver_{e}") for e in ENTITIES] + [
            ("gold", t, t) for t in ("fact_order_items", *DIMENSIONS, "dim_date")]
        before, changed = {t: self._rows(t) for _, _, t in tables}, {}
        with self.store.scratch() as written, ExitStack() as publishing:
            def later(staged: StagedSlices) -> StagedSlices:
                """Publishes when the block ends without an error, last staged first."""
                publishing.push(lambda error, *_: None if error else self.store.publish_slices(staged))
                return staged

            def merged(table: KeyedTable, difference: DataFrame) -> tuple[DataFrame, StagedSlices]:
                """The changes of a table, computed once, and the table with them. All rows of a new table are changes."""
                if table.exists():
                    known = written(difference)
                    return known, later(table.stage(known))
                known, staged = table.stage_first(side(difference, "after"))
                return known, later(staged)

            for e in ENTITIES:
                earlier = self.read(f"bronze_{e}", load_id).count() if before[f"bronze_{e}"] else 0
                changed[f"bronze_{e}"] = {"inserted": later(self._bronze(e, load[e], load_id)).rows - earlier}
            clean, changes = {}, {}
            for e, spec in SPECS.items():
                _, latest = publishing.enter_context(self.newest[e].merge(load[e].select(*self.landing_columns[e])))
                difference, steps = self._clean_changes(spec, latest, clean, changes)
                changes[e], staged = merged(self.silver[e], difference)
                log.info("silver %s, rows cleaned anew: %s", e, {step: int(counts_of(seen)["rows"]) for step, seen in steps.items()})
                clean[e] = self.silver[e].read(changes[e].schema["after"].dataType.names, staged)
                changed[f"silver_{e}"] = count_changes(changes[e])
            for name, (e, build) in DIMENSIONS.items():
                new, table = build(side(changes[e], "after")), self.gold[name]
                old = table.read(new.columns).join(changes[e].select(table.key), table.key, "left_semi") if table.exists() else new.limit(0)
                difference, _ = merged(table, compare(old, new, table.key))
                changed[name] = count_changes(difference)
            difference, staged = merged(self.gold["fact_order_items"], self._fact_changes(clean, changes))
            changed["fact_order_items"] = count_changes(difference)
            lines, facts = clean["order_items"].count(), self.gold["fact_order_items"].read(gold.FACT_COLUMNS, staged).count()
            if lines != facts:
                raise ValueError(f"check_row_count failed: expected {lines} rows, got {facts}")
        if not self.store.exists("dim_date"):
            changed["dim_date"] = {"inserted": self.store.replace(gold.dim_date(self.spark), "dim_date")}
        report = []
        for layer, name, table in tables:
            counts = changed.get(table, {})
            report.append((layer, name, before[table], *(counts.get(kind, 0) for kind in ("inserted", "updated", "deleted")), self._rows(table)))
        return report

    def _bronze(self, entity: str, load: DataFrame, load_id: str) -> StagedSlices:
        """Check the load and append it; a repeated load replaces itself."""
        check_required_columns(load, SPECS[entity].required)
        if not load.where(F.col(SPECS[entity].key).isNull()).isEmpty():
            raise ValueError(f"check_nulls failed: {entity} has rows without {SPECS[entity].key}")
        return self.store.stage_slices(load.withColumn("_load", F.lit(load_id)), f"bronze_{entity}", "_load", emptied=[load_id], dealt=True)

    def _clean_changes(self, spec: TableSpec, latest: DataFrame, clean: dict[str, DataFrame], changes: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, Observation]]:
        """How the clean table changes through the load's newest versions and through parents that entered or left.

        Also gives the rows before and after each check, known once the changes are written.
        """
        rows, state = latest, self.newest[spec.entity]
        if spec.foreign_keys and state.exists():
            stored = state.read().select(*latest.columns).join(latest.select(spec.key), spec.key, "left_anti")
            moved = None
            for fk in spec.foreign_keys:
                parents = changes[fk.parent].where("before IS NULL OR after IS NULL").select(F.col(fk.parent_column).alias(fk.column))
                children = stored.join(parents, fk.column, "left_semi").select(*latest.columns)
                moved = children if moved is None else moved.join(children.select(spec.key), spec.key, "left_anti").unionByName(children)
            rows = latest.unionByName(moved)
        seen = {}

        def counted(df: DataFrame, step: str) -> DataFrame:
            seen[step] = Observation(f"{step}_{uuid.uuid4().hex[:8]}")
            return df.observe(seen[step], F.count(F.lit(1)).alias("rows"))

        after = counted(silver.validated(spec, counted(rows, "rows_in"), deduplicated=True), "rows_valid")
        for fk in silver.key_checks(spec):
            limit = DEFAULT_BROADCAST_KEYS if SPECS[fk.parent].bounded else None
            after = counted(foreign_key_filter(after, clean[fk.parent], fk.column, fk.parent_column, limit), f"rows_with_{fk.column}")
        table = self.silver[spec.entity]
        before = table.read(after.columns).join(rows.select(spec.key), spec.key, "left_semi") if table.exists() else after.limit(0)
        return compare(before, after, spec.key), seen

    def _fact_changes(self, clean: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
        """How the fact changes through changed lines and through orders with another customer or date."""
        orders, lines, fact = changes["orders"], clean["order_items"], self.gold["fact_order_items"]
        if not fact.exists():
            first = gold.fact_order_items(lines, clean["orders"])
            return compare(first.limit(0), first, "order_item_id")
        moved = orders.where("before.customer_id IS DISTINCT FROM after.customer_id OR before.order_date IS DISTINCT FROM after.order_date")
        keys = changes["order_items"].select("order_item_id").union(
            lines.join(moved.select("order_id"), "order_id", "left_semi").select("order_item_id")).distinct()
        after = gold.fact_order_items(lines.join(keys, "order_item_id", "left_semi"), clean["orders"])
        before = fact.read(gold.FACT_COLUMNS).join(keys, "order_item_id", "left_semi")
        return compare(before, after, "order_item_id")


# Landings from this moment on are the load that the job merges into the tables built from all earlier ones.
SINCE = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def incremental_star_refresh(spark: SparkSession, source_dir: str, since: dt.datetime = SINCE, store: TableStore | None = None) -> DataFrame:
    """Build all tables from the rows landed before ``since``, merge the rest into them, and report what that changed in each table."""
    store = store or TableStore(spark, f"{TableStore.for_source(spark, source_dir).root}/star-{uuid.uuid4().hex}")
    landed, late = read_all_raw(spark, source_dir), F.col("ingestion_timestamp") >= F.lit(since)
    star = StarTables(store, {e: rows.columns for e, rows in landed.items()})
    star.apply({e: rows.where(~late) for e, rows in landed.items()}, "history")
    return spark.createDataFrame(star.apply({e: rows.where(late) for e, rows in landed.items()}, f"{since:%Y-%m-%d}"), REPORT)


def _compared(layer: str, name: str, table: str, key: str) -> str:
    late = f">= TIMESTAMPTZ '{SINCE:%Y-%m-%d} 00:00:00+00'"
    if layer == "bronze":
        rows = f"(SELECT count(*) FROM raw_{name} WHERE ingestion_timestamp {late})"
        return f"SELECT 'bronze', '{name}', (SELECT count(*) FROM raw_{name}) - {rows}, {rows}, 0, 0, (SELECT count(*) FROM raw_{name})"
    return (f"SELECT '{layer}', '{name}', count(b), count(*) FILTER (b IS NULL), count(*) FILTER (a IS NOT NULL AND b IS NOT NULL AND a IS DISTINCT FROM b), "
            f"count(*) FILTER (a IS NULL), count(a) FROM ({landed_before_sql(SINCE)} SELECT {key} AS id, {table} AS b FROM {table}) "
            f"FULL JOIN ({RETAIL_MODEL_SQL} SELECT {key} AS id, {table} AS a FROM {table}) USING (id)")


# The report stated in DuckDB SQL over the raw tables, for tests.
INCREMENTAL_STAR_REFRESH_SQL = "\nUNION ALL\n".join(
    [_compared("bronze", e, e, SPECS[e].key) for e in ENTITIES] + [_compared("silver", e, f"silver_{e}", SPECS[e].key) for e in ENTITIES]
    + [_compared("gold", t, t, k) for t, k in (("fact_order_items", "order_item_id"), ("dim_products", "product_id"), ("dim_customers", "customer_id"), ("dim_date", "date"))]
)
