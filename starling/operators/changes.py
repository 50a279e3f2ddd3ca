"""Tables kept by key, and the changes that bring them up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.sources.store import StagedSlices, TableStore


def compare(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, before, after) of every key whose rows differ; the side that lacks the key is NULL.

    Both have one row per key. NULL equals NULL.
    """
    old, new = (rows.select(key, F.struct(*after.columns).alias(side)) for rows, side in ((before, "before"), (after, "after")))
    return old.join(new, key, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))


def count_changes(changes: DataFrame) -> dict[str, int]:
    """How many keys were inserted, updated and deleted."""
    inserted, deleted = F.col("before").isNull(), F.col("after").isNull()
    return changes.agg(F.count_if(inserted).alias("inserted"), F.count_if(~inserted & ~deleted).alias("updated"),
                       F.count_if(deleted).alias("deleted")).first().asDict()


def side(changes: DataFrame, name: str) -> DataFrame:
    """The changed keys' rows ``before`` or ``after``."""
    return changes.where(F.col(name).isNotNull()).select(f"{name}.*")


class KeyedTable:
    """A stored table that keys can enter, change in and leave.

    It is sliced by ``slice_col`` of its rows, or else by ranges of ``width`` keys. A merge rewrites only slices with changed keys.
    """

    def __init__(self, store: TableStore, name: str, key: str, width: int = 1 << 20, slice_col: str | None = None) -> None:
        self.store, self.name, self.key, self.width = store, name, key, width
        self.slice_col = slice_col or "_keys"
        self.slice = F.col(slice_col) if slice_col else F.floor(F.col(key) / F.lit(width)).cast("long")

    def exists(self) -> bool:
        return self.store.has_slices(self.name)

    def read(self, columns: Sequence[str], staged: StagedSlices | None = None) -> DataFrame:
        """The stored rows, or those that ``staged`` will leave."""
        return self.store.read_slices(self.name, columns, self.slice_col, staged)

    def stage(self, changes: DataFrame) -> StagedSlices:
        """Write the slices that ``changes`` (see ``compare``) touch, without publishing them."""
        new, columns = side(changes, "after"), changes.schema["after"].dataType.names
        old = side(changes, "before") if self.exists() else new.limit(0)
        # one value for each slice; listing them prunes the stored slices
        touched = [r[0] for r in new.select(self.slice.alias("s")).union(old.select(self.slice.alias("s"))).distinct().collect()]
        if self.exists() and not touched:
            slices = self.store.slices(self.name)
            return StagedSlices(self.name, slices, slices, 0)
        rows = new
        if self.exists():
            kept = self.store.read_slices(self.name, slice_col=self.slice_col)
            named = F.col(self.slice_col).isin([str(t) for t in touched if t is not None])
            kept = kept.where(named | F.col(self.slice_col).isNull() if None in touched else named).select(*columns)
            rows = kept.join(changes.select(self.key), self.key, "left_anti").select(*columns).unionByName(new)
        return self.store.stage_slices(rows.withColumn(self.slice_col, self.slice), self.name, self.slice_col, self.key, emptied=touched)

    def stage_first(self, rows: DataFrame) -> tuple[DataFrame, StagedSlices]:
        """Write the first rows of a new table, without publishing them; also gives them as changes (see ``compare``)."""
        sliced, by_keys = rows.withColumn(self.slice_col, self.slice), self.slice_col == "_keys"
        if by_keys:  # in sixteenths of a slice: cuts that need no look at the rows, so counts observed in ``rows`` hold
            tasks = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
            sliced = sliced.repartition(tasks, F.floor(F.col(self.key) * 16 / F.lit(self.width)))
        staged = self.store.stage_slices(sliced, self.name, self.slice_col, self.key, dealt=by_keys)
        stored = self.read(rows.columns, staged).select(self.key, F.struct(*rows.columns).alias("after"))
        return stored.select(self.key, F.lit(None).cast(stored.schema["after"].dataType).alias("before"), "after"), staged

    def apply(self, changes: DataFrame) -> None:
        """Store the table with ``changes`` in one step; applying them again leaves it as it is."""
        self.store.publish_slices(self.stage(changes))
