"""A stored table holding the newest version of every key seen so far.

Keys are grouped into range buckets (``key // bucket_width``) and the table is
partitioned by bucket. Merging a load rewrites only the buckets the load
touches: ids that rise with time keep a nightly load within a few recent
buckets, so a merge costs about the size of those buckets, not of the table.
The newest version per key wins, so merging loads in any order, in any
grouping and any number of times gives the same table. Versions whose newest
row fails a rule stay stored, so an older version arriving later cannot
bring a dropped key back.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.changes import KeyedTable, compare
from starling.operators.dedup import latest_per_key
from starling.sources.store import TableStore

BUCKET_COL = "_bucket"
# About a million keys per bucket: a few tens of megabytes of Parquet per bucket file.
DEFAULT_BUCKET_WIDTH = 1 << 20


class LatestVersionTable:
    def __init__(self, store: TableStore, name: str, key: str, version_col: str = "ingestion_timestamp",
                 bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.store = store
        self.name = name
        self.key = key
        self.version_col = version_col
        self.bucket_width = bucket_width

    def exists(self) -> bool:
        return self.store.has_slices(self.name)

    def read(self) -> DataFrame:
        """Newest stored version of every key, without the bucket column."""
        return self.store.read_slices(self.name).drop(BUCKET_COL)

    def _bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET_COL, F.floor(F.col(self.key) / F.lit(self.bucket_width)).cast("long"))

    @contextlib.contextmanager
    def merge(self, load: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Merge a load; yields (before, after): stored rows of the load's keys before and after.

        The merged buckets are first written to a staging folder in the
        shared folder, which cuts the lineage between reading and replacing
        the same buckets. The buckets are replaced when the block ends
        without error, so tables derived inside the block are written before
        the merge commits: a rerun after a stop sees the same before and
        after rows. The staging folder is removed when the block ends.
        A new table needs no staging folder: its buckets are written once and
        count when the block ends without error.
        """
        incoming = self._bucket(load)
        if not self.exists():
            first = self.store.stage_slices(latest_per_key(incoming, self.key, self.version_col), self.name, BUCKET_COL)
            after = self.store.read_slices(self.name, load.columns, staged=first)
            try:
                yield after.limit(0), after
            except BaseException:
                self.store.discard_slices(first)
                raise
            self.store.publish_slices(first)
            return
        spark = self.store.spark
        load_keys = incoming.select(self.key).distinct()
        columns = incoming.columns
        # one number for each ``bucket_width`` keys; listing them prunes the stored partitions
        touched = [r[0] for r in incoming.select(BUCKET_COL).distinct().collect()]
        stored = self.store.read_slices(self.name).where(F.col(BUCKET_COL).isin(touched)).select(*columns)
        before = stored.join(load_keys, self.key, "left_semi")
        merged = latest_per_key(stored.unionByName(incoming), self.key, self.version_col)
        staging = f"{self.store.table_dir(self.name)}/_staging-{uuid.uuid4().hex}"
        try:
            tagged_after = merged.join(load_keys.withColumn("_in_load", F.lit(True)), self.key, "left")
            staged = tagged_after.select(*columns, F.coalesce("_in_load", F.lit(False)).alias("_in_load"),
                                         F.lit("after").alias("_side")).unionByName(
                before.select(*columns, F.lit(True).alias("_in_load"), F.lit("before").alias("_side")))
            staged.write.mode("errorifexists").parquet(staging)
            snapshot = spark.read.parquet(staging)
            yield (
                snapshot.where(F.col("_side") == "before").select(*columns).drop(BUCKET_COL),
                snapshot.where((F.col("_side") == "after") & F.col("_in_load")).select(*columns).drop(BUCKET_COL),
            )
            after_all = snapshot.where(F.col("_side") == "after").select(*columns)
            self.store.replace_slices(after_all, self.name, BUCKET_COL)
        finally:
            self.store._remove_own(staging)


@dataclass
class FollowingTable:
    """A stored table whose rows follow from the newest versions of their keys by ``build``."""

    table: KeyedTable
    build: Callable[[DataFrame], DataFrame]

    def follow(self, before: DataFrame, after: DataFrame) -> None:
        """Store what a merge changes; called within ``LatestVersionTable.merge``, whose versions it is given."""
        self.table.apply(compare(self.build(before), self.build(after), self.table.key))

    def catch_up(self, versions: DataFrame) -> None:
        """Store what changed for other reasons since the last merge, such as keys that other tables lacked."""
        rows = self.build(versions)
        self.table.apply(compare(self.table.read(rows.columns) if self.table.exists() else rows.limit(0), rows, self.table.key))

    def read(self) -> DataFrame:
        return self.table.read(self.table.store.read_slices(self.table.name).drop(self.table.slice_col).columns)
