"""Stored tables as Parquet folders under one shared root.

Replacing a table writes a new version folder and, only once the write and
its checks succeeded, drops a commit marker into it; readers take the newest
committed version. A failed or interrupted build therefore leaves the
previous contents readable, and a rerun simply writes another version.

Tables that grow by slices (loads, runs, months) keep each slice in folders of
its own, one for each time it was written. A small manifest lists the folders
that count. Replacing slices writes new folders and then publishes the next
manifest in one rename, so a stop at any point leaves all slices as before or
all as after.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starling.session import shared_dir

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"


def counts_of(observation: Observation) -> dict:
    """The counts that a write observed; all 0 where Spark knew beforehand that no row would pass and left them out."""
    try:
        return defaultdict(int, observation.get)
    except Py4JJavaError:
        return defaultdict(int)


@dataclass(frozen=True)
class StagedSlices:
    """New slices of a table: the folders that counted before and that will count once these are published."""

    name: str
    before: list[str]
    after: list[str]
    rows: int


class TableStore:
    """Named tables under ``root``; the root defaults to the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/starling-tables").rstrip("/")
        self._written: set[tuple[str, str]] = set()  # slices that this store wrote itself
        self._committed: set[str] = set()  # versions that this store wrote itself

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """A store in the shared folder kept apart per source folder, so runs over different
        landings never mix their tables."""
        digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/starling-tables/{digest}")

    # --- file system ------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def _touch(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.create(p, True).close()

    def _remove_own(self, path: str) -> None:
        """Remove a folder this store created in the same run (a failed attempt)."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        p, fs = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith("v-"))

    def current_path(self, name: str) -> str | None:
        """The newest committed version folder of a table, or None."""
        for v in reversed(self._versions(name)):
            path = f"{self.table_dir(name)}/{v}"
            if self._exists(f"{path}/{COMMIT_MARKER}"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def version_paths(self, name: str) -> list[str]:
        """All committed version folders of a table, oldest first."""
        paths = [f"{self.table_dir(name)}/{v}" for v in self._versions(name)]
        return [path for path in paths if self._exists(f"{path}/{COMMIT_MARKER}")]

    def remove_old_versions(self, name: str, keep: int = 1) -> list[str]:
        """Remove the versions older than the newest ``keep`` that this store committed itself; returns their folders.

        The oldest goes first and the current version always stays, so a stop in between leaves all kept versions
        readable. Queries that still read a removed version fail, so ``keep`` should cover the longest of them.
        """
        old = [path for path in self.version_paths(name)[:-max(keep, 1)] if path in self._committed]
        for path in old:
            self._remove_own(path)
        return old

    @contextlib.contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """A function that writes a DataFrame once and reads it back; what it wrote is removed when the block ends."""
        folder = f"{self.root}/_scratch-{uuid.uuid4().hex}"

        def written(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        try:
            yield written
        finally:
            self._remove_own(folder)

    # --- names for SQL ------------------------------------------------------------

    def publish(self, name: str) -> None:
        """Make the table's current contents the view ``name`` of the session's catalog; every refresh then renews it."""
        path = self.current_path(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")

    def is_published(self, name: str) -> bool:
        """Whether the view ``name`` shows this table."""
        return (self.spark.catalog.tableExists(f"`{name}`")
                and f"{self.table_dir(name)}/" in self.spark.sql(f"SHOW CREATE TABLE `{name}`").first()[0])

    # --- reading ------------------------------------------------------------------

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The current contents; partition columns come back as strings in ``columns`` order."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        df = self.spark.read.parquet(path)
        if columns:
            df = df.select(*columns)
        return df

    # --- replacing --------------------------------------------------------------------

    def new_version_path(self, name: str, tag: str | None = None) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        suffix = f"-t{tag}" if tag else ""
        return f"{self.table_dir(name)}/v-{stamp}-{uuid.uuid4().hex[:8]}{suffix}"

    def current_tag(self, name: str) -> str | None:
        """The tag committed together with the current version, if any."""
        path = self.current_path(name)
        if path is None or "-t" not in path.rsplit("/", 1)[-1]:
            return None
        return path.rsplit("-t", 1)[-1]

    def stage(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None = None,
        cluster_by: str | Sequence[str | Column] | None = None,
        metrics: Sequence = (),
        num_partitions: int | None = None,
        tag: str | None = None,
    ) -> tuple[str, dict]:
        """Write a new, not yet committed version; returns its path and the observed metrics.

        The metrics always hold ``rows``; ``metrics`` adds aggregate columns
        computed over the written rows in the same pass.

        ``partition_by`` writes one folder per value; rows are range-partitioned
        on that column and ``cluster_by`` first, so each task writes a
        contiguous slice and a large value is split over several tasks.
        ``cluster_by`` alone range-partitions and sorts on the key, which gives
        files with disjoint key ranges for data skipping.
        """
        path = self.new_version_path(name, tag)
        tasks = [num_partitions] if num_partitions else []  # else Spark chooses by size
        cluster = [] if not cluster_by else [cluster_by] if isinstance(cluster_by, str) else list(cluster_by)
        laid_out = df
        if partition_by:
            laid_out = df.repartitionByRange(*tasks, partition_by, *cluster)
            if cluster:
                laid_out = laid_out.sortWithinPartitions(partition_by, *cluster)
        elif cluster:
            laid_out = df.repartitionByRange(*tasks, *cluster).sortWithinPartitions(*cluster)
        # Observed above the range exchange: its sampling pass must not count rows.
        rows_obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer_df = laid_out.observe(rows_obs, F.count(F.lit(1)).alias("rows"), *metrics)
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        try:
            writer.parquet(path)
            observed = counts_of(rows_obs)
            if partition_by and observed["rows"] == 0:
                # A partitioned write of no rows leaves no file to carry the schema.
                self._remove_own(path)
                df.limit(0).write.mode("errorifexists").parquet(path)
        except Exception:
            self._remove_own(path)
            raise
        return path, observed

    def commit(self, path: str) -> None:
        """Make a staged version the table's current contents."""
        self._touch(f"{path}/{COMMIT_MARKER}")
        self._committed.add(path)
        name = path.removeprefix(f"{self.root}/").rsplit("/", 1)[0]
        if self.is_published(name):
            self.publish(name)

    def discard(self, path: str) -> None:
        """Drop a staged version that failed its checks."""
        self._remove_own(path)

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None,
                cluster_by: str | Sequence[str | Column] | None = None, num_partitions: int | None = None,
                tag: str | None = None) -> int:
        """Replace a table's whole contents; returns the rows written.

        ``tag`` is committed atomically with the contents, e.g. the last
        stream batch a derived table reflects.
        """
        path, observed = self.stage(df, name, partition_by, cluster_by, num_partitions=num_partitions, tag=tag)
        rows = int(observed["rows"])
        self.commit(path)
        log.info("replaced %s with %d rows at %s", name, rows, path)
        return rows

    # --- slices -----------------------------------------------------------------------

    def slices_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/slices"

    def _manifests(self, name: str) -> list[str]:
        p, fs = self._fs(f"{self.table_dir(name)}/manifests")
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().isdigit()) if fs.exists(p) else []

    def slices(self, name: str) -> list[str]:
        """The slice folders that count, as ``column=value/_version=id``."""
        published = self._manifests(name)
        if not published:
            return []
        p, fs = self._fs(f"{self.table_dir(name)}/manifests/{published[-1]}")
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()

    def _publish(self, name: str, slices: Sequence[str]) -> None:
        """Make ``slices`` the ones that count, by renaming a finished file to the next number."""
        folder, published = f"{self.table_dir(name)}/manifests", self._manifests(name)
        draft, fs = self._fs(f"{folder}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, True)
        stream.write(bytearray("\n".join(sorted(slices)).encode()))
        stream.close()
        number = int(published[-1]) + 1 if published else 0
        if not fs.rename(draft, self._fs(f"{folder}/{number:012d}")[0]):
            raise RuntimeError(f"another writer replaced slices of {name} at the same time")

    def stage_slices(self, df: DataFrame, name: str, slice_col: str, cluster_by: str | None = None,
                     num_partitions: int | None = None, emptied: Sequence = (), dealt: bool = False) -> StagedSlices:
        """Write new slices that don't count yet; see ``replace_slices``.

        Rows that are ``dealt`` already are written by the tasks that hold them, without another shuffle.
        """
        version, base = uuid.uuid4().hex, self.slices_dir(name)
        keys = [slice_col] + ([cluster_by] if cluster_by else [])
        rows_obs = Observation(f"rows_{version[:8]}")
        # a given number keeps small tables with very many slices from being written by one task
        spread = num_partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        out = (df if dealt else df.repartitionByRange(spread, *keys)).observe(rows_obs, F.count(F.lit(1)).alias("rows")).withColumn("_version", F.lit(version))
        out.write.mode("append").partitionBy(slice_col, "_version").parquet(base)
        p, fs = self._fs(f"{base}/*/_version={version}")
        written = {f"{st.getPath().getParent().getName()}/_version={version}" for st in fs.globStatus(p) or []}
        values = {w.partition("/")[0] for w in written}
        values |= {f"{slice_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in emptied}
        before = self.slices(name)
        after = [s for s in before if s.partition("/")[0] not in values] + sorted(written)
        if not after:  # a table without rows still has columns
            after = [f"{slice_col}=__HIVE_DEFAULT_PARTITION__/_version={version}"]
            self.spark.createDataFrame([], df.drop(slice_col).schema).write.parquet(f"{base}/{after[0]}")
        return StagedSlices(name, before, after, int(counts_of(rows_obs)["rows"]))

    def publish_slices(self, staged: StagedSlices) -> None:
        """Make staged slices count, in one step. Folders that this store wrote and that no longer count are removed."""
        self._publish(staged.name, staged.after)
        for old in set(staged.before) - set(staged.after):
            if (staged.name, old) in self._written:
                self._remove_own(f"{self.slices_dir(staged.name)}/{old}")
        self._written.update((staged.name, new) for new in staged.after if new not in staged.before)

    def discard_slices(self, staged: StagedSlices) -> None:
        """Remove staged slices that were not published."""
        for new in set(staged.after) - set(staged.before):
            self._remove_own(f"{self.slices_dir(staged.name)}/{new}")

    def replace_slices(self, df: DataFrame, name: str, slice_col: str, cluster_by: str | None = None,
                       num_partitions: int | None = None, emptied: Sequence = ()) -> int:
        """Replace exactly the ``slice_col`` values present in ``df``; other slices stay untouched.

        Slices of the values in ``emptied`` are dropped in the same step, unless ``df`` has rows for them. ``df``
        may be computed from the slices that it replaces.
        """
        staged = self.stage_slices(df, name, slice_col, cluster_by, num_partitions, emptied)
        self.publish_slices(staged)
        return staged.rows

    def has_slices(self, name: str) -> bool:
        """True once some slice was published."""
        return bool(self._manifests(name))

    def read_slices(self, name: str, columns: Sequence[str] | None = None,
                    slice_col: str | None = None, staged: StagedSlices | None = None) -> DataFrame:
        """The stored slices, or those that will count once ``staged`` is published.

        ``slice_col`` is read as the text it was written as, such as ``007``.
        """
        base = self.slices_dir(name)
        reader, paths = self.spark.read.option("basePath", base), [f"{base}/{s}" for s in (staged.after if staged else self.slices(name))]
        df = reader.parquet(*paths)
        if slice_col:
            fields = [StructField(f.name, StringType()) if f.name == slice_col else f for f in df.schema]
            df = reader.schema(StructType(fields)).parquet(*paths)
        return df.select(*columns) if columns else df.drop("_version")
