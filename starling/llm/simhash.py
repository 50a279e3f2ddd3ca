"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within two bits of each other agree on at least four of six bit blocks. They are
filed once under each choice of four blocks, so partners meet in a bucket and a bucket holds at
most 2**22 different fingerprints. In a bucket, fingerprints lie in Gray order, where those that
share their leading bits lie together. Each shared pattern is a node; whole pairs of nodes are left
out as soon as the differences gathered from the root down exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.common import utf8, whole_row
from starling.operators.components import connected_components
from starling.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Widths of the six blocks of a fingerprint, from the lowest bit up. Two blocks hold REST_BITS at most, the other four KEPT_BITS.
BLOCKS = (11, 11, 11, 11, 10, 10)
REST_BITS = 22
KEPT_BITS = 44
# Bits of the pattern that each level of the index adds, from the root down.
LEVELS = (4, 4, 4, 4, 3, 3)
PAIRS_AT_ONCE = 1 << 20
FREQUENT = 1000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for first in range(0, total, 1 << 16):  # bounded memory for very long texts
        part = words[first:first + (1 << 16) + width - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(width)))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle_words: int = SHINGLE_WORDS):
    """A function of a binary column to its fingerprints as longs."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return fingerprints


def _file_under_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for each pair of blocks left out: bucket of the kept blocks, Gray rank of the rest."""
    starts = np.cumsum((0, *BLOCKS[:-1]))
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        blocks = [(prints >> np.uint64(s)) & np.uint64((1 << w) - 1) for s, w in zip(starts, BLOCKS)]
        for table, free in enumerate(combinations(range(6), 2)):
            bucket, rest = np.zeros(len(prints), np.uint64), np.zeros(len(prints), np.uint64)
            for i, (block, width) in enumerate(zip(blocks, BLOCKS)):
                if i in free:
                    rest = (rest << np.uint64(width)) | block
                else:
                    bucket = (bucket << np.uint64(width)) | block
            # above the widest choice of blocks, so buckets of different choices never meet
            bucket |= np.uint64(table << KEPT_BITS)
            rank = rest.copy()
            for shift in (1, 2, 4, 8, 16):  # the place of a value in Gray order is its running parity
                rank ^= rank >> np.uint64(shift)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)) for a in (bucket, rank, rest, prints)], ["bucket", "rank", "rest", "print"])


def near_pairs(bucket: np.ndarray, rest: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one bucket that differ in at most ``max_bits`` of ``rest``.

    Rows are in order of bucket and Gray rank, and no row is repeated.
    """
    size, depth, firsts = len(bucket), 0, []
    for bits in (0, *LEVELS):
        depth += bits
        pattern = rest >> (REST_BITS - depth)
        new = np.ones(size, bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (pattern[1:] != pattern[:-1])
        firsts.append(np.flatnonzero(new))
    # children[l][n]: the first node of level l + 1 under node n of level l
    children = [np.searchsorted(low, [*high, size]) for high, low in zip(firsts, firsts[1:])]
    patterns, depth = [], 0
    for bits, first in zip(LEVELS, firsts[1:]):
        depth += bits
        patterns.append((rest[first] >> (REST_BITS - depth)) & ((1 << bits) - 1))
    root = np.arange(len(firsts[0]))
    stack = [(0, root, root, np.zeros(len(root), np.int64))]
    while stack:
        level, left, right, gathered = stack.pop()
        if level == len(LEVELS):
            yield left[left < right], right[left < right]
            continue
        nodes = children[level]
        wide, high = nodes[left + 1] - nodes[left], nodes[right + 1] - nodes[right]
        ends = np.cumsum(wide * high)
        if len(left) > 1 and ends[-1] > PAIRS_AT_ONCE:
            half = len(left) // 2
            stack += [(level, left[s], right[s], gathered[s]) for s in (slice(half, None), slice(half))]
            continue
        pair = np.repeat(np.arange(len(left)), wide * high)
        place = np.arange(len(pair)) - np.repeat(ends - wide * high, wide * high)
        a, b = nodes[left[pair]] + place // high[pair], nodes[right[pair]] + place % high[pair]
        differ = gathered[pair] + np.bitwise_count(patterns[level][a] ^ patterns[level][b])
        keep = (differ <= max_bits) & (a <= b)
        if keep.any():
            stack.append((level + 1, a[keep], b[keep], differ[keep]))


def _join_up(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions the least position that ``pairs`` connect it to."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _links_of_sorted(max_bits: int):
    """A function of batches in order of bucket and Gray rank to links that connect all near fingerprints in them."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                kept.append(np.stack([batch.column(c).to_numpy() for c in ("bucket", "rest", "print")]))
                if kept[0][0, 0] == kept[-1][0, -1] or sum(k.shape[1] for k in kept) < PAIRS_AT_ONCE // 8:
                    continue
            if not kept:
                continue
            rows = np.concatenate(kept, axis=1)
            # the last bucket may go on in the next batch
            cut = rows.shape[1] if batch is None else int(np.searchsorted(rows[0] == rows[0, -1], True))
            done, kept = rows[:, :cut], [rows[:, cut:]] if cut < rows.shape[1] else []
            same = done[0, 1:] == done[0, :-1]
            done = done[:, np.r_[same, False] | np.r_[False, same]]
            if done.shape[1]:
                root = _join_up(done.shape[1], near_pairs(done[0], done[1], max_bits))
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(done[2][moved]), pa.array(done[2][root[moved]])], ["a", "b"])
    return links


def _with_end(batches: Iterator) -> Iterator:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``print`` within ``max_bits`` bits, which is 2 at most.

    Within a bucket the links form a forest: a dense group yields no more links than members.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("six blocks find fingerprints that differ in at most 2 bits")
    filed = prints.select("print").distinct().mapInArrow(_file_under_blocks, "bucket long, rank long, rest long, print long")
    return (filed.repartition("bucket").sortWithinPartitions("bucket", "rank")
            .mapInArrow(_links_of_sorted(max_bits), "a long, b long"))


def first_of_prints(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, rows, first) for each fingerprint of ``rows`` (``print``, ``member``): how many rows have it, and the least
    ``member`` of all rows connected to it.

    Rows of one fingerprint are summed up before they are shuffled, and links join fingerprints,
    so many exact copies cost no more than one.
    """
    roots = checkpointed(connected_components(near_links(rows, max_bits)))
    firsts = rows.groupBy("print").agg(F.min("member").alias("own"), F.count(F.lit(1)).alias("rows"))
    linked = roots.withColumnRenamed("node", "print").join(firsts, "print")
    groups = linked.groupBy("root").agg(F.min("own").alias("shared"))
    shared = linked.join(groups, "root").select("print", "shared")
    return firsts.join(shared, "print", "left").select("print", "rows", F.coalesce("shared", "own").alias("first"))


def near_duplicate_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``rows`` (``print``, ``member``) with ``first``: the least ``member`` of all rows whose fingerprints are connected.

    Rows of frequent fingerprints stay where they are, so no task meets all rows of one. ``rows`` are read more than once.
    """
    firsts = checkpointed(first_of_prints(rows, max_bits))
    total = firsts.agg(F.sum("rows")).first()[0] or 0
    # fewer than FREQUENT fingerprints can have more than this share of the rows each, so they fit a broadcast
    frequent = F.broadcast(firsts.where(F.col("rows") > total / FREQUENT).drop("rows"))
    others = rows.join(frequent.select("print"), "print", "left_anti").join(firsts.drop("rows"), "print")
    return rows.join(frequent, "print").unionByName(others)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the least id reachable over fingerprints within ``max_bits`` bits, its own
    included. Texts without words, NULL included, have fingerprint zero and are linked like any other.
    Repeated rows stay. A NULL id is never the least one unless its whole component has none.
    """
    prints = checkpointed(documents.select(F.col("doc_id").alias("member"),
                                           fingerprint_column(shingle_words)(utf8("text")).alias("print")))
    return near_duplicate_groups(prints, max_bits).select(
        F.col("member").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the least id, NULL ids last.

    Rows are told apart by id and text; of rows that repeat both, one stays.
    """
    # NULLs within equal structs are equal, so rows without an id are found again as well
    member = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64(F.col("text").isNull(), "text").alias("hash"))
    prints = checkpointed(documents.select(member.alias("member"),
                                           fingerprint_column(shingle_words)(utf8("text")).alias("print")))
    kept = first_of_prints(prints, max_bits).select(F.col("first").alias("member")).distinct()
    found = documents.select(whole_row(documents).alias("row"), member.alias("member")).join(kept, "member", "left_semi")
    place = F.row_number().over(Window.partitionBy("member").orderBy("member"))
    return found.withColumn("place", place).where("place = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
