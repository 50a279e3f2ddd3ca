"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Every task packs its vectors into R-trees by sort-tile-recursive order and searches them for all anchors. The smallest and
largest inner product that a box can hold follow from its bounds, coordinate by coordinate. The most promising box is
opened first; boxes outside the wanted scores or strictly below the last kept score stay closed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.session import checkpointed


LEAF_ROWS, FAN_OUT = 512, 8
TREE_ROWS = 1 << 16  # rows that a task holds in one tree
PORTION = 1 << 14  # anchors that are sent to all tasks at once


class Best:
    """The ``size`` best rows with scores from ``low`` to ``high``; equal scores go by the smaller id."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.size, self.floor, self.high = size, low, high
        self.scores = self.ids = np.zeros(0, np.int64)

    def may_grow(self, low: float, high: float) -> bool:
        """Whether a box with scores from ``low`` to ``high`` may hold a row to keep."""
        return high >= self.floor and low <= self.high

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits].astype(np.int64)]), np.concatenate([self.ids, ids[fits]])
            first = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.size:
                self.floor = max(self.floor, self.scores[-1])


def tile_order(points: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Sort-tile-recursive order: cut into slabs along one coordinate, each slab along the next, until slabs fit a leaf.

    Coordinates that spread most come first, since not all of many are reached.
    """
    spread = np.argsort(-points.astype(float).std(0), kind="stable")

    def tile(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1 or depth == len(spread):
            return [rows]
        slabs = int(np.ceil(leaves ** (1 / (len(spread) - depth)) - 1e-9))
        rows, step = rows[np.argsort(points[rows, spread[depth]], kind="stable")], -(-leaves // slabs) * leaf_rows
        return [part for at in range(0, len(rows), step) for part in tile(rows[at:at + step], depth + 1)]

    return np.concatenate(tile(np.arange(len(points)), 0))


class BoxTree:
    """An R-tree over integer vectors, each with an id and a label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        order = tile_order(points, leaf_rows)
        self.ids, self.labels, self.points, self.leaf_rows = ids[order], labels[order], points[order], leaf_rows
        at = np.arange(0, len(ids), leaf_rows)
        self.levels = [(np.minimum.reduceat(self.points, at), np.maximum.reduceat(self.points, at))]
        while len(self.levels[-1][0]) > FAN_OUT:
            low, high = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def search(self, query: np.ndarray, label: int, same: bool, other_than: int | None, wanted: Sequence[Best]) -> None:
        """Adds to each of ``wanted`` the rows that belong to it, of ``label`` or, unless ``same``, of all other labels."""
        queue: list[tuple] = []

        def offer(level: int, first: int, last: int) -> None:
            one, other = self.levels[level][0][first:last] * query, self.levels[level][1][first:last] * query
            lows, highs = np.minimum(one, other).sum(1), np.maximum(one, other).sum(1)
            for node, low, high in zip(range(first, last), lows.tolist(), highs.tolist()):
                heapq.heappush(queue, (-high, level, node, low))

        offer(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            high, level, node, low = heapq.heappop(queue)
            growing = [best for best in wanted if best.may_grow(low, -high)]
            if not growing:
                continue
            if level:
                offer(level - 1, node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0])))
                continue
            rows = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
            fits = (self.labels[rows] == label) == same
            if other_than is not None:
                fits &= self.ids[rows] != other_than
            scores, ids = (self.points[rows] @ query)[fits], self.ids[rows][fits]
            for best in growing:
                best.add(scores, ids)


def _matrix(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.concatenate([np.asarray(v, np.int64) for v in vectors]).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _exact_type(*largest: int, width: int) -> type:
    """The fastest number type in which inner products of ``width`` such components stay exact."""
    bound = width * largest[0] * largest[1]
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _trees(batches: Iterator[pd.DataFrame], width: int, largest_query: int) -> Iterator[BoxTree]:
    held, size = [], 0

    def tree() -> BoxTree:
        rows = pd.concat(held)
        points = _matrix(rows["vector"].tolist(), width)
        kind = _exact_type(largest_query, int(np.abs(points).max(initial=0)), width=width)
        return BoxTree(rows["id"].to_numpy(), rows["label"].to_numpy(), points.astype(kind))

    for batch in batches:
        for at in range(0, len(batch), TREE_ROWS):
            held.append(batch[at:at + TREE_ROWS])
            size += len(held[-1])
            if size >= TREE_ROWS:
                yield tree()
                held, size = [], 0
    if size:
        yield tree()


def _first(frame: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The best ``size`` rows of each key with their rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _mine(vectors: DataFrame, anchors: list, width: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    queries = _matrix([a["vector"] for a in anchors], width)
    largest = int(np.abs(queries).max(initial=0))
    shared = context.broadcast((queries, [(a["id"], a["label"]) for a in anchors]))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, of = shared.value
        best = [Best(positives) for _ in of]
        for tree in _trees(batches, width, largest):
            for query, (name, label), found in zip(queries.astype(tree.points.dtype), of, best):
                tree.search(query, label, True, name, [found])
        yield pd.DataFrame([(i, s, n) for i, b in enumerate(best) for s, n in zip(b.scores, b.ids)], columns=["anchor", "score", "id"])

    found = _first(vectors.mapInPandas(nearest, "anchor int, score long, id long"), ["anchor"], positives).collect()
    pairs = context.broadcast(sorted((r["anchor"], r["rank"], r["id"], r["score"]) for r in found))

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, of = shared.value
        windows: dict[int, list] = {}
        for anchor, _, name, score in pairs.value:
            windows.setdefault(anchor, []).append((name, score, Best(negatives, -(-low * score // 100), high * score // 100)))
        for tree in _trees(batches, width, largest):
            cast = queries.astype(tree.points.dtype)
            for anchor, wanted in windows.items():
                tree.search(cast[anchor], of[anchor][1], False, None, [best for _, _, best in wanted])
        rows = [(anchor, place, of[anchor][0], name, score, s, n) for anchor, wanted in windows.items()
                for place, (name, score, best) in enumerate(wanted) for s, n in zip(best.scores, best.ids)]
        yield pd.DataFrame(rows, columns=["anchor", "place", "anchor_id", "positive_id", "positive_score", "score", "id"])

    rows = vectors.mapInPandas(below, "anchor int, place int, anchor_id long, positive_id long, positive_score long, score long, id long")
    return checkpointed(_first(rows, ["anchor", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    ``vectors`` are (id long, label, vector array<long>); scores are inner products, which must fit 64 bits. An anchor's positives are the best
    ``positives`` rows of its label with another id. Each gets the best ``negatives`` rows of other labels that score ``low`` to ``high`` percent of it.
    Rows with a NULL in id, label or vector take no part. Shorter vectors count as filled up with zeros. Repeated rows are rows of their own.
    """
    known = vectors.select("id", F.col("label").cast("long").alias("label"), "vector").where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    found, held = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"), []
    if not width:
        return found
    for anchor in known.where(is_anchor).toLocalIterator():  # held in portions, however many there are
        held.append(anchor)
        if len(held) == PORTION:
            found, held = found.unionByName(_mine(known, held, width, positives, negatives, low, high)), []
    return found.unionByName(_mine(known, held, width, positives, negatives, low, high)) if held else found


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``, whose components count in steps of 1/256.

    Every seventh label moves on by one, which stands for labels that disagree with the vectors. Rows with components that are no finite number are left out.
    """
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = rows.where(f"embedding IS NOT NULL AND {finite}").select(
        F.col("vec_id").alias("id"), F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return mine_hard_negatives(vectors, F.col("id") % 100 == 0)
