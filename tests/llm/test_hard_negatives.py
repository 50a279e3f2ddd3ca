import math
import random

import numpy as np

from starling.llm import hard_negatives


def plain_negatives(rows):
    """Every row compared with every anchor, as the query describes it."""
    known = []
    for name, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known.append((name, (label + 1) % 10 if name % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    out = []
    for name, label, vector in known:
        if name % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, its) for i, its, other in known)
        for p, positive, _ in [r for r in scored if r[1] != name and r[2] == label][:5]:
            fits = [(n, i) for n, i, its in scored if its != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(name, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(hard_negatives, "PORTION", 3)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    draw = random.Random(6)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)], draw.randint(0, 3)) for i in range(900)]
    rows += [(1000, None, 1), (1100, [1.0, None, 0.0, 0.0], 1), (1200, [float("nan"), 1.0, 1.0, 1.0], 2), (1300, [0.1] * 4, None),
             (1400, [float("inf")] * 4, 1), (1500, [], 1), (1600, [0.5, 0.5], 1), (-100, [1.0] * 4, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{scratch_dir}/embeddings.parquet")
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives.embedding_hard_negatives(spark, scratch_dir).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows) and len(found) > 300


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<long>, `a.b` int")
    assert hard_negatives.mine_hard_negatives(empty, empty.id % 2 == 0).count() == 0


def test_closed_boxes_hold_nothing_better():
    draw = np.random.default_rng(7)
    centres = draw.integers(-200, 200, (30, 8))
    points = (centres[draw.integers(0, 30, 6000)] + draw.integers(-9, 9, (6000, 8))).astype(np.float64)
    tree, opened = hard_negatives.BoxTree(np.arange(6000), draw.integers(0, 4, 6000), points, 50), []
    for query in points[:40]:
        best = hard_negatives.Best(7, 1000, 90000)
        add, calls = best.add, []
        best.add = lambda scores, ids: (calls.append(1), add(scores, ids))
        tree.search(query, 1, False, None, [best])
        scores = tree.points @ query
        fits = np.flatnonzero((tree.labels != 1) & (scores >= 1000) & (scores <= 90000))
        first = fits[np.lexsort((tree.ids[fits], -scores[fits]))][:7]
        assert best.ids.tolist() == tree.ids[first].tolist()
        opened.append(len(calls))
    assert np.mean(opened) < 60  # of 120 leaves


def test_large_components_stay_exact(spark):
    rows = [(0, 1, [3 * 10**8, 7]), (1, 1, [3 * 10**8, 11]), (2, 2, [2 * 10**8, 13]), (3, 2, [2 * 10**8, 14])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "id long, label int, vector array<long>"), "id = 0").collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 1, 3, 9 * 10**16 + 77, 6 * 10**16 + 98), (0, 1, 2, 2, 9 * 10**16 + 77, 6 * 10**16 + 91)]
