"""Operators against brute-force statements of what they compute, on rows the tests build."""

import bisect
import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starling.operators.basket import pair_counts
from starling.operators.dedup import latest_per_key
from starling.operators.history import change_periods
from starling.operators.keys import foreign_key_filter
from starling.operators.layout import interleaved_ranks
from starling.operators.ranking import top_k_with_ties


def brute_pairs(baskets, min_baskets):
    items = {b: set(i for bb, i in baskets if bb == b and i is not None) for b, _ in baskets}
    freq = Counter(i for s in items.values() for i in s)
    pairs = Counter(p for s in items.values() for p in itertools.combinations(sorted(s), 2))
    return {(a, b): (n, freq[a], freq[b]) for (a, b), n in pairs.items() if n >= min_baskets}


def test_pair_counts_match_brute_force_with_one_huge_basket(spark):
    rng = random.Random(5)
    rows = [(b, rng.randint(1, 30)) for b in range(1, 200) for _ in range(rng.randint(1, 6))]
    rows += [(0, i) for i in range(1, 40)] + [(0, 3), (7, None)]   # one basket far larger than the block
    got = pair_counts(spark.createDataFrame(rows, "basket BIGINT, item BIGINT"), "basket", "item", 3,
                      block_items=4)
    result = {(r["item_a"], r["item_b"]): (r["baskets"], r["baskets_a"], r["baskets_b"]) for r in got.collect()}
    assert result == brute_pairs(rows, 3)


def test_top_k_keeps_ties_at_the_boundary(spark):
    rows = [(1, 50), (2, 40), (3, 40), (4, 30), (5, None), (6, 30), (7, 10)]
    got = top_k_with_ties(spark.createDataFrame(rows, "id INT, v INT"), "v", 3)
    assert sorted((r["id"], r["rank"]) for r in got.collect()) == [(1, 1), (2, 2), (3, 2)]


def test_top_k_ranks_by_strictly_greater_count(spark):
    rows = [(1, 50), (2, 40), (3, 40), (4, 30), (6, 30), (7, 10)]
    got = top_k_with_ties(spark.createDataFrame(rows, "id INT, v INT"), "v", 4)
    assert sorted((r["id"], r["rank"]) for r in got.collect()) == [(1, 1), (2, 2), (3, 2), (4, 4), (6, 4)]


def test_latest_per_key_is_repeatable_on_ties(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t), (1, "b", t), (2, "x", t), (2, None, t + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "k INT, v STRING, ts TIMESTAMP")
    for parts in (1, 3, 8):
        got = sorted((r["k"], r["v"]) for r in latest_per_key(df.repartition(parts), "k", "ts", tie_break=True)
                     .collect())
        assert got == [(1, "b"), (2, None)]


def test_foreign_key_filter_drops_null_and_unknown_and_never_multiplies(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id INT, fk INT")
    parent = spark.createDataFrame([(10,), (10,), (None,)], "pk INT")
    for limit in (None, 1, 100):
        got = foreign_key_filter(child, parent, "fk", "pk", broadcast_max_keys=limit)
        assert sorted(r["id"] for r in got.collect()) == [1, 4]


def test_change_periods_touch_and_compare_nulls(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [(1, "A", t[0]), (1, "A", t[0]), (1, "A", t[1]), (1, None, t[2]), (1, None, t[3]), (1, "A", t[4]),
            (2, None, t[0])]
    df = spark.createDataFrame(rows, "k INT, city STRING, ingestion_timestamp TIMESTAMP")
    got = sorted((tuple(r) for r in change_periods(df, "k", {"city": F.col("city")}).collect()), key=repr)
    assert got == sorted([(1, "A", t[0], t[2], False), (1, None, t[2], t[4], False), (1, "A", t[4], None, True),
                          (2, None, t[0], None, True)], key=repr)


def test_money_rounding_matches_printed_decimal(spark):
    from starling.functions.scalars import line_total, to_money
    df = spark.createDataFrame([(1.005, 3), (0.004, 1), (2.675, 2), (-1.005, 1)], "p DOUBLE, q INT")
    got = [(r[0], r[1]) for r in df.select(to_money("p"), line_total("q", to_money("p"))).collect()]
    assert got == [(Decimal("1.01"), Decimal("3.03")), (Decimal("0.00"), Decimal("0.00")),
                   (Decimal("2.68"), Decimal("5.36")), (Decimal("-1.01"), Decimal("-1.01"))]


def test_interleaved_ranks_take_the_bits_of_each_rank_in_turn(spark):
    draw = random.Random(8)
    rows = spark.createDataFrame([(draw.choice([None, 3, draw.randrange(500)]), draw.randrange(90)) for _ in range(700)], "a INT, b INT")
    borders = rows.approxQuantile(["a", "b"], [i / 8 for i in range(1, 8)], 0.002)
    ranked = rows.withColumn("key", interleaved_ranks(rows, ["a", "b"], bits=3))
    for row in ranked.collect():
        a, b = (0 if v is None else bisect.bisect_right(found, v) for v, found in zip(row, borders))
        assert row["key"] == int("".join(x + y for x, y in zip(f"{a:03b}", f"{b:03b}")), 2)
    assert "lambda" not in ranked._jdf.queryExecution().toString()  # comparing a value with all borders is slow
