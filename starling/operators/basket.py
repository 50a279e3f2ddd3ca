"""Co-occurrence counts of item pairs within baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one basket handled together when pairing; a larger basket is cut
# into blocks of about this size and its block pairs go to different tasks.
DEFAULT_BLOCK_ITEMS = 512


def pair_counts(baskets: DataFrame, basket_col: str, item_col: str, min_baskets: int,
                block_items: int = DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Unordered item pairs ``(item_a < item_b)`` found together in at least ``min_baskets`` baskets.

    Returns ``item_a, item_b, baskets, baskets_a, baskets_b``. Items in fewer
    than ``min_baskets`` baskets cannot be in such a pair and are dropped
    first. Each basket's items are hashed into ``ceil(n / block_items)``
    blocks and the pairing join is keyed on (basket, block, block), so one
    very large basket is spread over many tasks of bounded size; every pair
    is still formed exactly once, and the pair counts are combined map-side.
    """
    items = baskets.select(basket_col, item_col).where(F.col(item_col).isNotNull()).distinct()
    item_freq = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("n"))
    frequent = item_freq.where(F.col("n") >= min_baskets)
    kept = items.join(frequent.select(item_col), item_col, "left_semi")
    sizes = kept.groupBy(basket_col).agg(F.count(F.lit(1)).alias("_size"))
    blocked = kept.join(sizes.where(F.col("_size") >= 2), basket_col, "inner").select(
        basket_col, item_col,
        F.ceil(F.col("_size") / F.lit(block_items)).cast("int").alias("_nb"),
    ).withColumn("_blk", F.pmod(F.xxhash64(item_col), F.col("_nb")).cast("int"))
    other_blocks = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select(basket_col, F.col(item_col).alias("item_a"), F.col("_blk").alias("_ba"),
                          other_blocks.alias("_bb"))
    right = blocked.select(basket_col, F.col(item_col).alias("item_b"), F.col("_blk").alias("_bb"),
                           other_blocks.alias("_ba"))
    pairs = left.join(right, [basket_col, "_ba", "_bb"], "inner").where(F.col("item_a") < F.col("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_baskets
    )
    fa = frequent.select(F.col(item_col).alias("item_a"), F.col("n").alias("baskets_a"))
    fb = frequent.select(F.col(item_col).alias("item_b"), F.col("n").alias("baskets_b"))
    return counts.join(fa, "item_a", "inner").join(fb, "item_b", "inner").select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b"
    )
