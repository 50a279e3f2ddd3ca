"""Mixing document sources to target weights by systematic sampling.

A source's documents are laid end to end, each as long as its expected number of copies. One
random offset is added, and a document is emitted once for each whole number that its stretch
crosses. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.common import WORD_PATTERN, whole_row

MAX_COPIES = 3
# Parts that each size class of a source is split into, so that one large source spreads over many tasks.
PARTS = 64


def _source_key() -> Column:
    """The source as a key that is never NULL: NULL and the empty name stay apart."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _with_strata(documents: DataFrame, seed: int) -> DataFrame:
    """Each document as ``row`` with its size in words, source key, size class (eight per doubling) and part."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    frame = documents.select(whole_row(documents).alias("row"), "doc_id", "source", size.alias("_mix_size"))
    size_class = F.floor(8 * F.log2(F.col("_mix_size") + 1)).cast("int")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("_mix_size"))
    return (frame.withColumn("_mix_source", _source_key()).withColumn("_mix_class", size_class)
            .withColumn("_mix_order", order)
            .withColumn("_mix_part", F.pmod(F.xxhash64(F.col("_mix_order")), F.lit(PARTS)).cast("int")))


def _targets(totals: DataFrame, max_copies: int) -> DataFrame:
    """Each source's target words from (source key, words): weights 1, 2, 3, repeating, by code point, NULL last.

    Targets are ``share * weight``, cut at ``max_copies`` times the source's words; the cut excess
    goes to the others by weight. Sources that are cut are those with the least words for their
    weight, so running sums in that order give the share left for the rest without a loop.
    """
    # one small row for each source: these windows order sources, not documents
    by_name = Window.orderBy(F.col("_mix_source") == "", "_mix_source")
    everything = Window.partitionBy(F.lit(0))
    by_room = (Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "_mix_source")
               .rowsBetween(Window.unboundedPreceding, -1))
    weighted = (totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
                .withColumn("cap", F.col("source_size") * max_copies))
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_room), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0))
    shared = weighted.withColumn("share", left_words / left_weight)
    fits = F.col("share") * F.col("weight") <= F.col("cap")
    final_share = F.min(F.when(fits, F.struct(F.col("cap") / F.col("weight"), "_mix_source", "share"))).over(everything)
    return (shared.withColumn("final_share", final_share["share"])
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.coalesce(F.col("final_share") * F.col("weight"), F.lit(float("inf")))))
            .select("_mix_source", "source_size", "target"))


def mix_sources(documents: DataFrame, max_copies: int = MAX_COPIES, seed: int = 42) -> DataFrame:
    """``documents`` with how often each is taken so that sources meet their target weights.

    Adds ``size`` (words), ``source_size`` and ``target`` (words of its source, and those it should
    give), ``copies`` (0 to ``max_copies``) and ``taken`` (``copies * size``); columns of these names
    in the input are replaced. Sources in code-point order, NULL last, weigh 1, 2, 3, repeating.
    Documents are laid out by size class, so the words taken stay near the target. The offset
    and the order come from hashes of ``seed``, the id and the size: reruns agree, and repeated rows
    share their source's copies. NULL and empty texts have size 0. An empty table gives no rows.
    """
    documents = documents.drop("size", "source_size", "target", "copies", "taken")
    strata = _with_strata(documents, seed)
    keys = ["_mix_source", "_mix_class", "_mix_part"]
    counted = strata.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("_mix_size").alias("words"))
    # rows that lie before each stratum of its source; strata of a source are bounded in number
    before = Window.partitionBy("_mix_source").orderBy("_mix_class", "_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(*keys, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_mix_before"))
    targets = _targets(counted.groupBy("_mix_source").agg(F.sum("words").alias("source_size")), max_copies)
    plan = starts.join(targets, "_mix_source")

    within = Window.partitionBy(*keys).orderBy("_mix_order", "doc_id")
    placed = strata.withColumn("_mix_place", F.row_number().over(within)).join(plan, keys)
    # offsets are multiples of 1/1024, which a double adds to whole numbers exactly
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_mix_source")), F.lit(1024)) / 1024
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("_mix_before") + F.col("_mix_place")
    copies = F.floor(offset + rate * end) - F.floor(offset + rate * (end - 1))
    return (placed.withColumn("copies", copies.cast("int")).withColumnRenamed("_mix_size", "size")
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("row.*", "size", "source_size", "target", "copies", "taken"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, numbered from 1 in ``copy``, which replaces a column of that name; ``taken`` is then the copy's own words."""
    return (mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("taken", F.col("size")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all ``documents``."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
