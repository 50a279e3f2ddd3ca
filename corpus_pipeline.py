"""Turns ``documents`` into a training corpus: five stages, each written and read again before the next.

Each stage takes (spark, docs, source_dir) and returns the documents that stay. All but the last keep the
columns of ``documents``; the last gives one row for each copy that the mix takes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starling.llm import decontaminate, mixing, personal_data, simhash, toxicity
from starling.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that the network finds toxic; it learns from the labelled ones among ``docs``."""
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of ``benchmark``."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    return personal_data.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    return mixing.emit_copies(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus made of ``source_dir``'s ``documents``, stored in a new folder under the session's shared one.

    Each stage's documents stay there beside the result, so a stopped run can be looked into.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
