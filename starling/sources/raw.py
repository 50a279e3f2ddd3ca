"""Raw landing tables: one Parquet table per entity, named ``raw_<entity>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven landed entities, parents before children.
ENTITIES = ("customers", "products", "orders", "order_items", "payments", "shipments", "returns")


def raw_table_name(entity: str) -> str:
    return f"raw_{entity}"


def raw_path(source_dir: str, entity: str) -> str:
    return f"{source_dir.rstrip('/')}/{raw_table_name(entity)}.parquet"


def read_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read one raw landing table as stored."""
    return spark.read.parquet(raw_path(source_dir, entity))


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven raw landing tables keyed by entity word."""
    return {e: read_raw(spark, source_dir, e) for e in ENTITIES}
