"""Headered CSV landings: type inference as the bronze layer does it, or a declared schema with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starling.sources.raw import ENTITIES

# Timestamps in landings: ISO-8601 with microseconds and an offset, e.g. 2023-05-01T12:00:00.123456Z.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT_COL = "_corrupt_record"


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV and infer column types from its contents.

    Short rows are padded with NULL, surplus fields dropped, empty fields are
    NULL. Inference reads the data once more before the load itself.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def csv_landings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven ``<entity>.csv`` landings under ``root``, types inferred."""
    return {e: scan_csv(spark, f"{root.rstrip('/')}/{e}.csv") for e in ENTITIES}


def read_csv_declared(spark: SparkSession, path: str, schema: StructType, work_dir: str,
                      timestamp_format: str = ISO_TIMESTAMP) -> DataFrame:
    """Parse a headered CSV with a declared schema, without an inference pass.

    The CSV is parsed once, every field of every line, into a Parquet table
    under ``work_dir`` (so no later column selection can skip checking a
    field). A line with a wrong field count or a field that does not parse to
    its type is not returned; it is written to ``work_dir/rejects`` as text,
    exactly as it appeared. Returns the parsed rows.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT_COL, StringType())])
    parsed = (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COL)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
    parsed_dir = f"{work_dir.rstrip('/')}/parsed"
    parsed.write.mode("errorifexists").parquet(parsed_dir)
    stored = spark.read.parquet(parsed_dir)
    stored.where(F.col(CORRUPT_COL).isNotNull()).select(F.col(CORRUPT_COL).alias("value")) \
        .write.mode("errorifexists").text(f"{work_dir.rstrip('/')}/rejects")
    return stored.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
