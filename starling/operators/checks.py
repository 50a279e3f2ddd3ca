"""Data-quality checks, each in a report form (a DataFrame) and a thin form that raises.

Report forms are lazy single-pass aggregates, so several tables' checks can be
unioned into one job; the thin forms collect only the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType


def combine_one_row(frames: Sequence[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Unions the rows with the other frames' columns as NULL and takes the
    maximum per column, which avoids a cartesian product.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return unioned.agg(*[F.max(c).alias(c) for c in cols])


# --- emptiness ---------------------------------------------------------------

def not_empty_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name`` and whether it holds at least one row; stops at the first row."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows")).select(
        F.lit(table_name).alias("table_name"), "has_rows"
    )


def check_not_empty(df: DataFrame) -> None:
    """Fail when the DataFrame has no rows."""
    if df.isEmpty():
        raise ValueError("check_not_empty failed: DataFrame is empty")


# --- required columns ---------------------------------------------------------

REQUIRED_COLUMNS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("missing", ArrayType(StringType())),
    StructField("extra", ArrayType(StringType())),
    StructField("passed", BooleanType()),
])


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from the columns: exact, case-sensitive, sorted."""
    return sorted(set(required) - set(df.columns))


def required_columns_row(df: DataFrame, table_name: str, required: Sequence[str]) -> tuple:
    missing = missing_columns(df, required)
    extra = sorted(set(df.columns) - set(required))
    return (table_name, missing, extra, not missing)


def required_columns_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: missing and extra column names and whether it passed. Reads no data."""
    rows = [required_columns_row(df, name, req) for name, (df, req) in tables.items()]
    return spark.createDataFrame(rows, REQUIRED_COLUMNS_SCHEMA)


def check_required_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail naming the sorted missing columns."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"check_required_columns failed: missing required columns {missing}")


# --- NULLs ----------------------------------------------------------------------

def null_counts_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table rows and rows with NULL there, from one aggregate.

    NaN is not NULL. An empty table gives 0 and 0.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "rows", f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"
    ).select("table_name", "column_name", "rows", "null_count")


def check_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail with the per-column NULL counts of the columns that have any."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c] > 0}
    if bad:
        raise ValueError(f"check_nulls failed: NULL values found {bad}")


# --- uniqueness -------------------------------------------------------------------

def uniqueness_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, distinct key values (NULL counting as one value) and whether they agree."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(key)).alias("distinct_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_keys",
        (F.col("rows") == F.col("distinct_keys")).alias("passed"),
    )


def check_unique(df: DataFrame, key: str) -> None:
    """Fail when a key value repeats; one NULL passes, two fail."""
    row = uniqueness_report(df, "", key).first()
    if not row["passed"]:
        raise ValueError(
            f"check_unique failed: duplicate values in column {key} ({row['rows']} rows, {row['distinct_keys']} keys)"
        )


# --- row counts ----------------------------------------------------------------------

def row_count_report(source: DataFrame, result: DataFrame) -> DataFrame:
    """One row: the source's and the result's row counts and whether they are equal."""
    counts = combine_one_row([
        source.agg(F.count(F.lit(1)).alias("source_rows")),
        result.agg(F.count(F.lit(1)).alias("fact_rows")),
    ])
    return counts.select("source_rows", "fact_rows", (F.col("source_rows") == F.col("fact_rows")).alias("passed"))


def check_row_count(source: DataFrame, result: DataFrame) -> int:
    """Fail when a build changed the row count; returns the count."""
    row = row_count_report(source, result).first()
    if not row["passed"]:
        raise ValueError(f"check_row_count failed: expected {row['source_rows']} rows, got {row['fact_rows']}")
    return row["fact_rows"]
