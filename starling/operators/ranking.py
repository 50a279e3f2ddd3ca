"""Top-k with ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose rank by ``value_col`` (descending) is at most ``k``.

    rank = 1 + the number of rows with a strictly greater value, so ties share
    a rank and a tie at the boundary can return more than ``k`` rows. The
    ``k``-th largest value is found with a distributed top-k (each partition
    keeps its own ``k`` best before they are merged); only the rows at or
    above it are ranked, so the final window sees about ``k`` rows, never the
    whole input.
    """
    values = df.where(F.col(value_col).isNotNull())
    kth = values.select(value_col).orderBy(F.col(value_col).desc()).limit(k).agg(F.min(value_col))
    candidates = values.where(F.col(value_col) >= kth.scalar())
    w = Window.orderBy(F.col(value_col).desc())
    return candidates.withColumn("rank", F.rank().over(w).cast("int"))
