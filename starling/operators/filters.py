"""Row filters used by the value rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive(cols: Sequence[str]) -> Column:
    """True when every column is ``> 0`` as stored; NULL, zero and negatives fail.

    NaN compares greater than every number in Spark, so it passes.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose columns are all ``> 0``."""
    return df.filter(positive(cols))


def filter_allowed_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose column is one of ``values``; NULL and others are dropped."""
    return df.filter(F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
