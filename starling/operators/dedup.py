"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK_COL = "__starling_version_rank"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_col: str = "ingestion_timestamp",
                   newest: bool = True, tie_break: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (the smallest when not ``newest``).

    Landings promise that rows tied on key and ``order_col`` are copies, so
    the order needs no other column and Spark can prune every column the
    caller does not use from the scan. With ``tie_break`` the remaining
    columns, in schema order, descending with NULLs last, decide between
    tied rows that differ, which makes the survivor repeatable even when
    that promise is broken. The ``row_number() == 1`` shape lets Spark keep
    only the top row per key in each map task before the shuffle, so a key
    with very many versions is collapsed map-side instead of landing whole
    on one reducer.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = F.col(order_col).desc_nulls_last() if newest else F.col(order_col).asc_nulls_last()
    rest = [c for c in df.columns if c not in keys and c != order_col] if tie_break else []
    order = [first] + [F.col(c).desc_nulls_last() for c in rest]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK_COL, F.row_number().over(window)).filter(F.col(_RANK_COL) == 1).drop(_RANK_COL)


def distinct_versions(df: DataFrame, keys: str | Sequence[str], order_col: str = "ingestion_timestamp") -> DataFrame:
    """One row per (key, ``order_col``): repeated landings of a version count once."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return latest_per_key(df, [*keys, order_col], order_col)
