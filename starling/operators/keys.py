"""Foreign keys and key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A parent key set at or under this many keys is broadcast to the child's tasks
# instead of shuffling the child: 20 million BIGINT keys are about 160 MB.
DEFAULT_BROADCAST_KEYS = 20_000_000


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column; NULL counts as one value."""
    return df.select(col).distinct()


def foreign_key_filter(
    child: DataFrame,
    parent: DataFrame,
    fk_col: str,
    pk_col: str | None = None,
    broadcast_max_keys: int | None = None,
) -> DataFrame:
    """Child rows whose ``fk_col`` equals some ``pk_col`` of the parent.

    A left semi join: child columns only, never more rows than the child, and
    NULL or unknown keys are dropped. With ``broadcast_max_keys`` the parent's
    key set is counted first and broadcast only when it is that small, which
    also keeps a hot child key from piling onto one reducer; otherwise both
    sides are shuffled on the key and adaptive execution may still switch to a
    broadcast or split a skewed partition at run time.
    """
    pk_col = pk_col or fk_col
    keys = parent.select(F.col(pk_col).alias("__starling_pk")).where(F.col("__starling_pk").isNotNull())
    if broadcast_max_keys is not None:
        keys = keys.distinct()
        if keys.count() <= broadcast_max_keys:
            keys = F.broadcast(keys)
    return child.join(keys, child[fk_col] == keys["__starling_pk"], "left_semi")
