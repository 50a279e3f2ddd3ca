"""Type 2 history: one row per period in which tracked values stayed the same."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.scalars import utc_date
from starling.operators.dedup import distinct_versions, latest_per_key


def change_periods(
    df: DataFrame,
    key: str,
    tracked: Mapping[str, Column],
    carried: Mapping[str, Column] | None = None,
    version_col: str = "ingestion_timestamp",
) -> DataFrame:
    """Periods of unchanged ``tracked`` values per key, with ``valid_from``, ``valid_to`` and ``is_current``.

    Versions are the distinct ``version_col`` values of a key (repeated
    landings count once). A period starts at the first version and at each
    version whose tracked values differ from the previous version's, NULL
    equal only to NULL. ``carried`` columns are taken from a period's first
    version. The window holds the versions of one key, which is bounded by
    the number of loads, not by the data.
    """
    carried = carried or {}
    versions = distinct_versions(df, key, version_col).select(
        key, version_col,
        *[c.alias(n) for n, c in tracked.items()],
        *[c.alias(n) for n, c in carried.items()],
    )
    w = Window.partitionBy(key).orderBy(version_col)
    changed = F.lit(False)
    for n in tracked:
        changed = changed | ~F.col(n).eqNullSafe(F.lag(n).over(w))
    starts = versions.withColumn("_start", (F.row_number().over(w) == 1) | changed).where("_start")
    return starts.select(
        key, *tracked, *carried,
        F.col(version_col).alias("valid_from"),
        F.lead(version_col).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def current_until(versions: DataFrame, key: str, order_col: str = "ingestion_timestamp") -> DataFrame:
    """Adds ``current_until``, when the key's next version landed; NULL for the newest.

    Of copies of a version all but one last no time at all, so a moment meets one row of each key at most.
    """
    return versions.withColumn("current_until", F.lead(order_col).over(Window.partitionBy(key).orderBy(order_col)))


# Bounds of the first and the last period of a history by days.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def daily_periods(versions: DataFrame, key: str, tracked: Mapping[str, Column], carried: Mapping[str, Column] | None = None) -> DataFrame:
    """Periods of days with unchanged ``tracked`` values per key, so that any date from ``FIRST_DAY`` on meets exactly one.

    A day has the values of the newest version landed by its end (UTC); days before the first landing have those of that
    first day. A period holds the dates from ``valid_from`` to before ``valid_to``.
    """
    daily = latest_per_key(versions.withColumn("_day", utc_date("ingestion_timestamp")), [key, "_day"])
    periods = change_periods(daily, key, tracked, carried, "_day")
    first = F.row_number().over(Window.partitionBy(key).orderBy("valid_from"))
    return periods.withColumn("version", first).withColumn(
        "valid_from", F.when(F.col("version") == 1, F.lit(FIRST_DAY)).otherwise(F.col("valid_from"))).withColumn(
        "valid_to", F.coalesce("valid_to", F.lit(LAST_DAY)))
