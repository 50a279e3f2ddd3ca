"""Row orders for stored tables that are looked up by more than one column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 6
BORDER_ERROR = 0.002


def interleaved_ranks(rows: DataFrame, columns: Sequence[str], bits: int = RANK_BITS) -> Column:
    """A sort key that keeps rows near each other which are near each other in every one of ``columns``.

    Each column's values are ranked by ``2 ** bits`` ranges of about equally many rows, and the key takes the ranks' bits in
    turn, highest first. Files cut along it hold a narrow range of each column, so a filter on any of them skips most
    files. The ranges come from quantile summaries in one pass over numeric columns; NULL ranks lowest.
    """
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    borders = rows.approxQuantile(list(columns), shares, BORDER_ERROR)
    first, *others = (_spread_rank(F.col(column).cast("double"), found, len(columns)) for column, found in zip(columns, borders))
    key = first
    for spread in others:
        key = key * 2 + spread
    return key


def _spread_rank(value: Column, borders: Sequence[float], gap: int) -> Column:
    """How many of ``borders`` are at most ``value``, 0 for NULL, with that number's bits ``gap`` places apart.

    The comparisons halve the borders, and the bits are spread beforehand, so a row costs one comparison for each bit.
    """
    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(sum((low >> bit & 1) << bit * gap for bit in range(low.bit_length()))).cast("long")
        middle = (low + high) // 2
        return F.when(value < borders[middle], within(low, middle)).otherwise(within(middle + 1, high))

    return F.when(value.isNull(), F.lit(0).cast("long")).otherwise(within(0, len(borders)))
