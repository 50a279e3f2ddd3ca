"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space separates words; every other byte, UTF-8 included, belongs to a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_row(frame: DataFrame) -> Column:
    """All columns as one struct, which keeps them apart from columns that an operator adds, whatever their names."""
    return F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in frame.columns))


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column, NULL as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def remainder_of_id(modulus: int) -> Column:
    """crc32 of ``doc_id`` as text, modulo ``modulus``; NULL ids count as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, modulus: int, held_out: int,
                    rows_per_class: int) -> DataFrame:
    """(doc_id, text, label) rows to learn from: at most ``rows_per_class`` documents of each label value.

    Documents whose ``remainder_of_id(modulus)`` is ``held_out`` are never taken. The choice follows
    a hash of the id, so reruns take the same rows. Texts are whole, however long.
    """
    known = (labels.where(F.col(label).isin(0, 1) & (remainder_of_id(modulus) != held_out))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    # a sorted limit keeps each task's first rows only, so no task meets all labels of a value
    first = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)]
    chosen = first[0].unionByName(first[1])
    # the sample holds two ids columns of at most 2 * rows_per_class rows, so it fits a broadcast
    return documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
