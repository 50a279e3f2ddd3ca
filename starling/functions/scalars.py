"""Column expressions shared by the cleaning rules and the star schema.

Every function returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MICROS_PER_DAY = 86_400_000_000

# Statuses a clean shipment may carry.
ALLOWED_SHIPMENT_STATUSES = ("shipped", "delivered", "late")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A date, alone or with a time of day.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_date(c: str | Column, strict: bool = True) -> Column:
    """Date part of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.

    NULL stays NULL. Text of another shape or that is not a date fails the job when ``strict``
    (independently of the session's ANSI setting), and gives NULL otherwise.
    """
    c = _col(c)
    text = c.cast("string")
    parsed = F.when(text.rlike(DATE_SHAPE) & text.try_cast("timestamp").isNotNull(), text.try_cast("date"))
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable date: "), c.cast("string"))),
    ).otherwise(parsed)


def to_money(c: str | Column, strict: bool = True) -> Column:
    """DECIMAL(10,2), rounded half up from the decimal text the double prints as.

    NaN and infinity give NULL. A finite value that does not fit fails the job
    when ``strict`` and gives NULL otherwise.
    """
    c = _col(c)
    finite = ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    money = c.try_cast(MONEY)
    out = F.when(c.isNull() | ~finite, F.lit(None).cast(MONEY))
    if strict:
        out = out.when(
            money.isNull(),
            F.raise_error(F.concat(F.lit("money value does not fit DECIMAL(10,2): "), c.cast("string"))),
        )
    return out.otherwise(money)


def line_total(qty: str | Column, price: str | Column, strict: bool = True) -> Column:
    """``qty`` times the already rounded ``price`` as DECIMAL(10,2).

    A product that does not fit fails the job when ``strict``.
    """
    qty, price = _col(qty), _col(price)
    product = (qty.cast(DecimalType(10, 0)) * price).try_cast(MONEY)
    if not strict:
        return product
    return F.when(
        qty.isNotNull() & price.isNotNull() & product.isNull(),
        F.raise_error(F.lit("line total does not fit DECIMAL(10,2)")),
    ).otherwise(product)


def fold_text(c: str | Column) -> Column:
    """Lower case after removing leading and trailing U+0020 spaces only.

    Tabs and no-break spaces are kept, so ``'Late\\t'`` stays distinct.
    """
    return F.lower(F.trim(_col(c), F.lit(" ")))


def month_label(c: str | Column) -> Column:
    """A date as ``yyyy-MM``; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def months_between_labels(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, both ``yyyy-MM`` labels."""
    def index(c: Column) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return index(_col(later)) - index(_col(earlier))


def date_parts(d: str | Column) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date, as integers."""
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "quarter": F.quarter(d)}


def date_names(d: str | Column) -> dict[str, Column]:
    """Full English month and weekday names of a date."""
    d = _col(d)
    return {"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")}


def calendar_columns(date_col: str = "date") -> list[Column]:
    """The calendar attributes of a date column, in dimension order."""
    d = F.col(date_col)
    parts, names = date_parts(d), date_names(d)
    return [
        d.alias("date"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        names["month_name"].alias("month_name"),
        names["day_name"].alias("day_name"),
        parts["quarter"].alias("quarter"),
        month_label(d).alias("year_month"),
    ]
