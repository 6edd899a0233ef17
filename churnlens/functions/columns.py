"""Small column expressions: month keys, labels, counts and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_c(col).cast("date"), "month")


def month_label(col: Column | str) -> Column:
    """A month as ``yyyy-MM`` text."""
    return F.date_format(_c(col), "yyyy-MM")


def status_label(flag: Column | str) -> Column:
    """``Churned`` for a true flag, ``Active`` for false, NULL for NULL."""
    f = _c(flag)
    return F.when(f, F.lit("Churned")).when(~f, F.lit("Active"))


def flag_count(flag: Column | str) -> Column:
    """Rows whose flag is true; 0, never NULL, when there are none."""
    return F.count_if(_c(flag).eqNullSafe(True))


def money_mean(col: Column | str) -> Column:
    """Mean of a decimal money column as a double: exact sum over the count
    of non-NULL values, NULL when there are none."""
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative spans become 0 and a
    NULL end point stays NULL."""
    d = F.datediff(_c(end), _c(start)).cast("long")
    return F.when(d < 0, F.lit(0).cast("long")).otherwise(d)
