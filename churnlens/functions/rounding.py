"""Rounding rules used by the dashboard figures.

Two rules appear in the figures:

* half away from zero (SQL ``ROUND`` on a double): 6.25 -> 6.3
* half to even on the scaled value (NumPy style): 6.25 -> 6.2

Both scale the double by ``10**digits`` first and round the scaled value to
an integer, which is how the dashboard figures are defined.  Spark's own
``round(x, d)`` and ``bround(x, d)`` round the decimal text of ``x`` instead
and disagree on values such as 23/40 at two places, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the scaled double."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves to even, on the scaled double."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
