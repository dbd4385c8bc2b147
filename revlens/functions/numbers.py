"""Money and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import strip

MONEY = "decimal(18,2)"


def amount_text(c: Column | str) -> Column:
    """Numeric text ('12000', '12000.00') as money; empty or unreadable gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    s = strip(col)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), s.try_cast(MONEY))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def money_sum(c: Column | str) -> Column:
    """Sum kept as decimal(18,2), 0 when there is nothing to sum."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)
