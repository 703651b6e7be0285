"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Lower-case a label and turn each space into ``_``; nothing is trimmed.

    ``'MEATS'`` and ``'Meats'`` both become ``'meats'``; ``'MEATS '`` becomes
    ``'meats_'``.  Applying it twice equals applying it once.
    """
    return F.translate(F.lower(_col(c)), " ", "_")


def log1p_defined(c: str | Column) -> Column:
    """``ln(1 + x)``, null when ``x`` is null or at most -1."""
    x = _col(c).cast("double")
    return F.when(x > -1.0, F.log1p(x))


def expm1_column(c: str | Column) -> Column:
    """Inverse of :func:`log1p_defined`."""
    return F.expm1(_col(c))


def weekday_monday0(c: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def date_part_columns(c: str | Column = "date") -> dict[str, Column]:
    """Year, month, day of month and weekday (Monday 0) of a date column."""
    d = _col(c)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "weekday": weekday_monday0(d).cast("int"),
    }


def flag_as_int(c: str | Column) -> Column:
    """A boolean as 1/0, keeping null."""
    return _col(c).cast("int")


def cyclical_pair(c: str | Column, period: float, start: float = 0.0) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi (x - start) / period``."""
    angle = (_col(c).cast("double") - F.lit(float(start))) * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0 or null."""
    return F.try_divide(num, F.when(den != 0, den))
