"""NaN-safe aggregates and the project's rounding rules.

Every reported mean skips null *and* NaN values and is rounded to 9 decimals
before it is returned or compared with a threshold; this removes the floating
point noise that partial aggregation over different partitionings introduces.
Two-decimal figures are rounded from that 9-decimal value, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept for every reported mean or deviation.
MEAN_DECIMALS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, with NaN turned into null (null stays null)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def mean9(c: str | Column) -> Column:
    """Mean over non-null, non-NaN values, rounded to 9 decimals; null if none."""
    return F.round(F.avg(finite(c)), MEAN_DECIMALS)


def stddev9(c: str | Column) -> Column:
    """Sample standard deviation over non-null, non-NaN values, 9 decimals.

    Null when fewer than two values exist.
    """
    return F.round(F.stddev_samp(finite(c)), MEAN_DECIMALS)


def round9(c: str | Column) -> Column:
    return F.round(_col(c), MEAN_DECIMALS)


def round2(c: str | Column) -> Column:
    """Two decimals, halves away from zero, taken from the (9-decimal) value.

    Spark rounds a double through its shortest decimal representation, so
    ``1.775`` becomes ``1.78`` as a person would expect.
    """
    return F.round(_col(c), 2)


def above(c: str | Column, threshold: float) -> Column:
    """Strict ``c > threshold`` where null and NaN never qualify.

    Spark orders NaN above every number, so a bare ``>`` would let NaN pass.
    """
    col = _col(c)
    return (col > F.lit(threshold)) & ~F.isnan(col)
