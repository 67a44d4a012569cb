"""Numeric helpers for statistics: missing values are skipped and undefined results are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from riskloom.functions.columns import named


def as_numeric(df: DataFrame, column: str | Column) -> Column:
    """Normalize a column of ``df`` for statistics: NaN becomes null, booleans become 0 and 1.

    Spark treats NaN as greater than any number, so it would otherwise exceed every threshold.
    """
    if isinstance(column, str):
        value = named(column)
        data_type = df.schema[column].dataType
    else:
        value = column
        data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.nanvl(value, F.lit(None).cast(data_type))
    if isinstance(data_type, BooleanType):
        return value.cast("int")
    return value


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient as a double, or null where the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def total(value: str | Column) -> Column:
    """Aggregate: return the sum, or 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean(value: str | Column) -> Column:
    """Aggregate: divide the exact sum by the count. ``avg`` would limit decimals to six places."""
    return safe_divide(F.sum(value), F.count(value))


def sample_std(value: str | Column) -> Column:
    """Aggregate: return the sample standard deviation, exactly 0 when all values are equal.

    Merging partial aggregates can introduce floating-point error even when the variance is zero.
    """
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def round_half_even(value: Column, places: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does: 1.015 gives 1.01."""
    scale = float(10**places)
    return F.rint(value * scale) / scale


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals exactly, discarding the remainder."""
    return F.call_function("div", dividend, divisor)
