"""Numeric clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so aggregates skip it instead of letting it win or spread."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column) -> Column:
    """True for null or NaN."""
    return c.isNull() | F.isnan(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0 (never an error or infinity)."""
    return F.try_divide(num, F.when(den != 0, den))
