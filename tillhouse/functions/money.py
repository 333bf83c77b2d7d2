"""Exact arithmetic on quantities and money. Sums use integers or decimals, so they do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def percent_of(value: Column, percent: Column) -> Column:
    """Calculate an exact percentage of ``value``, without truncation or rounding."""
    return value * percent * lit(Decimal("0.01"))


def whole_percent_of(units: Column, percent: Column) -> Column:
    """Calculate a percentage of ``units``, truncated toward zero: 15 percent of 7 is 1, and of -7 is -1."""
    return call_function("div", units * percent, lit(100))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting. Apply this last, after all arithmetic."""
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
