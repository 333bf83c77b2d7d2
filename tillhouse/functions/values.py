"""From a typed value to another type. A value that does not fit becomes null; nothing here fails."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    lower,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)

from tillhouse.functions import cells
from tillhouse.functions.times import EPOCH, timestamp_literal

NESTED_TYPES = ("array", "map", "struct")
NUMERIC_TYPES = (*cells.INTEGRAL_TYPES, *cells.FLOAT_TYPES, "decimal")
MAX_DECIMAL_PRECISION = 38


def normalise_value(value: Column, data_type: str) -> Column:
    """The value as the warehouse holds it: NaN is null, and a time is zoneless UTC."""
    if data_type in cells.FLOAT_TYPES:
        return when(~isnan(value), value)
    if data_type == "timestamp":
        return timestamp_add(
            "MICROSECOND", unix_micros(value), timestamp_literal(EPOCH)
        )
    return value.cast("string") if data_type == "void" else value


def cast_to_string(value: Column, data_type: str) -> Column:
    """Whole numbers as plain digits, bytes as hex digits, and nested values as JSON."""
    if data_type.startswith(NESTED_TYPES):
        return to_json(value)
    if data_type in cells.FLOAT_TYPES:
        return coalesce(
            cast_value(value, data_type, "bigint").cast("string"), value.cast("string")
        )
    return lower(F.hex(value)) if data_type == "binary" else value.cast("string")


def cast_value(value: Column, from_type: str, to_type: str) -> Column:
    """A whole number type takes only whole values, so nothing is cut off."""
    if from_type == to_type:
        return value
    if not from_type.startswith(NUMERIC_TYPES) or not to_type.startswith(NUMERIC_TYPES):
        return cells.parse(
            cast_to_string(value, from_type), lit(None).cast("string"), to_type
        )
    if to_type in cells.INTEGRAL_TYPES and from_type not in cells.INTEGRAL_TYPES:
        fits = value < 2.0**63 if from_type in cells.FLOAT_TYPES else lit(True)
        return when(fits & (value.try_cast(to_type) == value), value.try_cast(to_type))
    return value.try_cast(to_type)


def is_lossless_cast(from_type: str, to_type: str) -> bool:
    return common_type({from_type, to_type}) == to_type


def common_type(types: Collection[str]) -> str:
    """A type that holds every value of all the given ones. If there is no other, that is text."""
    types = set(types)
    if len(types) == 1:
        return types.pop()
    if types <= {*cells.INTEGRAL_TYPES}:
        return max(types, key=cells.INTEGRAL_TYPES.index, default="string")
    if types <= {*cells.INTEGRAL_TYPES, *cells.FLOAT_TYPES} - {"bigint"}:
        return "double"
    if all(
        name in cells.INTEGRAL_TYPES or name.startswith("decimal") for name in types
    ):
        whole_digits, scale = map(max, zip(*map(_integer_digits_and_scale, types)))
        return (
            f"decimal({whole_digits + scale},{scale})"
            if whole_digits + scale <= MAX_DECIMAL_PRECISION
            else "string"
        )
    return "timestamp_ntz" if types == {"date", "timestamp_ntz"} else "string"


def _integer_digits_and_scale(exact_type: str) -> tuple[int, int]:
    """How many digits a whole or decimal type has before and after the point."""
    precision, scale = (
        (19, 0)
        if exact_type in cells.INTEGRAL_TYPES
        else map(int, exact_type[8:-1].split(","))
    )
    return precision - scale, scale
