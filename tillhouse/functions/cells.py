"""Parse cell text into typed values. Invalid or out-of-range values become null instead of raising an error.

A cell may have a *kind*, its type in the source file: either ``NUMBER`` or a Spark type name. The kind is
null for untyped formats such as CSV.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, substring_index, when

from tillhouse.functions.times import from_epoch_millis

NUMBER = "number"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*)?\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"
ZERO_PADDED_PATTERN = r"\A0[0-9]+\z"

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, accepting forms like 17.0. Avoids floating-point conversion to preserve precision."""
    return when(
        text.rlike(WHOLE_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds into a ``timestamp_ntz`` in UTC."""
    return from_epoch_millis(whole_number(text))


def is_boolean_string(text: Column) -> Column:
    return lower(text).isin("true", "false")


def parse(text: Column, kind: Column, data_type: str) -> Column:
    """Parse the cell text as ``data_type``. Decimals are rounded half up."""
    if data_type in INTEGRAL_TYPES:
        return whole_number(text, data_type)
    if data_type in FLOAT_TYPES:
        return when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    if data_type.startswith("decimal"):
        return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if data_type == "boolean":
        return when(
            (kind.isNull() | (kind == "boolean")) & is_boolean_string(text),
            text.try_cast("boolean"),
        )
    return text.try_cast(data_type)


def infer_type(text: Column) -> Column:
    """Infer the narrowest type the text can be parsed as: bigint, double, boolean or string."""
    return (
        when(
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), "bigint"
        )
        .when(text.rlike(DECIMAL_PATTERN), "double")
        .when(is_boolean_string(text), "boolean")
        .when(text.isNotNull(), "string")
    )


def infer_lossless_type(text: Column, kind: Column) -> Column:
    """Infer the storage type of a cell outside the declared schema, using string if a cast would lose digits."""
    return (
        when(text.isNull(), None)
        .when(kind != NUMBER, kind)
        .when(text.rlike(ZERO_PADDED_PATTERN), "string")
        .when(whole_number(text).isNotNull(), "bigint")
        .when(kind == NUMBER, "double")
        .when(text.rlike(INTEGER_PATTERN), "string")
        .otherwise(infer_type(text))
    )
