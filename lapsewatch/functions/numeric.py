"""Column helpers for numeric values that may be null, NaN, infinite or stored as strings."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

# Optional sign, ASCII digits with an optional decimal point, optional exponent.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_EPSILON = 1e-300


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def is_binary(name: str) -> Column:
    """Return whether the column value is a binary label (0 or 1)."""
    return col(name).isin(0, 1)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return whether the column value is null or, for floating-point columns, NaN."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_negligible(probability: Column) -> Column:
    """Flush a probability to 0 if it is too close to underflow to be numerically reliable."""
    return when(probability < _EPSILON, 0.0).otherwise(probability)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects '1d', 'inf' and 'NaN'."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_double(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to double, returning null for unparseable values."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, DoubleType):
        return column(name)
    if isinstance(data_type, (NumericType, BooleanType)):
        return column(name).cast("double")
    return parse_number(column(name).cast("string"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
