"""Parse and convert numbers that connectors provide as strings or floating-point values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# A cast alone would also accept 'NaN', 'Infinity' and '12f'.
NUMBER_TEXT = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a value to a finite number. Null or blank input becomes 0, and invalid input becomes null.

    Strings are cast to double. Integers and decimals keep their type to preserve precision.
    """
    if isinstance(data_type, StringType):
        is_number = value.rlike(rf"\A{NUMBER_TEXT}\z")
        is_blank = value.isNull() | ~value.rlike(r"\S")
        return when(is_number, _finite_or_null(value.try_cast("double"))).when(
            is_blank, 0.0
        )
    if isinstance(data_type, (DoubleType, FloatType)):
        return _finite_or_null(coalesce(value, lit(0.0)))
    return coalesce(value, lit(0).cast(data_type))


def truncate_to_long(number: Column) -> Column:
    """Truncate a number toward zero and clamp it to the signed 64-bit range."""
    return coalesce(
        number.try_cast("bigint"), when(number > 0, LONG_MAX).when(number < 0, LONG_MIN)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor))


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) <= sys.float_info.max, number)
