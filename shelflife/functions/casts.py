"""Safe casts that return null for invalid values instead of failing the job or silently producing a wrong number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    replace,
    rpad,
    split_part,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
)

# An ASCII decimal with optional leading and trailing spaces.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)? *+\z"
)
_PLAIN_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"
_MAX_LONG_DIGITS = 19


def text_to_double(text: Column) -> Column:
    """Parse ``text`` as a finite double. ``NaN``, ``1e999``, ``12,5`` and ``3d`` all return null."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def text_to_long(text: Column) -> Column:
    """Parse ``text`` as a long, truncating toward zero. Return null if the result does not fit in 64 bits.

    Truncation is done on the string. Casting through a double would make adjacent ids above 2**53 collide.
    """
    plain_value = substring_index(text, ".", 1).try_cast("long")
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), plain_value).when(
        text.rlike(_DECIMAL_PATTERN), _extract_integer_part(text)
    )


def _extract_integer_part(text: Column) -> Column:
    """Return the integer part of a valid decimal string, truncating or padding its digits according to the exponent."""
    normalized = translate(text, "E ", "e")
    mantissa = substring_index(normalized, "e", 1)
    exponent = split_part(normalized, lit("e"), lit(2))
    point_position = length(substring_index(mantissa, ".", 1)) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    # Cap the padding: beyond this width the value either overflows or stays zero.
    width = greatest(
        least(point_position, length(text) + _MAX_LONG_DIGITS), lit(0)
    ).cast("int")
    integer_digits = rpad(replace(mantissa, lit(".")), width, "0")
    return (
        concat(integer_digits, lit(".0"))
        .try_cast(DecimalType(_MAX_LONG_DIGITS))
        .try_cast("long")
    )


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null if it cannot be represented."""
    if source_type == target_type:
        return value
    if isinstance(target_type, BooleanType):
        # Spark's boolean cast would also accept "yes", "0" and any number.
        return when(
            value.cast("string").isin("true", "false"), value.cast("string") == "true"
        )
    if isinstance(target_type, NumericType) and not isinstance(
        source_type, NumericType
    ):
        parse = (
            text_to_long if isinstance(target_type, IntegralType) else text_to_double
        )
        value = parse(value.cast("string"))
    return value.try_cast(target_type)
