"""Strict parsing of numeric strings, and exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    try_subtract,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from tallyhouse.schemas import LONG, MONEY_SUM

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,3})?\z"
_NUMBER_PARTS_PATTERN = r"\A(-?)([0-9]+)\.?([0-9]*)[eE]?([-+]?[0-9]*)\z"
_MAX_PADDING = 10_000


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is invalid or out of range.

    Unlike a plain cast, this rejects whitespace-padded numbers. Decimals are rounded half up.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (IntegralType, DecimalType)):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        # Reference the input only once to avoid re-evaluating an expensive expression.
        text = get(regexp_extract_all(text, lit(pattern), 0), 0)
    return text.try_cast(data_type.simpleString())


def as_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer, returning null if it is invalid."""
    return try_cast_strict(text, LONG)


def plain_number(text: Column) -> Column:
    """Normalize a JSON number of any length to plain decimal notation without redundant zeros.

    Scientific notation is used only when padding would take more than 10,000 zeros.
    """
    sign, int_part, fraction, exp_text = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    significant = ltrim(concat(int_part, fraction), lit("0"))
    digits = rtrim(significant, lit("0"))
    exponent = when(exp_text == "", 0).otherwise(exp_text.try_cast("int")).cast("long")
    point_pos = length(significant) - length(fraction) + exponent
    point_pos_int = point_pos.try_cast("int")
    unsigned = (
        when(
            F.abs(point_pos) > _MAX_PADDING,
            concat(lit("0."), digits, lit("e"), point_pos),
        )
        .when(
            point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos_int), digits)
        )
        .when(point_pos >= length(digits), rpad(digits, point_pos_int, "0"))
        .otherwise(overlay(digits, lit("."), point_pos_int + 1, 0))
    )
    return (
        when(text.rlike(r"\A[0-9]+\.[0-9]+\z"), regexp_replace(text, r"\.?0*\z", ""))
        .when(digits == "", "0")
        .otherwise(coalesce(concat(sign, unsigned), text))
    )


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right``, clamped to the 64-bit integer range on overflow."""
    clamped = when(left > right, 2**63 - 1).when(left < right, -(2**63))
    return coalesce(try_subtract(left, right), clamped)


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def sum_counts(value: Column | str) -> Column:
    """Sum integers, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM)
