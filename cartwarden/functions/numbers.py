"""Numeric parsing, plus sum and ratio expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rpad,
    signum,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *\z"
)
_MAX_BIGINT_DIGITS = 19


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_rupiah(text: Column) -> Column:
    """Parse an amount such as 1500, '1,500' or 'Rp. 1,500'. Return null if it is not a whole number of rupiah."""
    return parse_integer(replace(replace(text, lit("Rp.")), lit(",")))


def truncate_decimal(text: Column) -> Column:
    """Truncate a decimal string such as '-12.7' or '2.5e4' toward zero. Return null on invalid input or bigint overflow.

    The decimal point is shifted within the string, because casting to double or decimal loses precision on long values.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fractional_part), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    num_integer_digits = length(digits) - length(fractional_part) + shift
    truncated = concat(
        sign, rpad(digits, num_integer_digits.cast("int"), "0")
    ).try_cast("bigint")
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when((digits == "") | (num_integer_digits < 1), 0)
        .when(num_integer_digits <= _MAX_BIGINT_DIGITS, truncated)
    )


def total(column: str | Column, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`. Return 0 instead of null when there are no values."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percentage(part_col: str, total_col: str) -> Column:
    """Return 100 * part / total rounded half away from zero to two decimals, or null if the total is 0.

    Rounding uses integer arithmetic, because doubles cannot reliably represent exact ties.
    """
    numerator, denominator = (
        F.abs(col(name).cast("decimal(19,0)")) for name in (part_col, total_col)
    )
    dividend = numerator * 20_000 + denominator
    divisor = denominator * 2
    sign = (signum(part_col) * signum(total_col)).cast("tinyint")
    basis_points = sign * (dividend - dividend % divisor) / divisor
    return when(col(total_col) != 0, basis_points.cast("double") / 100)
