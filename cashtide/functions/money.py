"""Parse, aggregate and format amounts. Sums use decimals, so they do not depend on row order."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    contains,
    count,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    substring,
    transform,
    try_divide,
    when,
)

from cashtide.functions.columns import ColumnOrName, as_column
from cashtide.functions.text import PADDING, trim_padding

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
AMOUNT_TEXT_WIDTH = 15

# Spark's casts also accept "1d", "NaN" and hexadecimal, so input must match this pattern first.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def total(amount: ColumnOrName) -> Column:
    """Return the aggregate sum of the amounts, or 0 instead of null when there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def mean(amount: ColumnOrName) -> Column:
    """Return the aggregate mean as a double. ``avg`` would limit a decimal mean to six places."""
    return ratio(F.sum(amount), count(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def floor_at_zero(amount: ColumnOrName) -> Column:
    """Clip negative amounts to 0, preserving nulls."""
    amount = as_column(amount)
    return when(amount < 0, 0).otherwise(amount)


def cash_need(amount: ColumnOrName) -> Column:
    """Return the cash required for a forecast amount, treating negative or null amounts as 0."""
    return greatest(amount, lit(0))


def round_amount(amount: ColumnOrName, places: int = 0) -> Column:
    """Round half to even (banker's rounding), so 2.5 becomes 2 and 3.5 becomes 4."""
    return bround(amount, places)


def format_amount(amount: ColumnOrName) -> Column:
    """Format as right-aligned whole units with thousands separators, never truncating the text."""
    text = format_number(amount, 0)
    return lpad(text, greatest(length(text), lit(AMOUNT_TEXT_WIDTH)), " ")


def parse_cents(text: ColumnOrName) -> Column:
    """Parse a decimal rounded to the nearest cent, returning null on invalid input or overflow."""
    text = as_column(text)
    has_exponent = text.contains("e") | text.contains("E")
    # The decimal cast would expand "1e-999999999" digit by digit, and it rejects "0e99".
    rounds_to_zero = has_exponent & (F.abs(text.try_cast("double")) < 0.001)
    amount = when(rounds_to_zero, 0).otherwise(text.try_cast(AMOUNT))
    return when(text.rlike(rf"\A{_NUMBER}\z"), amount)


def parse_typed_amounts(cells: ColumnOrName) -> Column:
    """Parse an array of manually entered amounts as doubles, with null for any non-finite or invalid cell.

    Every comma is treated as a thousands separator, so "1.234,56" parses as 1.23456.
    """

    def parse_number(cell: Column) -> Column:
        text = replace(cell, lit(","))
        # Fast path: if a cell starts with 1-9 and ends in a digit, the cast only accepts decimal
        # notation, so most cells skip the regex.
        ends_in_digit = contains(lit(digits), substring(cell, -1, 1))
        is_safe_to_cast = (cell >= "1") & (cell < ":") & ends_in_digit
        trimmed = regexp_extract(text, rf"\A[{PADDING}]*+({_NUMBER})[{PADDING}]*+\z", 1)
        return when(is_safe_to_cast, text).when(cell != "", trimmed).try_cast("double")

    numbers = transform(cells, parse_number)
    return transform(numbers, lambda value: when(F.abs(value) < float("inf"), value))


def is_amount_present(cell: ColumnOrName) -> Column:
    """Check whether an amount cell contains anything besides commas and padding."""
    return trim_padding(replace(cell, lit(","))) != ""
