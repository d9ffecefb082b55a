"""Strict number parsing: bad text becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional minus, digits, optional fraction.  No
# spaces, signs, exponents, grouping commas or second dots.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_INT_TEXT = r"^[0-9]+\z"

# Money is summed as an exact decimal so totals do not depend on the order in
# which partitions are combined.
MONEY_TYPE = "decimal(30,10)"


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def is_unsigned_int_text(text: Column) -> Column:
    return F.coalesce(text.rlike(UNSIGNED_INT_TEXT), F.lit(False))


def decimal_text_to_double(text: Column) -> Column:
    """The nearest double for decimal text; null for anything else."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def decimal_text_to_money(text: Column) -> Column:
    return F.when(is_decimal_text(text), text.try_cast(MONEY_TYPE))


def _sum_exactly(money: Column, amount: Column) -> Column:
    """The exact sum of ``money`` plus that of the ``amount`` values too large for it, as a double."""
    exact, larger = F.sum(money).cast("double"), F.sum(F.when(money.isNull(), amount))
    return F.coalesce(exact + larger, exact, larger)


def sum_money(amount: Column) -> Column:
    """Sum of numbers as a double, exact for all that fit the money type."""
    return _sum_exactly(amount.try_cast(MONEY_TYPE), amount.cast("double"))


def sum_decimal_text(text: Column) -> Column:
    """Sum of the decimal numbers among some texts, exact for all that fit the money type."""
    return _sum_exactly(decimal_text_to_money(text), decimal_text_to_double(text))
