"""Exact integer arithmetic, so that totals and thresholds don't depend on row order or floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"


def cents(amount_col: str) -> Column:
    """Convert a monetary column to integer cents, rounding its decimal representation half away from zero.

    Only amounts near a half cent use the slower decimal cast.
    """
    float_cents = f"rint({amount_col} * 100)"
    decimal_cents = f"cast({amount_col} AS decimal(19, 2)) * 100"
    return F.expr(
        f"if(abs({amount_col} * 100 - {float_cents}) < 0.4, bigint({float_cents}), bigint({decimal_cents}))"
    )


def cents_to_euros(cents_col: str) -> Column:
    return F.col(cents_col) / 100


def total_cents() -> Column:
    """Sum the revenue of a group of order lines in cents, treating null amounts as 0."""
    return F.sum(F.coalesce(cents("total_sum_euro"), F.lit(0)))


def total_units() -> Column:
    """Sum the units of a group of order lines, net of refunds, treating null counts as 0."""
    return F.expr("sum(coalesce(total_count, 0))")


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert a share to a fraction without binary rounding error: 0.35 gives 35/100 and 1 / 3 exactly one third."""
    return Fraction(share).limit_denominator(1_000_000)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def floor_share(count: Column, share: float | Fraction) -> Column:
    """Return ``floor(count * share)`` for a non-negative count."""
    fraction = as_fraction(share)
    return integer_divide(
        count.cast("bigint") * fraction.numerator, fraction.denominator
    )


def share_at_most(part: Column, total: Column, max_share: float | Fraction) -> Column:
    fraction = as_fraction(max_share)
    return (
        part.cast("bigint") * fraction.denominator
        <= total.cast("bigint") * fraction.numerator
    )


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide and round to the nearest integer, with ties to even. The denominator must be positive."""
    remainder = F.pmod(numerator, denominator)
    quotient = integer_divide(numerator - remainder, denominator)
    return quotient + (remainder * 2 + F.pmod(quotient, 2) > denominator).cast("bigint")
