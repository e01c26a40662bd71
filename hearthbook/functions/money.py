"""Money arithmetic and formatting. Amounts are summed as integer cents, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.columns import as_column

# Budget message formatting: currency sign, progress bar width, and the spent, remaining and overspent blocks.
CURRENCY_SIGN = "₪"
BAR_WIDTH = 20
SPENT_BLOCK = "▓"
LEFT_BLOCK = "░"
OVER_BLOCK = "█"


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount in currency units."""
    return as_column(cents) / 100


def format_amount(cents: Column) -> Column:
    """Format cents as an amount with one decimal place."""
    return _format_tenths(cents, F.lit(10))


def progress_bar(spent_cents: Column, limit_cents: Column) -> Column:
    """Render a progress bar with one block per 5% of the limit, extending past its full width when overspent.

    Returns null if the limit is null or zero.
    """
    spent_blocks = _integer_divide(spent_cents * BAR_WIDTH, F.nullifzero(limit_cents))
    return F.concat(
        F.repeat(F.lit(SPENT_BLOCK), F.least(spent_blocks, F.lit(BAR_WIDTH))),
        F.repeat(F.lit(LEFT_BLOCK), BAR_WIDTH - spent_blocks),
        F.repeat(F.lit(OVER_BLOCK), spent_blocks - BAR_WIDTH),
    )


def progress_text(spent_cents: Column, limit_cents: Column) -> Column:
    """Format spending against a limit, e.g. '1300.3 ₪ / 2600.0 ₪ (50.0%)'. A null or zero limit yields null."""
    return F.concat(
        format_amount(spent_cents),
        F.lit(f" {CURRENCY_SIGN} / "),
        format_amount(limit_cents),
        F.lit(f" {CURRENCY_SIGN} ("),
        _format_tenths(spent_cents * 1000, F.nullifzero(limit_cents)),
        F.lit("%)"),
    )


def _format_tenths(numerator: Column, denominator: Column) -> Column:
    """Format `numerator / denominator` tenths with one decimal place, rounding half away from zero.

    The denominator must be positive. Integer arithmetic keeps rounding exact, and the decimal type avoids negative zero.
    """
    rounding_offset = F.when(numerator < 0, F.negative(denominator)).otherwise(
        denominator
    )
    tenths = _integer_divide(numerator * 2 + rounding_offset, denominator * 2)
    return (tenths * F.expr("0.1BD")).cast("string")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
