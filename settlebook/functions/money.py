"""Column expressions for parsing, rounding and summing monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY = "decimal(18,2)"

# Amount formats. All three patterns ignore leading and trailing ASCII whitespace.
BLANK_PATTERN = r"\A\s*+\z"
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
FORMATTED_AMOUNT_PATTERN = r"\A\s*+\$?(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?\s*+\z"


def money(amount: Column | str) -> Column:
    """Round a decimal column or SQL expression to cents, with ties rounded away from zero."""
    return (expr(amount) if isinstance(amount, str) else amount).cast(MONEY)


def money_sum(amount: str, where: str = "true") -> Column:
    """Sum a SQL expression over rows matching `where`, rounded to cents; 0 if none match."""
    return expr(f"cast(coalesce(sum(if({where}, {amount}, null)), 0) as {MONEY})")


def cents(amount: str) -> Column:
    """Convert a SQL expression to integer cents, which are cheaper to sort and subtract."""
    return expr(f"cast(({amount}) * 100 as bigint)")


def from_cents(amount_cents: str) -> Column:
    """Convert a SQL expression in integer cents to a decimal amount."""
    return money(f"({amount_cents}) * 0.01")


def coerce_amount(text: Column) -> Column:
    """Parse text as a double, defaulting to 0 if it is missing or not a plain number.

    The regex check is needed because a cast alone would also accept `NaN`, `1d` and hexadecimal.
    """
    text = text.cast("string")
    return coalesce(when(text.rlike(NUMBER_PATTERN), text.try_cast("double")), lit(0.0))


def amount_kind(text: Column) -> Column:
    """Classify a raw amount as 'blank', 'parsed', 'formatted' ($1,250.50) or 'unparseable'."""
    return (
        when(text.isNull() | text.rlike(BLANK_PATTERN), "blank")
        .when(text.rlike(NUMBER_PATTERN), "parsed")
        .when(text.rlike(FORMATTED_AMOUNT_PATTERN), "formatted")
        .otherwise("unparseable")
    )


def is_finite(column: str) -> Column:
    """Check whether a floating-point column is neither infinite nor NaN."""
    return expr(f"abs({column}) < double('inf')")


def finite_sum(column: str) -> Column:
    """Sum the finite values of a floating-point column, returning 0 if there are none."""
    return coalesce(F.sum(when(is_finite(column), col(column))), lit(0.0))
