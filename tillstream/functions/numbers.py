"""Column expressions for amounts, quantities and percentages, using exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(text: str) -> Column:
    """Parse a monetary amount with up to 12 integer digits and 2 decimal places; return null if invalid."""
    return F.expr(
        rf"IF({text} RLIKE r'\A-?\d{{1,12}}(\.\d\d?)?\z', try_cast({text} AS DECIMAL(14, 2)), NULL)"
    )


def quantity(text: str) -> Column:
    """Parse a quantity of 1 to 9 digits; return null if invalid."""
    return F.expr(rf"IF({text} RLIKE r'\A\d{{1,9}}\z', try_cast({text} AS INT), NULL)")


def epoch_millis(text: str) -> Column:
    """Parse epoch milliseconds of 1 to 13 digits; return null if invalid."""
    return F.expr(
        rf"IF({text} RLIKE r'\A\d{{1,13}}\z', try_cast({text} AS BIGINT), NULL)"
    )


def per_mille(numerator: str, denominator: str) -> Column:
    """Return the ratio in thousandths, rounded half up, or 0 if the denominator is 0."""
    return F.expr(
        f"coalesce((2000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0), 0)"
    )


def remaining_percent(share_per_mille: str) -> Column:
    """Return the complement of a per-mille share as an integer percentage, rounded half up."""
    return F.expr(f"(1005 - ({share_per_mille})) div 10")
