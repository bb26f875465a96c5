"""Exact money arithmetic.

Amounts arrive as doubles with at most two decimals. Summing doubles and rounding the mean of
doubles can land on the wrong side of a half cent, so sums are kept as whole cents in a long
(exact, and cheap to aggregate map-side) and the mean is rounded in integer arithmetic, half
away from zero, which is what rounding the exact decimal values gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Whole cents of an amount with at most two decimals; null stays null."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col * 100).cast("long")


def cents_to_amount(cents: str) -> Column:
    """A cent total back as a double: the nearest double to the exact two-decimal value."""
    return (F.col(cents).cast("double") / F.lit(100.0)).cast("double")


def rounded_mean(cents_sum: str, n: str) -> Column:
    """Mean of ``n`` amounts whose exact sum is ``cents_sum`` cents, rounded half away from zero
    to two decimals; null when ``n`` is zero or null.

    ``div`` is exact integer division, so no intermediate rounding can push a mean that is just
    below a half cent over it.
    """
    return F.expr(
        f"CASE WHEN `{n}` > 0 THEN "
        f"CAST(sign(`{cents_sum}`) * ((2 * abs(`{cents_sum}`) + `{n}`) div (2 * `{n}`)) AS DOUBLE) / 100.0 "
        f"END"
    )
