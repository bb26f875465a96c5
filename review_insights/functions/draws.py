"""Seeded random draws that depend only on a row's values.

``rand(seed)`` changes with partitioning, so a rerun on a differently split input would give
different rows. These draws hash the seed, a tag naming the draw and every column of the row
(plus a mask of which columns are null, so that nulls in different places differ), giving the
same result for the same row under any partitioning, on any cluster size, in any run.
Identical rows get identical draws; :func:`binomial` draws for all copies of a row at once, so that each
still has its own chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def row_hash(seed: int, tag: str, columns: Sequence[str]) -> Column:
    """A 64-bit hash of the seed, the draw's tag and the row's values."""
    null_mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), null_mask, *[F.col(c) for c in columns])


def uniform(seed: int, tag: str, columns: Sequence[str]) -> Column:
    """A draw uniform on [0, 1), from the top 53 bits of :func:`row_hash`."""
    return F.shiftrightunsigned(row_hash(seed, tag, columns), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, tag: str, columns: Sequence[str], low: int, high: int) -> Column:
    """A whole number uniform on ``low..high``, both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.pmod(row_hash(seed, tag, columns), F.lit(span))).cast("int")


# Up to so many copies get a draw each; the number kept of more follows the normal distribution it tends to.
SINGLE_DRAWS = 1000


def binomial(seed: int, tag: str, columns: Sequence[str], copies: str, p: float) -> Column:
    """How many of a row's ``copies`` are kept if each is with probability ``p``."""
    base, n = row_hash(seed, tag, columns), F.col(copies)
    chance = lambda i: F.shiftrightunsigned(F.xxhash64(base, i), 11).cast("double") / F.lit(_TWO_POW_53)
    each = F.size(F.filter(F.sequence(F.lit(1), F.least(n, F.lit(SINGLE_DRAWS)).cast("int")), lambda i: chance(i) < F.lit(p)))
    normal = F.sqrt(-2 * F.log(1 - chance(F.lit(1)))) * F.cos(2 * F.pi() * chance(F.lit(2)))
    many = F.greatest(F.lit(0), F.least(n, F.round(n * p + F.sqrt(n * (p * (1 - p))) * normal)))
    return F.when(n <= SINGLE_DRAWS, each).otherwise(many).cast("bigint")
