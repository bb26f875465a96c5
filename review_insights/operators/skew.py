"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of a big table
makes one task do a third of the work. :func:`salted_join` first finds the hot keys of the big
(left) side with one key-only aggregate that Spark combines map-side; at most ``1 / fraction`` keys
can qualify, so the list is small and bounded. Rows of hot keys are then spread over ``buckets``
salt values by a hash of the whole row, so a task that runs again gives each row the salt it had, and the other side's rows for those keys are repeated once per salt, so each hot key
is joined by ``buckets`` tasks. Other keys keep salt 0 and are joined as usual. The result is the
same as the plain join for the join types where each left row is matched against all right rows
of its key: inner, left outer, left semi and left anti.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

_SALT = "_salt"
SUPPORTED = ("inner", "left", "left_outer", "left_semi", "left_anti")


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, min_rows: int = 1) -> list:
    """Non-null values of ``key`` holding at least ``fraction`` of the rows of ``df`` (and at least
    ``min_rows`` rows); at most ``1 / fraction`` values, read back as a small list."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    seen = Observation()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).observe(seen, F.sum("_rows").alias("total"))
    top = counts.orderBy(F.desc("_rows")).limit(math.floor(1 / fraction) + 1).collect()
    threshold = max(int(min_rows), fraction * (seen.get["total"] or 0), 1) if top else 0
    return [value for value, rows in top if value is not None and rows >= threshold]


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, buckets: int = 32, fraction: float = 0.01, min_rows: int = 1) -> DataFrame:
    """``left.join(right, key, how)`` with the hot keys of ``left`` spread over ``buckets`` tasks."""
    if how not in SUPPORTED:
        raise ValueError(f"salted joins support {', '.join(SUPPORTED)}, not {how!r}")
    hot = hot_keys(left, key, fraction, min_rows)
    if not hot or buckets < 2:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    spread = left.withColumn(_SALT, F.when(is_hot, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    repeated = right.withColumn(_SALT, F.explode(salts))
    return spread.join(repeated, [key, _SALT], how).drop(_SALT)
