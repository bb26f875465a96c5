"""Ranked selections: unhappy customers for outreach, and top spenders.

Top-k selections are ``orderBy().limit()``, which Spark plans as a per-partition top-k and a
merge of k rows per partition (``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unhappy(analytics: DataFrame, min_negative: int) -> DataFrame:
    return analytics.where(F.col("negative_review_count") >= F.lit(min_negative)).select(
        "customer_id", "negative_review_count"
    )


def unhappy_customers(analytics: DataFrame, min_negative: int = 2, limit: int = 5) -> DataFrame:
    """The ``limit`` customers with the most negative reviews, among those with at least
    ``min_negative``; largest first, ties broken by customer id."""
    return _unhappy(analytics, min_negative).orderBy(F.desc("negative_review_count"), F.asc("customer_id")).limit(limit)


def unhappy_customers_all(analytics: DataFrame, min_negative: int = 2) -> DataFrame:
    """Every customer with at least ``min_negative`` negative reviews, largest count first."""
    return _unhappy(analytics, min_negative).orderBy(F.desc("negative_review_count"), F.asc("customer_id"))


def top_spenders(summary: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` customers with the largest non-null total spend, largest first."""
    return (
        summary.where(F.col("customer_id").isNotNull() & F.col("total_spend").isNotNull())
        .select("customer_id", "total_spend", "total_orders", "avg_order_value")
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
        .limit(limit)
    )


# What top_spenders computes, as SQL over the bronze orders table (used to test it).
TOP_SPENDERS_SQL = """
WITH s AS (
    SELECT customer_id,
           CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend,
           CAST(count(order_id) AS BIGINT) AS total_orders,
           sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
           count(amount) AS n
    FROM bronze_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, total_spend, total_orders,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_order_value
FROM s
WHERE total_spend IS NOT NULL
ORDER BY total_spend DESC, customer_id
LIMIT 5
"""
