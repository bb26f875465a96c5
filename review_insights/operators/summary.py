"""Order summaries: the silver customer table and its per-product counterpart.

One ``groupBy().agg()`` each. Every aggregate is algebraic (counts, a long sum of cents, a max),
so Spark combines map-side before the shuffle and a hot key, such as one reseller account holding
a tenth of all orders, reaches the exchange as one partial row per map task, not as its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions.money import cents_to_amount, rounded_mean, to_cents


def _order_summary(orders: DataFrame, key: str) -> DataFrame:
    partial = orders.groupBy(key).agg(
        F.count("order_id").alias("total_orders"),
        F.sum(to_cents("amount")).alias("_cents"),
        F.count("amount").alias("_n_amounts"),
        F.max("order_date").alias("last_order_date"),
    )
    return partial.select(
        key,
        "total_orders",
        cents_to_amount("_cents").alias("total_spend"),
        rounded_mean("_cents", "_n_amounts").alias("avg_order_value"),
        "last_order_date",
    )


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders with an id, total spend, mean order value and latest order date.

    Customers are compared exactly (case and spaces matter); null customer ids form one group.
    ``total_orders`` counts rows with a non-null ``order_id``, repeats included. Spend and mean
    use the non-null amounts only (the mean divides by their own number), rounded half away from
    zero to cents; both are null when a customer has no amount.
    """
    return _order_summary(orders, "customer_id")


def product_summary(orders: DataFrame) -> DataFrame:
    """Per product, the same four figures as :func:`customer_summary`."""
    return _order_summary(orders, "product")


# What the summaries compute, as SQL over the bronze orders table (used to test them).
_SUMMARY_SQL = """
WITH g AS (
    SELECT {key},
           count(order_id) AS total_orders,
           sum(CAST(amount AS DECIMAL(18, 2))) AS spend,
           sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
           count(amount) AS n,
           max(order_date) AS last_order_date
    FROM bronze_orders
    GROUP BY {key}
)
SELECT {key},
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(spend AS DOUBLE) AS total_spend,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_order_value,
       last_order_date
FROM g
"""
CUSTOMER_SUMMARY_SQL = _SUMMARY_SQL.format(key="customer_id")
PRODUCT_SUMMARY_SQL = _SUMMARY_SQL.format(key="product")
