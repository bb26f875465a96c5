"""Approximate per-product statistics with bounded error and bounded memory.

Both use mergeable sketches (HyperLogLog++ and a Greenwald-Khanna quantile summary) that Spark
builds map-side and merges after the shuffle, so a best-selling product is never gathered into
one task: its rows contribute one sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_customers_per_product(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per product: exact order rows and an estimate of distinct non-null customers.

    ``relative_sd`` is the sketch's relative standard deviation; the default keeps estimates within
    5% with overwhelming probability (and exact for small counts). Repeated rows never change it.
    """
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers"),
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per product: the number of non-null amounts and estimates of their 0.5, 0.9 and 0.99
    quantiles. Each estimate is one of the amounts, with rank error at most 1/``accuracy`` of the
    count; all three are null when a product has no amount.

    The default keeps the rank error at 0.1%, ten times inside a 1% budget, while each partial
    sketch stays a few thousand entries per product and task.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("product").agg(F.count("amount").alias("amounts"), q.alias("_q"))
    return agg.select(
        "product",
        "amounts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
