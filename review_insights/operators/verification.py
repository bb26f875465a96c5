"""Reviews checked against orders, and customers' first weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.operators.skew import salted_join


def verified_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review with ``purchase_check``: whether its order, customer and product belong together.

    ``verified``, else ``other product``, ``other customer`` or ``unknown order``, the first that one
    order row bears out. Values are equal in any case and with any surrounding spaces; null equals
    nothing. The orders are reduced to distinct values before each join, so redelivered and corrected
    orders never multiply a review.
    """
    keys = ("order_id", "customer_id", "product")
    plain = [F.lower(F.trim(k)).alias(f"_{k}") for k in keys]
    known = orders.select(*plain)
    checked = reviews.select(*schemas.REVIEWS.fieldNames(), *plain)
    for n in (3, 2, 1):
        own = [f"_{k}" for k in keys[:n]]
        checked = checked.join(known.select(*own).dropna().distinct().withColumn(f"_match{n}", F.lit(True)), own, "left")
    check = F.when(F.col("_match3"), "verified").when(F.col("_match2"), "other product").when(F.col("_match1"), "other customer").otherwise("unknown order")
    return checked.select(*schemas.REVIEWS.fieldNames(), check.alias("purchase_check"))


def first_days(orders_feed: DataFrame, analytics: DataFrame, days: int = 90) -> DataFrame:
    """Per customer, orders and spend in the first ``days`` days from their first order, and their complaints.

    An order counts at its newest version; rows without an order id count towards spend alone.
    """
    version = F.max(F.struct("ingested_at", "customer_id", "amount", "order_date")).alias("v")
    newest = orders_feed.where("order_id IS NOT NULL").groupBy("order_id").agg(version).select("order_id", "v.customer_id", "v.order_date", "v.amount")
    kept = newest.union(orders_feed.where("order_id IS NULL").select("order_id", "customer_id", "order_date", "amount")).where("customer_id IS NOT NULL")
    first = kept.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    early = salted_join(kept, first, "customer_id", "inner").where(F.col("order_date") < F.col("first_order_date") + F.make_dt_interval(days=F.lit(days)))
    spend = F.round(F.sum(F.col("amount").cast("string").cast("decimal(28,8)")), 2).cast("double")
    figures = early.groupBy("customer_id", "first_order_date").agg(F.count("order_id").alias("orders"), spend.alias("spend"))
    complaints = analytics.select("customer_id", "negative_review_count")
    return figures.join(complaints, "customer_id", "left").select("customer_id", "first_order_date", "orders", "spend", F.coalesce("negative_review_count", F.lit(0)).alias("negative_review_count"))
