"""Cleaned views of the raw feeds, and time-based review statistics.

The feeds deliver an order again when it is redelivered (an identical row) or corrected (a later
``ingested_at`` with a changed amount or product), and reviews can be submitted twice. These
operators reduce each order to its newest version and each review to one row, with aggregations
that Spark combines map-side, so repeated keys never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.operators.skew import salted_join
from review_insights.operators.summary import customer_summary

ORDER_VALUE_COLUMNS = ["customer_id", "product", "order_date", "amount"]


def orders_latest_version(orders_feed: DataFrame) -> DataFrame:
    """One row per ``order_id``: the version with the latest ``ingested_at`` (further ties go to
    the larger values, so the choice is repeatable). Rows without an order id cannot be matched to
    a version and are kept, minus exact repeats."""
    columns = schemas.ORDERS_FEED.fieldNames()
    newest = F.max(F.struct("ingested_at", *ORDER_VALUE_COLUMNS)).alias("_v")
    keyed = (
        orders_feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(newest)
        .select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_VALUE_COLUMNS], F.col("_v.ingested_at").alias("ingested_at"))
    )
    unkeyed = orders_feed.where(F.col("order_id").isNull()).select(*columns).dropDuplicates()
    return keyed.select(*columns).unionByName(unkeyed)


def reviews_deduplicated(reviews_feed: DataFrame) -> DataFrame:
    """Reviews with resubmissions collapsed: one row per distinct review content (order, customer,
    product, text and date, nulls equal), with the earliest ``ingested_at``."""
    content = schemas.REVIEWS.fieldNames()
    return reviews_feed.groupBy(*content).agg(F.min("ingested_at").alias("ingested_at"))


def customer_summary_clean(orders_feed: DataFrame) -> DataFrame:
    """The customer summary over :func:`orders_latest_version`: redelivered orders count once and
    corrected orders count at their newest amount."""
    return customer_summary(orders_latest_version(orders_feed))


def product_sentiment_trend(enriched: DataFrame) -> DataFrame:
    """Per product and review month (first day of the month): reviews, negative reviews and the
    negative share among judged reviews. Null products and undated reviews form groups of their
    own."""
    month = F.trunc(F.to_date("review_date"), "month").alias("review_month")
    agg = enriched.groupBy("product", month).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment") == F.lit("negative")).alias("negative_reviews"),
        F.count("sentiment").alias("_judged"),
    )
    return agg.select(
        "product",
        "review_month",
        "reviews",
        "negative_reviews",
        F.when(F.col("_judged") > 0, F.col("negative_reviews") / F.col("_judged")).cast("double").alias("negative_share"),
    )


def daily_review_sentiment(enriched: DataFrame) -> DataFrame:
    """Per review day: reviews, negative reviews and the negative share among judged reviews.
    Reviews without a date form one null day."""
    day = F.to_date("review_date").alias("review_day")
    agg = enriched.groupBy(day).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment") == F.lit("negative")).alias("negative_reviews"),
        F.count("sentiment").alias("_judged"),
    )
    return agg.select(
        "review_day",
        "reviews",
        "negative_reviews",
        F.when(F.col("_judged") > 0, F.col("negative_reviews") / F.col("_judged")).cast("double").alias("negative_share"),
    )


def customer_review_latency(orders_feed: DataFrame, reviews: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per reviewing customer: reviews matched to their order (same order id and customer) and
    an estimate of the median whole days from order to review, within 1/``accuracy`` rank error.

    The order side is first reduced to one version per order, so the join on ``order_id`` is
    one-to-one on that side and no customer's reviews are multiplied.
    """
    orders = orders_latest_version(orders_feed).where(F.col("order_id").isNotNull()).select("order_id", F.col("customer_id").alias("_oc"), "order_date")
    dated = reviews.where(F.col("order_id").isNotNull() & F.col("review_date").isNotNull())
    # Copies of one review all carry the same order id; a heavily repeated one is salted.
    matched = salted_join(dated, orders, "order_id", "inner").where(F.col("customer_id") == F.col("_oc"))
    days = F.date_diff(F.to_date("review_date"), F.to_date("order_date"))
    return matched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("matched_reviews"),
        F.percentile_approx(days, 0.5, accuracy).cast("long").alias("median_days_to_review"),
    )


def repeat_purchase_after_complaint(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per customer with a dated negative review: the date of the first one, how many of their
    orders were placed after it, and the whole days until the first such order (null when none).

    An order that was delivered again or corrected counts once, at its newest version. Each
    complaining customer is reduced to one row before it meets the orders, and a customer with a
    large share of the orders is spread over several join tasks.
    """
    complaints = (
        enriched.where((F.col("sentiment") == F.lit("negative")) & F.col("customer_id").isNotNull() & F.col("review_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("review_date").alias("first_complaint"))
    )
    placed = orders_latest_version(orders).where(F.col("customer_id").isNotNull()).select("customer_id", "order_date")
    later = salted_join(placed, complaints, "customer_id", "inner").where(F.col("order_date") > F.col("first_complaint"))
    after = later.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_after"), F.min("order_date").alias("_next"))
    return complaints.join(after, "customer_id", "left").select(
        "customer_id",
        "first_complaint",
        F.coalesce("orders_after", F.lit(0)).cast("long").alias("orders_after"),
        F.date_diff(F.to_date("_next"), F.to_date("first_complaint")).cast("long").alias("days_to_next_order"),
    )


# What the cleaned feeds and the clean summary compute, as SQL over the raw feeds (used to test them).
ORDERS_LATEST_VERSION_SQL = """
SELECT order_id, customer_id, product, order_date, amount, ingested_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
                 order_date DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM bronze_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT DISTINCT order_id, customer_id, product, order_date, amount, ingested_at FROM bronze_orders WHERE order_id IS NULL
"""

REVIEWS_DEDUPLICATED_SQL = """
SELECT order_id, customer_id, product, review_text, review_date, min(ingested_at) AS ingested_at
FROM bronze_reviews
GROUP BY order_id, customer_id, product, review_text, review_date
"""

CUSTOMER_SUMMARY_CLEAN_SQL = f"""
WITH latest AS ({ORDERS_LATEST_VERSION_SQL}),
g AS (
    SELECT customer_id,
           count(order_id) AS total_orders,
           sum(CAST(amount AS DECIMAL(18, 2))) AS spend,
           sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
           count(amount) AS n,
           max(order_date) AS last_order_date
    FROM latest
    GROUP BY customer_id
)
SELECT customer_id,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(spend AS DOUBLE) AS total_spend,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_order_value,
       last_order_date
FROM g
"""
