"""The gold customer table and review breakdowns built on the enriched reviews.

Reviews are aggregated per customer before they meet the customer summary. The review side is the
larger input and carries the hot customer; aggregating first lets Spark combine map-side, so the
join sees one row per customer on both sides, each already hash-partitioned on ``customer_id`` by
its aggregation. That gives the same rows as joining every review and regrouping, because the
summary has exactly one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.operators.skew import salted_join


def _matchable(reviews: DataFrame) -> DataFrame:
    # A null customer never matches a summary row, so its reviews need not travel.
    return reviews.where(F.col("customer_id").isNotNull())


def review_counts(enriched: DataFrame) -> DataFrame:
    """Per customer: reviews with an order id, and reviews whose sentiment is exactly 'negative'."""
    return _matchable(enriched).groupBy("customer_id").agg(
        F.count("order_id").alias("review_count"),
        F.count_if(F.col("sentiment") == F.lit("negative")).alias("negative_review_count"),
    )


def customer_analytics(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each summary row, unchanged, plus its review and negative-review counts (0 when none).

    Reviews match on equal, non-null ``customer_id``; reviews of customers without orders are
    left out. Repeated review rows count each time.
    """
    counts = review_counts(enriched)
    return summary.join(counts, "customer_id", "left").select(
        *[F.col(c) for c in summary.columns],
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        F.coalesce("negative_review_count", F.lit(0)).cast("long").alias("negative_review_count"),
    )


def customer_sentiment_counts(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per summary row, the matching reviews broken down by sentiment label.

    ``unlabelled_reviews`` counts matching reviews whose sentiment is null.
    """
    sentiment = F.col("sentiment")
    counts = _matchable(enriched).groupBy("customer_id").agg(
        *[F.count_if(sentiment == F.lit(label)).alias(f"{label}_reviews") for label in schemas.SENTIMENTS],
        F.count_if(sentiment.isNull()).alias("unlabelled_reviews"),
    )
    names = [f"{label}_reviews" for label in schemas.SENTIMENTS] + ["unlabelled_reviews"]
    return summary.select("customer_id").join(counts, "customer_id", "left").select(
        "customer_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names]
    )


def _with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    # The grouped result has one row per label (a handful), so a global window over it is cheap.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, (F.col(count_col) / total).cast("double"))


def sentiment_distribution(enriched: DataFrame) -> DataFrame:
    """Reviews per sentiment value (null text forms a null group) and each value's share of all."""
    counts = enriched.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_share(counts, "reviews", "share")


def category_sentiment_matrix(enriched: DataFrame) -> DataFrame:
    """Reviews per occurring (category, sentiment) pair; nulls are values of their own."""
    return enriched.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))


def product_review_summary(enriched: DataFrame) -> DataFrame:
    """Per reviewed product: reviews with an order id, negative reviews, and the negative share
    among reviews that have a sentiment (null when none has)."""
    agg = enriched.groupBy("product").agg(
        F.count("order_id").alias("review_count"),
        F.count_if(F.col("sentiment") == F.lit("negative")).alias("negative_review_count"),
        F.count("sentiment").alias("_judged"),
    )
    return agg.select(
        "product",
        "review_count",
        "negative_review_count",
        F.when(F.col("_judged") > 0, F.col("negative_review_count") / F.col("_judged")).cast("double").alias("negative_share"),
    )


def customers_without_reviews(summary: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summary rows whose customer wrote no review at all (the null-customer group always).

    Written as a left join of the per-customer summary with the distinct reviewers, then a null
    test, rather than an anti join: Spark may push an anti join below the summary's aggregation,
    which at scale would send every order row (a hot customer's included) through the join. This
    way both join inputs are already one row per customer.
    """
    reviewers = _matchable(reviews).select("customer_id").distinct().withColumn("_reviewed", F.lit(True))
    return (
        summary.join(reviewers, "customer_id", "left")
        .where(F.col("_reviewed").isNull())
        .select("customer_id", "total_orders", "total_spend", "last_order_date")
    )


def orphan_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose customer is null or has no order: the rows the gold join drops.

    The known customers are reduced to distinct ids map-side before the anti join, and a customer
    holding a large share of the reviews is spread over several join tasks (see
    :func:`~review_insights.operators.skew.salted_join`). Reviews without a customer skip the join.
    """
    customers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    columns = schemas.REVIEWS.fieldNames()
    named = salted_join(reviews.where(F.col("customer_id").isNotNull()), customers, "customer_id", "left_anti")
    return named.select(*columns).union(reviews.where(F.col("customer_id").isNull()).select(*columns))


# What the data-quality side outputs compute, as SQL over the bronze tables (used to test them).
CUSTOMERS_WITHOUT_REVIEWS_SQL = """
SELECT customer_id,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend,
       max(order_date) AS last_order_date
FROM bronze_orders o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bronze_reviews r WHERE r.customer_id = o.customer_id)
GROUP BY customer_id
"""

ORPHAN_REVIEWS_SQL = """
SELECT order_id, customer_id, product, review_text, review_date
FROM bronze_reviews r
WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM bronze_orders WHERE customer_id IS NOT NULL)
"""
