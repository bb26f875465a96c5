"""Declared schemas of the stored tables. Feeds are read with these, never inferred."""

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.TimestampNTZType()),
    ]
)

# The feeds also carry the time each row reached them.
INGESTED_AT = T.StructField("ingested_at", T.TimestampNTZType())
ORDERS_FEED = T.StructType(ORDERS.fields + [INGESTED_AT])
REVIEWS_FEED = T.StructType(REVIEWS.fields + [INGESTED_AT])

REVIEW_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("labeled_at", T.TimestampNTZType()),
    ]
)

ENRICHED_REVIEWS = T.StructType(
    REVIEWS.fields
    + [
        T.StructField("sentiment", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("review_summary", T.StringType()),
    ]
)

CUSTOMER_SUMMARY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
    ]
)

CUSTOMER_ANALYTICS = T.StructType(
    CUSTOMER_SUMMARY.fields
    + [
        T.StructField("review_count", T.LongType()),
        T.StructField("negative_review_count", T.LongType()),
    ]
)

SENTIMENTS = ("positive", "negative", "neutral", "mixed")

# The four review topics of the enrichment, in tie-breaking order.
CATEGORIES = ("product quality", "shipping", "customer service", "price")
