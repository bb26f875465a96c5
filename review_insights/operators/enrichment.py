"""Review enrichment: sentiment, topic category and a one-line summary for every review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.functions.generation import available_models, generate
from review_insights.functions.text import classify_expr, sentiment_expr, summary_expr
from review_insights.operators.skew import salted_join

# The rule-based backend; any other backend name is a model from the generation registry.
RULES = "rules"

# Instructions sent to a model backend, followed by the review text.
SENTIMENT_INSTRUCTION = (
    "Classify the sentiment of this customer review. Answer with exactly one word: "
    "positive, negative, neutral or mixed.\n\nReview:\n"
)
CATEGORY_INSTRUCTION = "Which one of these topics fits this customer review best: {labels}? Answer with the topic only.\n\nReview:\n"
SUMMARY_INSTRUCTION = "Summarize this customer review in one short line.\n\nReview:\n"


# Inputs of at least this size per task slot are left as their scan splits them.
PARTITION_BYTES = 128 << 20


def spread_for_text_work(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy text functions.

    A large input already has many more scan partitions than slots and is returned unchanged.
    A small or unsplittable file can arrive as one or two partitions, which would leave most
    slots idle; then a round-robin repartition (a cheap shuffle next to the text work) evens it
    out. Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))  # an estimate; runs nothing
    return df if size >= slots * PARTITION_BYTES else df.repartition(slots)


def enrich_reviews(
    reviews: DataFrame,
    labels: Sequence[str] = schemas.CATEGORIES,
    text_column: str = "review_text",
    backend: str = RULES,
    batch_size: int = 16,
) -> DataFrame:
    """Add ``sentiment``, ``category`` and ``review_summary`` to each review row.

    One output row per input row (repeats included), other columns unchanged. Null text gives
    null in all three columns. With the rule-based backend this is a pure projection that runs
    inside the scan's stage with no shuffle. Any other ``backend`` names a registered model (see
    :mod:`review_insights.functions.generation`): each distinct text is sent to it once, its
    answers are mapped onto the label sets, and any failed or unusable answer fails the job.
    """
    if backend != RULES:
        if backend not in available_models():
            raise ValueError(f"unknown or unavailable model {backend!r}; available: {', '.join(available_models())}")
        return _enrich_with_model(reviews, labels, text_column, backend, batch_size)
    return spread_for_text_work(reviews).withColumns(
        {
            "sentiment": sentiment_expr(text_column),
            "category": classify_expr(text_column, labels),
            "review_summary": summary_expr(text_column),
        }
    )


def _enrich_with_model(
    reviews: DataFrame, labels: Sequence[str], text_column: str, model: str, batch_size: int
) -> DataFrame:
    labels = list(labels)
    if not labels:
        raise ValueError("classification needs a non-empty list of labels")
    text = F.col(text_column)
    # Repeated texts (templates, resubmissions) are judged once: a distinct with map-side
    # combining, then a join back on the text.
    texts = reviews.select(text.alias("_text")).where(F.col("_text").isNotNull()).distinct()
    asked = texts.select(
        "_text",
        generate(F.concat(F.lit(SENTIMENT_INSTRUCTION), "_text"), model, batch_size, allowed=schemas.SENTIMENTS, strict=True).alias("_s"),
        generate(
            F.concat(F.lit(CATEGORY_INSTRUCTION.format(labels=", ".join(labels))), "_text"), model, batch_size, allowed=labels, strict=True
        ).alias("_c"),
        generate(F.concat(F.lit(SUMMARY_INSTRUCTION), "_text"), model, batch_size, strict=True).alias("_m"),
    )
    one_line = F.trim(F.regexp_replace(F.col("_m.response"), r"[\s\p{Z}]+", " "))
    judged = asked.select(
        "_text",
        F.col("_s.response").alias("sentiment"),
        F.col("_c.response").alias("category"),
        one_line.alias("review_summary"),
    )
    # A text repeated across a large share of the reviews (a template, or empty text) is spread
    # over several join tasks.
    return salted_join(reviews, judged.withColumnRenamed("_text", text_column), text_column, "left")


def enrich_reviews_sql(reviews: DataFrame, view_name: str = "bronze_reviews") -> DataFrame:
    """The same enrichment written as one SQL statement over the registered text functions.

    Registers the three functions and ``reviews`` as a temporary view in its session.
    """
    from review_insights.functions.text import register_text_functions

    spark = reviews.sparkSession
    register_text_functions(spark)
    spread_for_text_work(reviews).createOrReplaceTempView(view_name)
    return spark.sql(ENRICH_REVIEWS_SQL.format(view=view_name))


# The enrichment as SQL over the functions registered by ``register_text_functions``.
ENRICH_REVIEWS_SQL = """
SELECT
    order_id,
    customer_id,
    product,
    review_text,
    review_date,
    analyze_sentiment(review_text) AS sentiment,
    classify_text(review_text, ARRAY('product quality', 'shipping', 'customer service', 'price')) AS category,
    summarize_text(review_text) AS review_summary
FROM {view}
"""
