"""How well the enrichment's judgments agree with hand labels.

Both are one ``groupBy`` over the labelled texts, judged by the same expressions the enrichment
uses, so the confusion counts describe exactly what ``enrich_reviews`` stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights import schemas
from review_insights.functions.text import classify_expr, sentiment_expr


def sentiment_agreement(labels: DataFrame) -> DataFrame:
    """Label rows per (hand_sentiment, model_sentiment) pair that occurs."""
    judged = labels.select(F.col("sentiment").alias("hand_sentiment"), sentiment_expr("review_text").alias("model_sentiment"))
    return judged.groupBy("hand_sentiment", "model_sentiment").agg(F.count(F.lit(1)).alias("texts"))


def category_agreement(labels: DataFrame) -> DataFrame:
    """Label rows per (hand_category, model_category) pair; a skipped hand label stays null."""
    judged = labels.select(
        F.col("category").alias("hand_category"),
        classify_expr("review_text", schemas.CATEGORIES).alias("model_category"),
    )
    return judged.groupBy("hand_category", "model_category").agg(F.count(F.lit(1)).alias("texts"))


def agreement_rate(confusion: DataFrame, hand: str, model: str, count: str = "texts") -> float:
    """Share of rows whose two labels are equal (a small driver-side read of the confusion table)."""
    row = confusion.agg(
        F.sum(F.when(F.col(hand) == F.col(model), F.col(count)).otherwise(0)).alias("same"),
        F.sum(count).alias("all"),
    ).first()
    return float(row["same"]) / float(row["all"]) if row["all"] else float("nan")
