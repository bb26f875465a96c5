"""Enriching reviews as they arrive and appending them to the enriched reviews table.

The enrichment is a row-level projection, so it runs inside each micro-batch with no state; the
Parquet file sink makes the append exactly-once, so a restart neither loses nor doubles a row and
a batch already committed is not enriched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from review_insights import schemas
from review_insights.operators.enrichment import enrich_reviews
from review_insights.operators.sentiment_model import RULES_MODEL, SentimentModel
from review_insights.streaming.ingest import start_append


def start_enrich_reviews(
    reviews: DataFrame, table_dir: str, checkpoint_dir: str, *, sentiment: SentimentModel = RULES_MODEL, available_now: bool = True
) -> StreamingQuery:
    """Start appending enriched arriving reviews to ``table_dir``; ``sentiment`` judges them."""
    enriched = sentiment.predict(enrich_reviews(reviews.select(*schemas.REVIEWS.fieldNames())), "sentiment")
    return start_append(enriched, table_dir, checkpoint_dir, available_now=available_now)
