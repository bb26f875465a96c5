"""Estimating sentiment shares from a seeded sample, so only the sample is judged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions.draws import binomial
from review_insights.functions.text import sentiment_expr
from review_insights.operators.analytics import _with_share


def sampled_sentiment_share(reviews: DataFrame, fraction: float = 0.1, seed: int = 42, text_column: str = "review_text") -> DataFrame:
    """Keep each review with a non-null text with probability ``fraction`` (repeatable for the
    seed under any partitioning), judge only the kept rows and report each label's share of them.

    Copies of a row are kept or dropped one by one, but the text is judged once for all of them.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    with_text = reviews.where(F.col(text_column).isNotNull())
    rows = with_text.groupBy(*with_text.columns).agg(F.count("*").alias("_copies"))
    kept = rows.select(text_column, binomial(seed, "sample", with_text.columns, "_copies", fraction).alias("_kept")).where("_kept > 0")
    counts = kept.select(sentiment_expr(text_column).alias("sentiment"), "_kept").groupBy("sentiment").agg(F.sum("_kept").alias("sampled_reviews"))
    return _with_share(counts, "sampled_reviews", "estimated_share")
