"""The daily complaint share kept current while enriched reviews stream in.

A streaming aggregation keyed by review day, in update mode, with no watermark: the state is one
small row per calendar day (a bounded number, whatever the review volume), so late reviews, however
late, still count towards their own day. Each micro-batch's changed days go to a keyed
:class:`~review_insights.streaming.changelog.Changelog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from review_insights.streaming.changelog import Changelog

DAILY_COLUMNS = ["review_day", "reviews", "negative_reviews", "negative_share"]


def daily_updates(enriched: DataFrame) -> DataFrame:
    """Streaming aggregation of enriched reviews per review day."""
    return enriched.groupBy(F.to_date("review_date").alias("review_day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment") == F.lit("negative")).alias("negative_reviews"),
        F.count("sentiment").alias("_judged"),
    )


def daily_changelog(spark: SparkSession, root: str) -> Changelog:
    """Changelog of the per-day figures under ``root``."""
    return Changelog(spark, root, "daily_review_sentiment", keys=["review_day"])


def current_daily(spark: SparkSession, root: str) -> DataFrame:
    """The per-day figures as they stand."""
    got = daily_changelog(spark, root).current(DAILY_COLUMNS)
    if got is None:
        return spark.createDataFrame([], "review_day date, reviews bigint, negative_reviews bigint, negative_share double")
    return got


def start_daily_review_sentiment(enriched: DataFrame, root: str, checkpoint_dir: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep the stored per-day review counts and negative share current."""
    changelog = daily_changelog(enriched.sparkSession, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        share = F.when(F.col("_judged") > 0, F.col("negative_reviews") / F.col("_judged")).cast("double")
        changelog.append(batch_id, batch.select("review_day", "reviews", "negative_reviews", share.alias("negative_share")))

    writer = daily_updates(enriched).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
