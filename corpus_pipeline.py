"""From raw documents to packed training sequences.

The stages run in order, each over all documents that the one before kept. Every stage's result is
stored as Parquet and read again, so a failed run loses one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm.line_quality import fit_field, judge_quality
from review_insights.llm.near_duplicates import near_duplicates
from review_insights.llm.packing import pack, token_pieces
from review_insights.llm.queries import word_tokenizer
from review_insights.llm.secret_scan import find_secrets, mask_secrets
from review_insights.llm.storage import Workspace
from review_insights.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity


def _labelled(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    """The original documents that have the label; what earlier stages removed still teaches."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", label)
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove short, repetitive and boilerplate documents; null and empty texts are among them."""
    return judge_quality(docs, fit_field(_labelled(spark, sf_dir, "quality"))).where("kept").select(docs.columns)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents."""
    return score_toxicity(docs, fit_toxicity(_labelled(spark, sf_dir, "toxic"))).where(f"score < {TOXIC_SCORE}").select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by a key of their own, so different texts that share an id or have none are
    judged each by itself. A row without an id stays only if no row of its group has one. Texts
    without words are in no group; of those with the same id one stays.
    """
    rows = Workspace(spark, "deduplicate").store(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "n_shingles", "component_id").join(rows.select("_row", "doc_id"), "_row")
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")
    kept = groups.groupBy(F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id"))).agg(first)
    return rows.join(kept.select("_row"), "_row", "left_semi").select(docs.columns)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the new text."""
    masked = mask_secrets(find_secrets(docs))
    if "n_chars" in docs.columns:
        masked = masked.selectExpr("* EXCEPT (n_chars)", "cast(length(text) AS bigint) AS n_chars")
    return masked.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and pack these into training sequences."""
    return pack(token_pieces(docs, word_tokenizer()))


STAGES = [("quality rules", quality), ("toxicity", toxicity), ("near duplicates", deduplicate), ("secret scan", mask), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
