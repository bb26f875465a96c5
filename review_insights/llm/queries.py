"""Ready-to-run jobs over a folder of tables, each taking a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm.filter_audit import audit_orders, failed_filters
from review_insights.llm.language_model import score_texts
from review_insights.llm.lexical_search import search
from review_insights.llm.line_quality import fit_field, judge_quality
from review_insights.llm.near_duplicates import near_duplicates
from review_insights.llm.packing import pack, token_pieces
from review_insights.llm.piece_transducer import decode_pieces, encode_pieces
from review_insights.llm.secret_scan import KINDS, find_secrets, listed
from review_insights.llm.storage import Workspace
from review_insights.llm.tiered_packing import pack_in_tiers
from review_insights.llm.token_store import read_documents, write_tokens
from review_insights.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from review_insights.llm.vector_duplicates import linked_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    """The vocabulary file of whole-word BPE pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% similar."""
    return near_duplicates(_documents(spark, folder), words=2, percent=80)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into training sequences of 2048, each piece's ids as a checksum."""
    packed = pack(token_pieces(_documents(spark, folder), word_tokenizer()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens written as compressed bit planes and read back."""
    path = f"{Workspace(spark, 'token-store').path}/tokens"
    write_tokens(_documents(spark, folder), path, word_tokenizer(), end_id=1)
    return read_documents(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out ids."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.join(labels, "doc_id").where(~held_out))
    scored = score_toxicity(docs, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return judge_quality(docs, fit_field(docs.join(labels, "doc_id"))).drop("text")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the same label and a cosine of at least 0.98, as links and components."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a language model that never saw the held-out ones."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts per known form and as spans."""
    found = find_secrets(_documents(spark, folder).select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again, as counts and checksums."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(_documents(spark, folder), model), model)
    ids = F.array_join("pieces", " ")
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.crc32(ids.cast("binary")).alias("pieces_crc32"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order they can be applied."""
    return audit_orders(failed_filters(_documents(spark, folder)), spark.read.parquet(f"{folder}/labels.parquet"))


def tier_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into windows of 512 to 4096, each piece's ids as a checksum."""
    packed = pack_in_tiers(_documents(spark, folder), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
