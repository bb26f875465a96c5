"""Readers for the raw feeds.

Every feed is read with a declared schema: a feed file whose column types drift fails the read
instead of silently changing the stored tables. Columns are projected onto the declared schema,
so the Parquet scan only reads what the stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights import schemas


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path).select(*[F.col(f.name) for f in schema.fields])


def read_orders(spark: SparkSession, path: str, *, with_ingested_at: bool = False, fmt: str = "parquet") -> DataFrame:
    """The order feed under the bronze orders schema."""
    return _read(spark, path, schemas.ORDERS_FEED if with_ingested_at else schemas.ORDERS, fmt)


def read_reviews(spark: SparkSession, path: str, *, with_ingested_at: bool = False, fmt: str = "parquet") -> DataFrame:
    """The review feed under the bronze reviews schema."""
    return _read(spark, path, schemas.REVIEWS_FEED if with_ingested_at else schemas.REVIEWS, fmt)


def read_review_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Hand-labelled review texts (sentiment and, where given, topic)."""
    return _read(spark, path, schemas.REVIEW_LABELS, fmt)


def stream_orders(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order feed as a stream of newly arriving files (all six feed columns)."""
    return _stream(spark, path, schemas.ORDERS_FEED, max_files_per_trigger)


def stream_reviews(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review feed as a stream of newly arriving files (all six feed columns)."""
    return _stream(spark, path, schemas.REVIEWS_FEED, max_files_per_trigger)


def _stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def feed_glob(data_dir: str, table: str) -> str:
    """A glob that a file stream source can watch for exactly the given table's file or folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"
