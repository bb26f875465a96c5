"""Appending arriving feed rows to the bronze tables, exactly once across stops and restarts.

The Parquet file sink records every committed micro-batch in its metadata log inside the table
folder, and the checkpoint records which source files each batch read. After a stop, the restarted
query resumes at the first uncommitted batch and the sink ignores a batch it already committed, so
no row is lost or doubled. Batch readers of the folder (``spark.read.parquet``) read only committed
files through that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_append(stream: DataFrame, table_dir: str, checkpoint_dir: str, *, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to the Parquet table at ``table_dir``.

    With ``available_now`` the query processes everything that has arrived, in as many batches as
    the source's rate limit asks for, and stops; otherwise it keeps running.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a table written by :func:`start_append`."""
    return spark.read.parquet(table_dir)
