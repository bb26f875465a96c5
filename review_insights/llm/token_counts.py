"""Document lengths in flat token files without an index.

The only trace of the documents is the end id that closes each. Every block of a file is searched
for it on its own; a document that runs over block borders gets its length from a prefix scan over
the blocks. The scan is done in two levels, within runs of blocks and over the runs, so that one
task never holds more than a run or one row per run, however large a file is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace

RUN_BLOCKS = 4096


def _find_ends(batches: Iterator[pa.RecordBatch], end_id: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [np.frombuffer(x or b"", f"<u{id_bytes}") for x in batch.column("ids").to_pylist()]
        ends = [np.flatnonzero(x == end_id) for x in data]
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("block"), pa.array(list(map(len, data)), pa.int64()),
             ts.list_array(np.concatenate([np.zeros(0, np.int64), *ends]), np.array(list(map(len, ends)), np.int64))],
            names=["file", "block", "n_ids", "ends"],
        )


def document_lengths(blocks: DataFrame, end_id: int, id_bytes: int = 2) -> DataFrame:
    """``file, document, start, n_tokens, closed`` for every document of flat token files.

    ``blocks`` holds the files in pieces: ``file`` (a number), ``block`` (its place in the file, from
    0) and ``ids`` (little-endian unsigned numbers of ``id_bytes`` bytes; null counts as empty).
    ``document`` counts from 0 in each file, ``start`` is its first id's place, and ``n_tokens``
    includes the end id. Ids after a file's last end id form one more document with ``closed`` false.
    """
    work = Workspace(blocks.sparkSession, "token-counts")
    find = partial(_find_ends, end_id=end_id, id_bytes=id_bytes)
    blocks = blocks.select(F.col("file").cast("long"), F.col("block").cast("long"), "ids")
    found = work.store(blocks.mapInArrow(find, "file long, block long, n_ids long, ends array<long>"))
    found = found.withColumn("run", F.floor(F.col("block") / RUN_BLOCKS))

    in_run = Window.partitionBy("file", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    over_runs = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    place = found.select("file", "run", "block", "n_ids", F.size("ends").alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    place = place.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(in_run), F.lit(0)))
    place = place.withColumn("docs_before", F.coalesce(F.sum("n_ends").over(in_run), F.lit(0)))
    place = place.withColumn("end_before", F.max(F.col("ids_before") + F.col("last")).over(in_run))
    runs = place.groupBy("file", "run").agg(F.sum("n_ids").alias("ids"), F.sum("n_ends").alias("docs"), F.max(F.col("ids_before") + F.col("last")).alias("end"))
    runs = runs.withColumn("run_ids", F.coalesce(F.sum("ids").over(over_runs), F.lit(0))).withColumn("run_docs", F.coalesce(F.sum("docs").over(over_runs), F.lit(0)))
    runs = runs.withColumn("run_end", F.max(F.col("run_ids") + F.col("end")).over(over_runs))

    place = place.drop("n_ids", "n_ends", "last").join(runs.select("file", "run", "run_ids", "run_docs", "run_end"), ["file", "run"])
    place = place.select("file", "block", (F.col("run_ids") + F.col("ids_before")).alias("ids_before"), (F.col("run_docs") + F.col("docs_before")).alias("docs_before"),
                         F.coalesce(F.col("run_ids") + F.col("end_before"), "run_end", F.lit(-1)).alias("end_before"))
    ends = found.join(place, ["file", "block"]).select("*", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("end_before")).otherwise(F.col("ids_before") + F.try_element_at("ends", F.col("i"))) + 1
    closed = ends.select("file", (F.col("docs_before") + F.col("i")).alias("document"), start.alias("start"),
                         (F.col("ids_before") + F.col("end") + 1 - start).alias("n_tokens"), F.lit(True).alias("closed"))
    files = runs.groupBy("file").agg(F.sum("docs").alias("document"), (F.coalesce(F.max(F.col("run_ids") + F.col("end")), F.lit(-1)) + 1).alias("start"), F.sum("ids").alias("n"))
    rest = files.where("n > start").select("file", "document", "start", (F.col("n") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(rest)
