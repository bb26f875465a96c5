"""Packing token sequences of many lengths into training sequences of one length.

Best-fit in bulk-synchronous steps, longest pieces first. The pieces are sorted by length over the
cluster, which gives each its rank among those of equal length. A step then places all pieces of
one length: a successor sweep finds the smallest gap that holds them, the pieces take the sequences
with that gap in the order of their ranks, as many to a sequence as fit, the gaps shrink, and the
sweep goes on to the next larger gap until all are placed, opening sequences when no gap is left.

Lengths and gaps are whole numbers up to the window, and equal ones are interchangeable. So a sweep
needs the number of pieces of each length only, and the steps run on a table bounded by the window,
whatever the number of documents; the placing itself is two joins with it. Only lengths and keys are
sorted; the ids join their places at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace
from review_insights.llm.tokens import encode_documents


#: Pieces to a record batch, which bounds its bytes however long a text is.
BATCH_PIECES = 4096


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            texts = [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            ids, bounds = encode_documents(texts, tokenizer, end_id)
            lengths = np.diff(bounds)
            pieces = -(-lengths // window)
            owner = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * window
            length = np.minimum(lengths[owner] - start, window)
            ends = np.concatenate([[0], np.cumsum(length)])
            doc_ids = batch.column("doc_id")[block.rows].take(pa.array(owner))
            for first in range(0, len(owner), BATCH_PIECES):
                part = slice(first, min(first + BATCH_PIECES, len(owner)))
                cuts = ends[part.start : part.stop + 1]
                data = ids[cuts[0] : cuts[-1]].astype("<u4").tobytes()
                offsets = ((cuts - cuts[0]) * 4).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[part], pa.array(piece[part], pa.int32()), pa.array(start[part]), pa.array(length[part]), content],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 2048) -> DataFrame:
    """The documents' token ids, each document closed by ``end_id``, cut into pieces of at most ``window``.

    Only longer documents are cut. A null or empty text has the end id alone. Returns ``doc_id, piece,
    start, length, ids``, the ids as little-endian unsigned 32-bit numbers.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = partial(_cut, tokenizer=tokenizer, end_id=end_id, window=window)
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def placements(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given their number by length.

    Rows are ``length, first_rank, last_rank, sequence, per_sequence, offset``: the pieces with these
    ranks fill sequences from ``sequence`` on, ``per_sequence`` to each, side by side from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    present = 0  # bit g: some sequence has gap g
    opened, rows = 0, []

    def put(gap: int, first: int, number: int) -> None:
        nonlocal present
        if gap and number:
            gaps.setdefault(gap, []).append((first, number))
            present |= 1 << gap

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not present >> length:
                number = -(-left // (window // length))
                put(window, opened, number)
                opened += number
            fitting = present >> length
            gap = length + (fitting & -fitting).bit_length() - 1
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                present &= ~(1 << gap)
            each = min(gap // length, left)
            used = min(number, left // each)
            rows.append((length, rank, rank + used * each - 1, first, each, window - gap))
            put(gap - each * length, first, used)
            put(gap, first + used, number - used)
            rank, left = rank + used * each, left - used * each
    return rows


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Give each piece its training sequence: the columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``window``. The pieces of a sequence lie side by side from 0
    on. An empty table stays empty. Pieces are placed by their length alone, so repeated rows and
    nulls in other columns make no difference.
    """
    spark = pieces.sparkSession
    work = Workspace(spark, "packing")
    columns = pieces.columns
    pieces = work.store(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    order = [c for c in ("length", "doc_id", "piece") if c in columns] + ["_piece"]
    ordered = pieces.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_position", F.monotonically_increasing_id())
    ordered = work.store(ordered).withColumn("_part", F.shiftright("_position", 33))
    runs = ordered.groupBy("length", "_part").agg(F.min("_position").alias("first"), F.count("*").alias("number"))
    counts: dict[int, int] = {}
    shifts = []
    for length, part, first, number in sorted(map(tuple, runs.collect())):  # at most one row per length and one per partition
        shifts.append((length, part, counts.get(length, 0) - first))
        counts[length] = counts.get(length, 0) + number
    shifts = spark.createDataFrame(shifts, "length long, _part long, _shift long")
    steps = spark.createDataFrame(placements(counts, window), "length long, _from long, _to long, _sequence long, _each long, _offset long")
    ranked = ordered.join(F.broadcast(shifts), ["length", "_part"]).withColumn("_rank", F.col("_position") + F.col("_shift"))
    placed = ranked.join(F.broadcast(steps.withColumnRenamed("length", "_length")), F.expr("length = _length AND _rank BETWEEN _from AND _to"))
    index = F.col("_rank") - F.col("_from")
    places = placed.select(
        "_piece",
        (F.col("_sequence") + F.floor(index / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + index % F.col("_each") * F.col("length")).alias("offset"),
    )
    return pieces.join(places, "_piece").select(*columns, "sequence_id", "offset")
