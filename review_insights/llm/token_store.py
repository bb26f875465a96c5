"""Token ids on disk as compressed bit planes.

The ids of all documents, in ascending order of document id and each closed by an end id, form one
stream per file part. The stream is cut into chunks of equally many ids. A chunk is transposed into
planes, the first holding the lowest bit (or byte) of every id, and each plane is compressed by
itself, so that planes of nearly constant high bits take almost no room. Chunks are rows of Parquet
files, which Spark commits whole or not at all; beside the planes each row has its place in the
stream and the documents it touches. That is the index: a reader finds a document or a stretch of
the stream without decompressing anything else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import ship_package
from review_insights.llm.tokens import encode_documents

CHUNK_IDS = 1 << 16
_SCHEMA = "chunk long, first long, n_ids long, plane_bits int, planes array<binary>, doc_ids array<long>, doc_starts array<long>, doc_ends array<long>"


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Compressed planes of ``bits`` (1 or 8) bits of each id, lowest first, as many as the largest id needs."""
    used = -(-int(ids.max(initial=0)).bit_length() // bits)
    ids = ids.astype(np.uint32, copy=False)
    one = lambda place: np.packbits(ids & np.uint32(1 << place) != 0) if bits == 1 else (ids >> np.uint32(8 * place)).astype(np.uint8)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(one(place).tobytes()) for place in range(used)]


def from_planes(planes: list[bytes], bits: int, n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(n_ids, "<u4")
    for place, plane in enumerate(planes):
        row = np.frombuffer(expand(plane), np.uint8)
        ids |= (np.unpackbits(row, count=n_ids) if bits == 1 else row).astype("<u4") << np.uint32(place * bits)
    return ids


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, chunk_ids: int, plane_bits: int) -> Iterator[pa.RecordBatch]:
    ids, docs = np.zeros(0, np.uint32), []  # not yet written: ids from `first` on, and the documents in them
    first = chunk = 0

    def take(n: int) -> pa.RecordBatch:
        nonlocal ids, docs, first, chunk
        row = {"chunk": chunk, "first": first, "n_ids": n, "plane_bits": plane_bits, "planes": to_planes(ids[:n], plane_bits)}
        inside = [d for d in docs if d[1] < first + n]
        row |= {"doc_ids": [d[0] for d in inside], "doc_starts": [d[1] for d in inside], "doc_ends": [d[2] for d in inside]}
        ids, first, chunk = ids[n:], first + n, chunk + 1
        docs = [d for d in inside[-1:] if d[2] > first] + docs[len(inside) :]
        return pa.RecordBatch.from_pylist([row], schema=_ARROW)

    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            texts = [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            new, bounds = encode_documents(texts, tokenizer, end_id)
            places = (bounds + first + len(ids)).tolist()
            docs += zip(batch.column("doc_id")[block.rows].to_pylist(), places[:-1], places[1:])
            ids = np.concatenate([ids, new])
            while len(ids) >= chunk_ids:
                yield take(chunk_ids)
    if len(ids):
        yield take(len(ids))


_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("chunk", "first", "n_ids")] + [("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary()))]
    + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "doc_starts", "doc_ends")]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, chunk_ids: int = CHUNK_IDS, plane_bits: int = 1) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids to a new folder ``path``.

    Null and empty texts have the end id alone. Rows without an id come first; rows with equal ids
    follow each other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    write = partial(_chunks, tokenizer=tokenizer, end_id=end_id, chunk_ids=chunk_ids, plane_bits=plane_bits)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(write, _SCHEMA).withColumn("part", F.spark_partition_id())
    chunks.write.option("compression", "uncompressed").parquet(path)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            data = memoryview(from_planes(row["planes"], row["plane_bits"], row["n_ids"]).view(np.uint8))
            last = row["first"] + row["n_ids"]
            for doc_id, start, end in zip(row["doc_ids"], row["doc_starts"], row["doc_ends"]):
                begin, stop = max(start, row["first"]), min(end, last)
                ids = data[4 * (begin - row["first"]) : 4 * (stop - row["first"])]
                whole = (begin, stop) == (start, end)
                out.append((row["part"], doc_id, start, end - start, begin, zlib.crc32(ids) if whole else None, None if whole else bytes(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SEGMENTS)], schema=_SEGMENTS)


_SEGMENTS = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("begin", pa.int64()), ("crc", pa.int64()), ("ids", pa.binary())])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document, from its decompressed ids.

    ``start`` counts the ids of all documents before it. A document that lies in several chunks is
    put together from its parts.
    """
    ship_package(spark)
    chunks = spark.read.parquet(path)
    sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # one row per part
    before = np.cumsum([0] + [r["n"] for r in sizes]).tolist()
    before = spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part int, before long")
    found = chunks.mapInArrow(_segments, "part int, doc_id long, start long, n_tokens long, begin long, crc long, ids binary")
    parts = F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("begin", "ids"))))
    docs = found.groupBy("part", "doc_id", "start", "n_tokens").agg(F.max("crc").alias("crc"), parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return docs.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", F.coalesce("crc", F.crc32(joined)).alias("ids_crc32")
    )
