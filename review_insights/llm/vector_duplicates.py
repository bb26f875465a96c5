"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Unit vectors are projected on random directions, shifted and cut into steps; the steps of several
projections make a bucket of one table, and vectors that share a bucket in any of the tables are
compared by their exact cosine. Buckets are compared as blocks of bounded size with one matrix
product each, so a bucket of any size spreads over many tasks and no pair is ever written out: a
block yields a count of links per vector and one edge per vector that joins its links' components.
Equal vectors with equal labels are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.components import components
from review_insights.llm.storage import Workspace

#: At cosine 0.98 two vectors share a bucket in at least one table with probability 0.9999.
TABLES, PROJECTIONS, STEP = 32, 16, 2.0
BLOCK_ROWS = 1024


def _unit(lists: pa.Array) -> np.ndarray:
    """The vectors as rows of unit length."""
    vectors = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """A bucket key per vector and table."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ directions + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64).view(np.uint64)
    keys = ts.mix(labels.astype(np.int64).view(np.uint64))[:, None] * ts.U64(3) + np.arange(TABLES, dtype=np.uint64)
    for part in steps.reshape(-1, TABLES, PROJECTIONS).transpose(2, 0, 1):
        keys = ts.mix(keys * ts.U64(3) + part)
    return keys.view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column("embedding").value_lengths())
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            keys = bucket_keys(_unit(rows.column("embedding")), np.asarray(rows.column("label")))
            yield pa.RecordBatch.from_arrays([*rows.columns, ts.list_array(keys.reshape(-1), np.full(len(rows), TABLES))], names=[*rows.schema.names, "keys"])


def _links(rows: pa.Table, cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links in one block: nodes, the copies each is newly linked with, and a node of the same component."""
    node, copies = np.asarray(rows.column("node")), np.asarray(rows.column("copies"))
    side, table = np.asarray(rows.column("side")), int(rows.column("table")[0].as_py())
    vectors = _unit(rows.column("embedding").combine_chunks())
    keys = np.asarray(rows.column("keys").combine_chunks().flatten()).reshape(len(rows), -1)
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if side.any():  # two slices of a bucket: only links between them
        linked &= side[:, None] != side
    a, b = np.nonzero(linked)
    if not len(a):
        return []
    new = np.ones(len(a), bool)
    for earlier in range(table):  # a pair counts in the first table where it shares a bucket
        new &= keys[a, earlier] != keys[b, earlier]
    links = np.bincount(a[new], weights=copies[b[new]], minlength=len(node)).astype(np.int64)
    first = np.arange(len(node))
    while True:
        smaller = np.minimum(first, np.where(linked, first, len(node)).min(1))
        if (smaller == first).all():
            break
        first = smaller
    some = linked.any(1)
    return [(node[some], links[some], node[first[some]])]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by block into the blocks, which may run over batches."""
    left = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
        left = yield from _whole_blocks(rows, cosine, last=False)
    if left is not None:
        yield from _whole_blocks(left, cosine, last=True)


def _whole_blocks(rows: pa.Table, cosine: float, last: bool) -> Iterator[pa.RecordBatch]:
    """Compare all blocks but the last one, which is returned as it may go on, unless it is the ``last``."""
    block = np.column_stack([np.asarray(rows.column(c)) for c in ("key", "i", "j")])
    cuts = np.flatnonzero((block[1:] != block[:-1]).any(1)) + 1
    bounds = [0, *cuts.tolist(), len(rows)]
    end = len(bounds) - 1 if last else len(bounds) - 2
    found = [x for a, b in zip(bounds[:end], bounds[1:]) for x in _links(rows.slice(a, b - a), cosine)]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "links", "b"])
    return None if last else rows.slice(bounds[-2]).combine_chunks()


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and their cosine is at least ``cosine``.
    ``component_id`` is the smallest id reachable over links. A row with a null label, or a vector that
    is null, empty, all zero or holds a null or a non-finite number, is linked with nothing. Vectors of
    different lengths are never linked. Rows without an id take part but name no component.
    """
    work = Workspace(vectors.sparkSession, "vector-duplicates")
    finite = "exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = F.expr(f"coalesce(label IS NOT NULL AND {finite}, false)")
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    vectors = vectors.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    nodes = vectors.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    nodes = work.store(nodes.mapInArrow(_keys, "node long, copies long, smallest long, label long, embedding array<double>, keys array<long>"))

    places = nodes.select("node", F.posexplode("keys").alias("table", "key"))
    slices = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    shared = places.groupBy("key").count().where("count > 1").select("key", slices.alias("slices"))
    places = places.join(shared, "key").withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    other = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    blocks = other.select("key", "table", "node", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"), (F.col("slice") > F.col("other")).cast("int").alias("side"))
    blocks = blocks.join(nodes.select("node", "copies", "embedding", "keys"), "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    links = work.store(blocks.mapInArrow(partial(_compare, cosine=cosine), "a long, links long, b long"))

    roots = components(work, links.select("a", "b"))
    found = nodes.select("node", "copies", "smallest").join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    found = found.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = found.join(found.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    found = found.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = vectors.select("vec_id", "node").join(found, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
