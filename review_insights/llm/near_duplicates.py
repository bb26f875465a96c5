"""Near-duplicate documents by MinHash over word shingles.

Signatures come from one-permutation hashing with optimal densification: one hash per shingle, its
range cut into as many bins as the signature has positions, each empty bin borrowing from a bin
picked by a hash. Signatures are cut into bands, and texts with an equal band share a bucket. A
bucket proposes a star, every member against one hub, so the pairs to check grow with the members
and not with their square. Every proposed pair is confirmed on the full shingle sets.

A star alone can miss two members that are similar to each other and not to the hub. So once the
stars have been joined to components, the members of a bucket that ended in different components
are compared too, unless bounds from the first comparison rule the pair out.

Texts with equal shingle sets are one node from the start, however many copies there are.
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

#: With 48 bands of 7 positions a pair of similarity 0.8 shares a bucket with probability 0.99999.
BANDS, BAND_SIZE = 48, 7
#: Up to so many keys of texts are broadcast to pick the texts whose shingles are needed; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def signatures(text: np.ndarray, hashes: np.ndarray, texts: int, positions: int) -> np.ndarray:
    """One-permutation MinHash signatures, densified; all zero for a text without shingles.

    ``text`` and ``hashes`` are the distinct shingles sorted by text and hash.
    """
    bins = ((hashes >> ts.U64(32)) * ts.U64(positions) >> ts.U64(32)).astype(np.int64)
    cells = text * positions + bins
    first = np.ones(len(cells), bool)
    first[1:] = cells[1:] != cells[:-1]
    flat = np.zeros(texts * positions, np.uint64)
    filled = np.zeros(texts * positions, bool)
    flat[cells[first]] = hashes[first]
    filled[cells[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.bincount(text, minlength=texts) > 0, positions))
    attempt = 0
    while len(empty):
        attempt += 1
        own = (empty % positions).astype(np.uint64)
        donor = (ts.mix(own + ts.U64(attempt << 20)) % ts.U64(positions)).astype(np.int64)
        donor += empty - empty % positions
        found = filled[donor]
        flat[empty[found]] = flat[donor[found]]
        empty = empty[~found]
    return flat.reshape(texts, positions)


def band_keys(signature: np.ndarray, bands: int, size: int) -> np.ndarray:
    """A 64-bit bucket key for each band of each signature."""
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands))
    parts = signature.reshape(len(signature), bands, size)
    for i in range(size):
        keys = ts.mix(keys * ts.U64(3) + parts[:, :, i])
    return keys


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            text, hashes = ts.shingles(block, words)
            counts = np.bincount(text, minlength=len(block))
            sets = np.zeros(len(block), np.uint64)
            np.add.at(sets, text, ts.mix(hashes))
            keys = band_keys(signatures(text, hashes, len(block), BANDS * BAND_SIZE), BANDS, BAND_SIZE)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[block.rows],
                    batch.column("content")[block.rows],
                    pa.array(counts),
                    pa.array(sets.view(np.int64)),
                    ts.list_array(keys[counts > 0].reshape(-1).view(np.int64), np.where(counts > 0, BANDS, 0)),
                ],
                names=["doc_id", "content", "n_shingles", "node", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            text, hashes = ts.shingles(block, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node")[block.rows], ts.list_array(hashes.view(np.int64), np.bincount(text, minlength=len(block)))],
                names=["node", "shingles"],
            )


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether the sets of each pair ``a, b`` are similar enough (``linked``), with what ``a`` lacks of ``b``."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("missing", F.array_except("b_set", "a_set"))
    common = F.size("b_set") - F.size("missing")
    linked = 100 * common >= percent * (F.size("a_set") + F.size("missing"))
    return both.select("a", "b", linked.alias("linked"), common.alias("common"), "missing")


def _overlap_bounds(sets: DataFrame) -> DataFrame:
    """``node, size, shared, lonely``: of each set, its size, the number and the missing share of shingles that other sets have too.

    Two sets have no more in common than either shares with any set, which rules out most pairs
    of a bucket without looking at them; sets with a small ``lonely`` share make good hubs.
    """
    owners = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("sets"))
    own = owners.where("sets = 1").groupBy("node").agg(F.count("*").alias("own"))
    size = F.size("shingles")
    own = sets.select("node", size.alias("size")).join(own, "node", "left").na.fill(0, ["own"])
    return own.select("node", "size", (F.col("size") - F.col("own")).alias("shared"), (F.col("own") / F.col("size")).alias("lonely"))


def _open_pairs(members: DataFrame, stars: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a bucket that are in different components and could still be similar enough.

    What two sets have in common is bounded by what they share with any set. If both were compared
    with the same hub, the bound is nearly exact: the hub's shingles that neither lacks, and the
    fewer of the shingles either has besides.

    A bucket of one component has no such pairs and is left out. In others the members outside the largest
    component are compared with all, so a large group that its star has linked is not compared with itself.
    """
    stars = stars.select(F.col("a").alias("node"), F.col("b").alias("hub"), "common", "missing")
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(stars, "node", "left")
    parts = members.groupBy("bucket", "root").agg(F.count("*").alias("rows")).groupBy("bucket")
    main = parts.agg(F.max(F.struct("rows", "root"))["root"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    members = members.join(main.drop("parts"), "bucket")
    x, y = members.where("root <> main").alias("x"), members.alias("y")
    both = F.col("x.common") - F.size("y.missing") + F.size(F.array_intersect("x.missing", "y.missing"))
    besides = F.least(F.col("x.shared") - F.col("x.common"), F.col("y.shared") - F.col("y.common"))
    shared = F.least("x.shared", "y.shared")
    similar = lambda common: 100 * common >= percent * (F.col("x.size") + F.col("y.size") - common)
    pairs = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
        & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
        & similar(shared) & F.when(F.col("x.hub") == F.col("y.hub"), similar(both + besides)).otherwise(True),
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document.

    Documents are linked if their sets of ``words``-word shingles, A to Z in lower case, have a
    Jaccard similarity of at least ``percent`` / 100. Returns ``doc_id, n_shingles, component_id,
    kept`` for every row of ``docs`` (columns ``doc_id``, an integer, and ``text``; others are not
    looked at). ``component_id`` is the smallest id reachable over links and ``kept`` tells if it
    is the document's own.

    A null, empty or blank text has no shingles and is linked with nothing. A row without an id
    joins its group but never names it; it is kept only if no row of its group has an id. Repeated
    rows get equal results.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("content", F.xxhash64("text"))
    signed = work.store(docs.mapInArrow(partial(_sign, words=words), "doc_id long, content long, n_shingles long, node long, bands array<long>"))

    buckets = signed.select(F.explode("bands").alias("bucket"), "node")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    members = work.store(buckets.join(shared.select("bucket"), "bucket").distinct())

    # One text of each node, by its content: ids can be missing or shared. The id only tells copies apart.
    one = F.min(F.struct("content", "doc_id")).alias("one")
    needed = signed.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(one)
    needed = work.store(needed.select("node", F.col("one.content").alias("_content"), F.col("one.doc_id").alias("_doc_id")))
    if needed.count() <= BROADCAST_KEYS:
        needed = F.broadcast(needed)
    same = (F.col("content") == F.col("_content")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    sets = docs.join(needed, same).select("node", "text").mapInArrow(partial(_shingle_sets, words=words), "node long, shingles array<long>")
    sets = work.store(sets.dropDuplicates(["node"]))
    members = work.store(members.join(_overlap_bounds(sets), "node"))

    hubs = members.groupBy("bucket").agg(F.min(F.struct("lonely", "node")).alias("hub"))
    stars = members.join(hubs, "bucket").where("node <> hub.node").groupBy(F.col("node").alias("a")).agg(F.min("hub")["node"].alias("b"))
    stars = work.store(_compared(stars, sets, percent))
    roots = components(work, stars.where("linked"))
    more = components(work, _compared(_open_pairs(members, stars, roots, percent), sets, percent).where("linked")
                      .join(roots.select(F.col("node").alias("a"), F.col("root").alias("a_root")), "a", "left")
                      .join(roots.select(F.col("node").alias("b"), F.col("root").alias("b_root")), "b", "left")
                      .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))

    grouped = signed.drop("bands", "content").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = grouped.join(more.select(F.col("node").alias("root"), F.col("root").alias("last")), "root", "left").withColumn("root", F.coalesce("last", "root"))
    smallest = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    result = grouped.join(smallest, "root", "left").withColumn("component_id", component)
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
