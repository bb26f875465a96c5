"""Ranked lexical search with an index stratified by document length.

A match in a long document says less than one in a short document, so scores depend on a document's
length. They do so through a whole number, its normaliser m, and many documents share each m. The index
groups documents by m into strata and keeps, within a stratum, each term's postings by the number of
times the term occurs. All postings of one term and count in a stratum have the same impact on a score,
which is worked out once.

The largest count of each term bounds what a stratum can score. A search visits the strata from the
highest bound on and stops when no further one can reach its best documents so far. Every task searches
its own strata; the best documents of all tasks are then merged.

The search runs over all documents for a table of queries. The index holds the postings of the terms in
these queries, which is all that a search reads; lengths and document frequencies cover all terms and rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace

#: Bytes that end a term: all of ASCII but letters and digits.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Characters of queries that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 1 << 23
#: Documents of one stratum that an index row holds at most.
STRATUM_ROWS = 1 << 15
#: Bounds, one for each stratum and term, that a task holds at a time.
BOUNDS = 1 << 22

INDEX = "m long, doc_id array<long>, term array<int>, tf array<long>, size array<int>, member array<int>"


def _terms(block: ts.Block) -> tuple[np.ndarray, np.ndarray]:
    """The text that each term of a block belongs to, and the term's hash; A to Z count as lower case."""
    starts, ends = block.spans(IS_BREAK[block.data])
    return block.owner(starts), ts.span_hashes(block.prefix_hashes(lower=True), starts, ends)


@dataclass
class Queries:
    """Queries as rows of ``keys``, and the number of times each holds each term of ``vocabulary``."""

    keys: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, keys: list, texts: list[str | None]) -> Queries:
        hashes = [np.zeros(0, np.uint64)] * len(texts)
        for block in ts.blocks(pa.array(texts, pa.string())):
            text, found = _terms(block)
            for i, part in enumerate(np.split(found, np.searchsorted(text, np.arange(1, len(block))))):
                hashes[block.rows.start + i] = part
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
        return cls(keys, vocabulary, [t for t, _ in counted], [n for _, n in counted])


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            text, hashes = _terms(block)
            term = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            asked = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            pair, tf = np.unique(text[asked] * len(vocabulary) + term[asked], return_counts=True)
            owner, term = np.divmod(pair, max(len(vocabulary), 1))
            lengths = np.bincount(owner, minlength=len(block))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[block.rows],
                    pa.array(np.bincount(text, minlength=len(block))),
                    ts.list_array(term.astype(np.int32), lengths),
                    ts.list_array(tf.astype(np.int64), lengths),
                ],
                names=["doc_id", "n", "term", "tf"],
            )


def _frequencies(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    df = np.zeros(terms, np.int64)
    for batch in batches:
        df += np.bincount(batch.column("term").flatten().to_numpy(), minlength=terms)
    held = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(df[held])], names=["term", "df"])


def _stratum(m: int, names: pa.Array, term: pa.ListArray, tf: pa.ListArray) -> pa.RecordBatch:
    """One row of the index: postings by term, and by falling count within a term."""
    owner = np.repeat(np.arange(len(names), dtype=np.int32), term.value_lengths().to_numpy())
    terms, counts = term.flatten().to_numpy(), tf.flatten().to_numpy()
    order = np.lexsort((owner, -counts, terms))
    terms, counts, owner = terms[order], counts[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (counts[1:] != counts[:-1])]))[: len(terms)]
    sizes = np.diff(np.append(first, len(terms))).astype(np.int32)
    lists = [names.to_numpy(zero_copy_only=False) if not names.null_count else names, terms[first], counts[first], sizes, owner]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v)) for v in lists]
    return pa.RecordBatch.from_arrays([pa.array([m]), *columns], names=["m", "doc_id", "term", "tf", "size", "member"])


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows from documents sorted by m."""
    held: list[pa.RecordBatch] = []

    def close() -> Iterator[pa.RecordBatch]:
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            yield _stratum(rows["m"][0].as_py(), *(rows[c].combine_chunks() for c in ("doc_id", "term", "tf")))
            held.clear()

    for batch in batches:
        m = batch.column("m").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and (held[0].column("m")[0].as_py() != m[a] or sum(map(len, held)) + b - a > STRATUM_ROWS):
                yield from close()
            if a < b:
                held.append(batch.slice(a, b - a))
    yield from close()


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of each query in these strata."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.terms)  # scores and ids, the best first
    missing = np.iinfo(np.int64).max  # a row without an id comes after those with the same score
    rows = max(1, BOUNDS // max(1, len(weights)))
    for batch in (b.slice(first, rows) for b in batches for first in range(0, len(b), rows)):
        strata = []
        bounds = np.zeros((len(batch), len(weights)), np.int64)
        for i, row in enumerate(batch.column("m").to_pylist()):
            names = batch.column("doc_id")[i].values.fill_null(missing).to_numpy()
            term, tf, size, member = (batch.column(c)[i].values.to_numpy() for c in ("term", "tf", "size", "member"))
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * row))
            np.maximum.at(bounds[i], term, impact)
            ends = np.concatenate([[0], np.cumsum(size)])
            slots = np.arange(len(weights) + 1)
            strata.append((names, member, np.repeat(impact, size), ends[np.searchsorted(term, slots)]))
        for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
            bound = bounds[:, terms] @ repeats
            scores, names = best[q]
            for i in np.argsort(-bound, kind="stable"):
                if not bound[i] or (len(scores) == k and bound[i] < scores[-1]):
                    break
                documents, member, impact, first = strata[i]
                found = np.zeros(len(documents), np.int64)
                for t, n in zip(terms, repeats):
                    posting = slice(first[t], first[t + 1])
                    found[member[posting]] += n * impact[posting]
                good = np.flatnonzero(found >= max(1, scores[-1] if len(scores) == k else 1))
                scores, names = np.concatenate([scores, found[good]]), np.concatenate([names, documents[good]])
                order = np.lexsort((names, -scores))[:k]
                scores, names = scores[order], names[order]
            best[q] = scores, names
    sizes = [len(s) for s, _ in best]
    scores, names = (np.concatenate([b[i] for b in best]) if best else np.zeros(0, np.int64) for i in (0, 1))
    query = pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes))
    yield pa.RecordBatch.from_arrays([query, pa.array(names, mask=names == missing), pa.array(scores)], names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, queries: Queries, k: int, work: Workspace) -> DataFrame:
    spark = docs.sparkSession
    counted = work.store(docs.mapInArrow(partial(_count, vocabulary=queries.vocabulary), "doc_id long, n long, term array<int>, tf array<long>"))
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    terms = len(queries.vocabulary)
    frequencies = counted.select("term").mapInArrow(partial(_frequencies, terms=terms), "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(terms, np.int64)
    for term, df in frequencies.collect():  # terms of this block of queries
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    m = F.expr(f"25 + (75 * n * {documents}L) div {length}L").alias("m")
    matching = counted.where("size(term) > 0").select(m, "doc_id", "term", "tf")
    strata = matching.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    index = work.store(strata.mapInArrow(_group, INDEX))
    found = index.mapInArrow(partial(_search, queries=queries, weights=weights, k=k), "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries.keys)), "query int, item_id long")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``, ranks from 1 on.

    A term is a run of letters and digits, all characters beyond ASCII included; A to Z match a to z.
    With N documents that hold a term, L terms in all of them, n in this one, df documents with the term
    and tf times it occurs here, a term adds ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))``, where
    ``w`` is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m`` is ``25 + (75 * n * N) div L``. A term that
    an item repeats counts each time.

    Only scores above 0 count, and equal ones go by ascending ``doc_id``, null last. Null and empty texts match nothing;
    repeated rows are documents, or items, of their own. Items are searched for in blocks of about
    ``block_characters``, which bounds what is sent to the tasks.
    """
    work = Workspace(docs.sparkSession, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)) + F.count("*")).first()[0]
    blocks = -(-total // block_characters)
    if blocks > 1:
        items = work.store(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = (items.where(F.col("block") == block) if blocks > 1 else items).select("item_id", "text").collect()
        if rows:
            found = found.union(_search_block(docs, Queries.of([r[0] for r in rows], [r[1] for r in rows]), k, work))
    return found
