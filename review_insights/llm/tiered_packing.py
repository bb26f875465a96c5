"""Packing documents into training sequences of several context sizes.

A short document in a long window attends to strangers or to padding, so documents are routed to
tiers: each goes to the smallest window that holds it, and only what exceeds the longest window is
cut off, in whole windows. The tiers are packed one after the other, the longest first. A document
opens a window of its tier, and the gap behind it is filled from this and the shorter tiers, each time
by the longest document that fits. Once none fits, a piece of the next longer one closes the gap. What
remains at the end is too short for a window and is cut at powers of two, so no sequence has padding.

Every partition packs its own documents, some million tokens at a time: nothing is sorted or shuffled,
and a window is never further from full than with all documents in one place.

Sequences of one size are dealt to the steps of a training run, as many to a step as make its number of
tokens. Attention costs grow with the squared lengths of the pieces, so costly and cheap sequences are
dealt in turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace
from review_insights.llm.tokens import encode_documents

#: Context sizes, the longest first; each is a power of two.
TIERS = (4096, 2048, 1024, 512)
#: Tokens that are packed together at least, if a partition has as many.
BUNDLE_TOKENS = 1 << 22
#: Tokens of a training step.
STEP_TOKENS = 1 << 17
#: Pieces to a record batch.
BATCH_PIECES = 4096

#: A piece: its document's number, where it starts there, and its length.
Piece = tuple[int, int, int]


class _Shelf:
    """Pieces by length; finds the longest one up to a length, or the shortest one beyond it."""

    def __init__(self):
        self._pieces: dict[int, list[tuple[int, int]]] = {}
        self._lengths = 0  # bit n: there are pieces of length n

    def put(self, document: int, start: int, length: int) -> None:
        self._pieces.setdefault(length, []).append((document, start))
        self._lengths |= 1 << length

    def _take(self, length: int) -> Piece:
        same = self._pieces[length]
        document, start = same.pop()
        if not same:
            del self._pieces[length]
            self._lengths &= ~(1 << length)
        return document, start, length

    def longest(self, limit: int) -> Piece | None:
        fitting = self._lengths & ((2 << limit) - 1)
        return self._take(fitting.bit_length() - 1) if fitting else None

    def head(self, length: int) -> Piece | None:
        """The first ``length`` tokens of the shortest longer piece; the rest goes back."""
        longer = self._lengths >> (length + 1)
        if not longer:
            return None
        document, start, whole = self._take(length + (longer & -longer).bit_length())
        self.put(document, start + length, whole - length)
        return document, start, length


def _powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a row of pieces into sequences whose lengths are powers of two, the longest first."""
    left = sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            document, start, length = pieces.pop()
            if length > room:
                pieces.append((document, start + room, length - room))
                length = room
            sequence.append((document, start, length))
            room -= length
        yield sequence


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[list[Piece]]:
    """Pack documents of these lengths; every sequence is as long as a tier or another power of two."""
    shelf = _Shelf()
    for document, length in enumerate(lengths):
        whole = length - length % tiers[0]
        yield from ([(document, start, tiers[0])] for start in range(0, whole, tiers[0]))
        if length > whole:
            shelf.put(document, whole, length - whole)
    for window, shorter in zip(tiers, (*tiers[1:], 0)):
        while (piece := shelf.longest(window)) is not None:
            if piece[2] <= shorter:  # belongs to the next tier
                shelf.put(*piece)
                break
            sequence, gap = [piece], window - piece[2]
            while gap and (piece := shelf.longest(gap) or shelf.head(gap)) is not None:
                sequence.append(piece)
                gap -= piece[2]
            yield from _powers(sequence) if gap else [sequence]


def _steps(sequences: list[list[Piece]], step_tokens: int) -> list[int]:
    """The training step of each sequence: one size and about the same attention cost in all sequences of a step."""
    size = np.array([sum(p[2] for p in s) for s in sequences])
    cost = np.array([sum(p[2] ** 2 for p in s) for s in sequences])
    step, first = np.zeros(len(sequences), np.int64), 0
    for window in np.unique(size)[::-1]:
        mine = np.flatnonzero(size == window)
        mine = mine[np.argsort(-cost[mine], kind="stable")]
        steps = -(-len(mine) // max(1, step_tokens // window))
        turn, place = np.divmod(np.arange(len(mine)), steps)
        step[mine] = first + np.where(turn % 2, steps - 1 - place, place)
        first += steps
    return step.tolist()


def _bundles(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, tokens: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, their token ids in one array, and the offset of each document in it."""
    names, ids, lengths, held = [], [], [], 0
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            texts = [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            some, bounds = encode_documents(texts, tokenizer, end_id)
            names.append(batch.column("doc_id")[block.rows])
            ids.append(some.astype("<u4"))
            lengths.append(np.diff(bounds))
            held += len(some)
            if held >= tokens:
                yield pa.concat_arrays(names), np.concatenate(ids), np.cumsum([0, *np.concatenate(lengths)])
                names, ids, lengths, held = [], [], [], 0
    if names:
        yield pa.concat_arrays(names), np.concatenate(ids), np.cumsum([0, *np.concatenate(lengths)])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, tiers: tuple[int, ...], bundle_tokens: int, step_tokens: int) -> Iterator[pa.RecordBatch]:
    # Sequence and step numbers of different partitions never meet.
    sequence_id = step_id = TaskContext.get().partitionId() << 40
    for names, ids, bounds in _bundles(batches, tokenizer, end_id, bundle_tokens):
        sequences = list(fill_windows(np.diff(bounds).tolist(), tiers))
        steps = _steps(sequences, step_tokens)
        rows = []
        for number, (sequence, step) in enumerate(zip(sequences, steps)):
            offset = 0
            for document, start, length in sequence:
                rows.append((document, start, length, number, offset, step))
                offset += length
        document, start, length, number, offset, step = np.array(sorted(rows), np.int64).T  # in the order of the ids
        ends = np.concatenate([[0], np.cumsum(length)])
        size = np.bincount(number, length).astype(np.int64)[number]
        for first in range(0, len(rows), BATCH_PIECES):
            part = slice(first, min(first + BATCH_PIECES, len(rows)))
            cuts = ends[part.start : part.stop + 1]
            offsets = ((cuts - cuts[0]) * 4).astype(np.int32)
            content = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids[cuts[0] : cuts[-1]])])
            columns = start[part], length[part], np.diff(bounds)[document[part]], size[part], number[part] + sequence_id, offset[part], step[part] + step_id
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(document[part])), content, *map(pa.array, columns)],
                names=["doc_id", "ids", "start", "length", "doc_tokens", "window", "sequence_id", "offset", "step"],
            )
        sequence_id += len(sequences)
        step_id += max(steps) + 1


def pack_in_tiers(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    tiers: tuple[int, ...] = TIERS,
    bundle_tokens: int = BUNDLE_TOKENS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack the documents' tokens, each document closed by ``end_id``, into sequences without padding.

    Returns one row per piece: ``doc_id``; ``ids``, its tokens as little-endian unsigned 32-bit numbers;
    ``start`` in its document, ``length`` and ``doc_tokens``; ``sequence_id``, its ``offset`` there and
    ``window``, the length of that sequence; and ``step``, the training step. A null or empty text has the
    end id alone. Repeated rows and rows without an id are packed like any other. The result is stored, so
    a lost executor cannot change the sequences under a reader.
    """
    if list(tiers) != sorted(set(tiers), reverse=True) or any(t < 1 or t & (t - 1) for t in tiers):
        raise ValueError("context sizes must be powers of two, the longest first")
    packing = partial(_pack, tokenizer=tokenizer, end_id=end_id, tiers=tuple(tiers), bundle_tokens=bundle_tokens, step_tokens=step_tokens)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    work = Workspace(docs.sparkSession, "tiered-packing")
    schema = "doc_id long, ids binary, start long, length long, doc_tokens long, window long, sequence_id long, offset long, step long"
    return work.store(docs.mapInArrow(packing, schema))
