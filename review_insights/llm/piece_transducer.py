"""SentencePiece encoding and decoding as shortest paths in a weighted transducer.

The transducer is compiled from a byte-pair model: its normaliser turns spaces into word marks and
puts one before the text, and each piece is an arc from its characters to its id. A character that
no piece spells has arcs over its bytes instead. What makes a path the model's own choice is a
condition on neighbours: two pieces may follow each other exactly if merging their joined
characters ends in these two again. Other transitions weigh infinity, so in the tropical semiring
one path through the composition with an input is finite, and it is the shortest. As the shortest
paths to all positions extend each other, one pass from left to right finds it.

No piece runs over the start of a word, so words are composed one by one and each distinct word once.
Closing punctuation is a word of its own if the model has no piece that joins it to a letter or digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.llm import textscan as ts
from review_insights.llm.storage import ship_package
from review_insights.llm.tokens import CLOSING, Ids, WordCache

MARK = "▁"
_MARK_BYTES = MARK.encode()
#: Rows decoded at a time; the working arrays are many times larger than the ids.
DECODED_ROWS = 250
#: Pairs of neighbours a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 500_000


class PieceTransducer:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ x") != f"{MARK}ﬁ{MARK}x":
            raise ValueError("The model's normaliser rewrites characters; only word marks are supported")
        usual = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self._ids = {model.id_to_piece(i): i for i in usual}
        if any(MARK in p.lstrip(MARK) for p in self._ids):
            raise ValueError("The model has pieces that run over the start of a word")
        self._scores = {p: model.get_score(i) for p, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self._longest = max(map(len, self._ids))
        self._allowed: dict[tuple[str, str], bool] = {}
        self._closing_apart = not any(re.search(rb"[A-Za-z0-9][!-/:-@\[-`{-~]", p.encode()) for p in self._ids)
        self._words = WordCache(self._split, self._encode_words)
        surfaces = [b""] * len(model)
        for piece, i in self._ids.items():
            surfaces[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(self._bytes):
            surfaces[i] = bytes([value])
        self._surface_sizes = np.array(list(map(len, surfaces)))
        self._surfaces = np.frombuffer(b"".join(surfaces), np.uint8)

    def _split(self, text: bytes) -> list[bytes]:
        """The words, each with the spaces before it."""
        if not self._closing_apart or b"\0" in text:
            return re.findall(rb" +[^ ]*", text)
        return re.findall(rb" +[^ \0]*|[^ \0]+", CLOSING.sub(rb"\0\g<0>", text))

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in the two again."""
        parts, score = list(left + right), self._scores.get
        while len(parts) > 2:
            scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right] and left + right not in self._ids

    def shortest_path(self, word: str) -> list[int]:
        """The ids of one word with its marks."""
        ids, allowed, longest = self._ids, self._allowed, self._longest
        arrived: list[str] = [""]  # the last arc of the finite path to each position
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = word[start:end]
                if piece in ids:
                    before = arrived[start]
                    follows = allowed.get((before, piece))
                    if follows is None:
                        follows = allowed[before, piece] = before not in ids or self._may_follow(before, piece)
                    if follows:
                        break
            else:
                piece = word[end - 1]
            arrived.append(piece)
        path: list[int] = []
        end = len(word)
        while end:
            piece = arrived[end]
            path += [ids[piece]] if piece in ids else [self._bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return path[::-1]

    def _encode_words(self, words: list[bytes]) -> Ids:
        if len(self._allowed) > REMEMBERED_PAIRS:
            self._allowed.clear()
        paths = [self.shortest_path(w.decode().replace(" ", MARK)) for w in words]
        return np.array([i for p in paths for i in p], np.uint32), np.array(list(map(len, paths)), np.int64)

    def encode(self, texts: list[bytes]) -> Ids:
        """All ids of the texts in one array, and the count of each text."""
        return self._words.encode([b" " + t.replace(_MARK_BYTES, b" ") if t else t for t in texts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts that ``encode`` was given, but for word marks, which come back as spaces."""
        sizes = self._surface_sizes[ids]
        ends = np.cumsum(sizes)
        first = (np.cumsum(self._surface_sizes) - self._surface_sizes)[ids]
        data = self._surfaces[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a + 1 : b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    """The worker's transducer for a model file, kept from task to task."""
    return PieceTransducer(path)


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            texts = [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            ids, counts = transducer(model).encode(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block.rows], ts.list_array(ids.astype(np.int32), counts)], names=["doc_id", "pieces"])


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(start, DECODED_ROWS)
            pieces = part.column("pieces")
            texts = transducer(model).decode(np.asarray(pieces.flatten()), np.asarray(pieces.value_lengths()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.decode(errors="replace") for t in texts], pa.string())], names=[*part.schema.names, "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, pieces`` for every row of ``docs``: the piece ids of the whole ``text``; none for null and empty texts."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(partial(_encode, model=model), "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, pieces, text`` for every row of ``doc_id, pieces``; null pieces count as none."""
    ship_package(encoded.sparkSession)
    encoded = encoded.select(F.col("doc_id").cast("long"), F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces"))
    return encoded.mapInArrow(partial(_decode, model=model), "doc_id long, pieces array<int>, text string")
