"""Document quality from labelled lines: a linear-chain conditional random field marks each line as
content or boilerplate, and the share of words in content lines decides whether a document is kept.

The field is trained on documents whose quality is known, without labels for single lines: lines of
good documents are content, and of the lines of bad documents those are boilerplate that the field
itself, trained once on all of them, takes for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from review_insights.llm import textscan as ts
from review_insights.llm.storage import Workspace, ship_package

#: Labelled documents that the field is trained on, at most about so many.
TRAINING_DOCUMENTS = 1_500
CONTENT, BOILERPLATE = 0, 1
#: A document is kept if at least this share of its words lies in content lines.
CONTENT_SHARE = 0.5

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:", np.uint8))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a code point


@dataclass
class Lines:
    """The lines of a block that hold a word: the text of each, its words and its features."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


@dataclass
class Scan:
    """Counts for each text of a block, and its lines."""

    counts: dict[str, np.ndarray]
    lines: Lines


def _repeated_words(words: ts.Words, texts: int, window: int = 5) -> np.ndarray:
    """Per text, the words that lie in a window of words which the text has at least twice."""
    n = max(0, len(words.hashes) - window + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(window):
        grams = ts.mix(grams * ts.U64(3) + words.hashes[i : i + n])
    at = np.flatnonzero(words.text[:n] == words.text[window - 1 : window - 1 + n])
    order = at[np.lexsort((grams[at], words.text[at]))]
    same = (grams[order][1:] == grams[order][:-1]) & (words.text[order][1:] == words.text[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, order[twice], 1)
    np.add.at(change, order[twice] + window, -1)
    return np.bincount(words.text[np.cumsum(change[:-1]) > 0], minlength=texts)


def scan(block: ts.Block) -> Scan:
    """All counts and line features of a block of texts."""
    data, texts = block.data, len(block)
    words = block.words()
    sums = lambda member: np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
    points, symbols = sums(_FIRST_BYTE), sums(_SYMBOL)
    bounds = block.bounds

    starts, ends = block.spans(data == 10)
    first = np.searchsorted(words.starts, starts)
    in_line = np.searchsorted(words.starts, ends) - first
    starts, ends, in_line = starts[in_line > 0], ends[in_line > 0], in_line[in_line > 0]
    owner = block.owner(starts)
    line_hash = ts.span_hashes(block.prefix_hashes(), starts, ends)
    order = np.lexsort((np.arange(len(owner)), line_hash, owner))
    repeat = np.zeros(len(owner), bool)
    repeat[order[1:]] = (line_hash[order][1:] == line_hash[order][:-1]) & (owner[order][1:] == owner[order][:-1])

    within = lambda s: (s[ends] - s[starts]).astype(float)
    size = within(points)
    letters = np.maximum(within(sums(_LETTER)), 1)
    per_word = lambda s: np.minimum(within(s) / in_line, 3)
    features = np.column_stack([
        np.ones(len(owner)), np.minimum(per_word(symbols), 1), within(sums(_UPPER)) / letters > 0.5, within(sums(_DIGIT)) / size, np.minimum(per_word(sums(_MARK)), 1),
        per_word(sums(_STOP)) > 0.4, np.abs(size / in_line - 6) > 4, in_line < 3, in_line < 8, repeat, _STOP[data[ends - 1]],
    ]).astype(np.float32)
    total = lambda values, of: np.bincount(of, weights=values, minlength=texts).astype(np.int64)
    counts = {
        "n_words": np.bincount(words.text, minlength=texts),
        "word_chars": total(points[words.ends] - points[words.starts], words.text),
        "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]],
        "n_dup_lines": total(repeat, owner),
        "n_repeat_words": _repeated_words(words, texts),
    }
    return Scan(counts, Lines(owner, in_line, features))


@dataclass
class LineField:
    """A linear-chain field over two labels: ``emission`` (features x labels) and ``transition``."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The most likely labels of each text's lines (Viterbi), all texts of the block side by side."""
        scores, sizes, first = lines.features @ self.emission, *_runs(lines.text)
        order = np.argsort(-sizes, kind="stable")
        sizes, first = sizes[order], first[order]
        labels = np.zeros(len(scores), np.int8)
        back = np.zeros((len(scores), 2), np.int8)
        best = scores[first].copy()
        longest = int(sizes.max(initial=0))
        active = np.searchsorted(-sizes, -np.arange(longest + 1), "left")  # texts with more than t lines
        for t in range(1, longest):
            n = active[t]
            step = best[:n, :, None] + self.transition
            back[first[:n] + t] = step.argmax(1)
            best[:n] = step.max(1) + scores[first[:n] + t]
        label = best.argmax(1)
        labels[first + sizes - 1] = label
        for t in range(longest - 1, 0, -1):
            n = active[t]
            at = first[:n] + t
            labels[at - 1] = back[at, labels[at]]
        return labels


def _runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length and first position of each run of equal values."""
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)
    return np.diff(np.append(first, len(text))), first


def train_field(features: np.ndarray, sequence: np.ndarray, labels: np.ndarray, rounds: int = 80, step: float = 0.3) -> LineField:
    """Maximum-likelihood training: forward-backward over all sequences side by side, Adam steps."""
    sizes, first = _runs(sequence)
    length, n = int(sizes.max()), len(sizes)
    at = np.minimum(first[:, None] + np.arange(length), len(labels) - 1)
    real = np.arange(length) < sizes[:, None]
    x, gold = np.ascontiguousarray(features[at] * real[..., None]), np.eye(2)[labels[at]] * real[..., None]
    pairs = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    weights = np.zeros(features.shape[1] * 2 + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        emission, transition = weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2)
        potential, move = np.exp(np.clip(x @ emission, -30, 30)), np.exp(transition)
        forward, backward = np.empty((n, length, 2)), np.full((n, length, 2), 0.5)
        forward[:, 0] = potential[:, 0] / potential[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            a = (forward[:, t - 1] @ move) * potential[:, t]
            forward[:, t] = np.where(real[:, t, None], a / a.sum(1, keepdims=True), forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            b = (backward[:, t + 1] * potential[:, t + 1]) @ move.T
            backward[:, t] = np.where(real[:, t + 1, None], b / b.sum(1, keepdims=True), 0.5)
        single = forward * backward
        single *= real[..., None] / single.sum(2, keepdims=True)
        double = forward[:, :-1, :, None] * move * (potential * backward)[:, 1:, None, :]
        double *= real[:, 1:, None, None] / double.sum((2, 3), keepdims=True)
        gradient = np.concatenate([(x.reshape(-1, x.shape[2]).T @ (gold - single).reshape(-1, 2)).ravel(), (pairs - double.sum((0, 1))).ravel()]) / real.sum() - 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return LineField(weights[:-4].reshape(-1, 2), weights[-4:].reshape(2, 2))


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            lines = scan(block).lines
            sizes = np.bincount(lines.text, minlength=len(block))
            flat = ts.list_array(lines.features.reshape(-1), sizes * lines.features.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("quality")[block.rows], flat], names=["quality", "features"])


def fit_field(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on ``doc_id, text, quality`` (1 good, 0 bad), at most about ``max_documents`` of them.

    Other labels are passed over. Without rows of both kinds every line counts as content.
    """
    work = Workspace(labelled.sparkSession, "line-quality")
    labelled = labelled.where("quality IN (0, 1)").select("doc_id", "text", F.col("quality").cast("int"))
    share = max_documents / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text", "quality")
    rows = work.store(sample.mapInArrow(_line_features, "quality int, features array<float>")).toPandas()
    rows = rows[rows.features.map(len) > 0]
    width = scan(next(ts.blocks(pa.array(["x"])))).lines.features.shape[1]
    if rows.quality.nunique() < 2:
        return LineField(np.zeros((width, 2)), np.zeros((2, 2)))
    sizes = rows.features.map(len).to_numpy() // width
    features = np.concatenate(rows.features.to_numpy()).reshape(-1, width).astype(float)
    document = np.repeat(np.arange(len(rows)), sizes)
    bad = np.repeat(rows.quality.to_numpy() == 0, sizes)
    sequence = document * 1_000_000 + (np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // 32  # long documents in stretches
    field = train_field(features, sequence, np.where(bad, BOILERPLATE, CONTENT))
    taken = field.decode(Lines(document, np.ones(len(document)), features)) == BOILERPLATE
    return train_field(features, sequence, np.where(bad & taken, BOILERPLATE, CONTENT))


def _judge(batches: Iterator[pa.RecordBatch], field: LineField, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ts.blocks(batch.column("text")):
            found = scan(block)
            counts, lines = found.counts, found.lines
            content = np.bincount(lines.text, weights=lines.words * (field.decode(lines) == CONTENT), minlength=len(block))
            words = counts["n_words"]
            failed = (words < 10) | (100 * counts["n_repeat_words"] > 20 * words)
            part = content / np.maximum(words, 1)
            arrays = [c[block.rows] for c in batch.columns]
            added = {**counts, "base_failed": failed, "content_share": part, "kept": ~failed & (part >= share)}
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(v) for v in added.values()], names=[*batch.schema.names, *added])


RESULTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean", "content_share": "double", "kept": "boolean"}


def judge_quality(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """``docs`` (all columns) with the counts and the verdict on each whole ``text``.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words in repeated five-word
    windows; null, empty and blank texts are among them. ``kept`` also asks for a ``share`` of the
    words in content lines. Columns of ``docs`` with the name of a result are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*RESULTS)
    schema = StructType(list(docs.schema.fields))
    for name, kind in RESULTS.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(partial(_judge, field=field, share=share), schema)
